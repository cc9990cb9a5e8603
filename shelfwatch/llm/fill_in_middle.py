"""Fill-in-the-middle (FIM) transform (Bavarian et al., 2022): move a span to the end of the text.

The random values that select split points and format depend only on the seed and document id, so
output is deterministic across runs and task retries. Python only resolves the split offsets; Spark
generates the random values and builds the output text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.chunks import SummaryCache, UnitIndex
from shelfwatch.llm.frames import add_struct_fields, let, text_of
from shelfwatch.llm.workers import batch_udf

_SPLIT_SCHEMA = pa.struct(
    dict.fromkeys(("n_units", "prefix_chars", "middle_chars"), pa.int64())
)


@dataclass(frozen=True)
class FimConfig:
    """Configuration for the FIM transform.

    Texts are split at unit boundaries; a unit ends after any character in `terminators`. `percent`
    is the percentage of documents to transform, and `spm_percent` is the percentage of those that
    use suffix-prefix-middle (SPM) order.
    """

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    terminators: str = "\n"
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if not self.terminators:
            raise ValueError("name at least one character that ends a unit")
        nested = any(
            sentinel in other for sentinel, other in permutations(self.marks, 2)
        )
        overlapping = any(
            other.startswith(sentinel[start:])
            for sentinel, other in product(self.marks, repeat=2)
            for start in range(1, len(sentinel))
        )
        if nested or overlapping:
            raise ValueError(
                "marks that can overlap would make a text impossible to restore"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The sentinel tokens that precede the prefix, suffix and middle."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def _random_uint32(seed: int, index: int) -> Column:
    """Derive an independent pseudorandom uint32 for each `index` from the seed and `doc_id`."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_of("doc_id")), 256)
    return F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("long")


def _find_split_points(
    batches: Iterator[tuple[pa.Array, ...]], terminators: str
) -> Iterator[pa.Array]:
    """Map each text and its two random values to a `_SPLIT_SCHEMA` row, with one cache per task."""
    cache = SummaryCache(terminators)
    for texts, *random_arrays in batches:
        unit_index, splits = UnitIndex(texts, cache), []
        for row_idx, random_values in enumerate(
            zip(*(array.to_pylist() for array in random_arrays))
        ):
            n_units = unit_index.count(row_idx)
            start, stop = sorted(
                unit_index.chars(row_idx, value % (n_units + 1))
                for value in random_values
            )
            splits.append((n_units, start, stop - start))
        yield pa.array(splits, _SPLIT_SCHEMA)


def _choose_format(text: Column, config: FimConfig) -> Column:
    is_plain = (text == "") | (_random_uint32(config.seed, 2) % 100 >= config.percent)
    for sentinel in config.marks:
        is_plain |= text.contains(sentinel)
    is_spm = _random_uint32(config.seed, 3) % 100 < config.spm_percent
    return F.when(is_plain, "plain").when(is_spm, "spm").otherwise("psm")


def _apply_fim_format(text: Column, fim_format: Column, config: FimConfig) -> Column:
    prefix_chars = F.col("prefix_chars")
    middle_chars = F.col("middle_chars")
    parts = F.left(text, prefix_chars), F.substr(text, prefix_chars + middle_chars + 1)
    parts += (F.substr(text, prefix_chars + 1, middle_chars),)
    prefix, suffix, middle = map(F.concat, map(F.lit, config.marks), parts)
    output = (
        F.when(fim_format == "psm", F.concat(prefix, suffix, middle))
        .when(fim_format == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
    return F.struct(
        fim_format.alias("form"),
        F.when(fim_format != "plain", prefix_chars).alias("prefix_chars"),
        F.when(fim_format != "plain", middle_chars).alias("middle_chars"),
        output.alias("output"),
    )


def apply_fim(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Add the training text `output`, its `form`, `n_units`, `prefix_chars` and `middle_chars`.

    The `psm` format is prefix, suffix and middle, each preceded by its sentinel; `spm` puts the
    suffix first. The `plain` format is the unchanged text with null lengths. It is used for texts
    that are not sampled, contain a sentinel, or are empty or null (treated as empty). Equal split
    points give an empty middle, and long texts are processed in full.

    All rows are preserved; rows with the same id, or a null id, share their random values. Existing
    columns with the output names are overwritten. Empty input produces empty output. Runs in a
    single scan with no shuffle.
    """
    split_udf = batch_udf(
        docs.sparkSession,
        lambda batches: _find_split_points(batches, config.terminators),
        ", ".join(f"{name} long" for name in _SPLIT_SCHEMA.names),
        per_task=True,
    )
    split_df = add_struct_fields(
        docs,
        split_udf(
            text_of(), _random_uint32(config.seed, 0), _random_uint32(config.seed, 1)
        ),
    )

    def build_fim_struct(text: Column) -> Column:
        return let(
            _choose_format(text, config),
            lambda fim_format: _apply_fim_format(text, fim_format, config),
        )

    return add_struct_fields(split_df, let(text_of(), build_fim_struct))


def invert_fim(
    output: Column, fim_format: Column, config: FimConfig = FimConfig()
) -> Column:
    """Reconstruct the original text from the output and format produced by `apply_fim`."""

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = config.marks
    middle_text = F.substring_index(output, middle, -1)
    return (
        F.when(
            fim_format == "psm",
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            fim_format == "spm",
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )
