"""Quality rules whose thresholds adapt to each language and source. Built-in functions only.

Every document is measured once. The measures are summarised per language and source in quantile
sketches with logarithmic buckets (Masson et al., "DDSketch", 2019). A sketch is a table of counts,
so sketches merge by addition: across tasks, across days, and from sources into their language.
Each group's fences around its quartiles are blended with its language's, and then joined back to
the documents.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    add_struct_fields,
    left_join_lookup,
    let,
    unique_column_name,
    text_of,
    split_on_whitespace,
)
from shelfwatch.operators.skew import skew_join
from shelfwatch.sources.storage import materialize_to_parquet

_REPEAT_WINDOW = 8
# A sketch knows `value + _SMALLEST` to within 1%.
_BUCKET_WIDTH, _SMALLEST = math.log(1.02), 0.001


@dataclass(frozen=True)
class Signal:
    """The ratio of two measures. High values are suspect, and low ones too if `two_sided`.

    `least_spread` stands in for the distance between the quartiles only where that is zero, as it
    is for a signal that is zero in most documents.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The signal, or null if the document has nothing to measure it on."""
        return F.try_divide(F.col(self.part), F.col(self.whole))


@dataclass(frozen=True)
class QualityRules:
    """The base rule, the adaptive signals, and how far outside the quartiles their fences lie.

    Every language and source has fences of its own. They are averaged with those of its language,
    with equal weights at `prior_documents`. The group's weight is the square of its size, because
    among a handful of documents a single piece of junk is a quartile. A language leans on the whole
    corpus in the same way.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    spreads: float = 4.0
    prior_documents: int = 20
    signals: tuple[Signal, ...] = (
        Signal("word_length", "word_chars", "n_words", 0.4, two_sided=True),
        Signal("symbols", "n_symbols", "word_chars", 0.01),
        Signal("capitals", "n_capitals", "word_chars", 0.05),
        Signal("non_letters", "n_non_letters", "word_chars", 0.06),
        Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
        Signal("echoes", "n_echo_words", "n_words", 0.05),
    )


def _word_windows(
    words: Column, join: Callable[[Column, Column], Column], width: int
) -> Column:
    """Every run of `width` words (a power of two), made by joining runs of half that width."""
    if width == 1:
        return words
    half = width // 2
    count = F.size(words) - (width - 1)
    return let(
        _word_windows(words, join, half),
        lambda runs: F.zip_with(
            F.slice(runs, 1, count), F.slice(runs, half + 1, count), join
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """The number of words in windows that occur twice. Hashes only clear texts that have none."""

    def with_twin(ordered: Column) -> Column:
        def is_twin(window: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)
            after = F.get(ordered, at + 1)
            return (window["text"] == before["text"]) | (
                window["text"] == after["text"]
            )

        return F.sort_array(F.filter(ordered, is_twin)["start"])

    def covered(starts: Column) -> Column:
        def gain(start: Column, at: Column) -> Column:
            return F.least(start - F.get(starts, at - 1), F.lit(_REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, gain), F.lit(0), lambda total, more: total + more
        )

    count = F.size(words) - (_REPEAT_WINDOW - 1)
    hashes = _word_windows(
        words, lambda left, right: F.xxhash64(left, right), _REPEAT_WINDOW
    )
    texts = _word_windows(
        words, lambda left, right: F.concat(left, F.lit(" "), right), _REPEAT_WINDOW
    )
    windows = F.transform(
        texts, lambda text, at: F.struct(text.alias("text"), at.alias("start"))
    )
    return (
        F.when(count < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == count, 0)
        .otherwise(let(let(F.sort_array(windows), with_twin), covered))
    )


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add these counts over each whole text; all are 0 for a null or empty one.

    `n_words`; `word_chars`, the code points in words, and among those `n_symbols` (`#*$%&|<>`),
    `n_capitals` and `n_non_letters`; `n_lines` that have a word, and among those `n_dup_lines`
    equal to an earlier one; `n_repeat_words`, which lie in an 8-word window that occurs twice;
    `n_echo_words`, which equal the word before them.
    """
    text = text_of()

    def measures(words: Column, lines: Column) -> Column:
        echoes = F.filter(words, lambda word, at: word == F.get(words, at - 1))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^a-z\s\p{L}\p{M}]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echo_words": F.size(echoes),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return add_struct_fields(
        docs,
        let(
            split_on_whitespace(text),
            lambda words: let(lines, lambda kept: measures(words, kept)),
        ),
    )


def _fails_base_rule(rules: QualityRules) -> Column:
    words = F.col("n_words")
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * words
    return (words < rules.min_words) | repetitive


def _group_key() -> Column:
    return F.array(F.col("lang").cast("string"), F.col("source").cast("string"))


def sketch_signals(
    measured: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The number of `documents` per `group` (language and source), `signal` and `bucket`.

    All documents that pass the base rule count. The union of two sketches is a sketch of both.
    """
    buckets = (
        F.struct(
            F.lit(signal.name).alias("signal"),
            F.floor(F.log1p(signal.value / _SMALLEST) / _BUCKET_WIDTH + 0.5).alias(
                "bucket"
            ),
        )
        for signal in rules.signals
    )
    return (
        measured.filter(~_fails_base_rule(rules))
        .select(_group_key().alias("group"), F.inline(F.array(*buckets)))
        .groupBy("group", "signal", "bucket")
        .agg(F.count("*").alias("documents"))
    )


def _compute_quartiles(sketches: DataFrame) -> DataFrame:
    """Merge the sketches of each `scope`. A window sees buckets, of which there are few."""
    merged = sketches.groupBy("scope", "signal", "bucket").agg(
        F.sum("documents").alias("n")
    )
    whole = Window.partitionBy("scope", "signal")
    rank = F.sum("n").over(whole.orderBy("bucket")) / F.sum("n").over(whole)

    def quantile(share: float) -> Column:
        bucket = F.min(F.when(F.col("rank") >= share, F.col("bucket")))
        return _SMALLEST * F.expm1(bucket * _BUCKET_WIDTH)

    return (
        merged.withColumn("rank", rank)
        .groupBy("scope", "signal")
        .agg(
            F.sum("n").alias("documents"),
            quantile(0.25).alias("q1"),
            quantile(0.75).alias("q3"),
        )
    )


def compute_adaptive_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per `group`, its `fences`: a map from each signal to its `low` and `high` threshold.

    The map `usual` holds each signal's upper quartile. All three are blends of the group's own
    value, its language's and the corpus's.
    """
    scopes = F.explode(F.array(*(F.slice("group", 1, length) for length in (2, 1, 0))))
    least = F.create_map(
        *(F.lit(x) for one in rules.signals for x in (one.name, one.least_spread))
    )
    spread = F.col("q3") - F.col("q1")
    reach = rules.spreads * F.when(spread > 0, spread).otherwise(least[F.col("signal")])
    by_scope = _compute_quartiles(sketches.withColumn("scope", scopes)).withColumns(
        {"low": F.col("q1") - reach, "high": F.col("q3") + reach}
    )

    def at(depth: int, name: str) -> Column:
        return F.max(F.when(F.size("scope") == depth, F.col(name)))

    def blend(name: str) -> Column:
        value = at(0, name)
        for depth in (1, 2):
            weight = at(depth, "documents") ** 2
            value += (
                (at(depth, name) - value) * weight / (weight + rules.prior_documents**2)
            )
        return value.alias(name)

    maps = (
        F.map_from_entries(F.collect_list(F.struct("signal", value))).alias(name)
        for name, value in (("fences", F.struct("low", "high")), ("usual", "q3"))
    )
    chains = sketches.select("group").distinct().withColumn("scope", scopes)
    return (
        skew_join(chains, by_scope, ["scope"])
        .groupBy("group", "signal")
        .agg(*map(blend, ("low", "high", "q3")))
        .groupBy("group")
        .agg(*maps)
    )


def apply_thresholds(
    measured: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `base_failed`, the `failed_signals` that lie beyond their fences, and `kept`.

    A value on a fence passes. A group without thresholds is held to the base rule alone.

    One-sided signals are rates of rare events, which vary by chance the more, the shorter a text
    is. Their fences move out by `spreads` standard errors of the usual rate at the text's length.
    """
    fences = unique_column_name(measured, "fences")

    def failure(signal: Signal) -> Column:
        fence, usual = (
            F.col(fences)[name][signal.name] for name in ("fences", "usual")
        )
        error = (
            0 if signal.two_sided else F.sqrt(F.try_divide(usual, F.col(signal.whole)))
        )
        low = (signal.value < fence["low"]) & F.lit(signal.two_sided)
        return F.when(
            (signal.value > fence["high"] + rules.spreads * error) | low, signal.name
        )

    failed = F.array_compact(F.array(*map(failure, rules.signals)))
    return (
        left_join_lookup(
            measured,
            _group_key(),
            thresholds.select("group", F.struct("fences", "usual")),
            fences,
        )
        .withColumns({"base_failed": _fails_base_rule(rules), "failed_signals": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_signals") == 0))
        .drop(fences)
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Every row of `docs` with its measures and verdict in place of its text.

    `docs` needs `text`, `lang` and `source`. A null language or source is a value like any other.
    Null and empty texts fail the base rule, long ones are measured whole, repeated rows count
    each time and share their verdict, and no rows give no rows.
    """
    measured = materialize_to_parquet(add_text_metrics(docs).drop("text"), "measures")
    thresholds = compute_adaptive_thresholds(sketch_signals(measured, rules), rules)
    return apply_thresholds(
        measured, materialize_to_parquet(thresholds, "thresholds"), rules
    )


def filter_by_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows that `judge_documents` keeps, with their texts, measures and verdicts.

    Texts are measured twice rather than stored in between.
    """
    measured = add_text_metrics(docs)
    sketches = materialize_to_parquet(sketch_signals(measured, rules), "sketches")
    thresholds = materialize_to_parquet(
        compute_adaptive_thresholds(sketches, rules), "thresholds"
    )
    return apply_thresholds(measured, thresholds, rules).filter("kept")
