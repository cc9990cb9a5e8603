"""Remove boilerplate lines whose template recurs across documents.

Lines are parsed with a fixed-depth tree, as in log parsing (He et al., "Drain", 2017). Email
addresses, URLs and tokens containing digits become wildcards, and the token count and leading
tokens select a leaf. Within a leaf, lines are compared token by token. Two lines share a template
if enough positions match; all other positions, regardless of number or location, are its variables.

A log parser builds templates incrementally, which is order-dependent and requires a whole leaf in
one task. Here each line instead searches for the first texts that share a template with it, so the
result is independent of input order and a leaf of any size can be split into tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    add_struct_fields,
    left_join_lookup,
    row_key_order,
    let,
    inner_join_lookup,
    row_key,
    unique_column_name,
    text_of,
    split_on_whitespace,
)
from shelfwatch.llm.words import (
    as_bytes,
    lengths_to_bounds,
    hash_strings,
    mix64,
    indices_within_runs,
    split_words,
)
from shelfwatch.llm.workers import batch_udf
from shelfwatch.operators.skew import skew_join, repartition_for_parallelism
from shelfwatch.sources.storage import materialize_to_parquet, temporary_table

WILDCARD = "<*>"
_LINE_SCHEMA = {
    "line": "int",
    "leaf": "long",
    "shape": "long",
    "fields": "int",
    "tokens": "binary",
}
_TOKEN_DTYPE = np.dtype("<u4")
# Lines per tile side, and first-pass candidates per block. Neither affects the result.
_TILE_ROWS, _FIRST_ROWS = 256, 32


@dataclass(frozen=True)
class TemplateTree:
    """A configurable parser for line templates.

    Tokens matching `variable_pattern` are masked unless less than a third of the line would remain,
    so mostly numeric lines only match if they are identical. A template preserves the first
    `leading_tokens` tokens and at least a `similarity` fraction of a line's unmasked tokens.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    variable_pattern: str = r"[0-9@]|://"

    def most_variables(self, counts: np.ndarray) -> np.ndarray:
        """Return, per token count, the most positions at which two matching lines can differ.

        In the worst case, each line's extra unmasked tokens align with the other's masked tokens.
        """
        sizes = np.arange(counts.max(initial=0) + 1)
        max_extra = np.searchsorted(self.similarity * sizes, sizes, "right") - 1 - sizes
        return counts - np.searchsorted(sizes + 2 * max_extra, counts)

    def parse(self, texts: pa.Array) -> pa.Array:
        """Parse each text into a list of its non-blank lines.

        Each entry holds the line number, its `leaf`, per-token hashes in `tokens` (0 if masked),
        their digest in `shape`, and the number of blocking `fields` needed to guarantee that at
        least one field contains no variables.
        """
        lines = pc.split_pattern(texts, "\n")
        words = split_words(lines.flatten())
        counts, starts = words.counts, words.bounds[:-1]
        is_variable = pc.match_substring_regex(words.vocabulary, self.variable_pattern)
        is_literal = ~is_variable.to_numpy(zero_copy_only=False)[words.codes]
        skip_masking = 3 * np.diff(lengths_to_bounds(is_literal)[words.bounds]) < counts
        is_literal |= np.repeat(skip_masking, counts)

        hashes = hash_strings(words.vocabulary)[words.codes] * is_literal
        hash_sums = np.append(
            np.uint64(0),
            np.cumsum(mix64(hashes + indices_within_runs(counts).astype(np.uint64))),
        )
        prefix_hashes = (
            hash_sums[starts + np.minimum(counts, self.leading_tokens)]
            - hash_sums[starts]
        )
        tokens = np.maximum(hashes.astype(_TOKEN_DTYPE), is_literal)
        buffers = [
            None,
            pa.py_buffer(words.bounds * _TOKEN_DTYPE.itemsize),
            pa.py_buffer(tokens),
        ]

        columns = [
            indices_within_runs(lines.value_lengths().to_numpy()).astype(np.int32),
            mix64(prefix_hashes + counts.astype(np.uint64)).astype(np.int64),
            np.diff(hash_sums[words.bounds]).astype(np.int64),
            (self.most_variables(counts) + 1).astype(np.int32),
            pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
                pa.binary()
            ),
        ]
        parsed = pa.StructArray.from_arrays(columns, list(_LINE_SCHEMA)).filter(
            counts > 0
        )
        offsets = lengths_to_bounds(counts > 0)[lines.offsets.to_numpy()]
        return pa.ListArray.from_arrays(offsets, parsed)

    def render(self, line: Column, variables: Column) -> Column:
        """Render a line's template as text. `variables` is null or one 0/1 flag byte per token."""

        def render_tokens(tokens: Column) -> Column:
            pattern = self.variable_pattern
            num_literals = F.size(F.filter(tokens, lambda token: ~token.rlike(pattern)))

            def apply_wildcards(use_mask: Column, flags: Column) -> Column:
                def render_token(token: Column, idx: Column) -> Column:
                    is_variable = F.substring(flags, idx + 1, 1) == F.lit(b"\x01")
                    is_masked = use_mask & token.rlike(pattern)
                    return F.when(is_variable | is_masked, WILDCARD).otherwise(token)

                return F.array_join(F.transform(tokens, render_token), " ")

            def render_with_variables(flags: Column) -> Column:
                return let(
                    3 * num_literals >= F.size(tokens),
                    lambda use_mask: apply_wildcards(use_mask, flags),
                )

            literal_case = F.when(
                variables.isNull() & ~line.rlike(pattern), F.array_join(tokens, " ")
            )
            return literal_case.otherwise(let(variables, render_with_variables))

        return let(split_on_whitespace(line), render_tokens)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `tile` so that no tile spans two batches."""
    pending = []
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start or (pending and pending[0]["tile"][0].as_py() != tiles[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_tile_start)])
            pending = []
        pending.append(batch.slice(last_tile_start))
    if pending:
        yield pa.concat_batches(pending)


@dataclass(frozen=True)
class _TemplateMatcher:
    """Finds a line's `matches`: the first `min_documents` texts that share a template with it.

    Each match holds the text's sort key (`holder`), the matching line's `shape`, and the template's
    `variables`.
    """

    similarity: float
    min_documents: int

    def _in_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compare each query shape (`asks`) with all candidate lines (`offered`) in its tile."""
        tiles = batch["tile"].to_numpy()
        shapes = batch["shape"].to_numpy().tolist()
        text_hashes = (
            pc.struct_field(batch["holder"], ["key", "text_hash"]).to_numpy().tolist()
        )
        is_query, is_candidate = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("asks", "offered")
        )
        tokens = as_bytes(batch["tokens"])
        _, starts, sizes = np.unique(tiles, return_index=True, return_counts=True)
        has_enough_rows = sizes >= min(2, self.min_documents)

        query_indices = []
        offsets = [0]
        match_indices = []
        variables = []
        for tile in map(
            range, starts[has_enough_rows], (starts + sizes)[has_enough_rows]
        ):
            candidate_indices = [i for i in tile if is_candidate[i]]
            candidates = np.frombuffer(
                b"".join(tokens[i] for i in candidate_indices), _TOKEN_DTYPE
            )
            candidates = candidates.reshape(
                len(candidate_indices), len(tokens[tile.start]) // _TOKEN_DTYPE.itemsize
            )
            is_literal = candidates != 0
            candidate_thresholds = self.similarity * is_literal.sum(axis=1)
            for shape, query_idx in {shapes[i]: i for i in tile if is_query[i]}.items():
                query = np.frombuffer(tokens[query_idx], _TOKEN_DTYPE)
                is_equal = candidates == query
                thresholds = np.maximum(
                    candidate_thresholds, self.similarity * np.count_nonzero(query)
                )
                seen_hashes = set()
                for hit in (
                    (is_equal & is_literal).sum(axis=1) >= thresholds
                ).nonzero()[0]:
                    match_idx = candidate_indices[hit]
                    if text_hashes[match_idx] not in seen_hashes:
                        seen_hashes.add(text_hashes[match_idx])
                        match_indices.append(match_idx)
                        is_same_shape = shapes[match_idx] == shape
                        variables.append(
                            None if is_same_shape else (~is_equal[hit]).tobytes()
                        )
                        if len(seen_hashes) >= self.min_documents:
                            break
                query_indices.append(query_idx)
                offsets.append(len(match_indices))

        matches = batch.select(["holder", "shape"]).take(
            pa.array(match_indices, pa.int64())
        )
        matches = matches.append_column(
            "variables", pa.array(variables, pa.binary())
        ).to_struct_array()
        queries = batch.select(["block", "shape"]).take(
            pa.array(query_indices, pa.int64())
        )
        return queries.append_column(
            "matches", pa.ListArray.from_arrays(offsets, matches)
        )

    def _in_tiles(self, df: DataFrame) -> DataFrame:
        df = df.select("tile", "block", "shape", "holder", "tokens", "asks", "offered")
        match = F.struct(
            "holder", "shape", F.lit(None).cast("binary").alias("variables")
        )
        schema = df.select(
            "block", "shape", F.array(match).alias("matches")
        ).schema.toNullable()
        sorted_df = repartition_for_parallelism(df, "tile").sortWithinPartitions(
            "tile", "holder", "shape"
        )
        return sorted_df.mapInArrow(
            lambda batches: map(self._in_batch, _rebatch_by_tile(batches)), schema
        )

    def _in_blocks(self, queries_df: DataFrame, offers: DataFrame) -> DataFrame:
        """Compare each query with all candidates (`offers`) in its `block`, using a tile grid."""
        df = queries_df.withColumn("asks", F.lit(True))
        df = df.unionByName(offers.withColumn("asks", F.lit(False)))
        is_query = F.col("asks")
        grid_dims = (
            F.ceil(F.count_if(side) / _TILE_ROWS) for side in (is_query, ~is_query)
        )
        grids_df = df.groupBy("block").agg(F.array(*grid_dims).alias("grid"))

        def explode_tile_indices(axis: int, is_partitioned: Column) -> Column:
            size = F.col("grid")[axis]
            bucket = F.array(F.pmod(F.xxhash64("shape", "holder"), size))
            return F.explode(
                F.when(is_partitioned, bucket).otherwise(F.sequence(F.lit(0), size - 1))
            )

        return self._in_tiles(
            inner_join_lookup(df, grids_df.filter(F.array_min("grid") > 0))
            .withColumn("down", explode_tile_indices(0, is_query))
            .withColumn("across", explode_tile_indices(1, ~is_query))
            .withColumns(
                {"tile": F.xxhash64("block", "down", "across"), "offered": ~is_query}
            )
        )

    def in_small_leaves(self, lines_df: DataFrame) -> DataFrame:
        """Find the matches for each `shape`, processing each leaf as a single tile."""
        role_cols = dict.fromkeys(("asks", "offered"), F.lit(True))
        partition_cols = dict.fromkeys(("tile", "block"), F.col("leaf"))
        return self._in_tiles(lines_df.withColumns(role_cols | partition_cols)).drop(
            "block"
        )

    def in_crowded_leaves(self, lines_df: DataFrame) -> DataFrame:
        """Find the matches for each `shape` without loading a whole leaf into one task.

        The result may include extra matches beyond the first `min_documents`. Only the first
        `min_documents` texts per shape are needed to establish recurrence. Lines with a common
        template are resolved against the first rows of their block; the rest are compared with the
        full block in a second pass.
        """
        first_doc = F.min("holder").alias("holder")
        doc_rank = F.row_number().over(Window.partitionBy("shape").orderBy("holder"))
        shape_docs_df = lines_df.groupBy(
            "shape", "leaf", "fields", "tokens", "key.text_hash"
        ).agg(first_doc)
        shape_docs_df = shape_docs_df.withColumn("turn", doc_rank).filter(
            F.col("turn") <= self.min_documents
        )
        blocks_df = _assign_blocks(
            materialize_to_parquet(shape_docs_df, "holders"), min(2, self.min_documents)
        )
        blocks_df = materialize_to_parquet(blocks_df, "blocks")
        queries_df = blocks_df.filter("turn = 1")

        rank_in_block = F.row_number().over(
            Window.partitionBy("block").orderBy("holder", "shape")
        )
        first_rows_df = blocks_df.withColumn("place", rank_in_block).filter(
            F.col("place") <= _FIRST_ROWS
        )
        matches_df = materialize_to_parquet(
            self._in_blocks(queries_df, first_rows_df.drop("place")), "matches"
        )
        unresolved_df = matches_df.filter(F.size("matches") < self.min_documents).drop(
            "matches"
        )
        is_large_block = F.col("count") > _FIRST_ROWS
        remaining_df = skew_join(
            queries_df.filter(is_large_block), unresolved_df, ["block", "shape"], "semi"
        )
        remaining_df = materialize_to_parquet(remaining_df, "unsettled")
        if not remaining_df.isEmpty():
            matches_df = matches_df.union(
                self._in_blocks(remaining_df, blocks_df.filter(is_large_block))
            )
        exploded_df = matches_df.select("shape", F.explode("matches").alias("match"))
        return exploded_df.groupBy("shape").agg(
            F.sort_array(F.collect_set("match")).alias("matches")
        )


def _assign_blocks(lines_df: DataFrame, min_block_size: int) -> DataFrame:
    """Assign lines to candidate `block`s, keeping those with a `count` of `min_block_size` or more.

    Lines that share a template match on at least one whole field, so each field value is a blocking
    key. A leaf stays a single block if tiling it replicates lines less than blocking by field.
    """
    num_tokens = F.length("tokens").cast("long") / _TOKEN_DTYPE.itemsize
    num_fields = F.col("fields")

    def hash_field(field_idx: Column) -> Column:
        def get_token(idx: Column) -> Column:
            return F.substring(
                "tokens", idx * _TOKEN_DTYPE.itemsize + 1, _TOKEN_DTYPE.itemsize
            )

        # Interleave the fields so that a phrase common to many lines does not fill a whole field.
        positions = F.sequence(
            field_idx, F.greatest(num_tokens.cast("int") - 1, field_idx), num_fields
        )
        return F.xxhash64("leaf", field_idx, F.transform(positions, get_token))

    field_hashes = F.transform(F.sequence(F.lit(0), num_fields - 1), hash_field)
    block_keys = F.when(
        F.col("count") > _TILE_ROWS * num_fields, field_hashes
    ).otherwise(F.array("leaf"))
    blocks_df = inner_join_lookup(lines_df, lines_df.groupBy("leaf").count()).select(
        "shape", "holder", "turn", "tokens", F.explode(block_keys).alias("block")
    )
    return inner_join_lookup(
        blocks_df,
        blocks_df.groupBy("block").count().filter(F.col("count") >= min_block_size),
    )


def _find_recurring_shapes(lines_df: DataFrame, search: _TemplateMatcher) -> DataFrame:
    """Return each `shape` that shares a template with enough texts, with its sorted `matches`."""
    lines_df = lines_df.withColumn("holder", row_key_order(F.col("key")))
    large_leaves_df = (
        lines_df.groupBy("leaf")
        .count()
        .filter(F.col("count") > _TILE_ROWS)
        .select("leaf")
    )
    large_leaves_df = materialize_to_parquet(large_leaves_df, "crowded")
    matches_df = search.in_small_leaves(
        skew_join(lines_df, large_leaves_df, ["leaf"], "anti")
    )
    if not large_leaves_df.isEmpty():
        matches_df = matches_df.union(
            search.in_crowded_leaves(
                skew_join(lines_df, large_leaves_df, ["leaf"], "semi")
            )
        )
    text_hashes = F.array_distinct("matches.holder.key.text_hash")
    return matches_df.filter(F.size(text_hashes) >= search.min_documents)


def _remove_lines(removals: Column, tree: TemplateTree, report_as: str) -> Column:
    def apply_removals(lines: Column) -> Column:
        def build_report_entry(removal: Column) -> Column:
            template = tree.render(lines[removal["line"]], removal["variables"])
            return F.struct(removal["line"].alias("line"), template.alias("template"))

        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removals["line"]
        )
        text = F.array_join(
            F.transform(retained_indices, lambda line: lines[line]), "\n"
        )
        return F.struct(
            text.alias("text"),
            F.transform(removals, build_report_entry).alias(report_as),
        )

    unchanged = F.struct(F.col("text").alias("text"), F.array().alias(report_as))
    return F.when(removals.isNull(), unchanged).otherwise(
        let(F.split(text_of(), "\n"), apply_removals)
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    tree: TemplateTree = TemplateTree(),
    report_as: str = "dropped_lines",
) -> DataFrame:
    """Remove lines from `text` that share a template with at least `min_documents` distinct texts.

    A line's own text counts toward the threshold. The `report_as` column lists each removed line's
    zero-based number and the template it shares with the first other matching text. With
    `keep_first`, the matching document with the smallest id (nulls last) keeps its lines, so no
    content is removed from the corpus entirely.

    All rows are preserved. Identical texts, including duplicate rows, count once and get the same
    result, and repeats within a single text are not counted. Blank lines are kept, null and empty
    texts are unchanged, lines are never truncated, and empty input produces empty output.
    """
    fields_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in _LINE_SCHEMA.items())
    parse_udf = batch_udf(docs.sparkSession, tree.parse, f"array<struct<{fields_ddl}>>")
    parsed_df = docs.select(row_key().alias("key"), F.inline(parse_udf(text_of())))

    def is_from_other_text(match: Column) -> Column:
        return match["holder"]["key"]["text_hash"] != F.col("key.text_hash")

    with temporary_table(parsed_df, "lines") as lines_df:
        shapes_df = _find_recurring_shapes(
            lines_df, _TemplateMatcher(tree.similarity, min_documents)
        )
        recurring_df = inner_join_lookup(
            lines_df.select("key", "line", "shape"), shapes_df
        )
        if keep_first:
            recurring_df = recurring_df.filter(is_from_other_text(F.get("matches", 0)))
        variables = F.get(F.filter("matches", is_from_other_text), 0)[
            "variables"
        ].alias("variables")
        removals = F.sort_array(F.collect_set(F.struct("line", variables))).alias(
            "drops"
        )
        removals_df = materialize_to_parquet(
            recurring_df.groupBy("key").agg(removals), "drops"
        )
    name = unique_column_name(docs, "drops")
    joined_df = left_join_lookup(docs, row_key(), removals_df, name)
    return add_struct_fields(
        joined_df, _remove_lines(F.col(name), tree, report_as)
    ).drop(name)
