"""Near-duplicate clustering with MinHash LSH, Bayesian pruning and exact verification.

Identical texts collapse into one node. Nodes that match on a band share an LSH bucket, and the most
central node of each bucket is its pivot. Buckets with the same pivot form a neighbourhood, so near
duplicates are compared once rather than once per band. Candidate pairs are never materialized as
rows: neighbourhoods are split into blocks of bounded size, and each task processes one tile (a
single block or a pair of blocks) and emits a spanning forest.

The first pass compares each node with its most central pivot and its own block. It runs in linear
time and merges most duplicates regardless of cluster size. The second pass covers exactly the pairs
that are still in different clusters, shuffling texts only to tiles where their signature has a
candidate match. Large groups of texts that are similar but below the threshold are first pruned
with an exact upper bound on similarity.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    left_join_lookup,
    row_key_order,
    inner_join_lookup,
    row_key,
    unique_column_name,
    text_of,
)
from shelfwatch.llm.minhash import SimilarityConfig, build_shingle_sets
from shelfwatch.llm.workers import batch_udf
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.sieve import apply_bloom_filter
from shelfwatch.operators.skew import skew_join, repartition_for_parallelism
from shelfwatch.sources.storage import materialize_to_parquet

_TILE_KEYS = ["pivot", "low", "high"]
_SCREENED_SCHEMA = "pivot long, low long, high long, node long, label long, place long, partners binary"
_EDGES_SCHEMA = "label long, root long"
_BLOCK_ROWS = 256
# A text with more shingles than this counts as multiple rows towards the block size.
_SHINGLES_PER_ROW = 2000
# Above this many blocks, counting a neighbourhood's shingles is cheaper than comparing block pairs.
_LARGE_GROUP_BLOCKS = 16


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, unique `row` id, text `digest`, shingle count and signature."""
    signature_udf = batch_udf(
        docs.sparkSession, similarity.sign, "n_shingles long, signature binary"
    )
    digest = F.substring(F.unhex(F.sha2(text_of(), 256)), 1, 16)
    signatures = docs.select(
        row_key().alias("key"),
        digest.alias("digest"),
        signature_udf(text_of()).alias("s"),
    )
    with_row_ids = signatures.select(
        "key", "digest", "s.*", F.monotonically_increasing_id().alias("row")
    )
    return materialize_to_parquet(with_row_ids, "signatures")


def _build_neighbourhoods(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `node` that shares an LSH bucket, with its `pivots` by descending centrality.

    A node's centrality is the total size of its shared buckets. It has at most one row per band.
    """
    band_width = similarity.band_hashes
    bucket_keys = F.transform(
        F.sequence(F.lit(0), F.lit(similarity.bands - 1)),
        lambda band: F.xxhash64(
            band, F.substring("signature", band * band_width + 1, band_width)
        ),
    )
    node_buckets = nodes.select("node", F.explode(bucket_keys).alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node"))
    shared_buckets = materialize_to_parquet(
        inner_join_lookup(node_buckets, bucket_sizes).withColumn("count", centrality),
        "buckets",
    )
    pivots = shared_buckets.groupBy("bucket").agg(
        F.max(F.struct("count", "node")).alias("pivot")
    )
    ranked_pivots = F.sort_array(F.collect_set("pivot"), asc=False)["node"]
    return (
        inner_join_lookup(shared_buckets, pivots)
        .groupBy("node")
        .agg(ranked_pivots.alias("pivots"))
    )


def _build_candidates(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Join `_build_neighbourhoods` with each node's signature, text and block fraction (`room`).

    Texts are first Bloom-filtered by key, so few non-candidate texts are shuffled even when the key
    set is too large to broadcast.
    """
    block_fraction = (
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW) / block_rows
    ).cast("decimal(12,6)")
    signatures = nodes.select(
        "node", "n_shingles", "signature", block_fraction.alias("room")
    )
    candidate_keys = nodes.select("node", "first.key").join(
        _build_neighbourhoods(nodes, similarity), "node"
    )
    texts = docs.select(row_key().alias("key"), text_of().alias("text"))
    candidate_keys = materialize_to_parquet(candidate_keys, "wanted")
    candidate_texts = skew_join(
        apply_bloom_filter(texts, candidate_keys, "key"), candidate_keys, ["key"]
    ).drop("key")
    return materialize_to_parquet(
        candidate_texts.dropDuplicates(["node"]).join(signatures, "node"), "candidates"
    )


def _hash_to_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _build_pivot_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each node to one block of its top pivot, and replicate pivots to all their blocks."""
    top_pivot = F.col("pivots")[0]
    block_counts = (
        candidates.filter(F.col("node") != top_pivot)
        .groupBy(top_pivot.alias("pivot"))
        .agg(F.ceil(F.sum("room")).cast("long").alias("blocks"))
    )
    memberships = candidates.withColumn(
        "pivot", F.explode(F.array_distinct(F.array(top_pivot, "node")))
    )
    pivot_blocks = F.when(
        F.col("node") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    block = F.explode(
        pivot_blocks.otherwise(F.array(_hash_to_block(F.col("blocks"))))
    ).alias("block")
    assignments = inner_join_lookup(memberships, block_counts).select(
        "pivot", "node", "signature", "text", block
    )
    return assignments.selectExpr("*", "node AS label", "block AS low", "block AS high")


def _count_unshared_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the shingles of each `node` that occur in no other node, as column `private`."""
    hash_shingles_udf = batch_udf(
        texts.sparkSession, similarity.hashed_sets, "array<long>"
    )
    shingle_stats = (
        texts.select("node", F.explode(hash_shingles_udf("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), (F.count("*") == 1).alias("alone"))
    )
    unshared_flags = shingle_stats.select("node", "alone").union(
        texts.select("node", F.lit(False))
    )
    return unshared_flags.groupBy("node").agg(F.count_if("alone").alias("private"))


def _prune_large_groups(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of large neighbourhoods that cannot meet the similarity threshold.

    An unshared shingle adds to every union and to no intersection, which bounds the Jaccard
    similarity. Pages built from one template are thus pruned by a single aggregation instead of
    being compared pairwise.
    """
    memberships = candidates.select(F.explode("pivots").alias("pivot"), "node", "room")
    groups = memberships.groupBy("pivot").agg(
        (F.sum("room") > _LARGE_GROUP_BLOCKS).alias("crowded")
    )
    if groups.filter("crowded").count() == 0:
        return members
    large_group_nodes = candidates.join(
        inner_join_lookup(memberships, groups.filter("crowded")), "node", "semi"
    )
    unshared_counts = materialize_to_parquet(
        _count_unshared_shingles(
            repartition_for_parallelism(large_group_nodes, "node"), similarity
        ),
        "private",
    )
    with_counts = members.join(unshared_counts, "node", "left")
    num_shingles = F.col("n_shingles")
    num_unshared = F.col("private")
    group_stats = with_counts.groupBy("pivot").agg(
        F.min(num_shingles).alias("min_size"),
        F.min(num_unshared).alias("min_own"),
        F.bool_or(num_unshared.isNull()).alias("has_outsider"),
    )
    min_union_size = F.greatest(
        num_shingles + F.col("min_own"), num_unshared + F.col("min_size")
    )
    can_match = F.col("has_outsider") | similarity.reached(
        num_shingles - num_unshared, min_union_size
    )
    return (
        skew_join(with_counts, group_stats, ["pivot"])
        .filter(can_match)
        .select(*members.columns)
    )


def _tiles_across_classes(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in a neighbourhood with different `label` values.

    The largest cluster gets dedicated blocks that are never paired with each other, so a very large
    group of duplicates with a few outliers takes linear time.
    """
    cluster_sizes = members.groupBy("pivot", "label").agg(F.sum("room").alias("room"))
    block_layouts = (
        cluster_sizes.groupBy("pivot")
        .agg(
            F.max(F.struct("room", "label"))["label"].alias("largest"),
            F.ceil(F.max("room")).cast("long").alias("pure"),
            F.ceil(F.sum("room") - F.max("room")).cast("long").alias("mixed"),
        )
        .filter("mixed > 0")
    )
    pure_blocks = F.col("pure")
    mixed_blocks = F.col("mixed")
    in_largest = F.col("label") == F.col("largest")
    block = F.when(in_largest, mixed_blocks + _hash_to_block(pure_blocks)).otherwise(
        _hash_to_block(mixed_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, mixed_blocks).otherwise(mixed_blocks + pure_blocks) - 1,
    )
    return (
        skew_join(members, block_layouts, ["pivot"])
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(paired_blocks).alias("other")
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other", "room", "n_shingles")
    )


def _screen_pairs(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Screen a tile's pairs by signature and return the members with a candidate match.

    Adds each member's row index (`place`) and a bitmap of its matches in later rows (`partners`).
    The pivot is sorted first because its edges make most other comparisons unnecessary.
    """
    nodes = tile["node"].to_numpy()
    tile = tile.take(np.lexsort((nodes, nodes != tile["pivot"].to_numpy())))
    label = tile["label"].to_numpy()
    block = tile["block"].to_numpy()
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
    pair_mask = np.triu(label[:, None] != label)
    if tile["low"][0] != tile["high"][0]:
        pair_mask &= block[:, None] != block
    match_mask = similarity.survivors(signatures.reshape(len(tile), -1), pair_mask)
    matched_indices = np.flatnonzero(match_mask.any(axis=0) | match_mask.any(axis=1))
    match_bitmaps = np.packbits(
        match_mask[np.ix_(matched_indices, matched_indices)], axis=1
    )
    return (
        tile.drop_columns(["block", "signature"])
        .take(matched_indices)
        .append_column("place", pa.array(np.arange(len(matched_indices))))
        .append_column("partners", pa.array(map(bytes, match_bitmaps), pa.binary()))
    )


def _verify_pairs(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify screened pairs by exact Jaccard similarity, skipping pairs already connected.

    Returns each non-root `label` with its `root`, the first label of its cluster.
    """
    tile = tile.sort_by("place")
    shingle_sets = build_shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    labels = tile["label"].to_numpy()
    _, first_indices, label_codes = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[label_codes]
    shingle_mask = np.zeros(len(shingle_sets.shingles), bool)
    for i, (shingles, bitmap) in enumerate(
        zip(shingle_sets.sets, tile["partners"].to_pylist())
    ):
        matches = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        shingle_mask[shingles] = True
        for j in matches[roots[matches] != roots[i]].tolist():
            if roots[j] == roots[i]:
                continue
            intersection_size = int(
                np.count_nonzero(shingle_mask[shingle_sets.sets[j]])
            )
            if similarity.reached(
                intersection_size,
                len(shingles) + len(shingle_sets.sets[j]) - intersection_size,
            ):
                low, high = sorted((roots[i], roots[j]))
                roots[roots == high] = low
        shingle_mask[shingles] = False
    non_roots = first_indices[roots[first_indices] != first_indices]
    return pa.table({"label": labels[non_roots], "root": labels[roots[non_roots]]})


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return (
        repartition_for_parallelism(df, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(func, schema)
    )


def _build_edges(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges with the same connected components as the graph of all similar candidates."""
    pivot_edges = _apply_per_tile(
        _build_pivot_tiles(candidates),
        lambda tile: _verify_pairs(_screen_pairs(tile, similarity), similarity),
        _EDGES_SCHEMA,
    )
    first_pass_edges = materialize_to_parquet(pivot_edges, "united").toDF(
        "node", "root"
    )
    label = F.coalesce("root", "node").alias("label")
    pivot = F.explode("pivots").alias("pivot")
    members = candidates.join(first_pass_edges, "node", "left")
    members = members.select(pivot, "node", label, "room", "n_shingles", "signature")
    tiles = _tiles_across_classes(_prune_large_groups(members, candidates, similarity))
    screened = _apply_per_tile(
        tiles, lambda tile: _screen_pairs(tile, similarity), _SCREENED_SCHEMA
    )
    screened_with_text = inner_join_lookup(screened, candidates.select("node", "text"))
    return first_pass_edges.union(
        _apply_per_tile(
            screened_with_text,
            lambda tile: _verify_pairs(tile, similarity),
            _EDGES_SCHEMA,
        )
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    signatures = _compute_signatures(docs, similarity)
    sort_key = row_key_order(F.col("key")).withField("row", F.col("row"))
    by_text = signatures.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    nodes = materialize_to_parquet(by_text.agg(F.min(sort_key).alias("first")), "nodes")
    nodes = nodes.withColumn("node", F.col("first.row"))
    edges = _build_edges(
        _build_candidates(docs, nodes, similarity, block_rows), similarity
    )
    node_roots = nodes.join(connected_components(edges), "node", "left").select(
        "digest", "first", F.coalesce("component", "node").alias("root")
    )
    representatives = inner_join_lookup(
        node_roots, node_roots.groupBy("root").agg(F.min("first").alias("winner"))
    )
    representative = F.coalesce("winner", sort_key)
    return left_join_lookup(
        signatures,
        F.col("digest"),
        representatives.select("digest", "winner"),
        "winner",
    ).select(
        "key",
        "n_shingles",
        representative["key"]["doc_id"].alias("component_id"),
        (representative["row"] == F.col("row")).alias("kept"),
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the cluster. Exactly one row per cluster is kept: the one
    with the smallest id (nulls last), and only one copy if that row is duplicated. Null texts and
    texts without words form singleton clusters. Long texts are compared in full, other columns are
    ignored, and empty input gives empty output. `block_rows` sets the tile size per task and does
    not affect the result.
    """
    return (
        _cluster_documents(docs, similarity, block_rows)
        .select("key.doc_id", "*")
        .drop("key")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` keeps, with all their columns.

    Among rows with the same id and text, keeps the one whose other columns sort first as a string.
    """
    by_key = _cluster_documents(docs, similarity, block_rows).groupBy("key")
    key_stats = by_key.agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    duplicates = materialize_to_parquet(
        key_stats.filter("NOT kept OR rows > 1"), "duplicates"
    )
    keep_col = unique_column_name(docs, "verdict")
    if not duplicates.filter("kept").isEmpty():
        keyed_rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
        first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        docs = keyed_rows.groupBy("key").agg(first_row).select("row.*")
    flagged = left_join_lookup(
        docs, row_key(), duplicates.select("key", "kept"), keep_col
    )
    return flagged.filter(F.coalesce(F.col(keep_col), F.lit(True))).drop(keep_col)


def find_duplicate_fragments(
    docs: DataFrame,
    originals: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the `row_key`, as `key`, of each text in `docs` that is a near-duplicate fragment.

    Removing shared lines from a near duplicate leaves fragments that no longer match anything.
    Clusters are therefore computed on `originals`, and the first member of each cluster in `docs`
    is excluded from the result. A text is derived from the unique original with its id if all its
    lines occur in that original. Texts without such an original, such as those with a null or
    ambiguous id, are never returned.
    """
    line_hashes = F.transform(F.split(text_of(), "\n"), lambda line: F.xxhash64(line))
    clusters = materialize_to_parquet(
        _cluster_documents(originals, similarity, _BLOCK_ROWS), "classes"
    )
    duplicate_clusters = clusters.filter("NOT kept").select("component_id").distinct()
    by_id = clusters.groupBy("key.doc_id").agg(
        F.min("component_id").alias("component_id"),
        (F.min("key") == F.max("key")).alias("clear"),
    )
    members = skew_join(
        by_id.filter("clear"), duplicate_clusters, ["component_id"], "semi"
    )
    original_lines = originals.select("doc_id", line_hashes.alias("before")).join(
        members, "doc_id"
    )
    current_lines = docs.select(
        "doc_id", row_key().alias("key"), line_hashes.alias("now")
    )
    joined = skew_join(
        current_lines, original_lines.dropDuplicates(["doc_id"]), ["doc_id"]
    )
    derived_docs = joined.filter(F.size(F.array_except("now", "before")) == 0)
    derived_docs = materialize_to_parquet(
        derived_docs.select("key", "component_id"), "heirs"
    )
    first_keys = derived_docs.groupBy("component_id").agg(F.min("key").alias("first"))
    fragments = inner_join_lookup(derived_docs, first_keys).filter("key != first")
    return materialize_to_parquet(fragments.select("key").distinct(), "remains")


def drop_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose `row_key` is not in `keys`, which must be distinct."""
    drop_col = unique_column_name(docs, "verdict")
    flagged = left_join_lookup(
        docs, row_key(), keys.select("key", F.lit(True)), drop_col
    )
    return flagged.filter(F.isnull(drop_col)).drop(drop_col)
