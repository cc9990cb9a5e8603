"""Find similar names in two tables not linked by a search, without a cross join.

Both methods work on distinct match keys (see `functions.names.build_match_key`): `title` on one
side and `product` on the other. Names that differ only in case, size or promotional words are
compared once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import names
from shelfwatch.operators.batches import with_computed
from shelfwatch.operators.skew import (
    force_shuffle_join,
    skew_join,
    split_skewed_groups,
    repartition_for_parallelism,
    tiled_join,
)
from shelfwatch.sources.storage import (
    checkpoint,
    checkpoint_with_count,
    materialize_to_parquet,
)

# Hash prefix length of the coarsest LSH bucket, and its growth factor per level.
_FIRST_DEPTH, _DEPTH_GROWTH = 4, 1.5


def _score_and_filter_pairs(pairs: DataFrame, threshold: int) -> DataFrame:
    """Prune pairs by length, score the rest and keep those with `similarity` above `threshold`."""
    title_len, product_len = (
        names.trigram_count(side) for side in ("title", "product")
    )
    candidates = pairs.filter(
        50 * (title_len + product_len) > threshold * F.greatest(title_len, product_len)
    )
    scored = with_computed(
        candidates, similarity=names.trigram_score("title", "product")
    )
    return scored.filter(F.col("similarity") > threshold)


def _join_on_rare_trigrams(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    min_prefix_matches: Column,
) -> DataFrame:
    """Return the pairs in each block that could reach the probe's `needed` trigram matches.

    This is a prefix filter. If a pair is allowed `k` mismatches, at least `min_prefix_matches` of
    the probe's `k + min_prefix_matches` rarest trigrams must match, so the more frequent trigrams
    are never joined.
    """
    (probe_col,), (target_col,) = (
        side.drop(*keys, "needed").columns for side in (probes, targets)
    )
    join_keys = [*keys, "gram"]
    postings = targets.withColumn(
        "gram", F.explode(F.array_distinct(names.trigrams(target_col)))
    )
    eligible = repartition_for_parallelism(
        probes.filter(F.col("needed") <= names.trigram_count(probe_col)),
        *keys,
        probe_col
    )
    probe_trigrams = eligible.withColumn("gram", F.explode(names.trigrams(probe_col)))
    # Trigrams absent from the block are the rarest but drop out of the join, so rank descending.
    by_frequency_desc = Window.partitionBy(*keys, probe_col).orderBy(
        F.desc("count"), F.desc("gram")
    )
    rare_trigrams = materialize_to_parquet(
        skew_join(
            probe_trigrams,
            force_shuffle_join(postings.groupBy(*join_keys).count()),
            join_keys,
        )
        .withColumn("rank", F.row_number().over(by_frequency_desc))
        .filter(F.col("rank") > F.col("needed") - min_prefix_matches)
        .select(*join_keys, probe_col, "needed"),
        "rarest",
    )
    lookup_keys = force_shuffle_join(rare_trigrams.select(*join_keys).distinct())
    matches = tiled_join(
        rare_trigrams, skew_join(postings, lookup_keys, join_keys, "semi"), join_keys
    )
    match_counts = matches.groupBy(*keys, "title", "product", "needed").count()
    return match_counts.filter(F.col("count") >= min_prefix_matches).drop(
        "count", "needed"
    )


def find_matches_within_blocks(
    titles: DataFrame,
    products: DataFrame,
    keys: Sequence[str],
    threshold: int,
    max_block_size: int = 64,
) -> DataFrame:
    """Return all distinct `(title, product)` pairs with equal `keys` that score above `threshold`.

    Blocks with at most `max_block_size` products are compared exhaustively. Larger blocks use an
    exact prefix filter: a score is at most the mean of both names' trigram match rates, so one of
    the two rates must exceed the threshold.
    """

    def find_candidates(
        probes: DataFrame, probe_col: str, targets: DataFrame
    ) -> DataFrame:
        probes = probes.withColumn(
            "needed", F.floor(names.trigram_count(probe_col) * threshold / 100) + 1
        )
        return _join_on_rare_trigrams(
            probes, targets, keys, F.ceil(F.col("needed") / 4)
        )

    titles = titles.select(*keys, "title").distinct()
    small_blocks, large_blocks = split_skewed_groups(
        products.select(*keys, "product").distinct(), keys, max_block_size
    )
    pairs = skew_join(titles, small_blocks, keys)
    if large_blocks is not None:
        titles = skew_join(titles, large_blocks.select(*keys).distinct(), keys, "semi")
        forward_pairs = find_candidates(titles, "title", large_blocks)
        reverse_pairs = find_candidates(large_blocks, "product", titles)
        pairs = pairs.unionByName(forward_pairs.union(reverse_pairs).distinct())
    return _score_and_filter_pairs(pairs, threshold)


def _compute_lsh_buckets(
    match_keys: DataFrame, column: str, num_trees: int
) -> DataFrame:
    """Compute each match key's `bucket` per `tree` and `level` from its smallest trigram hashes.

    Levels are added until the prefix covers all of the key's trigrams, regardless of its length.
    """

    def compute_bucket(level: Column) -> Column:
        depth = F.ceil(_FIRST_DEPTH * F.pow(_DEPTH_GROWTH, level)).cast("int")
        return F.xxhash64(level, F.slice("sketch", 1, depth))

    with_trigrams = with_computed(
        repartition_for_parallelism(match_keys, column),
        grams=F.array_distinct(names.trigrams(column)),
    )
    with_trees = with_trigrams.withColumn(
        "tree", F.explode(F.lit(list(range(num_trees))))
    )
    hashes = F.transform("grams", lambda trigram: F.xxhash64("tree", trigram))
    sketches = with_computed(with_trees, sketch=F.sort_array(hashes))
    max_level = F.greatest(
        F.lit(0), F.ceil(F.log(_DEPTH_GROWTH, F.size("sketch") / _FIRST_DEPTH))
    )
    buckets = F.transform(F.sequence(F.lit(0), max_level), compute_bucket)
    return sketches.select(
        column, "tree", F.posexplode(buckets).alias("level", "bucket")
    )


def _join_with_score_pruning(titles: DataFrame, products: DataFrame) -> DataFrame:
    """Pair each `title` with every `product` in its `bucket` that could beat its `best` score.

    A product's match count exceeds the title's by at most its number of duplicate trigrams, and
    never exceeds the longer name's trigram count. Each bound gives a minimum number of matches for
    the title.
    """
    duplicate_count = names.trigram_count("product") - F.size(
        F.array_distinct(names.trigrams("product"))
    )
    max_duplicates = force_shuffle_join(
        products.groupBy("bucket").agg(F.max(duplicate_count).alias("repeats"))
    )
    title_len = names.trigram_count("title").cast("long")
    min_score = F.col("best") + 1
    scaled_bound = F.greatest(
        min_score * title_len - 50 * F.col("repeats"), (2 * min_score - 100) * title_len
    )
    min_matches = F.greatest(F.floor(scaled_bound / 100) + 1, F.lit(1)).alias("needed")
    probes = skew_join(titles, max_duplicates, ["bucket"]).select(
        "bucket", "title", min_matches
    )
    return _join_on_rare_trigrams(
        probes, products, ["bucket"], F.least("needed", F.lit(3))
    )


def find_lsh_candidate_pairs(
    titles: DataFrame,
    products: DataFrame,
    threshold: int = 80,
    num_trees: int = 20,
    max_bucket_size: int = 8,
) -> DataFrame:
    """Return `(title, product)` pairs that very likely include each title's most similar product.

    Uses an LSH forest (Bawa et al., 2005) over MinHash sketches. A bucket with more than
    `max_bucket_size` products is split on longer prefixes until they reach the trigrams that
    distinguish its names. A title is paired with all products in its leaf bucket, and with the
    shortest names in each oversized bucket on its path, as those score best on the shared trigrams.
    If its path ends in an oversized bucket, an exact prefix filter adds all other names there that
    could score above both `threshold` and its best candidate so far.
    """
    titles, products = (
        checkpoint(side.select(column).filter(F.length(column) >= 3).distinct())
        for side, column in ((titles, "title"), (products, "product"))
    )
    product_buckets = checkpoint(_compute_lsh_buckets(products, "product", num_trees))
    # There are about 100 times more buckets than names, which Spark's size estimates miss. The
    # join hints prevent it from broadcasting them.
    oversized_buckets = checkpoint(
        product_buckets.groupBy("bucket")
        .count()
        .filter(F.col("count") > max_bucket_size)
    )
    leaves = (
        skew_join(product_buckets, oversized_buckets.hint("merge"), ["bucket"], "anti")
        .groupBy("product", "tree")
        .agg(F.min_by("bucket", "level").alias("bucket"))
    )
    length_rank = F.row_number().over(
        Window.partitionBy("bucket").orderBy("letters", "product")
    )
    shortest_names = (
        skew_join(product_buckets, oversized_buckets.hint("merge"), ["bucket"], "semi")
        .withColumn("letters", F.length("product"))
        .withColumn("place", length_rank)
        .filter(F.col("place") <= max_bucket_size)
    )
    targets = leaves.selectExpr("bucket", "product", "false AS crowded")
    targets = targets.union(
        shortest_names.selectExpr("bucket", "product", "true")
    ).hint("shuffle_hash")
    bucket_matches = checkpoint(
        skew_join(_compute_lsh_buckets(titles, "title", num_trees), targets, ["bucket"])
        .groupBy("title")
        .agg(
            F.collect_set("product").alias("met"),
            F.collect_set(F.struct("tree", "level", "bucket", "crowded")).alias(
                "steps"
            ),
        )
    )
    exact_matches = titles.join(
        force_shuffle_join(products), F.col("title") == F.col("product")
    )
    pairs = bucket_matches.select("title", F.explode("met").alias("product")).union(
        exact_matches
    )
    unresolved, unresolved_count = checkpoint_with_count(
        bucket_matches.select("title", F.inline("steps"))
        .groupBy("title", "tree")
        .agg(
            F.max_by(F.when(F.col("crowded"), F.col("bucket")), "level").alias("bucket")
        )
        .dropna()
    )
    if unresolved_count:
        scored = _score_and_filter_pairs(
            pairs.join(force_shuffle_join(unresolved), "title", "semi"), threshold
        )
        best_scores = force_shuffle_join(
            scored.groupBy("title").agg(F.max("similarity").alias("best"))
        )
        unresolved_buckets = unresolved.select("bucket").distinct().hint("shuffle_hash")
        bucket_members = checkpoint(
            skew_join(product_buckets, unresolved_buckets, ["bucket"], "semi").drop(
                "tree", "level"
            )
        )
        extra_pairs = _join_with_score_pruning(
            unresolved.join(best_scores, "title", "left").fillna({"best": threshold}),
            bucket_members,
        )
        pairs = pairs.union(extra_pairs.select("title", "product"))
    return pairs.distinct()


def find_approx_nearest_matches(
    titles: DataFrame, products: DataFrame, threshold: int
) -> DataFrame:
    """Return LSH candidate pairs scoring above a high `threshold`, with exact `similarity`."""
    return _score_and_filter_pairs(
        find_lsh_candidate_pairs(titles, products, threshold), threshold
    )
