"""Helpers that keep joins and grouped operations parallel under data skew."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.sources.storage import checkpoint, checkpoint_with_count


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in `rows`.

    Spark splits a skewed join only if both sides are shuffled for that join alone. It skips the
    optimization when a side was just aggregated by the same keys, or when the next step reuses the
    join's partitioning. Adding the keys' hash as a join key rules out both, and sorts faster than
    long string keys. Spark still broadcasts a side that it finds to be small.
    """
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("key_hash", key_hash) for side in (rows, other))
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Add the columns of a much smaller `lookup_df` via `skew_join`, never broadcasting `rows`.

    Spark may compare one side's runtime size with the other's compressed file size, and so
    mistake the listings for the smaller side. It cannot broadcast the left side of a left outer
    join, and unpacking the match with a generator stops the optimizer from using downstream
    filters to convert the join back to an inner join.
    """
    packed = lookup_df.select(
        *keys, F.struct(*lookup_df.drop(*keys).columns).alias("match")
    )
    match = (
        F.array("match")
        if how == "left"
        else F.when(F.isnotnull("match"), F.array("match"))
    )
    return (
        skew_join(rows, packed, keys, "left").select("*", F.inline(match)).drop("match")
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of `df`, regardless of Spark's size estimates.

    Spark's estimates count an exploded array as one row, and a checkpoint preserves the estimate.
    A table a thousand times the size of its source could otherwise be collected on the driver
    for a broadcast.
    """
    return df.hint("merge")


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count before expensive work on a small input.

    AQE would otherwise coalesce the small partitions into a few long-running tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows from groups of up to `max_group_size` rows and rows from larger groups.

    The second result is None if there are no larger groups. `df` is computed once. The keys must
    not be null.
    """
    rows, count = checkpoint_with_count(df)
    if count <= max_group_size:
        return rows, None
    group_sizes = rows.groupBy(*keys).count()
    skewed_keys, count = checkpoint_with_count(
        group_sizes.filter(F.col("count") > max_group_size).select(*keys)
    )
    if count == 0:
        return rows, None
    return skew_join(rows, skewed_keys, keys, "anti"), skew_join(
        rows, skewed_keys, keys, "semi"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_tile: int = 1000
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys into tiles distributed across all tasks.

    AQE detects skew by input size, so it misses keys that are small but produce many pairs.
    Each tile joins about `rows_per_tile` rows from each side. Neither the inputs nor their keys
    are collected on the driver.
    """

    def count_tiles(side: DataFrame, tile_col: str) -> DataFrame:
        counts = side.groupBy(*keys).agg(
            F.ceil(F.count("*") / rows_per_tile).alias(tile_col)
        )
        return force_shuffle_join(counts)

    left, right = checkpoint(left), checkpoint(right)
    tile_counts = count_tiles(left, "left_tile").join(
        count_tiles(right, "right_tile"), list(keys)
    )
    tile_keys = [*keys, "left_tile", "right_tile"]

    def assign_tiles(side: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = (
            skew_join(side, force_shuffle_join(tile_counts), keys)
            .withColumn(
                salt_col, F.pmod(F.xxhash64(*side.columns), F.col(salt_col)) + 1
            )
            .withColumn(replica_col, F.explode(F.sequence(F.lit(1), replica_col)))
        )
        return repartition_for_parallelism(salted, *tile_keys)

    left = assign_tiles(left, "left_tile", "right_tile")
    right = assign_tiles(right, "right_tile", "left_tile")
    return left.join(force_shuffle_join(right), tile_keys).drop(
        "left_tile", "right_tile"
    )
