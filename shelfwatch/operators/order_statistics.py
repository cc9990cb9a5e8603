"""Exact quantiles and ranks in groups of any size.

Spark's built-in `percentile` and `rank` process a whole group in one task. They are used for groups
of up to `rows_per_task` rows; larger groups are range-partitioned and counted with a prefix sum.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.skew import skew_join, split_skewed_groups
from shelfwatch.sources.storage import checkpoint

ROWS_PER_TASK = 250_000


def _group_key(keys: Sequence[str]) -> Column:
    """Combine the keys into a single null-safe join key."""
    return F.struct(*keys) if keys else F.lit(0)


def _cumulative_counts(df: DataFrame, value_col: str, weight: Column) -> DataFrame:
    """Return the inclusive running count `up_to` and group `total` per group and distinct value."""
    histogram = df.groupBy("group", value_col).agg(F.sum(weight).alias("count"))
    range_partitioned = histogram.repartitionByRange("group", value_col)
    with_partition_id = checkpoint(
        range_partitioned.withColumn("slice", F.spark_partition_id())
    )
    row_count = F.sum("count")
    group_window = Window.partitionBy("group")
    offsets = with_partition_id.groupBy("group", "slice").agg(
        (F.sum(row_count).over(group_window.orderBy("slice")) - row_count).alias(
            "offset"
        ),
        F.sum(row_count).over(group_window).alias("total"),
    )
    running_count = F.col("offset") + row_count.over(
        Window.partitionBy("group", "slice").orderBy(value_col)
    )
    return with_partition_id.join(offsets, ["group", "slice"]).select(
        "group", value_col, running_count.alias("up_to"), "total"
    )


def _interpolate_quantile(value_col: str, probability: float) -> Column:
    position = (F.col("total") - 1) * float(probability)
    lower, upper = (
        F.min(F.when(F.col("up_to") > round_fn(position), F.col(value_col)))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
    rows_per_task: int = ROWS_PER_TASK,
    frequency: str | None = None,
) -> DataFrame:
    """Return one row per group with `extra_aggs` and a quantile column per `{name: probability}`.

    Quantiles ignore nulls in `value_col` and are linearly interpolated between adjacent rows. If
    `frequency` is given, each row is weighted by the count in that column.
    """
    weight = F.col(frequency) if frequency else F.lit(1)
    keyed = (
        df.filter(F.col(value_col).isNotNull())
        .withColumn("group", _group_key(keys))
        .drop(*keys)
    )
    unskewed, skewed = split_skewed_groups(keyed, ["group"], rows_per_task)
    quantiles = F.percentile(
        value_col, [float(p) for p in probabilities.values()], weight
    )
    result = (
        unskewed.groupBy("group")
        .agg(*extra_aggs, quantiles.alias("quantiles"))
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(probabilities)
            }
        )
        .drop("quantiles")
    )
    if skewed is not None:
        quantile_aggs = (
            _interpolate_quantile(value_col, p).alias(name)
            for name, p in probabilities.items()
        )
        skewed_result = (
            _cumulative_counts(skewed, value_col, weight)
            .groupBy("group")
            .agg(*quantile_aggs)
        )
        if extra_aggs:
            skewed_result = skewed_result.join(
                skewed.groupBy("group").agg(*extra_aggs), "group"
            )
        result = result.unionByName(skewed_result)
    return result.select("group.*", *result.drop("group").columns)


def add_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add each row's rank within its group by descending `value_col`, which must not be null.

    Ranks start at 1, and ties share a rank, leaving gaps. Without keys, the table is one group.
    """
    unskewed, skewed = split_skewed_groups(
        df.withColumn("group", _group_key(keys)), ["group"], rows_per_task
    )
    rank = F.rank().over(Window.partitionBy("group").orderBy(F.desc(value_col)))
    ranked = unskewed.withColumn(output_col, rank.cast("long"))
    if skewed is not None:
        ranks = _cumulative_counts(skewed, value_col, F.lit(1)).select(
            "group", value_col, (F.col("total") - F.col("up_to") + 1).alias(output_col)
        )
        ranked = ranked.unionByName(skew_join(skewed, ranks, ["group", value_col]))
    return ranked.select(*df.columns, output_col)
