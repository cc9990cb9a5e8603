"""Reports on how below-cost candidates change over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.days import week_start
from shelfwatch.operators.skew import lookup_join
from shelfwatch.sources.storage import checkpoint


def candidate_changes(candidates: DataFrame, latest_day: date) -> DataFrame:
    """Find products and URLs whose lowest price changed between two snapshots.

    `candidates` is expected to cover `latest_day` and one other day.
    """
    is_latest = F.col("scrape_date") == latest_day
    price = F.col("comp_price")
    old_price = F.min(F.when(~is_latest, price))
    new_price = F.min(F.when(is_latest, price))
    change_type = (
        F.when(old_price.isNull(), "new")
        .when(new_price.isNull(), "gone")
        .when(new_price < old_price, "cheaper")
        .when(new_price > old_price, "dearer")
    )
    return (
        candidates.dropna(subset="url")
        .groupBy("product_id", "url")
        .agg(
            change_type.alias("change_type"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )
        .dropna(subset="change_type")
    )


def undercut_streaks(shortlist: DataFrame, snapshot_days: Sequence[date]) -> DataFrame:
    """Return one row per product and streak of consecutive `snapshot_days` on the shortlist."""
    product_day_keys = ("product_id", "scrape_date")
    daily_url_gaps = checkpoint(
        shortlist.groupBy(*product_day_keys, "url").agg(
            F.max("perc_cheaper").alias("largest_gap")
        )
    )
    day_number = F.array_position(
        F.lit(list(snapshot_days)).cast("array<date>"), F.col("scrape_date")
    )
    row_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("scrape_date")
    )
    # Gaps and islands: both numbers rise together within a streak, so their difference is its ID.
    streaks = (
        daily_url_gaps.select(*product_day_keys)
        .distinct()
        .withColumn("stretch", day_number - row_number)
    )
    return (
        lookup_join(daily_url_gaps, streaks, product_day_keys)
        .groupBy("product_id", "stretch")
        .agg(
            F.min("scrape_date").alias("first_date"),
            F.max("scrape_date").alias("last_date"),
            (F.max(day_number) - F.min(day_number) + 1).alias("snapshot_days"),
            F.max("largest_gap").alias("largest_gap"),
            F.count_distinct("url").alias("urls"),
            (F.max(day_number) == len(snapshot_days)).alias("is_open"),
        )
        .drop("stretch")
    )


def undercut_cube(candidates: DataFrame) -> DataFrame:
    """Aggregate distinct candidates by week, priority tag and city, with all subtotals.

    Rows are pre-aggregated per product and URL, so the cube has far fewer rows to expand.
    """
    dimensions = ("week_start", "pareto_tag", "city")
    weekly_stats = (
        candidates.distinct()
        .withColumn("week_start", week_start("scrape_date"))
        .groupBy(*dimensions, "product_id", "url")
        .agg(
            F.count("*").alias("rows"),
            F.sum("perc_cheaper").alias("gap_sum"),
            F.max("perc_cheaper").alias("gap_max"),
        )
    )
    measures = {
        "candidates": F.sum("rows"),
        "products": F.count_distinct("product_id"),
        "urls": F.count_distinct("url"),
        "mean_gap": F.sum("gap_sum") / F.sum("rows"),
        "largest_gap": F.max("gap_max"),
    }
    grouping_id = F.grouping_id().cast("int").alias("total_level")
    cube = weekly_stats.cube(*dimensions).agg(
        grouping_id, *(expr.alias(name) for name, expr in measures.items())
    )
    return cube.select("total_level", *dimensions, *measures)
