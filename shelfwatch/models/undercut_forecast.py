"""Predict which products will be undercut in the next snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.models.logistic import fit_probability
from shelfwatch.sources.storage import checkpoint


def _build_panel(
    history: DataFrame, candidates: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build one row per product and snapshot `day` index, from the product's first search on."""
    day = F.array_position(
        F.lit(list(days)).cast("array<date>"), F.col("scrape_date")
    ).alias("day")
    first_seen = history.groupBy("product_id").agg(
        F.min("scrape_date").alias("scrape_date")
    )
    date_spine = first_seen.select(
        "product_id", F.explode(F.sequence(day, F.lit(len(days)))).alias("day")
    )
    outcomes = candidates.groupBy("product_id", day).agg(
        F.bool_or("undercuts").alias("undercut"),
        F.count_distinct(F.when(F.col("undercuts"), F.col("url"))).alias("urls"),
        F.max("perc_cheaper").alias("gap"),
    )
    defaults = {"undercut": False, "urls": 0, "gap": 0.0}
    return date_spine.join(outcomes, ["product_id", "day"], "left").fillna(defaults)


def forecast_undercuts(
    history: DataFrame, candidates: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Predict the undercut probability on the last of `days` for each product searched before it.

    `candidates` must cover all days, with `undercuts` true for shortlisted rows. Earlier days
    form the training set. Features for both training and scoring use only preceding days.
    """
    product_window = Window.partitionBy("product_id").orderBy("day")
    lag_window, rolling_window, expanding_window = (
        product_window.rowsBetween(start, -1)
        for start in (-1, -3, Window.unboundedPreceding)
    )
    undercut = F.col("undercut").cast("int")
    features = {
        "last_undercut": F.max(undercut).over(lag_window),
        "last_urls": F.log1p(F.max("urls").over(lag_window)),
        "last_gap": F.sqrt(F.max("gap").over(lag_window)),
        "recent_share": F.avg(undercut).over(rolling_window),
        "overall_share": F.avg(undercut).over(expanding_window),
        "overall_urls": F.log1p(F.avg("urls").over(expanding_window)),
    }
    panel = _build_panel(history, candidates, days).withColumns(
        {**features, "undercut_days": F.sum(undercut).over(expanding_window)}
    )
    dataset = checkpoint(panel.dropna(subset="undercut_days"))
    is_target = F.col("day") == len(days)
    probability = fit_probability(
        dataset.filter(~is_target), list(features), "undercut"
    )
    return dataset.filter(is_target).select(
        "product_id", "undercut_days", "undercut", probability.alias("probability")
    )
