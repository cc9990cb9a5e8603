"""Reports on price trends and listing churn over the full history.

Rows are aggregated to daily grain before windowing, so the number of days bounds partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.batches import build_timeline
from shelfwatch.operators.order_statistics import compute_exact_quantiles
from shelfwatch.operators.pricing import get_priced_listings
from shelfwatch.operators.skew import lookup_join
from shelfwatch.sources.storage import checkpoint


def _get_lowest_daily_prices(history: DataFrame, *keys: str) -> DataFrame:
    priced = get_priced_listings(history).dropna(subset=keys)
    return priced.groupBy(*keys, "scrape_date").agg(F.min("price").alias("price"))


def sudden_price_drops(
    history: DataFrame, threshold_pct: int = 85, min_days: int = 3
) -> DataFrame:
    """Find days when a listing's price is below `threshold_pct` percent of its prior 7-day mean."""
    week_window = (
        Window.partitionBy("listing_id").orderBy("day_number").rangeBetween(-7, -1)
    )
    day_count = F.count("*").over(week_window)
    price_sum = F.sum("price").over(week_window)
    return (
        _get_lowest_daily_prices(history, "listing_id")
        .withColumn("day_number", F.unix_date("scrape_date"))
        .withColumns(
            {
                "past_days": day_count,
                "past_mean": F.try_divide(price_sum, day_count),
                "past_lowest": F.min("price").over(week_window),
                "is_drop": F.col("price") * day_count * 100 < price_sum * threshold_pct,
            }
        )
        .filter(F.col("is_drop") & (F.col("past_days") >= min_days))
        .drop("day_number", "is_drop")
    )


def category_price_index(history: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per category from listings priced in consecutive snapshots."""
    listing_window = Window.partitionBy("category_name", "listing_id").orderBy(
        "scrape_date"
    )
    price_changes = _get_lowest_daily_prices(
        history, "category_name", "listing_id"
    ).withColumns(
        {
            "last_seen": F.lag("scrape_date").over(listing_window),
            "log_ratio": F.log(F.col("price") / F.lag("price").over(listing_window)),
        }
    )
    by_date_pair = price_changes.groupBy(
        "category_name", "scrape_date", "last_seen"
    ).agg(F.count("*").alias("listings"), F.sum("log_ratio").alias("log_ratios"))
    category_window = Window.partitionBy("category_name").orderBy(
        F.unix_date("scrape_date")
    )
    previous_day = F.max("scrape_date").over(
        category_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    paired_count, log_ratio_sum = (
        F.sum(F.when(F.col("is_paired"), F.col(name)))
        for name in ("listings", "log_ratios")
    )
    daily_ratios = (
        by_date_pair.withColumn("is_paired", F.col("last_seen") == previous_day)
        .groupBy("category_name", "scrape_date")
        .agg(
            F.zeroifnull(paired_count).alias("paired_listings"),
            F.zeroifnull(log_ratio_sum / paired_count).alias("log_ratio"),
        )
    )
    index = 100 * F.exp(F.sum("log_ratio").over(category_window))
    chained = daily_ratios.withColumns(
        {"day_ratio": F.exp("log_ratio"), "price_index": index}
    )
    return chained.drop("log_ratio")


def price_outliers(history: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Find prices more than `mad_threshold` median absolute deviations from the product median."""
    columns = ("product_id", "listing_id", "scrape_date", "price")
    prices = checkpoint(
        get_priced_listings(history, at_least=0).select(*columns).distinct()
    )
    keys = ["product_id"]
    deviation = F.col("price") - F.col("median_price")
    histogram = prices.groupBy(*keys, "price").count()
    medians = compute_exact_quantiles(
        histogram, keys, "price", {"median_price": 0.5}, frequency="count"
    )
    abs_deviations = lookup_join(histogram, medians, keys).withColumn(
        "distance", F.abs(deviation)
    )
    mad_stats = compute_exact_quantiles(
        abs_deviations,
        medians.columns,
        "distance",
        {"median_deviation": 0.5},
        frequency="count",
    )
    direction = F.when(deviation < 0, "low").otherwise("high").alias("direction")
    return (
        lookup_join(prices, mad_stats.filter(F.col("median_deviation") > 0), keys)
        .filter(F.abs(deviation) > mad_threshold * F.col("median_deviation"))
        .select(*columns, "median_price", "median_deviation", direction)
    )


def listing_churn(history: DataFrame) -> DataFrame:
    """Count active, new, returning and churned listings per snapshot day."""
    listing_days = history.select("listing_id", "scrape_date").dropna().distinct()
    last_seen = F.lag("scrape_date").over(
        Window.partitionBy("listing_id").orderBy("scrape_date")
    )
    by_date_pair = checkpoint(
        listing_days.withColumn("last_seen", last_seen)
        .groupBy("scrape_date", "last_seen")
        .count()
    )
    previous_counts = by_date_pair.groupBy(F.col("scrape_date").alias("previous")).agg(
        F.sum("count").alias("active_before")
    )
    timeline = build_timeline(by_date_pair, "scrape_date").join(
        previous_counts, "previous", "left"
    )

    def count_listings(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    retained_count = count_listings(F.col("last_seen") == F.col("previous"))
    return (
        by_date_pair.join(timeline, "scrape_date")
        .groupBy("scrape_date")
        .agg(
            F.sum("count").alias("active_listings"),
            count_listings(F.isnull("last_seen")).alias("new_listings"),
            count_listings(F.col("last_seen") < F.col("previous")).alias(
                "returned_listings"
            ),
            (F.zeroifnull(F.max("active_before")) - retained_count).alias(
                "gone_listings"
            ),
        )
    )
