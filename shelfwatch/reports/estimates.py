"""Approximate market-wide metrics computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.days import week_start
from shelfwatch.operators.pricing import parse_prices

REACH_SKETCHES_SCHEMA = {
    "category_name": "string",
    "listings": "binary",
    "shops": "binary",
    "scrape_date": "date",
}

# 2^14 registers: at most 16 kB per sketch and a standard error below 1 percent.
_HLL_LG_CONFIG_K = 14


def daily_reach_sketches(history: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of listing and shop IDs per category and day."""
    return (
        history.dropna(subset="category_name")
        .groupBy("category_name", "scrape_date")
        .agg(
            F.hll_sketch_agg("listing_id", _HLL_LG_CONFIG_K).alias("listings"),
            F.hll_sketch_agg("shop_id", _HLL_LG_CONFIG_K).alias("shops"),
        )
    )


def market_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct listings and shops per category from sketches."""
    period_starts = F.create_map(
        *(F.lit("day"), F.col("scrape_date")),
        *(F.lit("week"), week_start("scrape_date")),
        *(F.lit("all"), F.lit(None)),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("listings", "shops")
    )
    return (
        sketches.select("*", F.explode(period_starts).alias("grain", "start"))
        .groupBy("category_name", "grain", "start")
        .agg(
            F.coalesce("start", F.min("scrape_date")).alias("period_start"), *estimates
        )
        .drop("start")
    )


def price_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate price percentiles per category and day, with relative rank error <= 1/`accuracy`."""
    percents = (10, 50, 90, 99)
    priced = parse_prices(history.dropna(subset="category_name"), {"amount": "price"})
    quantiles = F.percentile_approx(
        "amount", [percent / 100 for percent in percents], accuracy
    )
    return (
        priced.filter(F.col("amount") > 0)
        .groupBy("category_name", "scrape_date")
        .agg(
            F.count("*").alias("sightings"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )
