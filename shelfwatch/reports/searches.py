"""Reports on search outcomes and on the detail pages of search results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import amount, number
from shelfwatch.operators import search
from shelfwatch.operators.batches import with_computed
from shelfwatch.operators.offers import offer_array
from shelfwatch.sources.responses import filter_valid_responses

_SEARCH_KEYS = ["product_id", "keyword"]


def search_coverage(planned_searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each planned or answered search with its best outcome and a retry flag."""
    outcome = (
        F.when(F.bool_or(search.has_direct_results()), "found")
        .when(F.bool_or(search.has_suggested_results()), "suggested")
        .when(F.bool_or(F.isnull("reason")), "empty")
        .otherwise("unusable")
    )
    response_stats = responses.groupBy(*_SEARCH_KEYS).agg(
        F.count_distinct("run_at").alias("responses"), outcome.alias("outcome")
    )
    return (
        planned_searches.distinct()
        .withColumn("planned", F.lit(True))
        .join(response_stats, _SEARCH_KEYS, "full")
        .fillna({"planned": False, "responses": 0, "outcome": "missing"})
        .withColumn(
            "retry", F.col("planned") & F.col("outcome").isin("unusable", "missing")
        )
    )


def fallback_keywords(history: DataFrame) -> DataFrame:
    """Find searches that fell back to suggestions, with the suggestion that found most listings."""
    is_suggested = F.col("search_type").startswith(search.SEARCH_TYPE_SUGGESTED_PREFIX)
    run_counts = (
        history.groupBy(*_SEARCH_KEYS, "scraped_at")
        .agg(F.bool_or(is_suggested).alias("fell_back"))
        .groupBy(*_SEARCH_KEYS)
        .agg(F.count("*").alias("runs"), F.count_if("fell_back").alias("fallback_runs"))
    )
    suggestion = F.substr(
        "search_type", F.lit(len(search.SEARCH_TYPE_SUGGESTED_PREFIX) + 1)
    ).alias("suggestion")
    suggestion_stats = (
        history.filter(is_suggested)
        .groupBy(*_SEARCH_KEYS, suggestion)
        .agg(F.count_distinct("listing_id").alias("listings"))
        .groupBy(*_SEARCH_KEYS)
        .agg(
            F.count("*").alias("suggestions"),
            F.min(F.struct(-F.col("listings"), "suggestion"))["suggestion"].alias(
                "top_suggestion"
            ),
            F.max("listings").alias("top_listings"),
        )
    )
    return run_counts.join(suggestion_stats, _SEARCH_KEYS)


def confirm_search_prices(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Compare the lowest search price with the lowest in-stock offer price per run and URL."""
    search_prices = (
        listings.groupBy("scraped_at", "url").agg(
            F.min(amount("price")).alias("search_price")
        )
    ).dropna()
    in_stock_offers = F.filter("offer_list", lambda offer: number(offer["stock"]) > 0)
    pages = with_computed(
        filter_valid_responses(details), offer_list=offer_array()
    ).select(
        F.col("run_at").alias("scraped_at"),
        "url",
        F.array_size("offer_list").cast("long").alias("offers"),
        F.array_min(in_stock_offers["price"]).alias("buyable_price"),
    )
    verdict = (
        F.when(F.isnull("buyable_price"), "unavailable")
        .when(F.col("buyable_price") > F.col("search_price"), "dearer")
        .otherwise("confirmed")
    )
    pages_with_offers = pages.filter(F.col("offers") > 0).distinct()
    return search_prices.join(pages_with_offers, ["scraped_at", "url"]).withColumn(
        "verdict", verdict
    )


def stock_movements(offers: DataFrame) -> DataFrame:
    """Summarize stock decreases, increases and stock-outs for each offer seen in multiple runs."""
    stock_levels = (
        offers.select("url", "name", "run_at", number("stock").alias("stock"))
        .groupBy("url", "name", "run_at")
        .agg(F.max("stock").alias("stock"))
        .dropna()
    )
    previous_stock = F.lag("stock").over(
        Window.partitionBy("url", "name").orderBy("run_at")
    )
    stock_delta = F.col("step")
    return (
        stock_levels.withColumn("step", F.col("stock") - previous_stock)
        .groupBy("url", "name")
        .agg(
            F.count("*").alias("observations"),
            F.sum(F.greatest(-stock_delta, F.lit(0))).alias("units_down"),
            F.sum(F.greatest(stock_delta, F.lit(0))).alias("units_up"),
            F.count_if((stock_delta < 0) & (F.col("stock") == 0)).alias("stock_outs"),
            F.max_by("stock", "run_at").alias("last_stock"),
        )
        .filter(F.col("observations") > 1)
    )
