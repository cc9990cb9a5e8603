"""Compare marketplace prices with our costs."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import ColumnOrName, to_column
from shelfwatch.functions.numbers import amount, rounded_saving_ratio, saving_ratio
from shelfwatch.operators.batches import with_computed
from shelfwatch.operators.skew import lookup_join
from shelfwatch.rules import DEFAULT_RULES


def filter_service_area(
    listings: DataFrame, cities: Sequence[str] = DEFAULT_RULES.service_cities
) -> DataFrame:
    """Add the seller's `city` and keep the listings located in one of `cities`."""
    return listings.withColumn("city", F.col("shop.city")).filter(
        F.col("city").isin(*cities)
    )


def parse_prices(listings: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """For each `{output column: price text column}`, add the rupiah amount; null if unparseable."""
    return with_computed(
        listings,
        **{output_col: amount(text_col) for output_col, text_col in columns.items()}
    )


def get_priced_listings(history: DataFrame, at_least: int = 1) -> DataFrame:
    """Parse `price` to a number and keep rows with a `listing_id` and `price >= at_least`."""
    parsed = parse_prices(
        history.filter(F.col("listing_id").isNotNull()), {"amount": "price"}
    )
    priced = parsed.filter(F.col("amount") >= at_least)
    return priced.drop("price").withColumnRenamed("amount", "price")


def deduplicate_costs(costs: DataFrame) -> DataFrame:
    """Drop duplicate costs per product and day; different costs for the same day are all kept."""
    return costs.select("product_id", "date_key", "cogs").distinct()


def get_lowest_daily_costs(costs: DataFrame) -> DataFrame:
    """Return the lowest positive `cogs` per product and `scrape_date`."""
    positive_costs = costs.filter(F.col("cogs") > 0).withColumnRenamed(
        "date_key", "scrape_date"
    )
    return positive_costs.groupBy("product_id", "scrape_date").agg(
        F.min("cogs").alias("cogs")
    )


def add_daily_cost(
    df: DataFrame, costs: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Add the lowest positive `cogs` for each row's product and day; the join never fans out."""
    return lookup_join(
        df, get_lowest_daily_costs(costs), ["product_id", "scrape_date"], how
    )


def exceeds_price(cost: ColumnOrName, price: ColumnOrName) -> Column:
    """Return whether the cost, rounded to the nearest rupiah, exceeds the price."""
    return F.round(cost) > to_column(price)


def filter_below_cost(listings: DataFrame, costs: DataFrame) -> DataFrame:
    """Join costs on product and `date_key`, keeping a row per cost that exceeds `comp_price`."""
    with_cost = lookup_join(listings, costs, ["product_id", "date_key"])
    return with_cost.filter(exceeds_price("cogs", "comp_price"))


def add_unit_savings(pairs: DataFrame) -> DataFrame:
    """Add `perc_cheaper`, the saving per item in the pack as a fraction of our cost."""
    return pairs.withColumn(
        "perc_cheaper", saving_ratio("cogs", "comp_price", "pack_count")
    )


def is_clear_undercut(
    gap_threshold: float = DEFAULT_RULES.shortlist_gap,
    similarity_threshold: int = DEFAULT_RULES.clear_similarity,
) -> Column:
    """Return whether a candidate exceeds both the price gap and similarity thresholds."""
    return (F.col("perc_cheaper") > gap_threshold) & (
        F.col("similarity") > similarity_threshold
    )


def shortlist_candidates(
    candidates: DataFrame,
    gap_threshold: float = DEFAULT_RULES.shortlist_gap,
    similarity_threshold: int = DEFAULT_RULES.clear_similarity,
) -> DataFrame:
    """Keep the candidates that exceed both the price gap and similarity thresholds."""
    return candidates.filter(is_clear_undercut(gap_threshold, similarity_threshold))


def report_gap(
    offers: DataFrame, threshold: float = DEFAULT_RULES.report_gap
) -> DataFrame:
    """Add `perc_cheaper`, rounded to two decimals, and keep offers where it exceeds `threshold`."""
    with_gap = offers.withColumn("perc_cheaper", rounded_saving_ratio("cogs", "price"))
    return with_gap.filter(F.col("perc_cheaper") > threshold)
