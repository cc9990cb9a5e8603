"""Tables derived from the listing history, and repairs to the history itself."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.operators.batches import dedupe_batch, union_batches
from shelfwatch.operators.pricing import get_priced_listings
from shelfwatch.operators.skew import skew_join
from shelfwatch.sources.folder_table import FolderTable
from shelfwatch.sources.keyed_table import KeyedTable
from shelfwatch.sources.schemas import DAILY_HISTORY
from shelfwatch.sources.sinks import replace_days

CURRENT_PRICES_SCHEMA = {
    "product_id": "bigint",
    "listing_id": "string",
    "price": "bigint",
    "lowest_price": "bigint",
    "highest_price": "bigint",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
}

_PRODUCT_LISTING_KEY = ("product_id", "listing_id")


def get_latest_run_per_product(listings: DataFrame) -> DataFrame:
    """Return the deduplicated rows from each product's latest run in one day's listings."""
    latest_runs = listings.groupBy("product_id").agg(
        F.max("scraped_at").alias("scraped_at")
    )
    latest_listings = skew_join(listings, latest_runs, latest_runs.columns, "semi")
    return dedupe_batch(latest_listings.select(*listings.columns))


def reload_day(spark: SparkSession, path: str, day: date) -> int:
    """Overwrite only the given day's partition with the result of `get_latest_run_per_product`."""
    table = FolderTable(spark, path)
    table.settle()
    return replace_days(
        get_latest_run_per_product(table.read(DAILY_HISTORY, [day])), table
    )


def build_price_periods(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each listing.

    Consecutive runs with the same lowest price form one period, valid until the next one starts.
    The input is pre-aggregated to one row per listing and run, and both windows share one shuffle.
    """
    run_prices = (
        get_priced_listings(history, at_least=0)
        .groupBy("listing_id", F.col("scraped_at").alias("valid_from"))
        .agg(F.min("price").alias("price"))
    )
    listing_window = Window.partitionBy("listing_id")
    ordered_window = listing_window.orderBy("valid_from")
    changes = run_prices.withColumns(
        {
            "previous_price": F.lag("price").over(ordered_window),
            "number": F.row_number().over(ordered_window),
            "past_last": F.count("*").over(listing_window) + 1,
        }
    ).filter(~F.col("price").eqNullSafe(F.col("previous_price")))
    observation_count = F.coalesce(
        F.lead("number").over(ordered_window), "past_last"
    ) - F.col("number")
    return changes.select(
        "listing_id",
        "valid_from",
        F.lead("valid_from").over(ordered_window).alias("valid_to"),
        "price",
        "previous_price",
        observation_count.alias("observations"),
    )


def build_listing_master(**sources: DataFrame) -> DataFrame:
    """Build one current record per listing from named `(listing id, time, name, price text)` sources.

    The latest observation is selected. Ties are broken by source priority (argument order), then
    by lowest price, then by name in ascending order.
    """
    observations = union_batches(
        *(
            df.toDF("listing_id", "seen_at", "name", "price").withColumn(
                "trust", F.lit(priority)
            )
            for priority, df in enumerate(sources.values())
        )
    )
    latest_record = F.min(
        F.struct(-F.unix_micros("seen_at"), "trust", "price", F.isnull("name"), "name")
    )
    return (
        get_priced_listings(observations, at_least=0)
        .groupBy("listing_id")
        .agg(
            F.get(F.lit(list(sources)), latest_record["trust"]).alias("source"),
            latest_record["name"].alias("name"),
            latest_record["price"].alias("price"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, trust)"))).alias("sources"),
        )
    )


def current_prices(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of current prices, keyed by product and listing."""
    return KeyedTable(
        FolderTable(spark, path), CURRENT_PRICES_SCHEMA, _aggregate_prices
    )


def _aggregate_prices(records: DataFrame) -> DataFrame:
    """Aggregate price records by product and listing.

    Row order and duplicates do not affect the result, so merges are commutative and idempotent.
    """
    return records.groupBy(*_PRODUCT_LISTING_KEY).agg(
        F.max_by("price", F.struct("last_seen", -F.col("price"))).alias("price"),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def upsert_prices(table: KeyedTable, listings: DataFrame) -> None:
    """Upsert history rows into the current prices table. Late or replayed batches are safe."""
    records = get_priced_listings(listings, at_least=0).select(
        *_PRODUCT_LISTING_KEY, "price", "price", "price", "scraped_at", "scraped_at"
    )
    table.merge(_aggregate_prices(records.toDF(*CURRENT_PRICES_SCHEMA)))
