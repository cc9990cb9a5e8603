"""Maintenance jobs that run on a folder of input tables.

Output tables are written under `target`, or to a temporary folder if no target is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.batches import union_batches
from shelfwatch.operators.categories import decode_category_pages
from shelfwatch.operators.shops import decode_shop_pages
from shelfwatch.sources import responses, sinks
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.schemas import DAILY_HISTORY
from shelfwatch.sources.tables import Inputs
from shelfwatch.upkeep import history, text_export


def snapshot_day_reload(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Remove superseded runs from the stored history's latest day and return daily counts.

    The day is reloaded twice, so the counts also show that the reload is idempotent.
    """
    inputs = Inputs(spark, folder)
    outputs = Outputs(spark, target)
    table_path = outputs.path("listing_days")
    day = inputs.latest_day()
    sinks.replace_days(inputs.history, table_path)
    history.reload_day(spark, table_path, day)
    history.reload_day(spark, table_path, day)
    return (
        outputs.read("listing_days", DAILY_HISTORY)
        .groupBy("scrape_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("scraped_at").alias("runs"),
            F.count_distinct("listing_id").alias("listings"),
        )
    )


def listing_price_periods(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the price history table, with one row per listing and price validity period."""
    periods = history.build_price_periods(Inputs(spark, folder).history)
    return Outputs(spark, target).publish("price_periods", periods)


def listing_master_merge(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the listing master table from the latest shop, category and search observations."""
    inputs = Inputs(spark, folder)
    shop_listings = decode_shop_pages(inputs.parsed(responses.SHOP_PAGE))
    category_pages = inputs.parsed(responses.category_page_format(["name", "price"]))
    category_listings = decode_category_pages(category_pages)
    master = history.build_listing_master(
        shop=shop_listings.select("product_id", "run_at", "name", "price.text_idr"),
        category=category_listings.select("listing_id", "run_at", "name", "price"),
        search=inputs.history.select(
            "listing_id", "scraped_at", "listing_name", "price"
        ),
    )
    return Outputs(spark, target).publish("listing_master", master)


def listing_text_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the history as daily CSV files, read them back, and return their control totals."""
    export_path = Outputs(spark, target).path("listing_export")
    text_export.export_history(Inputs(spark, folder).history, export_path)
    return text_export.compute_control_totals(
        text_export.read_export(spark, export_path)
    )
