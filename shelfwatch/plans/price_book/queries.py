"""Queries that run the price book job and its checks against a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import shops
from shelfwatch.operators.batches import select_output_columns
from shelfwatch.operators.skew import skew_join
from shelfwatch.plans.price_book import flows, restart
from shelfwatch.plans.price_book.job import FEED_SCHEMA, run_price_book
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import SHOP_PAGE, SHOWCASES
from shelfwatch.sources.schemas import RUN_LOG
from shelfwatch.sources.storage import create_temp_folder
from shelfwatch.sources.tables import Inputs
from shelfwatch.upkeep.run_status import get_step_states

_LISTING_PRICES_SCHEMA = {
    "run_at": "timestamp",
    "shop_id": "string",
    "showcase_id": "string",
    "page": "int",
    "position": "int",
    "competitor_id": "string",
    "product": "string",
    "url": "string",
    "normal_price": "bigint",
    "sale_price": "bigint",
    "discount": "bigint",
    "promo": "string",
    "sold": "bigint",
    "reviewCount": "bigint",
    "rating": "double",
}


def showcase_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the showcases to paginate for each tracked shop and run."""
    inputs = Inputs(spark, folder)
    showcases = skew_join(
        flows.get_selected_showcases(inputs.parsed(SHOWCASES)),
        inputs.shops,
        ["shop_id"],
    )
    return showcases.select(
        "run_at", "shop_id", "source", "showcase_id", "title", "is_fallback"
    )


def shop_page_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shop pages to request next. Repeat until empty to complete pagination."""
    page_metadata = shops.extract_page_metadata(Inputs(spark, folder).parsed(SHOP_PAGE))
    return shops.get_next_pages(showcase_worklist(spark, folder), page_metadata)


def shop_page_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each showcase's pagination status and how many pages and listings are kept."""
    return shops.check_pagination(
        shops.extract_page_metadata(Inputs(spark, folder).parsed(SHOP_PAGE))
    )


def shop_listing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return all shop page listings with typed prices, promotion period and sold count."""
    pages = Inputs(spark, folder).responses(SHOP_PAGE)
    return select_output_columns(
        flows.extract_listing_prices(pages), _LISTING_PRICES_SCHEMA
    )


def shop_price_book_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the price book job and return the prices written for the tracked shops."""
    return run_price_book(
        spark, folder, create_temp_folder(spark, "price-book"), feeds={}
    )


def price_book_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a load halfway, resume and rerun it, then reconcile the price book with the log."""
    inputs = Inputs(spark, folder)
    outputs = Outputs(spark)
    restart.run_until_half_written(inputs, outputs.folder)
    for _ in ("resume", "repeat"):
        run_price_book(spark, folder, outputs.folder, feeds={})
    return restart.reconcile(inputs, outputs)


def shop_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job and return its log: a start and a finish or error event per shop and run."""
    outputs = Outputs(spark)
    run_price_book(spark, folder, outputs.folder, feeds={})
    log = outputs.read("run_log", RUN_LOG)
    return log.select("run_at", "shop_id", "status", "stage", "row_count", "detail")


def price_book_status(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and resume a load, then return the logged state of each shop and run."""
    outputs = Outputs(spark)
    restart.run_until_half_written(Inputs(spark, folder), outputs.folder)
    run_price_book(spark, folder, outputs.folder, feeds={})
    states = get_step_states(outputs.read("run_log", RUN_LOG))
    return states.selectExpr(
        "run_at", "shop_id", "stage AS source", "state", "row_count", "detail"
    )


def price_book_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job and return its downstream feed: price book rows with shop and load day."""
    outputs = Outputs(spark)
    run_price_book(spark, folder, outputs.folder)
    return outputs.read("shop_price_days", FEED_SCHEMA)
