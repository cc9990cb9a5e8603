"""Generic steps for reading, transforming and writing tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import amount
from shelfwatch.operators import batches
from shelfwatch.plans.price_check import flows
from shelfwatch.plans.price_check.queries import DEFAULT_AS_OF, LISTING_OVERVIEW_COLUMNS
from shelfwatch.sources import schemas, sinks
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import SEARCH
from shelfwatch.sources.tables import Inputs

_REVIEW_METRICS_SCHEMA = {
    "listing_id": "string",
    "scraped_at": "timestamp",
    "count_review": "bigint",
    "rating_average": "double",
}


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the listing history using its declared schema."""
    return Inputs(spark, folder).history.select(*LISTING_OVERVIEW_COLUMNS)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read all runs from the history's latest day, using partition pruning if it is partitioned."""
    inputs = Inputs(spark, folder)
    return inputs.snapshot(inputs.latest_day()).select(*LISTING_OVERVIEW_COLUMNS)


def current_period(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the cost rows for the business date `as_of`."""
    return batches.current_period(Inputs(spark, folder).costs, as_of, "day")


def dedupe_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history with exact duplicate rows removed."""
    return batches.dedupe_batch(Inputs(spark, folder).history).select(
        *LISTING_OVERVIEW_COLUMNS
    )


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union the history with listings from landed search responses, which have a wider schema."""
    inputs = Inputs(spark, folder)
    search_listings = flows.build_search_listings(inputs.responses(SEARCH))
    return batches.union_batches(inputs.history, search_listings).select(
        *LISTING_OVERVIEW_COLUMNS
    )


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return all history rows, with a rejection reason for each invalid price observation."""
    rules = {
        "missing_id": F.isnull("listing_id"),
        "unreadable_price": amount("price").isNull(),
    }
    return batches.union_batches(
        *batches.split_rejects(scan_table(spark, folder), rules)
    )


def enforce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the history's review counts and ratings to numeric types."""
    return batches.enforce_schema(Inputs(spark, folder).history, _REVIEW_METRICS_SCHEMA)


def stamp_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run timestamp and partition date for each landed search response."""
    return batches.add_run_timestamp(
        Inputs(spark, folder).table(SEARCH.table).drop("body")
    )


def _split_into_two_batches(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into two batches by `product_id` hash, keeping each product in a single batch."""
    is_first = F.hash("product_id") < 0
    return df.filter(is_first), df.filter(~is_first)


def append_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history to daily partitions in two loads, retry the first, and read it back."""
    outputs, (first, second) = Outputs(spark), _split_into_two_batches(
        Inputs(spark, folder).history
    )
    for load_id, batch_df in (("first", first), ("second", second), ("first", first)):
        sinks.append_daily_snapshot(
            sinks.rebalance_by_day(batch_df), outputs.path("listings"), load_id
        )
    return outputs.read("listings", schemas.DAILY_HISTORY).select(
        *LISTING_OVERVIEW_COLUMNS
    )


def append_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the costs to an unpartitioned table in two batches and read it back."""
    outputs = Outputs(spark)
    for batch_df in _split_into_two_batches(Inputs(spark, folder).costs):
        sinks.append_table(batch_df, outputs.path("costs"))
    return outputs.read("costs", schemas.INPUT_TABLES["product_costs"])


def replace_table(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the raw costs, overwrite them with the deduplicated costs, and return the result."""
    outputs = Outputs(spark, target)
    costs = Inputs(spark, folder).costs
    outputs.replace("distinct_costs", costs)
    return outputs.publish("distinct_costs", batches.dedupe_batch(costs))


def record_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run a stage that writes the history and return its run log events."""
    outputs = Outputs(spark)
    history = Inputs(spark, folder).history
    outputs.log.run_stage(
        "listings", lambda: outputs.append("listings", sinks.rebalance_by_day(history))
    )
    return outputs.log.events().select("stage", "status", "row_count", "detail")
