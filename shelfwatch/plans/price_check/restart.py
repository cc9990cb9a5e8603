"""Crash and write failure simulations for testing price check recovery."""

from contextlib import nullcontext
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.days import utc_day
from shelfwatch.operators.batches import union_batches
from shelfwatch.plans.price_check import job
from shelfwatch.plans.rehearsal import failing_to_write, stopped_before_logging
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.storage import checkpoint
from shelfwatch.sources.tables import Inputs, TableLocation


def run_until_written(
    spark: SparkSession, input_folder: str, output_folder: str, as_of: date, stage: str
) -> None:
    """Run the price check, simulating a crash after `stage` writes but before it logs completion."""
    outputs = job.get_daily_outputs(spark, output_folder, as_of)
    with stopped_before_logging(
        outputs, (F.col("stage") == stage) & (F.col("status") == "finish")
    ):
        job.run_stages(Inputs(spark, input_folder), outputs, as_of)


def compute_table_counts(outputs: Outputs) -> DataFrame:
    """Count rows, distinct products and distinct URLs for each price check table."""
    counts = (
        job.stored(outputs, table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("url").alias("urls"),
        )
        for table in job.TABLE_SCHEMAS
    )
    return union_batches(*counts)


def summarize_results(outputs: Outputs) -> DataFrame:
    """Summarize the stored candidates and report tables by product and day."""
    candidates = job.stored(outputs, "candidates").withColumnRenamed(
        "comp_price", "price"
    )
    report = job.stored(outputs, "report").withColumn(
        "scrape_date", utc_day("scraped_at")
    )
    tables = {"candidates": candidates, "report": report}
    labeled_dfs = (
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    return (
        union_batches(*labeled_dfs)
        .groupBy("table_name", "product_id", "scrape_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("url").alias("urls"),
            F.min("price").alias("lowest_price"),
        )
    )


def simulate_write_failures(
    inputs: Inputs, output_location: TableLocation, as_of: date
) -> DataFrame:
    """Run the previous day, then `as_of` until it succeeds, summarizing results per `attempt`.

    For `as_of`, the first attempt fails writing the candidates and the second writing the report.
    """
    attempts = (
        (as_of - timedelta(1), None),
        (as_of, "candidates"),
        (as_of, "report"),
        (as_of, None),
    )
    summaries = []
    for attempt, (day, failing_table) in enumerate(attempts, 1):
        outputs = job.get_daily_outputs(inputs.spark, output_location, day)
        with (
            failing_to_write(outputs, failing_table) if failing_table else nullcontext()
        ):
            job.run_stages(inputs, outputs, day)
        summary = checkpoint(summarize_results(Outputs(inputs.spark, output_location)))
        summaries.append(summary.select(F.lit(attempt).alias("attempt"), "*"))
    return union_batches(*summaries)
