"""Failure simulation for price book recovery, and reconciliation of the table with its run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.plans.price_book import flows, job
from shelfwatch.plans.rehearsal import stopped_before_logging
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import SHOWCASES
from shelfwatch.sources.schemas import PRICE_BOOK, RUN_LOG
from shelfwatch.sources.tables import Inputs


def run_until_half_written(inputs: Inputs, output_folder: str) -> None:
    """Run the job and interrupt it after appending half the shops, before any finish is logged."""
    outputs = job.get_price_book_outputs(inputs.spark, output_folder)
    with stopped_before_logging(outputs, F.col("status") != "start"):
        job.load_shops(inputs, outputs, feeds={}, waves=2)


def reconcile(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Return the actual price book counts alongside the logged counts, per run and source."""
    join_keys = ["run_at", "source"]
    expected = flows.get_expected_shop_runs(inputs.table(SHOWCASES.table), inputs.shops)
    actual_counts = (
        outputs.read(job.TABLE, PRICE_BOOK)
        .groupBy(F.col("date").alias("run_at"), "source")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("competitor_id").alias("listings"),
        )
    )
    logged_counts = (
        outputs.read("run_log", RUN_LOG)
        .groupBy("run_at", F.col("stage").alias("source"), "shop_id")
        .agg(
            F.count_if(F.col("status") == "finish").alias("finishes"),
            F.count_if(F.col("status") == "error").alias("errors"),
            F.sum("row_count").alias("logged_rows"),
        )
        .groupBy(*join_keys)
        .agg(
            F.sum("finishes").alias("finishes"),
            F.sum("logged_rows").alias("logged_rows"),
            F.count_if(F.expr("errors > 0 AND finishes = 0")).alias("failed_shops"),
        )
    )
    sources = expected.select("run_at", F.col("stage").alias("source")).distinct()
    return (
        sources.join(actual_counts, join_keys, "left")
        .join(logged_counts, join_keys, "left")
        .fillna(0)
    )
