"""Queries that publish a day and read the output as an external tool would."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.days import start_of_day, utc_day
from shelfwatch.operators.batches import union_batches
from shelfwatch.plans.assortment import job as assortment
from shelfwatch.plans.price_book import job as price_book
from shelfwatch.plans.price_check.queries import DEFAULT_AS_OF
from shelfwatch.plans.publishing.job import publish_day
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources.storage import checkpoint, create_temp_folder

# Published table name -> (folder, date or timestamp column, column type).
_PUBLISHED_TABLES = {
    "listings": ("listings", "scraped_at", "timestamp"),
    "candidates": ("candidates", "scrape_date", "date"),
    "stock_offers": ("stock_offers", "scraped_at", "timestamp"),
    "report": ("report", "scraped_at", "timestamp"),
    "assortment": (assortment.TABLE, "scraped_at", "timestamp"),
    "price_book": (price_book.TABLE, "date", "timestamp"),
}


def _compute_daily_counts_from_files(spark: SparkSession, output: str) -> DataFrame:
    """Compute daily counts by reading each table folder recursively with Spark's Parquet reader."""

    def read_table(name: str) -> DataFrame:
        folder, time_column, data_type = _PUBLISHED_TABLES[name]
        reader = spark.read.schema(f"url string, {time_column} {data_type}")
        return reader.parquet(f"{output}/{folder}", recursiveFileLookup=True).select(
            F.lit(name).alias("table_name"),
            (F.col(time_column) if data_type == "date" else utc_day(time_column)).alias(
                "scrape_date"
            ),
            "url",
        )

    return (
        union_batches(*map(read_table, _PUBLISHED_TABLES))
        .groupBy("table_name", "scrape_date")
        .agg(F.count("*").alias("row_count"), F.count_distinct("url").alias("urls"))
    )


def publish_all_tables(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the three jobs' daily table counts after a noon-cutoff load and a full-day reload."""
    output = create_temp_folder(spark, "published")
    counts = []
    for attempt, cutoff in enumerate(
        (start_of_day(as_of) + timedelta(hours=12), None), 1
    ):
        publish_day(spark, folder, output, as_of, rules, cutoff)
        daily_counts = checkpoint(_compute_daily_counts_from_files(spark, output))
        counts.append(daily_counts.select(F.lit(attempt).alias("attempt"), "*"))
    return union_batches(*counts)
