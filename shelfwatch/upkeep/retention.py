"""Listing history retention: roll up expired days into a weekly archive, then remove them.

The archive and history are separate tables, so a run can fail after updating only one of them.
To allow recovery, a marker file is written to each affected day before a merge. The marker lists
the day's files and is named after the merge's load ID. If the archive contains files with that
load ID, the listed files have already been archived.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.days import utc_day, week_start
from shelfwatch.operators.batches import empty_dataframe
from shelfwatch.operators.pricing import parse_prices
from shelfwatch.sources import sinks, storage
from shelfwatch.sources.schemas import INPUT_TABLES, Schema
from shelfwatch.sources.stored_table import IncompatibleSchemaError
from shelfwatch.sources.tables import Table, open_table

ARCHIVE_SCHEMA = {
    "week_start": "date",
    "product_id": "bigint",
    "listing_id": "string",
    "sightings": "bigint",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "lowest_price": "bigint",
    "highest_price": "bigint",
}

_ARCHIVE_MARKER_PREFIX = "_archived-by-"


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("week_start", "product_id", "listing_id").agg(
        F.sum("sightings").alias("sightings"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
    )


def _to_summary_rows(history: DataFrame) -> DataFrame:
    """Convert each history row to a single-observation summary matching `ARCHIVE_SCHEMA`."""
    week = week_start(utc_day("scraped_at"))
    price = F.nullif("amount", F.lit(0))
    observation_cols = F.lit(1).cast("long"), "scraped_at", "scraped_at"
    priced = parse_prices(history, {"amount": "price"})
    return priced.select(
        week, "product_id", "listing_id", *observation_cols, price, price
    ).toDF(*ARCHIVE_SCHEMA)


def summarize_by_week(history: DataFrame) -> DataFrame:
    """Aggregate history rows into weekly summaries matching `ARCHIVE_SCHEMA`.

    Null IDs are grouped together, and only positive prices contribute to the price range.
    """
    return _merge_summaries(_to_summary_rows(history))


def _get_week_starts(days: Iterable[date]) -> set[date]:
    return {day - timedelta(day.weekday()) for day in days}


def _day_partition_path(history: Table, day: date) -> str:
    return f"{history.path}/{history.day}={day}"


def is_expiring(history: Table, partition: str) -> bool:
    """Return whether the partition's day has an archive marker. If so, its files must not change."""
    day_folder = f"{history.path}/{partition.partition('/')[0]}"
    return bool(
        storage.get_first_child_name(
            history.spark, day_folder, f"{_ARCHIVE_MARKER_PREFIX}*"
        )
    )


def _remove_archived_files(history: Table, archive: Table) -> None:
    """Remove history files listed in markers whose load has been committed to the archive."""
    spark, archived_files = history.spark, set()
    for day in history.days():
        folder = _day_partition_path(history, day)
        for marker in storage.list_child_names(
            spark, folder, f"{_ARCHIVE_MARKER_PREFIX}*"
        ):
            if archive.files(
                _get_week_starts([day]), marker.removeprefix(_ARCHIVE_MARKER_PREFIX)
            ):
                listed_files = (
                    storage.read_bytes(spark, f"{folder}/{marker}").decode().split("\n")
                )
                archived_files |= set(listed_files).intersection(history.files([day]))
    if archived_files:
        history.retire(archived_files)


def _archive_days(
    files_by_day: dict[date, list[str]], history: Table, archive: Table
) -> None:
    """Merge exactly the given files into the archive, reading only the affected weeks."""
    load_id = sinks.new_load_id()
    for day, day_files in files_by_day.items():
        marker_path = (
            f"{_day_partition_path(history, day)}/{_ARCHIVE_MARKER_PREFIX}{load_id}"
        )
        storage.write_bytes(history.spark, marker_path, "\n".join(day_files).encode())
    expired_files = (file for day_files in files_by_day.values() for file in day_files)
    summaries = _to_summary_rows(
        history.read_files(expired_files, INPUT_TABLES["listing_history"])
    )
    if archive.exists():
        summaries = summaries.unionByName(
            archive.read(ARCHIVE_SCHEMA, _get_week_starts(files_by_day))
        )
    archive.replace_days(
        sinks.rebalance_by_day(_merge_summaries(summaries), "week_start"),
        load_id=load_id,
    )


def expire_days(
    spark: SparkSession, history: str | Table, archive: str | Table, keep_days: int
) -> list[date]:
    """Archive days at least `keep_days` older than the history's latest day and return them.

    Files are removed from the history only after they are archived, and retained days are not
    read. The job can be interrupted at any point or rerun without losing or double-counting
    observations. Late-arriving rows for an expired day are merged into that week's summary.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1, so that the latest day stays")
    history, archive = open_table(spark, history), open_table(
        spark, archive, "week_start"
    )
    history.settle()
    archive.settle()
    if (partition_cols := history.partitioning()) is not None and partition_cols[
        :1
    ] != [history.day]:
        raise IncompatibleSchemaError(f"{history} is not partitioned by {history.day}")
    _remove_archived_files(history, archive)
    latest_day = max(history.latest_days(), default=date.min)
    expired_days = [
        day for day in history.days() if (latest_day - day).days >= keep_days
    ]
    files_by_day = {
        day: day_files for day in expired_days if (day_files := history.files([day]))
    }
    if files_by_day:
        _archive_days(files_by_day, history, archive)
        _remove_archived_files(history, archive)
    return list(files_by_day)


def read_summaries_by_tier(
    spark: SparkSession, history: str | Table, archive: str | Table
) -> DataFrame:
    """Return all weekly summaries by tier: `archive` as stored, and `live` from retained days."""

    def read_or_empty(table: str | Table, schema: Schema) -> DataFrame:
        table = open_table(spark, table)
        return table.read(schema) if table.exists() else empty_dataframe(spark, schema)

    live = summarize_by_week(read_or_empty(history, INPUT_TABLES["listing_history"]))
    archived = read_or_empty(archive, ARCHIVE_SCHEMA).selectExpr(
        "'archive' AS tier", "*"
    )
    return archived.unionByName(live.withColumn("tier", F.lit("live")))
