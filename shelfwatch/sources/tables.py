"""Read tables, by path or by name, with their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.days import is_on_day, utc_day
from shelfwatch.operators import batches
from shelfwatch.operators.skew import skew_join
from shelfwatch.sources import storage
from shelfwatch.sources.folder_table import FolderTable
from shelfwatch.sources.named_table import NamedTable, NamedTables
from shelfwatch.sources.responses import (
    ResponseFormat,
    deduplicate_responses,
    parse_responses,
)
from shelfwatch.sources.schemas import DAILY_HISTORY, INPUT_TABLES, Schema, to_ddl

Table = FolderTable | NamedTable
# Location of a job's tables: a directory or the Spark catalog.
TableLocation = str | NamedTables

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10
_HISTORY_TABLE = "listing_history"


def open_table(
    spark: SparkSession, table: str | Table, day_column: str | None = None
) -> Table:
    """Resolve a path or table to a `Table`, optionally overriding its date partition column."""
    table = FolderTable(spark, table) if isinstance(table, str) else table
    return replace(table, day_column=day_column) if day_column else table


def scan_table(spark: SparkSession, table: str | Table, schema: Schema) -> DataFrame:
    """Read a Parquet path or a `NamedTable` with `schema`, filling missing columns with nulls."""
    return open_table(spark, table).read(schema)


def _deduplicate_responses(responses_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per response, breaking ties by `place`, a hash of its Parquet file position.

    Duplicates are detected from the keys alone. They are rare, so response bodies are neither
    sorted nor shuffled unless Spark finds the materialized duplicate keys too large to broadcast.
    """
    key_hashes = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "run_at", *keys) for seed in (1, 2)
    }
    row_id = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    hashed_df = responses_df.withColumns(key_hashes | {"place": row_id})
    bounds_df = hashed_df.groupBy(*key_hashes).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    duplicates_df = storage.materialize_to_parquet(
        bounds_df.filter("first != last").drop("last"), "repeats"
    )
    return hashed_df.join(duplicates_df, list(key_hashes), "left").filter(
        "first IS NULL OR place = first"
    )


@dataclass(frozen=True)
class Inputs:
    """Input tables, in the Spark catalog or at `<folder>/<name>.parquet` (file or directory).

    The history may be partitioned by `scrape_date` and response tables by `run_date`, both UTC
    dates, so a single-day job reads only that day's partition. `since` (inclusive) and `before`
    (exclusive) optionally filter responses by run timestamp.
    """

    spark: SparkSession
    folder: TableLocation
    since: datetime | None = None
    before: datetime | None = None

    def path(self, name: str) -> str:
        """Return the path of an input table under `folder`."""
        return f"{self.folder}/{name}.parquet"

    def stored(self, name: str) -> Table:
        """Resolve an input table name to a `Table`."""
        day_column = "scrape_date" if name == _HISTORY_TABLE else "run_date"
        if isinstance(self.folder, NamedTables):
            return NamedTable(self.spark, self.folder.name(name), day_column)
        return FolderTable(self.spark, self.path(name), day_column)

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.stored(name).read(INPUT_TABLES[name])

    def register(self, name: str, registered_name: str) -> None:
        """Register a path-based input as an external catalog table without moving its files."""
        table = self.stored(name)
        partition_schema = {table.day: "date"} if table.latest_days() else {}
        partition_clause = f"PARTITIONED BY ({table.day})" if partition_schema else ""
        ddl = to_ddl(INPUT_TABLES[name] | partition_schema)
        path = storage.to_absolute_path(self.spark, table.path)
        self.spark.sql(
            f"CREATE TABLE {registered_name} ({ddl}) USING parquet {partition_clause} LOCATION '{path}'"
        )
        if partition_schema:
            self.spark.catalog.recoverPartitions(registered_name)

    @property
    def catalog(self) -> DataFrame:
        """Our product catalog; product IDs are not necessarily unique."""
        return self.table("own_products")

    @property
    def priorities(self) -> DataFrame:
        """The monthly priority list."""
        return self.table("product_priorities")

    @property
    def costs(self) -> DataFrame:
        """Our unit cost per product and day."""
        return self.table("product_costs")

    @property
    def shops(self) -> DataFrame:
        """The shops that the price book tracks."""
        return self.table("tracked_shops")

    @property
    def history(self) -> DataFrame:
        """Search results from previous runs, dated by `scrape_date`."""
        return self._history()

    def snapshot(self, *days: date) -> DataFrame:
        """Return the history rows from all runs on the given days."""
        return batches.snapshot(self._history(days), *days)

    def history_days(self) -> list[date]:
        """Return the sorted history dates, using partition names when available."""
        return self.stored(_HISTORY_TABLE).days() or batches.list_snapshot_days(
            self.history
        )

    def latest_day(self) -> date:
        """Return the latest history date, or `SENTINEL_DATE` if the history is empty."""
        return (
            self.stored(_HISTORY_TABLE).latest_days()
            or [batches.latest_day(self.history)]
        )[0]

    def landed(
        self,
        response_format: ResponseFormat,
        day: date | None = None,
        requests: DataFrame | None = None,
        once: bool = False,
    ) -> DataFrame:
        """Read raw responses for `day` (default: all days), partitioned for parallel parsing.

        If `requests` is given, only matching responses are returned. `once` enables deduplication,
        which requires Parquet input and request keys.
        """
        df = self._raw(response_format, day)
        num_partitions = self._tasks_to_spread_over(df)
        if day is not None:
            df = df.filter(is_on_day("run_at", day))
        if self.since is not None:
            df = df.filter(F.col("run_at") >= self.since)
        if self.before is not None:
            df = df.filter(F.col("run_at") < self.before)
        if once:
            df = _deduplicate_responses(df, response_format.keys)
        if requests is not None:
            df = skew_join(df, requests, response_format.keys, "semi")
        df = df.selectExpr(*INPUT_TABLES[response_format.table])
        return df.repartition(num_partitions) if num_partitions else df

    def parsed(
        self,
        response_format: ResponseFormat,
        day: date | None = None,
        requests: DataFrame | None = None,
    ) -> DataFrame:
        """Parse responses without deduplicating, for operations unaffected by duplicates."""
        return parse_responses(
            self.landed(response_format, day, requests), response_format
        )

    def responses(
        self,
        response_format: ResponseFormat,
        day: date | None = None,
        requests: DataFrame | None = None,
    ) -> DataFrame:
        """Return parsed, deduplicated responses.

        For small inputs, a shuffle is cheaper than a separate scan for duplicate keys.
        """
        can_deduplicate_by_key = (
            response_format.keys
            and self.stored(response_format.table).format == "parquet"
        )
        if can_deduplicate_by_key and not storage.is_small(
            self._raw(response_format, day)
        ):
            raw_df = self.landed(response_format, day, requests, once=True)
            return parse_responses(raw_df, response_format)
        return deduplicate_responses(self.parsed(response_format, day, requests))

    def _raw(self, response_format: ResponseFormat, day: date | None) -> DataFrame:
        """Read a response table, pruning partitions by `day` or the time range where possible."""
        table = self.stored(response_format.table)
        schema = INPUT_TABLES[response_format.table]
        if not ((day or self.since or self.before) and table.latest_days()):
            return table.read(schema)
        start_date = self.since.astimezone(UTC).date() if self.since else date.min
        end_date = self.before.astimezone(UTC).date() if self.before else date.max
        days = (
            [day]
            if day
            else [
                run_date
                for run_date in table.days()
                if start_date <= run_date <= end_date
            ]
        )
        return table.read({**schema, "run_date": "date"}, days).filter(
            F.col("run_date").isin(days)
        )

    def _history(self, days: Sequence[date] | None = None) -> DataFrame:
        table = self.stored(_HISTORY_TABLE)
        if table.latest_days():
            return table.read(DAILY_HISTORY, days)
        return table.read(INPUT_TABLES[_HISTORY_TABLE]).withColumn(
            "scrape_date", utc_day("scraped_at")
        )

    def _tasks_to_spread_over(self, responses_df: DataFrame) -> int | None:
        """Return the target partition count, or None if no repartitioning is needed.

        Only inputs with fewer estimated row groups than cores are repartitioned.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        input_bytes = storage.estimate_input_bytes(responses_df)
        if input_bytes >= num_cores * _ROW_GROUP_BYTES:
            return None
        num_partitions = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
        return (
            num_partitions if num_partitions > len(responses_df.inputFiles()) else None
        )
