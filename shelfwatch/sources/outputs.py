"""A job's output tables, rejected records and run log, stored in a folder or in the catalog."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from copy import copy
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from shelfwatch.operators.batches import empty_dataframe
from shelfwatch.sources import sinks, storage
from shelfwatch.sources.folder_table import FolderTable
from shelfwatch.sources.named_table import NamedTable, NamedTables
from shelfwatch.sources.run_log import RunLog
from shelfwatch.sources.schemas import Schema
from shelfwatch.sources.stored_table import load_id_column
from shelfwatch.sources.tables import TableLocation, Table


class Outputs:
    """Writes one load to the tables in `folder`, which multiple loads and jobs may share.

    If `folder` is omitted, tables go to a temporary folder that is deleted on application exit.
    Passing a `load_id` makes retries idempotent; without one, every append is a new load.
    `run_id` identifies the run in the log and defaults to the given or generated load ID.
    If `load_days` is set, a retry looks for the previous attempt's rows only in those date
    partitions and the ones it writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: TableLocation | None = None,
        load_id: str | None = None,
        run_id: str | None = None,
        load_days: Collection[date] | None = None,
    ):
        self.spark = spark
        self.folder = folder or storage.create_temp_folder(spark, "outputs")
        self.load_id = load_id
        self.load_days = load_days
        self.load_name = load_id or sinks.new_load_id()
        self.audits: Mapping[str, Sequence[str]] = {}
        self.log = RunLog(self.table("run_log"), run_id or self.load_name)

    def audited(self, audits: Mapping[str, Sequence[str]]) -> "Outputs":
        """Return a copy for the same load that enforces per-table audit conditions on write."""
        outputs = copy(self)
        outputs.audits = audits
        return outputs

    def path(self, table_name: str) -> str:
        """Return the path of a folder-based output table."""
        if isinstance(self.folder, NamedTables):
            raise ValueError(
                f"{table_name} can only be kept in a folder, not as a named table"
            )
        return f"{self.folder}/{table_name}"

    def table(self, table_name: str) -> Table:
        """Return a handle to an output table."""
        audits = self.audits.get(table_name, ())
        if isinstance(self.folder, NamedTables):
            return NamedTable(self.spark, self.folder.name(table_name), audits=audits)
        return FolderTable(self.spark, self.path(table_name), audits=audits)

    def has(self, table_name: str) -> bool:
        """Return whether an output table exists."""
        return self.table(table_name).exists()

    def read(
        self, table_name: str, schema: Schema, where: Column | None = None
    ) -> DataFrame:
        """Read an output table, or return an empty DataFrame if it does not exist yet.

        The `where` filter may reference `load_id_column`.
        """
        return self.read_days(table_name, schema, None, where)

    def days(self, table_name: str) -> list[date]:
        """Return the sorted dates of a date-partitioned table, parsed from its partition names."""
        return self.table(table_name).days()

    def read_days(
        self,
        table_name: str,
        schema: Schema,
        days: Collection[date] | None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the given date partitions. Files in other partitions do not add to the cost."""
        if not self.has(table_name):
            return empty_dataframe(self.spark, schema)
        df = self.table(table_name).read(schema, days)
        return df if where is None else df.filter(where)

    def read_load(self, table_name: str, schema: Schema) -> DataFrame:
        """Read the rows that this load appended to a date-partitioned table."""
        is_current_load = load_id_column() == self.load_name
        return self.read_days(
            table_name, schema, self.load_days or None, is_current_load
        )

    def append(self, table_name: str, df: DataFrame) -> int:
        """Append this load to a date-partitioned table and return the number of rows written."""
        return sinks.append_daily_snapshot(
            df, self.table(table_name), self.load_id, self.load_days
        )

    def replace(self, table_name: str, df: DataFrame) -> int:
        """Overwrite a table and return its new row count."""
        return sinks.replace_table(df, self.table(table_name))

    def publish(self, table_name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(table_name, df)
        return self.read(table_name, dict(df.dtypes))

    def reject(self, stage: str, *rejected_dfs: DataFrame) -> int:
        """Write a stage's rejected records to the `rejects` table."""
        return sinks.write_rejects(
            rejected_dfs, self.table("rejects"), stage, self.load_name
        )

    @contextmanager
    def rejecting(self, stage: str, *rejected_dfs: DataFrame) -> Iterator[None]:
        """Run `reject` in a thread while the `with` block writes valid rows, to keep cores busy."""
        write_rejects = inheritable_thread_target(self.spark)(self.reject)
        with ThreadPoolExecutor(max_workers=1) as pool:
            future = pool.submit(write_rejects, stage, *rejected_dfs)
            yield
            future.result()
