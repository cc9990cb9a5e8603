"""Path-based tables: a Parquet file, or a folder of plain Parquet files that any tool can read."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwatch.sources import storage
from shelfwatch.sources.schemas import Schema, to_ddl
from shelfwatch.sources.stored_table import (
    StoredTable,
    IncompatibleSchemaError,
    schema_fingerprint,
)

_DATE_PARTITION_COLUMNS = ("scrape_date", "run_date", "date_key")
# Commit logs that Delta Lake, Hudi and Spark's streaming file sink use to track active files.
_COMMIT_LOG_GLOB = "{_delta_log,.hoodie,_spark_metadata}"


@dataclass(frozen=True)
class FolderTable(StoredTable):
    """A table stored at `path`. New tables use `day_column` as their date partition column.

    The schema is taken from a file in the last partition. A write reads that file's footer only
    if no file name in the partition contains the schema fingerprint of the incoming rows.
    """

    spark: SparkSession
    path: str
    day_column: str = "scrape_date"
    audits: Sequence[str] = ()

    def __str__(self) -> str:
        return self.path

    @cached_property
    def day(self) -> str:
        """The name of the date partition column."""
        partition_column = storage.get_first_child_name(
            self.spark, self.path, "*=*"
        ).partition("=")[0]
        return (
            partition_column
            if partition_column in _DATE_PARTITION_COLUMNS
            else self.day_column
        )

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def days(self) -> list[date]:
        names = storage.list_child_names(self.spark, self.path, f"{self.day}=[0-9]*")
        return sorted(date.fromisoformat(name.partition("=")[2]) for name in names)

    def latest_days(self) -> list[date]:
        """Return a list with the date of the latest non-empty partition, or an empty list."""
        non_empty_days = (
            day
            for day in self.days()[::-1]
            if storage.list_data_names(self.spark, self._of(day))
        )
        return next(([day] for day in non_empty_days), [])

    def stamps(self) -> dict[date | None, str]:
        folders = {day: self._of(day) for day in self.days()} or {None: self.path}
        return {
            day: storage.get_path_fingerprint(self.spark, folder)
            for day, folder in folders.items()
        }

    def read(self, schema: Schema, days: Collection[date] | None = None) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(schema))
        paths = [self.path]
        if days is not None:
            paths = [
                path
                for path in map(self._of, set(days))
                if storage.exists(self.spark, path)
            ]
            reader = reader.option("basePath", self.path) if paths else reader
        return reader.parquet(*sorted(paths)).selectExpr(*schema)

    def partitioning(self) -> list[str] | None:
        columns, folder = [], self.path
        while "=" in (
            name := storage.get_first_child_name(
                self.spark, folder, storage.DATA_FILE_GLOB
            )
        ):
            columns.append(name.partition("=")[0])
            folder = f"{folder}/{name}"
        return columns if columns or name else None

    def _of(self, day: date) -> str:
        return f"{self.path}/{self.day}={day}"

    def _filled_folders(self, folder: str) -> Iterator[str]:
        """Yield the folders that contain data files, in descending partition order."""
        first_child = storage.get_first_child_name(
            self.spark, folder, storage.DATA_FILE_GLOB
        )
        if "=" in first_child:
            for name in sorted(
                storage.list_data_names(self.spark, folder), reverse=True
            ):
                yield from self._filled_folders(f"{folder}/{name}")
        elif first_child:
            yield folder

    def _schema_for(self, df: DataFrame) -> StructType:
        folder = next(self._filled_folders(self.path), None)
        same_schema_glob = (
            f"{storage.DATA_FILE_GLOB}-{schema_fingerprint(dict(df.dtypes))}-*"
        )
        if folder is None or storage.get_first_child_name(
            self.spark, folder, same_schema_glob
        ):
            return df.schema
        file_name = storage.get_first_child_name(
            self.spark, folder, storage.DATA_FILE_GLOB
        )
        partition_columns = self.partitioning()
        file_schema = (
            self.spark.read.parquet(f"{folder}/{file_name}")
            .drop(*partition_columns)
            .schema
        )
        return StructType(
            [
                *file_schema,
                *(field for field in df.schema if field.name in partition_columns),
            ]
        )

    def _admit(self, df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        if commit_log := storage.get_first_child_name(
            self.spark, self.path, _COMMIT_LOG_GLOB
        ):
            raise IncompatibleSchemaError(
                f"{self} is governed by {commit_log}, and so is not a plain table"
            )
        return df

    def _announce(self, partitions: Collection[str]) -> None:
        self.spark.catalog.refreshByPath(self.path)
