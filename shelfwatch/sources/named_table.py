"""Spark catalog tables. Any table or view is readable; only plain file tables are writable."""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cached_property
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.operators.batches import enforce_schema
from shelfwatch.sources import storage
from shelfwatch.sources.audit import audit
from shelfwatch.sources.schemas import Schema, to_ddl
from shelfwatch.sources.stored_table import (
    StoredTable,
    IncompatibleSchemaError,
    get_column_types,
)

_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class NamedTables:
    """Maps a job's tables to catalog names, for use in place of an input or output folder.

    Names are looked up in `names` and otherwise prefixed with `prefix`. For example,
    `NamedTables("prices.", {"report": "buying.offers"})` resolves every table except `report` to
    the `prices` database.
    """

    prefix: str = ""
    names: Mapping[str, str] = field(default_factory=dict)

    def name(self, table: str) -> str:
        """Return the catalog name for one of a job's tables."""
        return self.names.get(table, self.prefix + table)


def create_temp_database(spark: SparkSession, name_prefix: str) -> NamedTables:
    """Create a database whose files last until the application ends, and return its mapping."""
    name = f"{name_prefix}_{uuid.uuid4().hex}"
    folder = storage.create_temp_folder(spark, "database")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}'")
    return NamedTables(f"{name}.")


def _partition_to_sql(partition: str) -> str:
    """Convert a partition path to a SQL PARTITION clause."""
    key_value_pairs = (
        map(unquote, segment.split("=")) for segment in partition.split("/")
    )
    assignments = (
        f"`{name}` = {json.dumps(value, ensure_ascii=False)}"
        for name, value in key_value_pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


@dataclass(frozen=True)
class NamedTable(StoredTable):
    """A catalog table or view. A missing table is created as Parquet on first write.

    Writes never change an existing table's partitioning or location, and only `replace` can change
    its schema. Missing columns are filled with nulls; extra columns or mismatched types are
    rejected.
    """

    spark: SparkSession
    name: str
    day_column: str = "scrape_date"
    audits: Sequence[str] = ()

    def __str__(self) -> str:
        return self.name

    @property
    def day(self) -> str:
        """The name of the date partition column."""
        return self.day_column

    @property
    def path(self) -> str:
        """The table's storage location."""
        if self.format is None:
            raise IncompatibleSchemaError(
                f"{self} is not a table of Parquet or ORC files"
            )
        return self._definition["location"]

    @property
    def format(self) -> str | None:
        """The file format (Parquet or ORC), or None for a view or any other kind of table."""
        provider = self._definition.get("provider", "").lower()
        provider_or_serde = (
            self._definition.get("serde_library", "").lower()
            if provider == "hive"
            else provider
        )
        return next(
            (name for name in _FORMATS if name in provider_or_serde.split(".")), None
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def days(self) -> list[date]:
        return sorted(self._partitions_by_day())

    def stamps(self) -> dict[date | None, str]:
        if self.format is None:
            return {}
        folders_by_day = {
            day: map(self._location, partitions)
            for day, partitions in self._partitions_by_day().items()
        }
        return {
            day: "+".join(
                storage.get_path_fingerprint(self.spark, folder) for folder in folders
            )
            for day, folders in (folders_by_day or {None: [self.path]}).items()
        }

    def read(self, schema: Schema, days: Collection[date] | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        filtered_df = (
            df if days is None else df.filter(F.col(self.day).isin(list(days)))
        )
        return enforce_schema(filtered_df, schema)

    def partitioning(self) -> list[str] | None:
        return self._definition.get("partition_columns", []) if self.exists() else None

    def settle(self) -> None:
        if self.exists():
            super().settle()

    def replace(self, df: DataFrame) -> int:
        """Overwrite all rows. An unpartitioned managed table also adopts the schema of `df`.

        If that changes the schema, a new table is swapped in under the same name, and the old one
        stays in the catalog as `<name>_retired_<timestamp>`.
        """
        if self.partitioning():
            self._check_partitions(self._partitions())
        elif (
            get_column_types(self._schema_for(df)) != get_column_types(df.schema)
            and self._is_managed
        ):
            return self._supersede(df)
        return super().replace(self._fitted(df))

    @cached_property
    def _definition(self) -> dict:
        try:
            return self._described()
        except AnalysisException as error:
            if error.getCondition() != "NOT_SUPPORTED_COMMAND_FOR_V2_TABLE":
                raise
            return {}

    @property
    def _is_managed(self) -> bool:
        return self._definition.get("type") == "MANAGED"

    def _supersede(self, df: DataFrame) -> int:
        """Write `df` to a staging table, audit it, then swap it in by renaming."""
        self.settle()
        timestamp = f"{datetime.now(UTC):%Y%m%d%H%M%S%f}"
        database = self._definition["schema_name"]
        table = self._definition["table_name"]
        staging_table, retired_table = (
            f"`{database}`.`{table}_{role}_{timestamp}`" for role in ("new", "retired")
        )
        df, observation = storage.observe_row_count(self._admit(df, ()))
        df.write.saveAsTable(staging_table, self.format)
        try:
            audit(
                self,
                self.audits,
                self.spark.table(staging_table),
                self.spark.table(self.name),
            )
        except Exception:
            self.spark.sql(f"DROP TABLE {staging_table}")
            raise
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {retired_table}")
        try:
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")
        except Exception:
            self.spark.sql(f"ALTER TABLE {retired_table} RENAME TO {self.name}")
            raise
        return observation.get["rows"]

    def _described(self, partition_clause: str = "") -> dict:
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {partition_clause} AS JSON"
        )
        return json.loads(metadata_df.first()[0])

    def _location(self, partition: str) -> str:
        return self._described(_partition_to_sql(partition))["location"]

    def _partitions(self, partition_clause: str = "") -> list[str]:
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {partition_clause}"
        )
        return sorted(partitions_df.toArrow()["partition"].to_pylist())

    def _partitions_by_day(self) -> dict[date, list[str]]:
        """Group partitions by date. Their count grows with the number of days, not of loads."""
        partitions_by_day = {}
        if (self.partitioning() or [None])[0] == self.day:
            for partition in self._partitions():
                if (value := partition.split("/")[0].partition("=")[2])[:1].isdigit():
                    partitions_by_day.setdefault(date.fromisoformat(value), []).append(
                        partition
                    )
        return partitions_by_day

    def _schema_for(self, df: DataFrame) -> StructType:
        return (self.spark.table(self.name) if self.exists() else df).schema

    def _admit(self, df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        if not self.exists():
            partitioned_by_clause = (
                f"PARTITIONED BY ({', '.join(partition_columns)})"
                if partition_columns
                else ""
            )
            schema_ddl = to_ddl(dict(df.dtypes))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING parquet {partitioned_by_clause}"
            )
        if self._definition.get("bucket_columns"):
            raise IncompatibleSchemaError(f"{self} is bucketed")
        return df

    def _check_partitions(self, partitions: Collection[str]) -> None:
        for partition in filter(None, partitions):
            if self._partitions(_partition_to_sql(partition)):
                locations = self._location(partition), f"{self.path}/{partition}"
                if (
                    len(
                        {
                            storage.to_absolute_path(self.spark, location)
                            for location in locations
                        }
                    )
                    > 1
                ):
                    raise IncompatibleSchemaError(
                        f"{self} keeps {partition} outside its folder"
                    )

    def _announce(self, partitions: Collection[str]) -> None:
        """Sync the catalog's partition metadata and statistics with storage.

        A partition is dropped only after its folder is gone, so the drop never deletes files.
        Existing size statistics are refreshed, or Spark would keep broadcasting a table that has
        grown.
        """
        specs_to_add, specs_to_drop = [], []
        for partition in filter(None, partitions):
            folder_exists = storage.exists(self.spark, f"{self.path}/{partition}")
            (specs_to_add if folder_exists else specs_to_drop).append(
                _partition_to_sql(partition)
            )
        if specs_to_add:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(specs_to_add)}"
            )
        if specs_to_drop:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs_to_drop)}"
            )
        if "statistics" in self._described():
            self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS NOSCAN")
        self.spark.catalog.refreshTable(self.name)
