"""Write to plain file-based tables, identified by path or by name.

Every write is all-or-nothing and preserves the table's partitioning. Rows added to existing data
are conformed to its schema. Reading the table requires no extra metadata: a load is tracked only
by the load ID that prefixes its file names, which lets a retry find them.
"""

import hashlib
import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import date
from itertools import groupby
from posixpath import basename, dirname, join
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.sources import storage
from shelfwatch.sources.audit import audit
from shelfwatch.sources.schemas import Schema, to_ddl
from shelfwatch.sources.swap import StagedChange, TableCommitter

_LOAD_ID_PATTERN = r"^([\w-]+)\.part-"
_FILE_PREFIX_PATTERN = r"^(?:[\w-]+\.)?part(?:-[0-9a-f]{16})?(?=-)"
# Lossless type conversions, as (source, target) pairs.
_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}

_table_locks: dict[str, AbstractContextManager] = {}


class IncompatibleSchemaError(ValueError):
    """The data does not match the table's schema or partitioning. The table is unchanged."""


def validate_path_component(name: str) -> str:
    """Return `name` if it is safe to use in a path; otherwise raise `ValueError`."""
    if not re.fullmatch(r"[^\W_][\w-]*", name, re.ASCII):
        raise ValueError(
            f"{name!r} must consist of letters and digits, and '_' or '-' after them"
        )
    return name


def _load_prefix(load_id: str) -> str:
    return f"{validate_path_component(load_id)}.part" if load_id else "part"


def schema_fingerprint(schema: Schema) -> str:
    """Hash a schema for use in file names, so later writers can check it without opening files."""
    return hashlib.sha256(to_ddl(schema).encode()).hexdigest()[:16]


def file_prefix(load_id: str, schema: Schema) -> str:
    """Return the file name prefix for a load. An empty `load_id` means no associated load."""
    return f"{_load_prefix(load_id)}-{schema_fingerprint(schema)}"


def parse_file_prefix(file: str) -> str:
    """Return a file's `file_prefix`, or the default prefix if another tool wrote the file."""
    return "".join(
        re.findall(_FILE_PREFIX_PATTERN, basename(file), re.ASCII)
    ) or _load_prefix("")


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map column names to types, both lowercased to match Spark's case-insensitive comparison."""
    return {
        field.name.lower(): field.dataType.simpleString().lower() for field in schema
    }


def load_id_column() -> Column:
    """Return the load ID of rows from `StoredTable.read`. Filtering on it prunes other files."""
    return F.regexp_extract("_metadata.file_name", _LOAD_ID_PATTERN, 1)


def _parse_load_id(file: str) -> str:
    return "".join(re.findall(_LOAD_ID_PATTERN, basename(file), re.ASCII))


def _top_level_names(paths: Iterable[str]) -> set[str]:
    return {path.partition("/")[0] for path in paths}


class StoredTable(ABC):
    """A table stored in the directory `path`, with `day` as its date partition column.

    File and partition paths are relative to that directory. Writes return their row count.
    New rows are read back from their files and must pass the data quality checks in `audits`.
    """

    spark: SparkSession
    path: str
    day: str
    audits: Sequence[str]
    format = "parquet"

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created."""

    @abstractmethod
    def days(self) -> list[date]:
        """Return the sorted partition dates without opening any files."""

    @abstractmethod
    def stamps(self) -> dict[date | None, str]:
        """Return a fingerprint of each day's files, keyed by None if not partitioned by date."""

    @abstractmethod
    def read(self, schema: Schema, days: Collection[date] | None = None) -> DataFrame:
        """Read the table with `schema`, filling missing columns with nulls.

        If `days` is given, other partitions are neither listed nor read.
        """

    @abstractmethod
    def partitioning(self) -> list[str] | None:
        """Return the partition columns, or None if they are not defined yet."""

    @abstractmethod
    def _schema_for(self, df: DataFrame) -> StructType:
        """Return the target schema: the table's, or that of `df` if the table has none yet."""

    @abstractmethod
    def _admit(self, df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        """Prepare the table for the write and return `df`. Reject unsupported table types."""

    @abstractmethod
    def _announce(self, partitions: Collection[str]) -> None:
        """Make changes to these partitions visible to readers in the Spark session."""

    def lacks(self, df: DataFrame) -> set[str]:
        """Return the columns of `df` that are missing from the table."""
        table_types = get_column_types(self._schema_for(df))
        return {name for name in df.columns if name.lower() not in table_types}

    def latest_days(self) -> list[date]:
        """Return a list containing the latest partition date, if any."""
        return self.days()[-1:]

    def partitions(self, days: Collection[date] | None = None) -> list[str]:
        """List leaf partitions for `days` (default: all), or the table root if unpartitioned."""
        root_dirs = [""] if days is None else self._day_folders(days)
        depth = len(self.partitioning() or ())
        return (
            sorted(self._leaves(self.path, root_dirs, depth)) if self.exists() else []
        )

    def files(self, days: Collection[date], load_id: str | None = None) -> list[str]:
        """List the data files for `days`, optionally filtered by `load_id`."""
        return self._files_in(self._day_folders(days), load_id) if self.exists() else []

    def read_files(
        self, files: Iterable[str], schema: Schema | None = None
    ) -> DataFrame:
        """Read `files` with `schema`, or with their merged schema if none is given."""
        ddl = schema and to_ddl(schema)
        paths = [join(self.path, file) for file in files]
        return self.spark.read.load(
            paths, self.format, ddl, basePath=self.path, mergeSchema=True
        )

    def retired_folder(self) -> str:
        """Return the directory of superseded files, which are never read or deleted."""
        return self._swap.retired

    def turn(self) -> AbstractContextManager:
        """Return the lock that serializes writes to this table across this process's threads."""
        return _table_locks.setdefault(str(self), threading.RLock())

    def settle(self) -> None:
        """Roll forward any interrupted commit. Every write does this first."""
        self._swap.settle()

    def append(
        self, df: DataFrame, partition_columns: Sequence[str] = (), load_id: str = ""
    ) -> int:
        """Append `df` to the table."""
        return self._write(df, partition_columns, lambda _: (), load_id)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table's data and schema."""
        return self._write(df, (), lambda _: [""], keeps_columns=False)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_columns: Sequence[str],
        partition_dirs: Collection[str],
    ) -> int:
        """Overwrite the partitions in `partition_dirs` with `df`."""
        return self._write(df, partition_columns, lambda _: partition_dirs)

    def replace_days(
        self, df: DataFrame, days: Collection[date] = (), load_id: str = ""
    ) -> int:
        """Overwrite the partitions for `days` and the dates in `df`, whichever loads wrote them."""
        return self._write(df, [self.day], self._day_folders(days).union, load_id)

    def append_load(
        self, df: DataFrame, load_id: str, days: Collection[date] | None = None
    ) -> int:
        """Append a load idempotently, replacing the files from its previous attempt.

        If `days` is given, only those dates and the dates in `df` are searched for such files.
        """

        def find_previous_files(written_dirs: set[str]) -> list[str]:
            day_dirs = self._day_folders(self.days() if days is None else days)
            return self._files_in(written_dirs | day_dirs, load_id)

        return self._write(
            df, [self.day], find_previous_files, validate_path_component(load_id)
        )

    def replace_rows(
        self,
        df: DataFrame,
        replace_where: Column,
        days: Collection[date] | None = None,
        load_id: str = "",
    ) -> int:
        """Replace rows matching `replace_where` with `df`, within `days` if partitioned by date.

        Only files containing a matching row are rewritten. Their other rows keep their load IDs.
        """
        partition_columns = [] if days is None else [self.day]
        self.settle()
        depth = len(self._partitions_for(df, partition_columns))
        files = []
        if self.exists():
            table_df = self.read(dict(self._fitted(df).dtypes), days)
            paths = (
                table_df.filter(replace_where)
                .agg(F.collect_set("_metadata.file_path"))
                .first()[0]
            )
            files = ["/".join(unquote(path).split("/")[-depth - 1 :]) for path in paths]
        retained_by_load = [
            (
                self.read_files(load_files).filter(~replace_where.eqNullSafe(True)),
                file_load_id,
            )
            for file_load_id, load_files in groupby(
                sorted(files, key=_parse_load_id), _parse_load_id
            )
        ]
        return self._write(
            df,
            partition_columns,
            lambda _: files,
            load_id,
            retained_by_load,
            replace_where,
        )

    def rewrite(self, files: Sequence[str], num_files: int) -> None:
        """Compact files that share a partition and `parse_file_prefix` into `num_files` files."""
        partition = dirname(files[0])
        paths = [join(self.path, file) for file in files]
        df = self.spark.read.load(paths, self.format, mergeSchema=True).coalesce(
            num_files
        )
        writer = self._admit(df, ()).write
        with self._swap.change() as change:
            writer.option("mapreduce.output.basename", parse_file_prefix(files[0]))
            writer.save(join(change.incoming, partition), self.format)
            change.outgoing, change.partitions = set(files), {partition}
            self._check_partitions(change.partitions)

    def retire(self, files: Collection[str]) -> None:
        """Move `files`, and any partitions they would leave empty, to the retired directory."""
        self.settle()
        with self._swap.change() as change:
            change.outgoing, change.partitions = set(files), set(map(dirname, files))

    @property
    def _swap(self) -> TableCommitter:
        return TableCommitter(self.spark, self.path, self._announce)

    def _write(
        self,
        df: DataFrame,
        partition_columns: Sequence[str],
        get_superseded_paths: Callable[[set[str]], Iterable[str]],
        load_id: str = "",
        retained_by_load: Iterable[tuple[DataFrame, str]] = (),
        replace_where: Column | None = None,
        keeps_columns: bool = True,
    ) -> int:
        """Stage, audit and commit `df`, retiring the paths returned by `get_superseded_paths`.

        The callback receives the top-level partitions that were written. To replace only the rows
        matching `replace_where`, pass the remaining rows of those files as `retained_by_load`.
        """

        def write_batch(
            batch_df: DataFrame, batch_load_id: str, output_dir: str
        ) -> None:
            prefix = file_prefix(batch_load_id, dict(batch_df.dtypes))
            writer = batch_df.write.option("mapreduce.output.basename", prefix)
            writer.save(output_dir, self.format, "append", partition_columns or None)

        with self.turn():
            self.settle()
            partition_columns = self._partitions_for(df, partition_columns)
            df = self._admit(
                self._fitted(df) if keeps_columns else df, partition_columns
            )
            df, observation = storage.observe_row_count(df)
            with self._swap.change() as change:
                write_batch(df, load_id, change.incoming)
                incoming_partitions = self._leaves(
                    change.incoming, [""], len(partition_columns)
                )
                change.outgoing = set(
                    get_superseded_paths(_top_level_names(incoming_partitions))
                )
                outgoing_partitions = self._leaves(
                    self.path, change.outgoing, len(partition_columns)
                )
                change.partitions = incoming_partitions | outgoing_partitions
                self._check_partitions(change.partitions)
                if self.audits:
                    self._audit(change, dict(df.dtypes), replace_where)
                for retained_df, retained_load_id in retained_by_load:
                    write_batch(retained_df, retained_load_id, change.incoming)
        return observation.get["rows"]

    def _audit(
        self, change: StagedChange, schema: Schema, replace_where: Column | None
    ) -> None:
        """Audit the staged files against the files they replace. No other files are read."""
        staged_df = self.spark.read.load(change.incoming, self.format, to_ddl(schema))
        old_paths = [
            path
            for path in change.outgoing
            if storage.exists(self.spark, join(self.path, path))
        ]
        old_df = (
            self.read_files(old_paths, schema)
            if old_paths
            else staged_df.filter(F.lit(False))
        )
        audit(
            self,
            self.audits,
            staged_df,
            old_df if replace_where is None else old_df.filter(replace_where),
        )

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema without data loss; missing columns become null."""
        schema = self._schema_for(df)
        table_types = get_column_types(schema)
        for name, dtype in get_column_types(df.schema).items():
            if (
                table_types.get(name) != dtype
                and (dtype, table_types.get(name)) not in _TYPE_WIDENINGS
            ):
                raise IncompatibleSchemaError(
                    f"{self} has no column {name} of type {dtype}"
                )
        return df if schema == df.schema else df.to(schema)

    def _partitions_for(
        self, df: DataFrame, leading_columns: Sequence[str]
    ) -> list[str]:
        """Resolve the table's partition columns, which must start with `leading_columns`."""
        partition_columns = self.partitioning()
        if partition_columns is None:
            return list(leading_columns)
        if partition_columns[: len(leading_columns)] != list(leading_columns):
            raise IncompatibleSchemaError(
                f"{self} is partitioned by {partition_columns}, not first by {list(leading_columns)}"
            )
        if missing := [name for name in partition_columns if name not in df.columns]:
            raise IncompatibleSchemaError(
                f"{self} is partitioned by {missing}, which the rows lack"
            )
        return partition_columns

    def _check_partitions(self, partitions: Collection[str]) -> None:
        """Reject writes to partitions located outside the table directory."""

    def _day_folders(self, days: Iterable[date]) -> set[str]:
        return {f"{self.day}={day}" for day in days}

    def _leaves(self, base_dir: str, paths: Iterable[str], depth: int) -> set[str]:
        """Return the leaf partitions of `base_dir` that contain, or are nested under, `paths`."""
        leaf_partitions = set()
        for path in paths:
            segments = path.split("/") if path else []
            if len(segments) >= depth:
                leaf_partitions.add("/".join(segments[:depth]))
            else:
                names = storage.list_data_names(self.spark, join(base_dir, path))
                leaf_partitions |= self._leaves(
                    base_dir, [join(path, name) for name in names], depth
                )
        return leaf_partitions

    def _files_in(
        self, partition_dirs: Collection[str], load_id: str | None
    ) -> list[str]:
        pattern = (
            storage.DATA_FILE_GLOB if load_id is None else f"{_load_prefix(load_id)}-*"
        )
        return [
            join(leaf, name)
            for leaf in sorted(
                self._leaves(self.path, partition_dirs, len(self.partitioning() or ()))
            )
            for name in storage.list_child_names(
                self.spark, join(self.path, leaf), pattern
            )
        ]
