"""Compact the small files produced by appends, processing waves and log events.

Files are merged only within the same partition and load. This ensures that a retried load still
finds exactly its own rows, and that reads filtered by day or load scan no more data than before.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator
from datetime import date
from posixpath import join
from typing import NamedTuple

from pyspark.sql import SparkSession

from shelfwatch.sources import storage
from shelfwatch.sources.stored_table import parse_file_prefix
from shelfwatch.sources.tables import Table, open_table
from shelfwatch.upkeep.retention import is_expiring


class CompactionTask(NamedTuple):
    """Small `files` from one partition and load, with their target file count (`into`)."""

    files: list[str]
    into: int


def plan_compaction(
    table: Table, days: Collection[date] | None, file_bytes: int
) -> Iterator[CompactionTask]:
    """Yield the tasks that `compact_files` would run, using only directory listings.

    Days being archived are skipped because their archive markers reference files by name.
    """
    for partition in table.partitions(days):
        if is_expiring(table, partition):
            continue
        small_files_by_load = defaultdict(dict)
        for name, size in storage.get_data_file_sizes(
            table.spark, join(table.path, partition)
        ).items():
            if size < file_bytes / 2:
                small_files_by_load[parse_file_prefix(name)][
                    join(partition, name)
                ] = size
        for file_sizes in small_files_by_load.values():
            target_file_count = max(1, math.ceil(sum(file_sizes.values()) / file_bytes))
            if target_file_count < len(file_sizes):
                yield CompactionTask(sorted(file_sizes), target_file_count)


def compact_files(
    spark: SparkSession,
    table: str | Table,
    days: Collection[date] | None = None,
    file_bytes: int = 128 * 2**20,
) -> list[CompactionTask]:
    """Compact files under half of `file_bytes` for `days` (default: all) and return the tasks run.

    Rows, columns and partitions are preserved, larger files are not read, and no shuffle occurs.
    Each task is atomic, so the job can be safely interrupted and rerun.
    A streaming query reading the table's folder would treat the compacted files as new data.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    table = open_table(spark, table)
    table.settle()
    tasks = list(plan_compaction(table, days, file_bytes))
    for task in tasks:
        table.rewrite(task.files, task.into)
    return tasks
