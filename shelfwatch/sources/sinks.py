"""Sinks that write to a Parquet path or a `NamedTable`.

Every sink returns the number of rows written. A failed write leaves the table unchanged, and after
any write the table's folder contains exactly its current rows, so any tool can read it. Rows added
to an existing table are aligned to its schema: missing columns are filled with nulls, while extra
columns or mismatched types are rejected.
"""

import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.days import is_in_timestamps
from shelfwatch.operators.batches import union_batches
from shelfwatch.sources.stored_table import validate_path_component
from shelfwatch.sources.tables import Table, open_table

# Preserve microseconds in JSON and CSV; the default timestamp format truncates to milliseconds.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def append_table(
    df: DataFrame, target: str | Table, partitions: Sequence[str] = ()
) -> int:
    """Append rows to a table. A new table is partitioned by the `partitions` columns, if any."""
    return open_table(df.sparkSession, target).append(df, partitions)


def replace_table(df: DataFrame, target: str | Table) -> int:
    """Overwrite an entire table. `df` may be derived from the table being overwritten.

    The table takes the schema of `df`, unless it is a catalog table that is partitioned or has an
    explicit location.
    """
    return open_table(df.sparkSession, target).replace(df)


def append_daily_snapshot(
    df: DataFrame,
    target: str | Table,
    load_id: str | None = None,
    days: Collection[date] | None = None,
) -> int:
    """Append a load to a table partitioned by `scrape_date`, even a new or externally created one.

    Retries are idempotent: reusing a `load_id` replaces the previous attempt, even if `df` is
    empty. All partitions are searched for that attempt or, if `days` is given, only those dates
    and the dates in `df`. Without a `load_id`, every call is a new load.
    """
    table = open_table(df.sparkSession, target)
    return table.append_load(df, load_id or new_load_id(), days if load_id else ())


def replace_days(
    df: DataFrame,
    target: str | Table,
    day: str = "scrape_date",
    days: Collection[date] = (),
) -> int:
    """Overwrite only the date partitions present in `df` or listed in `days`."""
    return open_table(df.sparkSession, target, day).replace_days(
        rebalance_by_day(df, day), days
    )


def replace_runs(df: DataFrame, target: str | Table) -> int:
    """Overwrite all rows for each `scraped_at` in `df`, regardless of which writer added them.

    Other runs are preserved, including those on the same date, and other date partitions are not
    read. `df` is evaluated twice.
    """
    run_timestamps, days = df.agg(
        *map(F.collect_set, (F.unix_micros("scraped_at"), "scrape_date"))
    ).first()
    is_stale = is_in_timestamps("scraped_at", run_timestamps)
    return open_table(df.sparkSession, target).replace_rows(
        rebalance_by_day(df), is_stale, days
    )


def rebalance_by_day(df: DataFrame, day: str = "scrape_date") -> DataFrame:
    """Rebalance by date to write fewer, evenly sized files. Skewed dates are split across tasks."""
    return df.hint("rebalance", day)


def new_load_id() -> str:
    """Generate a unique load ID."""
    return f"load-{uuid.uuid4().hex}"


def write_rejects(
    rejected_dfs: Sequence[DataFrame], target: str | Table, stage: str, load_id: str
) -> int:
    """Write each rejected row as a JSON `record`. Any schema with a `reason` column is accepted.

    Retrying the same stage and load overwrites the previous attempt's rejects.
    """
    partition_spec = {
        "stage": validate_path_component(stage),
        "load_id": validate_path_component(load_id),
    }
    record = F.to_json(
        F.expr("struct(* EXCEPT (reason))"), TIMESTAMP_FORMAT_OPTIONS
    ).alias("record")
    records_df = union_batches(*(df.select("reason", record) for df in rejected_dfs))
    output_df = records_df.withColumns(
        {name: F.lit(value) for name, value in partition_spec.items()}
    )
    partition_path = "/".join(map("=".join, partition_spec.items()))
    return open_table(records_df.sparkSession, target).replace_partitions(
        output_df, list(partition_spec), [partition_path]
    )
