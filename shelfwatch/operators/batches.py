"""Generic batch operators: date filtering, schema enforcement, validation and deduplication."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.days import is_on_day, utc_day
from shelfwatch.functions.numbers import number, real_number
from shelfwatch.sources.schemas import Schema

# Placeholder for the latest date of an empty table.
SENTINEL_DATE = date(1970, 1, 1)

_TEXT_PARSERS = {"bigint": number, "double": real_number}


class Split(NamedTuple):
    """Validation result: the valid rows, and the rejected rows with a `reason` column."""

    good: DataFrame
    rejects: DataFrame


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With `withColumn`, Spark inlines the expression into every downstream filter on the column and
    pushes it ahead of cheaper predicates. Generator output is exempt from both optimizations.
    """
    row = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def split_rejects(df: DataFrame, rules: Mapping[str, Column]) -> Split:
    """Reject rows that match any rule, using the first matching rule's name as the `reason`."""
    reason = F.coalesce(
        *(F.when(is_invalid, name) for name, is_invalid in rules.items())
    )
    return Split(
        good=df.filter(reason.isNull()),
        rejects=df.withColumn("reason", reason).filter(F.col("reason").isNotNull()),
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def dedupe_batch(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, treating nulls as equal."""
    return df.dropDuplicates()


def enforce_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns to match `schema` exactly.

    Missing columns and unparseable numeric strings become null.
    """
    source_types = dict(df.dtypes)

    def cast_column(name: str, dtype: str) -> Column:
        if name not in source_types:
            return F.lit(None).cast(dtype)
        if source_types[name] == "string" and dtype in _TEXT_PARSERS:
            return _TEXT_PARSERS[dtype](name)
        return F.col(name).try_cast(dtype)

    mismatched = {
        name: dtype for name, dtype in schema.items() if source_types.get(name) != dtype
    }
    typed = df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in mismatched.items()}
    )
    return typed.selectExpr(*schema)


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    return enforce_schema(spark.range(1).limit(0), schema)


def select_output_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the `schema` columns. Unlike `enforce_schema`, fail if one is missing."""
    return enforce_schema(df.selectExpr(*schema), schema)


def add_run_timestamp(df: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Add `scraped_at` and `scrape_date` from the given time, defaulting to each row's `run_at`."""
    timestamp = F.col("run_at") if run_at is None else F.lit(run_at)
    return df.withColumns(
        {"scraped_at": timestamp, "scrape_date": utc_day(timestamp)}
    ).drop("run_at")


def current_period(
    df: DataFrame, as_of: date, grain: Literal["day", "month"]
) -> DataFrame:
    """Filter daily costs to `as_of`, or monthly priorities to the first day of its month."""
    name, start = {
        "day": ("date_key", as_of),
        "month": ("month_year", as_of.replace(day=1)),
    }[grain]
    return df.filter(F.col(name) == start)


def latest_day(history: DataFrame) -> date:
    """Return the maximum `scrape_date`, or `SENTINEL_DATE` if there is none.

    This scans the data. For a stored table, `Inputs.latest_day` reads partition names instead.
    """
    return history.agg(F.max("scrape_date")).first()[0] or SENTINEL_DATE


def list_snapshot_days(history: DataFrame) -> list[date]:
    """Return the sorted distinct scrape dates. At most one per day, so they are safe to collect."""
    return history.agg(F.sort_array(F.collect_set("scrape_date"))).first()[0]


def snapshot(history: DataFrame, *days: date) -> DataFrame:
    """Return all runs on the given days, using partition pruning or else row group skipping."""
    in_range = reduce(or_, (is_on_day("scraped_at", day) for day in days))
    return history.filter(in_range & F.col("scrape_date").isin(*days))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Return all runs on the table's latest day. Apply this before any other filter."""
    return snapshot(history, latest_day(history))


def build_timeline(
    df: DataFrame, time_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct times with `previous` and `next` values, null at the ends."""
    times = df.groupBy(*keys).agg(
        F.sort_array(F.collect_set(time_column)).alias("times")
    )
    return times.select("*", F.posexplode("times").alias("index", time_column)).select(
        *keys,
        time_column,
        F.get("times", F.col("index") - 1).alias("previous"),
        F.get("times", F.col("index") + 1).alias("next"),
    )
