"""DataFrame helpers for adding result columns without affecting the caller's other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_of(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def row_key() -> Column:
    """Build a null-safe struct join key that distinguishes documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def row_key_order(key: Column) -> Column:
    """Build a sort key that orders row keys by id, nulls last."""
    return F.struct(key["doc_id"].isNull().alias("unnamed"), key.alias("key"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def add_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns.

    The struct goes through a generator (`explode`), so it is evaluated once regardless of how often
    downstream filters and projections reference its fields.
    """
    temp_col = unique_column_name(df, "added_fields")
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct)))
    new_cols = {
        field: F.col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(new_cols).drop(temp_col)


def left_join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a (key, value) lookup table, adding the value as `output_col` (null if unmatched).

    As in `skew_join`, also joining on the key's hash lets adaptive execution split any hot key.
    """
    left_key = unique_column_name(df, "own_key")
    right_key = unique_column_name(df, "other_key")
    condition = (F.xxhash64(left_key) == F.xxhash64(right_key)) & (
        F.col(left_key) == F.col(right_key)
    )
    return (
        df.withColumn(left_key, join_key)
        .join(lookup_df.toDF(right_key, output_col), condition, "left")
        .drop(left_key, right_key)
    )


def inner_join_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join a (key, value) lookup table, keeping its column names and dropping null values."""
    key_col, value_col = lookup_df.columns
    return left_join_lookup(df, F.col(key_col), lookup_df, value_col).filter(
        F.isnotnull(value_col)
    )


def sort_by_doc_id(
    df: DataFrame, content: Column, n_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort `df` by `doc_id`, then by a hash of `content`.

    Remaining ties are broken by source partition id, which is stable across task retries. This
    spreads even heavily duplicated rows across multiple partitions.
    """
    tiebreakers = {unique_column_name(df, "content_hash"): F.xxhash64(content)}
    tiebreakers[unique_column_name(df, "origin")] = F.spark_partition_id()
    sort_cols = ["doc_id", *tiebreakers]
    keyed_df = df.withColumns(tiebreakers)
    partitioned_df = keyed_df.repartitionByRange(
        *([n_partitions, *sort_cols] if n_partitions else sort_cols)
    )
    return partitioned_df.sortWithinPartitions(*sort_cols).drop(*tiebreakers)
