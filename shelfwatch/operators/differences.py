"""Diff two versions of a table without shuffling unchanged rows.

Each row's 64-bit hash is added to its group's checksum for one version and subtracted for the
other. Checksums are partially aggregated before the shuffle, so skewed groups cost no extra, and
they are independent of row order. A changed group is missed with probability about 1 in 2^64.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from shelfwatch.operators.sieve import apply_bloom_filter
from shelfwatch.sources.storage import materialize_to_parquet

# Caps the Bloom filter at 16 MiB, which keeps false positives low for 8 million changed rows.
_BUCKETS = 2**21


def _null_safe_hash_inputs(value: Column, data_type: DataType) -> Iterator[Column]:
    """Yield each value with an is-null flag, because Spark's hash functions skip nulls."""
    yield value.isNull()
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _null_safe_hash_inputs(value[field.name], field.dataType)
    else:
        yield F.to_json(value) if isinstance(data_type, ArrayType | MapType) else value


def _union_with_sign(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union both versions as `row`, `sign` and `hash`, using the columns of `before`."""
    signed_before = before.select(F.struct("*").alias("row"), F.lit(-1).alias("sign"))
    combined = signed_before.union(after.select(F.struct(*before.columns), F.lit(1)))
    return combined.withColumn(
        "hash", F.xxhash64(*_null_safe_hash_inputs(F.col("row"), before.schema))
    )


def _find_unbalanced_groups(
    signed_rows: DataFrame, keys: Sequence[Column]
) -> DataFrame:
    decimal_hash = F.col("hash").cast("decimal(19, 0)")
    differs = (F.sum("sign") != 0) | (F.sum(decimal_hash * F.col("sign")) != 0)
    groups = signed_rows.groupBy(F.struct(*keys).alias("key")).agg(
        differs.alias("differs")
    )
    return groups.filter("differs").select("key.*")


def find_changed_groups(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `keys` of groups whose values or duplicate counts differ between versions.

    Null keys form a group. Each version is scanned once, and only partial sums are shuffled.
    """
    return _find_unbalanced_groups(
        _union_with_sign(before, after), [F.col("row")[key].alias(key) for key in keys]
    )


def find_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with `rows_before` and `rows_after`.

    An updated row appears twice, with its old and its new values. The first scan shuffles only
    hashes to find those whose counts differ. Their rows, plus about 1% of the others (Bloom filter
    false positives), are then compared in full.
    """
    signed_rows = _union_with_sign(before, after)
    count_deltas = signed_rows.groupBy("hash").agg(F.sum("sign").alias("balance"))
    changed_hashes = materialize_to_parquet(
        count_deltas.filter("balance != 0").select("hash"), "suspects"
    )
    counts = (
        apply_bloom_filter(signed_rows, changed_hashes, "hash", _BUCKETS)
        .groupBy("row")
        .agg(
            F.count_if(F.col("sign") < 0).alias("rows_before"),
            F.count_if(F.col("sign") > 0).alias("rows_after"),
        )
    )
    return counts.filter("rows_before != rows_after").select(
        "row.*", "rows_before", "rows_after"
    )
