"""Bloom filtering to drop non-matching rows before a join shuffles them."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.batches import with_computed

# Each key sets bits in a single 64-bit bucket. These values give about 1% false positives.
_BITS_PER_KEY, _KEYS_PER_BUCKET = 3, 4
_PAGE_BUCKETS = 4096
_HASH_COLUMN = "sieve_hash"


def _key_bitmask() -> Column:
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright({_HASH_COLUMN}, {58 - 6 * n}) & 63))")
        for n in range(_BITS_PER_KEY)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _collect_ordered(value_col: str, order_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, max_buckets: int = 2**21
) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`, plus some false positives, without shuffling `df`.

    `keys_df` should be materialized. The filter uses two bytes per key, capped at
    8 * `max_buckets` bytes. Keys beyond that capacity only raise the false positive rate.
    """
    num_buckets = min(max_buckets, math.ceil(keys_df.count() / _KEYS_PER_BUCKET) or 1)
    hash_columns = {_HASH_COLUMN: F.xxhash64(key)}
    bitmask = _key_bitmask()
    bucket = F.pmod(_HASH_COLUMN, F.lit(num_buckets)).cast("int")
    bloom_filter = (
        keys_df.withColumns(hash_columns)
        .select(bucket.alias("bucket"), bitmask.alias("bits"))
        .union(keys_df.sparkSession.range(num_buckets).select("id", F.lit(0)))
        .groupBy("bucket")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.floor(F.col("bucket") / _PAGE_BUCKETS).alias("page"))
        .agg(_collect_ordered("bits", "bucket").alias("bits"))
        .agg(F.flatten(_collect_ordered("bits", "page")))
    )
    might_contain = F.get(bloom_filter.scalar(), bucket).bitwiseAND(bitmask) == bitmask
    return with_computed(df, **hash_columns).filter(might_contain).drop(_HASH_COLUMN)
