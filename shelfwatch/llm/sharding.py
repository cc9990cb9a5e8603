"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

A Feistel network permutes all integers of a given even bit width. Reapplying it until the result is
a valid row number ("cycle walking"; Black and Rogaway, "Ciphers with Arbitrary Finite Domains",
2002) permutes the rows. A row's shard and slot are derived from its row number and the seed. The
mapping is invertible, so a reader can find the row in any slot without an index.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import add_struct_fields, sort_by_doc_id, unique_column_name
from shelfwatch.llm.words import lengths_to_bounds, mix64
from shelfwatch.llm.workers import batch_udf
from shelfwatch.sources.storage import materialize_to_parquet

_FEISTEL_ROUNDS = 8
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_COUNT_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of `range(size)`, determined by `seed`."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers below {self.size} are permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def add_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return `docs` with a zero-based `row_number` ordered by `doc_id`, and the total row count.

    Rows are range-partitioned in a single shuffle and materialized. Each partition numbers its own
    rows, then adds an offset computed from the per-partition row counts.
    """
    id_col, partition_col, offset_col = (
        unique_column_name(docs, name) for name in ("place", "range", "base")
    )
    sorted_docs = sort_by_doc_id(docs, F.struct("*").cast("string"))
    with_ids = materialize_to_parquet(
        sorted_docs.withColumn(id_col, F.monotonically_increasing_id()), "ordered"
    )
    with_partition = with_ids.withColumn(
        partition_col, F.shiftright(id_col, _COUNT_BITS)
    )
    sizes = (
        with_partition.groupBy(partition_col).count().toArrow().sort_by(partition_col)
    )
    bounds = lengths_to_bounds(sizes["count"].to_numpy())
    offsets = docs.sparkSession.createDataFrame(
        pa.table({partition_col: sizes[partition_col], offset_col: bounds[:-1]})
    )
    row_number = F.col(offset_col) + F.col(id_col) % 2**_COUNT_BITS
    numbered = with_partition.join(F.broadcast(offsets), partition_col).withColumn(
        "row_number", row_number
    )
    return numbered.drop(id_col, partition_col, offset_col), int(bounds[-1])


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add `row_number`, `shard` and `slot` (a contiguous, zero-based index within the shard).

    The row at shuffled position `p` goes to slot `p // shards` of shard `p % shards`, so shard row
    counts differ by at most one. The result depends only on the rows and the seed, not on the input
    partitioning. Null ids sort first, ties on id are broken by row content, and duplicate rows each
    get their own slot. Texts pass through unchanged, whether null, empty or long. Empty input
    produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, num_rows = add_row_numbers(docs)
    permutation = FeistelPermutation(num_rows, seed)

    def assign_batch(row_numbers: pa.Array) -> pa.Array:
        slot, shard = np.divmod(permutation.positions(row_numbers.to_numpy()), shards)
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    assign_udf = batch_udf(docs.sparkSession, assign_batch, "shard int, slot long")
    return add_struct_fields(numbered, assign_udf("row_number"))


def write_shards(
    sharded_docs: DataFrame, folder: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of `assign_shards` to a new folder as `shard=S/chunk=C`, in slot order.

    Chunk `C` starts at slot `C * rows_per_file`. Chunking keeps the write parallel even with few
    shards. An existing `chunk` column is overwritten.
    """
    chunked = sharded_docs.withColumn("chunk", F.expr(f"slot div {int(rows_per_file)}"))
    sorted_docs = chunked.repartition("shard", "chunk").sortWithinPartitions(
        "shard", "chunk", "slot"
    )
    sorted_docs.write.partitionBy("shard", "chunk").parquet(folder)
