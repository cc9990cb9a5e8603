"""Tests for the Feistel permutation and the shard assignment based on it."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import queries
from shelfwatch.llm.frames import sort_by_doc_id
from shelfwatch.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.documents import assert_columns_preserved


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.positions(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.numbers(positions)) == list(indices)


def test_permutation_is_uncorrelated_and_rejects_out_of_range_indices():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(10**12, seed).positions(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef([indices[1:], first[1:], first[:-1], second[1:]])
    assert np.abs(correlations - np.eye(4)).max() < 0.03
    with pytest.raises(ValueError, match="below 10"):
        FeistelPermutation(10).positions([10])


def test_shard_files_match_permutation_in_slot_order(spark, tmp_path):
    docs = spark.range(0, 3000, 3).toDF("doc_id").repartition(7)
    write_shards(
        assign_shards(docs, 3, seed=5), str(tmp_path / "shards"), rows_per_file=200
    )
    for shard in range(3):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*/*.parquet"))
        stored_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert len(files) == 2
        assert stored_ids == list(
            3 * FeistelPermutation(1000, 5).numbers(np.arange(shard, 1000, 3))
        )


def reference_permutation(index: int, size: int, seed: int) -> int:
    """Apply eight Feistel rounds with the SplitMix64 finalizer, cycle-walking until below `size`."""

    def mix64(value: int) -> int:
        value %= 2**64
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * multiplier % 2**64
        return value

    modulus = next(2**bits for bits in range(33) if 4**bits >= size)
    left, right = divmod(index, modulus)
    for round_number in range(1, 9):
        left, right = (
            right,
            left ^ mix64(right + mix64(mix64(seed) + round_number)) % modulus,
        )
    index = right * modulus + left
    return index if index < size else reference_permutation(index, size, seed)


def test_shard_assignments_match_reference_implementation(spark):
    docs = spark.range(300).selectExpr("id * id - 50 AS doc_id").repartition(4)
    expected = [
        (i * i - 50, *divmod(reference_permutation(i, 300, 9), 16)) for i in range(300)
    ]
    assert_rows(
        assign_shards(docs, 16, seed=9).select("doc_id", "slot", "shard"), expected
    )


def test_sample_is_split_into_sixteen_balanced_shards(spark, odd_sample_folder):
    sharded = queries.sharding(spark, odd_sample_folder).toPandas()
    texts = pq.read_table(f"{odd_sample_folder}/documents.parquet")["text"].to_pylist()
    assert sorted(sharded.slot * 16 + sharded.shard) == list(range(len(texts)))
    assert sorted(sharded["size"]) == sorted(
        len((text or "").encode()) + 1 for text in texts
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    sharded = assign_shards(odd_docs, 4)
    assert_rows(sharded.selectExpr("slot * 4 + shard"), zip(range(10)))
    assert_rows(assign_shards(odd_docs.repartition(3), 4), collect_sorted_rows(sharded))
    assert_columns_preserved(sharded)
    assert assign_shards(no_docs, 4).isEmpty()


def test_duplicate_rows_avoid_partition_skew_and_get_unique_slots(spark):
    docs = spark.range(0, 6000, 1, 24).selectExpr(
        "if(id % 2 = 0, 7, id) AS doc_id", "'' AS text"
    )
    partition_sizes = (
        sort_by_doc_id(docs, F.col("text"), 12).groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 1000
    sharded = assign_shards(docs, 4).toArrow().sort_by("row_number").to_pydict()
    assert sharded["row_number"] == list(range(6000))
    assert sharded["doc_id"] == sorted([7] * 3000 + [*range(1, 6000, 2)])
    assert len(set(zip(sharded["shard"], sharded["slot"]))) == 6000
