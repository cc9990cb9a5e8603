"""Tests that the Bloom filter has no false negatives, and few false positives unless saturated."""

import pytest

from shelfwatch.operators.sieve import apply_bloom_filter


@pytest.mark.parametrize(("max_buckets", "most"), [(2**21, 23_000), (2, 200_000)])
def test_no_false_negatives_with_duplicate_and_null_keys(spark, max_buckets, most):
    df = spark.range(200_000).selectExpr(
        "id", "if(id IN (0, 10), NULL, string(id)) AS key"
    )
    filtered_df = apply_bloom_filter(df, df.filter("id % 10 = 0"), "key", max_buckets)
    true_positives, total = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count(*)"
    ).first()
    assert filtered_df.columns == df.columns
    assert true_positives == 20_000 and total <= most


def test_empty_key_set_filters_out_all_rows(spark):
    assert apply_bloom_filter(spark.range(100), spark.range(0), "id").isEmpty()
