"""Tests for diffing table versions and syncing history corrections to the job's copy."""

import random
from collections import Counter
from pathlib import Path

import pytest

from shelfwatch.operators.differences import find_changed_groups, find_changed_rows
from shelfwatch.plans.price_check.adoption import sync_history, get_pending_corrections
from shelfwatch.sources.named_table import NamedTables
from shelfwatch.sources.schemas import DAILY_HISTORY
from shelfwatch.sources.tables import Inputs
from tests.builders import at, get_file_mtimes, make_df, sighting, write_table
from tests.compare import assert_rows, collect_sorted_rows


@pytest.mark.parametrize("buckets", [2, 2**16])
def test_diff_matches_reference_row_counts(spark, monkeypatch, buckets):
    monkeypatch.setattr("shelfwatch.operators.differences._BUCKETS", buckets)
    rng, values = random.Random(5), [None, "", "a"]
    rows = [
        (rng.choice([None, *range(30)]), *rng.choices(values, k=2)) for _ in range(400)
    ]
    old_counts = Counter(rows[:-8])
    new_counts = Counter(rows[8:])
    before_df, after_df = (
        make_df(spark, "row long, sign string, hash string", counts.elements())
        for counts in (old_counts, new_counts)
    )
    expected = [
        (*row, old_counts[row], new_counts[row])
        for row in old_counts | new_counts
        if old_counts[row] != new_counts[row]
    ]
    assert_rows(
        find_changed_rows(before_df, after_df.select("hash", "sign", "row")), expected
    )
    assert_rows(
        find_changed_groups(before_df, after_df, ["row"]),
        {change[:1] for change in expected},
    )
    assert find_changed_rows(before_df, before_df.repartition(3)).isEmpty()
    assert find_changed_rows(before_df.limit(0), after_df.limit(0)).isEmpty()


def test_large_diff_avoids_shuffling_most_unchanged_rows(spark, set_conf):
    set_conf({"spark.sql.adaptive.enabled": False})
    before_df = spark.range(400_000).selectExpr("id", "0 AS price")
    diff_df = find_changed_rows(
        before_df, before_df.selectExpr("id", "int(id % 10 = 0) AS price")
    )
    assert diff_df.toArrow().num_rows == 80_000
    plan_node = diff_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert (
        80_000 <= plan_node.metrics().apply("shuffleRecordsWritten").value() < 100_000
    )


def test_diff_detects_moved_nulls_and_replaced_duplicate_pairs(spark):
    schema = "day long, shop struct<name: string, city: string>, tags array<string>"
    unchanged_row = (5, {"name": "a"}, [])
    row_versions = [(4, None, ["a"]), (4, None, ["b"])]
    old_rows = [
        (1, {"name": "a"}, []),
        (2, {}, []),
        (3, None, ["a", None]),
        *[row_versions[0]] * 2,
        unchanged_row,
    ]
    new_rows = [
        (1, {"city": "a"}, []),
        (2, None, []),
        (3, None, [None, "a"]),
        *[row_versions[1]] * 2,
        unchanged_row,
    ]
    changed_groups = find_changed_groups(
        make_df(spark, schema, old_rows), make_df(spark, schema, new_rows), ["day"]
    )
    assert_rows(changed_groups, zip([1, 2, 3, 4]))


@pytest.mark.parametrize("as_view", [False, True])
def test_sync_history_propagates_in_place_corrections(
    spark, tables, outputs, as_view, request
):
    request.addfinalizer(lambda: spark.catalog.dropTempView("seen_listing_history"))
    history = [sighting(scraped_at=at(day)) for day in (11, 12, 12)]
    file_inputs = Inputs(spark, tables(listing_history=history))

    def get_inputs() -> Inputs:
        file_inputs.table("listing_history").createOrReplaceTempView(
            "seen_listing_history"
        )
        return Inputs(spark, NamedTables("seen_")) if as_view else file_inputs

    sync_history(get_inputs(), outputs.folder)
    mtimes_before = get_file_mtimes(outputs.path("listings/scrape_date=2024-01-11"))
    history[-1] = history[-1] | {"price": "Rp2.500"}
    write_table(Path(file_inputs.path("listing_history")), "listing_history", history)
    corrections = get_pending_corrections(get_inputs(), outputs.folder)
    assert_rows(
        corrections.select("price", "rows_before", "rows_after"),
        [("Rp2.400", 2, 1), ("Rp2.500", 0, 1)],
    )
    sync_history(get_inputs(), outputs.folder)
    assert_rows(
        outputs.read("listings", DAILY_HISTORY),
        collect_sorted_rows(file_inputs.history),
    )
    assert (
        get_file_mtimes(outputs.path("listings/scrape_date=2024-01-11"))
        == mtimes_before
    )
