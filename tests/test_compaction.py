"""Tests that small-file compaction preserves rows and their association with each load."""

import pytest

from shelfwatch.plans.rehearsal import until_broken, with_failing_writes
from shelfwatch.sources import sinks
from shelfwatch.sources.stored_table import IncompatibleSchemaError
from shelfwatch.sources.tables import Inputs
from shelfwatch.upkeep import retention
from shelfwatch.upkeep.compaction import compact_files
from tests.builders import at, get_file_mtimes, get_table_path, sighting, unreadable
from tests.compare import assert_rows, read_with_duckdb, collect_sorted_rows

SCHEMA = {"id": "bigint", "scrape_date": "date"}


def numbers(spark, start: int, stop: int, num_partitions: int = 3):
    """Return even ids dated January 1 and odd ids dated January 2 in `num_partitions` partitions."""
    date_expr = "date_add(DATE'2024-01-01', int(id % 2)) AS scrape_date"
    return spark.range(start, stop, 1, num_partitions).selectExpr("id", date_expr)


def test_load_can_be_retried_after_compaction(spark, any_outputs):
    table = any_outputs.table("history")
    sinks.append_daily_snapshot(numbers(spark, 0, 12), table, "morning")
    sinks.append_daily_snapshot(numbers(spark, 12, 24), table, "evening")
    with unreadable(get_table_path(table).glob("scrape_date=2024-01-02/*.parquet")):
        file_groups = compact_files(spark, table, [at(1).date()])
    assert [(len(group.files), group.into) for group in file_groups] == [(3, 1)] * 2
    assert [len(compact_files(spark, table)) for _ in range(2)] == [2, 0]
    assert len(list(get_table_path(table).rglob("*.parquet"))) == 4
    assert_rows(table.read(SCHEMA), collect_sorted_rows(numbers(spark, 0, 24)))

    sinks.append_daily_snapshot(numbers(spark, 12, 13), table, "evening")
    assert_rows(
        read_with_duckdb(table, SCHEMA), collect_sorted_rows(numbers(spark, 0, 13))
    )


def test_compaction_preserves_columns_and_partition_names_of_external_files(
    spark, tmp_path
):
    partition_dir = tmp_path / "book" / "shop=007"
    spark.range(2, 20_000, 1, 1).write.parquet(str(partition_dir))
    large_files = list(partition_dir.glob("*.parquet"))
    spark.range(0, 1, 1, 1).write.parquet(str(partition_dir), "append")
    spark.range(1, 2, 1, 1).selectExpr("id", "'new' AS note").write.parquet(
        str(partition_dir), "append"
    )
    with unreadable(large_files):
        assert (
            len(compact_files(spark, str(partition_dir.parent), file_bytes=20_000)) == 1
        )
    assert len(list(partition_dir.glob("*.parquet"))) == 2
    compacted_df = spark.read.parquet(str(partition_dir), mergeSchema=True)
    assert_rows(compacted_df.groupBy("note").count(), [(None, 19_999), ("new", 1)])


def test_failed_or_killed_compaction_loses_no_rows(spark, outputs, killed):
    table = outputs.table("book")
    assert compact_files(spark, table) == []
    sinks.append_table(numbers(spark, 0, 12), table)
    mtimes_before = get_file_mtimes(table.path)
    with until_broken():
        compact_files(spark, with_failing_writes(table))
    assert get_file_mtimes(table.path) == mtimes_before

    assert killed(lambda: compact_files(spark, table), 2)
    assert compact_files(spark, table) == []
    assert_rows(
        read_with_duckdb(table, SCHEMA), collect_sorted_rows(numbers(spark, 0, 12))
    )


def test_compaction_rejects_table_with_transaction_log(spark, outputs):
    table = outputs.table("book")
    sinks.append_table(numbers(spark, 0, 12), table)
    (get_table_path(table) / "_delta_log").mkdir()
    with pytest.raises(IncompatibleSchemaError, match="_delta_log"):
        compact_files(spark, table)


def test_run_can_resume_from_compacted_log(spark, outputs):
    for stage in ("listings", "candidates"):
        outputs.log.run_stage(stage, lambda: 1)
    events = collect_sorted_rows(outputs.log.events())
    assert compact_files(spark, outputs.log.table)
    assert_rows(outputs.log.events(), events)
    assert outputs.log.finished(["listings", "report"]) == {"listings"}


def test_partially_expired_partition_is_not_double_counted(spark, tables, outputs):
    history = outputs.table("history")
    archive = outputs.table("archive")
    df = Inputs(
        spark, tables(listing_history=[sighting(scraped_at=at(8)), sighting()])
    ).history
    for _ in range(2):
        sinks.append_table(df, history, ["scrape_date"])

    class FailingRetireTable(type(history)):
        def retire(self, files):
            raise OSError("stuck")

    with pytest.raises(OSError, match="stuck"):
        retention.expire_days(
            spark, FailingRetireTable(spark, history.path), archive, 1
        )
    assert len(compact_files(spark, history)) == 1
    retention.expire_days(spark, history, archive, 1)
    summaries = retention.read_summaries_by_tier(spark, history, archive)
    assert_rows(summaries.select("tier", "sightings"), [("archive", 2), ("live", 2)])
