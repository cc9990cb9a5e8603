"""Tests for rolling up expired daily history partitions into the weekly archive."""

from itertools import count

import pytest

from shelfwatch.plans.rehearsal import until_broken, with_failing_writes
from shelfwatch.sources import sinks
from shelfwatch.sources.stored_table import IncompatibleSchemaError
from shelfwatch.sources.tables import Inputs
from shelfwatch.upkeep.retention import (
    ARCHIVE_SCHEMA,
    expire_days,
    read_summaries_by_tier,
)
from tests.builders import at, get_table_path, sighting, unreadable
from tests.compare import assert_rows, read_with_duckdb


@pytest.fixture
def seen(spark, tables):
    """Return a factory that builds a history DataFrame from (day, listing ID, price) tuples."""

    def build_history(*rows):
        records = [
            sighting(scraped_at=at(day), listing_id=id_, price=p)
            for day, id_, p in rows
        ]
        return Inputs(spark, tables(listing_history=records)).history

    return build_history


def count_observations_by_tier(spark, history, archive) -> dict[str, int]:
    summaries = read_summaries_by_tier(spark, history, archive)
    return dict(summaries.groupBy("tier").sum("sightings").collect())


def test_expired_days_and_late_rows_are_merged_into_weekly_archive(
    spark, seen, any_outputs
):
    history = any_outputs.table("history")
    archive = any_outputs.table("archive")
    rows = [
        (7, None, "Rp0"),
        (7, None, "nan"),
        (8, "a", "Rp5"),
        (9, "a", "Rp3"),
        (9, "a", "Rp3"),
    ]
    sinks.append_daily_snapshot(
        seen(*rows, (10, "a", "Rp8"), (12, "a", "Rp0")), history
    )
    with unreadable(get_table_path(history).glob("scrape_date=2024-01-1*/*.parquet")):
        assert expire_days(spark, history, archive, 6) == []
        assert expire_days(spark, history, archive, 4) == [at(7).date(), at(8).date()]
        sinks.append_daily_snapshot(seen((8, "a", "Rp7")), history)
        with unreadable(
            get_table_path(archive).glob("week_start=2024-01-01/*.parquet")
        ):
            assert expire_days(spark, history, archive, 3) == [
                at(8).date(),
                at(9).date(),
            ]
            assert expire_days(spark, history, archive, 3) == []

    archived = [
        (at(1).date(), 1, None, 2, at(7), at(7), None, None),
        (at(8).date(), 1, "a", 4, at(8), at(9), 3, 7),
    ]
    live = ("live", at(8).date(), 1, "a", 2, at(10), at(12), 8, 8)
    summaries = read_summaries_by_tier(spark, history, archive)
    assert_rows(summaries, [*(("archive", *row) for row in archived), live])
    assert_rows(read_with_duckdb(archive, ARCHIVE_SCHEMA), archived)
    assert_rows(read_with_duckdb(history, ["scraped_at"]), zip([at(10), at(12)]))
    assert history.days() == [at(10).date(), at(12).date()]


def test_retry_after_crash_at_any_step_does_not_double_count(
    spark, seen, outputs, killed
):
    df = seen((1, "a", "Rp1"), (2, "a", "Rp2"), (9, "a", "Rp3"))
    for kill_step in count():
        history, archive = outputs.path(f"history{kill_step}"), outputs.path(
            f"archive{kill_step}"
        )
        sinks.append_daily_snapshot(df, history)
        was_killed = killed(lambda: expire_days(spark, history, archive, 7), kill_step)
        expire_days(spark, history, archive, 8 if kill_step % 2 else 7)
        assert count_observations_by_tier(spark, history, archive) == {
            "archive": 2,
            "live": 1,
        }
        if not was_killed:
            break
    assert kill_step >= 5


def test_partitions_are_not_dropped_until_archived(spark, seen, outputs):
    history = outputs.table("history")
    archive = outputs.table("archive")
    sinks.append_daily_snapshot(seen((1, "a", "Rp1"), (9, "a", "Rp3")), history)
    with until_broken():
        expire_days(spark, history, with_failing_writes(archive), 7)
    assert expire_days(spark, history, archive, 30) == []
    assert count_observations_by_tier(spark, history, archive) == {"live": 2}


def test_rejects_unpartitioned_history_and_invalid_keep_days(spark, seen, outputs):
    outputs.replace("history", seen((1, "a", "Rp1")))
    with pytest.raises(IncompatibleSchemaError):
        expire_days(spark, outputs.path("history"), outputs.path("archive"), 7)
    with pytest.raises(ValueError, match="keep_days"):
        expire_days(spark, outputs.path("history"), outputs.path("archive"), 0)
