"""Tests for publishing all three jobs: reloads, external readers and job failures."""

import threading
from datetime import date

import pytest

from shelfwatch.expected import load_expected_sql
from shelfwatch.plans.assortment.queries import ASSORTMENT_OVERVIEW_COLUMNS
from shelfwatch.plans.price_check import job as price_check
from shelfwatch.plans.publishing import job, queries
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.schemas import PRICE_BOOK, RUN_LOG
from shelfwatch.sources.tables import Inputs
from tests.builders import at, get_table_path, unreadable
from tests.compare import assert_rows, read_with_duckdb, collect_sorted_rows, run_sql

DAY = date(2024, 1, 15)


def test_reloaded_day_matches_fresh_run_for_external_readers(
    spark, odd_sample_folder, outputs
):
    folder = odd_sample_folder
    output_root = get_table_path(outputs.table("report")).parent
    job.publish_day(spark, folder, outputs.folder, DAY, cutoff=at(15, 12))
    scrape_times = read_with_duckdb(outputs.table("listings"), ["scraped_at"])[
        "scraped_at"
    ]
    assert at(15, 0) <= max(scrape_times.to_pylist()) < at(15, 12)
    partition_files = output_root.glob("[a-z]*/*_date=202[34]-*/*.parquet")
    other_partition_files = [
        file for file in partition_files if str(DAY) not in file.parent.name
    ]
    with unreadable(other_partition_files):
        job.publish_day(spark, folder, outputs.folder, DAY)

    fresh_outputs = Outputs(spark)
    price_check.run_price_check(spark, folder, fresh_outputs.folder, DAY)
    for table, schema in price_check.TABLE_SCHEMAS.items():
        expected = collect_sorted_rows(price_check.stored(fresh_outputs, table))
        assert_rows(read_with_duckdb(outputs.table(table), schema), expected)
    for table, columns, query_name in [
        ("category_listings", ASSORTMENT_OVERVIEW_COLUMNS, "category_assortment_load"),
        ("price_book", PRICE_BOOK, "shop_price_book_load"),
    ]:
        expected = collect_sorted_rows(run_sql(load_expected_sql(query_name), folder))
        assert_rows(read_with_duckdb(outputs.table(table), columns), expected)

    grouped = queries._compute_daily_counts_from_files(spark, outputs.folder).groupBy(
        "table_name"
    )
    assert dict(grouped.sum("row_count").collect()) == {
        name: read_with_duckdb(outputs.table(table), ["url"]).num_rows
        for name, (table, _, _) in queries._PUBLISHED_TABLES.items()
    }


def test_job_failure_is_isolated_and_leaves_backlog_for_next_run(
    spark, outputs, monkeypatch
):
    def assortment(inputs, location, as_of, rules):
        if as_of == DAY:
            raise OSError("disk full")
        return 2

    jobs = {
        "price_check": lambda *_: 1,
        "assortment": assortment,
        "price_book": lambda *_: 3,
    }
    monkeypatch.setattr(job, "JOBS", jobs)
    assert job.publish_day(spark, "in", outputs.folder, at(14).date()) == dict(
        zip(jobs, (1, 2, 3))
    )
    with pytest.raises(
        ExceptionGroup, match="not published for 2024-01-15: assortment"
    ):
        job.publish_day(spark, "in", outputs.folder, DAY)
    events = outputs.read("run_log", RUN_LOG).filter(
        "status != 'start' AND run_id LIKE '%15'"
    )
    assert_rows(
        events.select("stage", "detail"), zip(jobs, ("1", "OSError: disk full", "3"))
    )

    def get_backlog(name: str):
        return job._get_backlog(
            Inputs(spark, "in"), outputs.folder, name, at(16).date()
        )

    assert get_backlog("assortment") == Inputs(spark, "in", at(15, 0), at(16, 0))
    assert get_backlog("price_book") is None


def test_concurrent_jobs_preserve_all_rejects_and_events(
    spark, any_outputs, monkeypatch
):
    names = list(job.JOBS)
    barrier = threading.Barrier(len(names), timeout=60)

    def make_rejecting_job(name: str):
        def run_job(inputs, location, as_of, rules) -> int:
            barrier.wait()
            rejects = spark.range(2).selectExpr("id", "'empty' AS reason")
            return Outputs(spark, location, "load").reject(name, rejects)

        return run_job

    monkeypatch.setattr(job, "JOBS", {name: make_rejecting_job(name) for name in names})
    for _ in range(2):
        assert job.publish_day(spark, "in", any_outputs.folder, DAY) == dict.fromkeys(
            names, 2
        )
    assert_rows(any_outputs.read("rejects", {"stage": "string"}), zip(names * 2))
    events = [(name, status) for name in names for status in ("start", "finish")]
    assert_rows(
        any_outputs.read("run_log", RUN_LOG).select("stage", "status"), events * 2
    )
