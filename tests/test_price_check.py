"""End-to-end and recovery tests for the daily price check, using a hand-calculated example."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwatch import DEFAULT_RULES
from shelfwatch.plans.price_check import job, outcomes, queries, restart, restatement
from shelfwatch.plans.rehearsal import WRITE_FAILURE_MESSAGE
from shelfwatch.sources import sinks
from shelfwatch.sources.named_table import NamedTables
from shelfwatch.sources.schemas import CANDIDATES, INPUT_TABLES, REJECTS, RUN_LOG
from shelfwatch.sources.tables import Inputs
from tests.builders import (
    at,
    detail_body,
    get_file_mtimes,
    get_table_path,
    search_body,
    sighting,
    unreadable,
    write_table,
)
from tests.compare import assert_rows, read_with_duckdb, collect_sorted_rows

DAY = date(2024, 1, 15)
PRODUCT = (1, "Mirasaa Goreng 85g", "Mirasaa", "SOURCE", "Makanan")
SEARCH_RESULTS = {
    "shop/shortlisted?s": ("Mirasaa Goreng 85g", "Rp2.400", "Depok"),
    "shop/no-parameters": ("Mirasaa Goreng 85g isi 5", "Rp2.500", ""),
    "shop/less-similar?s": ("Mirasaa Soto 85g", "Rp2.400", "Bogor"),
    "shop/exact-tenth?s": ("Mirasaa Goreng 85g", "Rp2.700", "Depok"),
    "shop/other-brand?s": ("Lezato Goreng 85g", "Rp2.400", "Depok"),
    "shop/other-thing?s": ("Sabun Cair 85g", "Rp2.400", "Depok"),
    "shop/other-size?s": ("Mirasaa Goreng 120g", "Rp2.400", "Depok"),
    "shop/at-cost?s": ("Mirasaa Goreng 85g", "Rp3.000", "Depok"),
    "shop/dear-pack?s": ("Mirasaa Goreng 85g isi 5", "Rp12.000", "Depok"),
    "shop/far-away?s": ("Mirasaa Goreng 85g", "Rp2.400", "Surabaya"),
    "shop/price-range?s": ("Mirasaa Goreng 85g", "Rp1 - Rp2", "Depok"),
    "shop/empty-pack?s": ("Mirasaa Goreng 85g isi 0", "Rp2.400", "Depok"),
}
VARIANTS = (
    ("Mirasaa Goreng 85g - Pedas", 2400, 51),
    ("Sambal", 1500, 80),
    ("Mirasaa Goreng 85g - Jumbo", 2900, 99),
    ("Mirasaa Goreng 85g - Mini", 2000, 50),
    ("Mirasaa Goreng 85g - Grosir", "tanya", 99),
)


@pytest.fixture
def example(tables):
    """Return a factory that writes the example input tables with one run per given timestamp."""
    listings = [
        {
            "url": url,
            "name": name,
            "price": price,
            "shop": {"city": city},
            "badges": [{"show": True}],
        }
        for url, (name, price, city) in SEARCH_RESULTS.items()
    ]
    searches = [
        (1, "mirasaa goreng 85g", search_body(listings)),
        (1, "unplanned", search_body(listings)),
    ]
    # The HTML response is synthetic.
    details = [
        ("shop/shortlisted?s", detail_body(VARIANTS[0], *VARIANTS)),
        ("shop/x?s", "<html>"),
    ]
    return lambda *runs: tables(
        own_products=[PRODUCT],
        product_priorities=[(1, date(2024, 1, 1), "A")],
        product_costs=[(1, run.date(), Decimal(3000)) for run in runs],
        listing_history=[sighting(scraped_at=at(14))] * 2,
        search_responses=[
            (run, *response) for run in runs for response in searches * 2
        ],
        detail_responses=[(run, *response) for run in runs for response in details * 2],
    )


def row_counts(outputs) -> list[int]:
    return [job.stored(outputs, table).count() for table in job.TABLE_SCHEMAS]


def get_events_by_attempt(outputs) -> list[list[str]]:
    """Return the stage events for each attempt, ordered by log time."""
    events = {}
    for event in outputs.read("run_log", RUN_LOG).orderBy("logged_at").collect():
        if event.stage in job.STAGES:
            events.setdefault(event.attempt, []).append(f"{event.stage} {event.status}")
    return list(events.values())


FULL_RUN_EVENTS = [
    f"{stage} {status}" for stage in job.STAGES for status in ("start", "finish")
]


def test_price_check_end_to_end(spark, example, outputs, monkeypatch):
    monkeypatch.setattr("shelfwatch.sources.storage.SMALL_TABLE_BYTES", 0)
    folder = example(at(15))
    mtimes_before = get_file_mtimes(folder)
    report = job.run_price_check(spark, folder, outputs.folder, DAY)

    assert_rows(
        report.select("name", "pareto_tag", "perc_cheaper", "similarity"),
        [("Mirasaa Goreng 85g - Pedas", "A", 0.2, 68), ("Sambal", "A", 0.5, 0)],
    )
    assert_rows(
        job.stored(outputs, "candidates").select(
            "url", "similarity", "pack_count", "perc_cheaper"
        ),
        [
            ("shop/shortlisted?s", 99, 1, 0.2),
            ("shop/no-parameters", 78, 5, 5 / 6),
            ("shop/less-similar?s", 45, 1, 0.2),
            ("shop/exact-tenth?s", 99, 1, 0.1),
        ],
    )
    assert row_counts(outputs) == [14, 4, 4, 2]
    badge_counts = (
        job.stored(outputs, "listings").groupBy("scrape_date", "badges").count()
    )
    assert_rows(
        badge_counts, [(date(2024, 1, 14), None, 2), (DAY, '[{"show":true}]', 12)]
    )
    rejects = outputs.read("rejects", REJECTS).collect()
    assert sorted(
        (row.stage, row.reason, json.loads(row.record)["url"]) for row in rejects
    ) == [
        ("candidates", "empty_pack", "shop/empty-pack?s"),
        ("candidates", "unreadable_price", "shop/price-range?s"),
        ("detail_requests", "url_without_parameters", "shop/no-parameters"),
        ("stock_offers", "malformed", "shop/x?s"),
        ("stock_offers", "unreadable_price", "shop/shortlisted?s"),
    ]
    assert get_events_by_attempt(outputs) == [FULL_RUN_EVENTS]
    finish_log = (
        outputs.read("run_log", RUN_LOG)
        .filter("status = 'finish'")
        .orderBy("logged_at")
    )
    assert [event.row_count for event in finish_log.collect()] == [2, 1, 12, 4, 1, 4, 2]
    assert get_file_mtimes(folder) == mtimes_before


@pytest.mark.parametrize("stage", ["listings", "stock_offers"])
def test_interrupted_run_resumes_and_completed_run_is_noop(
    spark, example, outputs, stage
):
    folder = example(at(15))
    stop_index = FULL_RUN_EVENTS.index(f"{stage} start")
    restart.run_until_written(spark, folder, outputs.folder, DAY, stage)
    assert not job.stored(outputs, stage).isEmpty()
    assert job.stored(outputs, "report").isEmpty()

    job.run_price_check(spark, folder, outputs.folder, DAY)
    assert row_counts(outputs) == [14, 4, 4, 2]
    assert get_events_by_attempt(outputs) == [
        FULL_RUN_EVENTS[: stop_index + 1],
        FULL_RUN_EVENTS[stop_index:],
    ]

    mtimes_before = get_file_mtimes(outputs.folder)
    job.run_price_check(spark, folder, outputs.folder, DAY)
    assert get_file_mtimes(outputs.folder) == mtimes_before


def test_rerun_overwrites_same_day_and_next_day_appends(spark, example, outputs):
    job.run_price_check(spark, example(at(15)), outputs.folder, DAY)
    folder = example(at(15), at(15, 18), at(16))
    job.run_price_check(spark, folder, outputs.folder, DAY, run_id="evening")
    assert row_counts(outputs) == [26, 8, 8, 4]

    stricter_rules = replace(DEFAULT_RULES, ample_stock=60)
    report = job.run_price_check(
        spark, folder, outputs.folder, date(2024, 1, 16), stricter_rules
    )
    assert row_counts(outputs) == [38, 4, 12, 1]
    assert collect_sorted_rows(report.select("name", "scraped_at")) == [
        ("Sambal", at(16))
    ]

    with pytest.raises(ValueError, match="2024-01-16 is already loaded"):
        job.run_price_check(spark, folder, outputs.folder, DAY, run_id="too late")


def test_stage_failure_is_logged_and_skips_downstream_stages(
    spark, example, outputs, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(job, "replace_candidates", fail)
    with pytest.raises(OSError, match="disk full"):
        job.run_price_check(spark, example(at(15)), outputs.folder, DAY)
    assert get_events_by_attempt(outputs) == [
        [*FULL_RUN_EVENTS[:5], "candidates error"]
    ]
    error = outputs.read("run_log", RUN_LOG).filter("status = 'error'").first()
    assert error.detail == "OSError: disk full"


def test_cost_comparison_rounds_to_nearest_rupiah_and_matches_on_date(spark, tables):
    costs = [
        (1, DAY, Decimal(cost)) for cost in ("2999.40", "2999.50", "2999.50", "3100")
    ]
    folder = tables(
        listing_history=[sighting(price="Rp2.999"), sighting(product_id=2)],
        product_costs=[*costs, (2, date(2024, 1, 14), Decimal(9000))],
    )
    below_cost = queries.below_cost_listings(spark, folder)
    assert_rows(
        below_cost.select("product_id", "cogs"),
        [(1, Decimal("2999.50")), (1, Decimal(3100))],
    )


def test_latest_date_is_determined_before_filtering(spark, tables):
    folder = tables(
        listing_history=[sighting(), sighting(city="Surabaya", scraped_at=at(16, 0))],
        product_costs=[(1, DAY, Decimal(3000))],
    )
    assert queries.below_cost_listings(spark, folder).isEmpty()


def change(folder: str, **tables: list) -> None:
    for table, rows in tables.items():
        write_table(Path(folder, f"{table}.parquet"), table, rows)


def test_rerun_after_cost_correction_removes_stale_results(spark, example, outputs):
    folder = example(at(15))
    job.run_price_check(spark, folder, outputs.folder, DAY)
    change(folder, product_costs=[(1, DAY, Decimal(2000))])
    assert job.run_price_check(
        spark, folder, outputs.folder, DAY, run_id="corrected"
    ).isEmpty()
    assert row_counts(outputs) == [14, 0, 0, 0]


def test_backfill_after_correction_matches_fresh_backfill(spark, tables, outputs):
    costs = [(1, at(day).date(), Decimal(3000)) for day in (14, 15)]
    folder = tables(
        listing_history=[sighting(scraped_at=at(14)), sighting()], product_costs=costs
    )
    assert queries.candidates_backfill(spark, folder, outputs.folder).count() == 2
    change(folder, product_costs=[costs[0], (1, DAY, Decimal(2000))])
    rerun_df = queries.candidates_backfill(spark, folder, outputs.folder)
    assert_rows(rerun_df.select("scrape_date"), zip([at(14).date()]))
    assert_rows(
        read_with_duckdb(outputs.table(restatement.TABLE), CANDIDATES),
        collect_sorted_rows(rerun_df),
    )


def test_restatement_rewrites_only_affected_partitions_and_returns_diff(
    spark, tables, outputs
):
    history = [sighting(scraped_at=at(day), url="u") for day in (13, 14, 15)]
    costs = [(1, at(day).date(), Decimal(3000)) for day in (13, 14, 15)]
    late_rows = [sighting(scraped_at=at(15, 9), url=url) for url in ("u", None)]
    initial, corrected, changes = (
        Inputs(spark, tables(listing_history=listings, product_costs=cost_rows))
        for listings, cost_rows in (
            (history, costs),
            (history + late_rows, costs[1:]),
            (late_rows, costs[:1]),
        )
    )
    restatement.backfill(initial.history, initial.costs, initial, outputs)
    unaffected_partition = f"{outputs.path(restatement.TABLE)}/scrape_date=2024-01-14"
    mtimes_before = get_file_mtimes(unaffected_partition)

    def restate():
        input_dfs = (corrected.history, corrected.costs, changes.history, changes.costs)
        return restatement.restate(*input_dfs, corrected, outputs)

    assert_rows(
        restate().selectExpr(
            "day(scrape_date)", "url", "rows_before", "rows_after", "change_type"
        ),
        [
            (13, "u", 1, 0, "withdrawn"),
            (15, "u", 1, 2, "recounted"),
            (15, None, 0, 1, "new"),
        ],
    )
    assert restate().isEmpty()
    expected = queries.candidates_backfill(spark, corrected.folder)
    assert_rows(
        outputs.read(restatement.TABLE, CANDIDATES), collect_sorted_rows(expected)
    )
    assert get_file_mtimes(unaffected_partition) == mtimes_before


def test_custom_rules_apply_to_detail_requests_and_report(spark, example, outputs):
    folder = example(at(15))
    rules = queries.EXTENDED_RULES
    inputs = Inputs(spark, folder)
    daily_outputs = job.get_daily_outputs(spark, outputs.folder, DAY)
    change(folder, detail_responses=[])
    requests = queries.daily_detail_requests(spark, folder, DAY, rules, outputs.folder)
    urls = ["shop/exact-tenth?s", "shop/less-similar?s", "shop/shortlisted?s"]
    assert_rows(
        requests.select("url", "outcome", "is_due"),
        [(u, "missing", True) for u in urls],
    )

    bodies = [detail_body(("Mie", 2700, 21)), detail_body(("Mie", 2400, 21)), ""]
    change(
        folder,
        detail_responses=[(at(15), *response) for response in zip(urls, bodies)] * 2,
    )
    report = job.run_price_check(spark, folder, outputs.folder, DAY, rules)
    assert_rows(report.select("url"), zip(urls[:2]))
    status = outcomes.get_detail_request_status(inputs, daily_outputs, DAY).select(
        "responses", "outcome"
    )
    assert_rows(status, [(1, "offers"), (1, "offers"), (1, "unusable")])
    product_outcomes = outcomes.get_product_outcomes(inputs, daily_outputs, DAY, rules)
    assert_rows(product_outcomes, [(1, 12, 4, 3, 1, 2, 2, 2400, urls[1])])


def test_next_run_ingests_late_arriving_history_rows(spark, example, outputs):
    folder = example(at(15), at(16))
    initial_rows = [sighting(scraped_at=at(day)) for day in (11, 12, 13)]
    change(folder, listing_history=initial_rows)
    job.run_price_check(spark, folder, outputs.folder, DAY, until="listings")
    mtimes_before = get_file_mtimes(outputs.path("listings/scrape_date=2024-01-12"))
    change(folder, listing_history=[*initial_rows[1:], initial_rows[2], sighting()])
    listings = job.run_price_check(
        spark, folder, outputs.folder, at(16).date(), until="listings"
    )
    daily_counts = listings.selectExpr("day(scrape_date) AS day").groupBy("day").count()
    assert_rows(daily_counts, [(12, 1), (13, 2), (15, 13), (16, 12)])
    assert (
        get_file_mtimes(outputs.path("listings/scrape_date=2024-01-12"))
        == mtimes_before
    )


def test_catch_up_and_rerun_with_named_tables(spark, example, named_outputs):
    file_inputs = Inputs(spark, example(at(15), at(16)))
    database = named_outputs.folder
    inputs = NamedTables(
        f"{database.prefix}in_", {"product_costs": f"{database.prefix}ledger"}
    )
    for table in INPUT_TABLES:
        file_inputs.table(table).write.saveAsTable(inputs.name(table))
    job.catch_up(spark, inputs, database, [at(16).date(), DAY, DAY])

    def get_counts():
        daily_counts = outcomes.compute_daily_counts(named_outputs)
        return daily_counts.selectExpr(
            "table_name", "day(scrape_date)", "row_count", "urls"
        )

    unchanged_counts = [
        ("listings", 14, 2, 1),
        ("listings", 15, 12, 12),
        ("listings", 16, 12, 12),
    ]
    unchanged_counts.append(("stock_offers", 15, 4, 1))
    latest_counts = [
        ("candidates", 16, 4, 4),
        ("stock_offers", 16, 4, 1),
        ("report", 16, 2, 1),
    ]
    assert_rows(get_counts(), unchanged_counts + latest_counts)
    assert spark.table(database.name("report")).count() == 2
    assert spark.table(database.name("rejects")).count() == 10
    assert get_events_by_attempt(named_outputs) == [FULL_RUN_EVENTS] * 2

    spark.sql(
        f"INSERT OVERWRITE {inputs.name('product_costs')} VALUES (1, DATE'2024-01-16', 2000)"
    )
    job.run_price_check(spark, inputs, database, at(16).date(), run_id="corrected")
    assert_rows(get_counts(), [*unchanged_counts, ("report", 15, 2, 1)])


def test_named_and_path_based_tables_produce_same_counts(spark, odd_folder, outputs):
    job.catch_up(
        spark, odd_folder, outputs.folder, [at(day).date() for day in (13, 14, 15)]
    )
    named_table_counts = queries.named_tables_catch_up(spark, odd_folder)
    assert_rows(
        named_table_counts, collect_sorted_rows(outcomes.compute_daily_counts(outputs))
    )


def test_failed_writes_preserve_last_good_candidates_and_report(
    spark, example, any_outputs
):
    folder = example(at(15), at(16), at(16, 9))
    actual = queries.last_good_report(spark, folder, at(16).date(), any_outputs.folder)
    candidates = {1: (15, 4), 2: (15, 4), 3: (16, 8), 4: (16, 8)}
    report = {1: (15, 2), 2: (15, 2), 3: (15, 2), 4: (16, 4)}
    assert_rows(
        actual.withColumn("scrape_date", F.day("scrape_date")),
        [
            (attempt, "candidates", 1, *state, 4, 2400)
            for attempt, state in candidates.items()
        ]
        + [
            (attempt, "report", 1, *state, 1, 1500) for attempt, state in report.items()
        ],
    )
    assert row_counts(any_outputs) == [38, 8, 12, 4]
    assert get_events_by_attempt(any_outputs)[1:] == [
        [*FULL_RUN_EVENTS[:5], "candidates error"],
        [*FULL_RUN_EVENTS[4:11], "report error"],
        FULL_RUN_EVENTS[10:],
    ]
    errors = any_outputs.read("run_log", RUN_LOG).filter("status = 'error'").collect()
    assert [WRITE_FAILURE_MESSAGE in error.detail for error in errors] == [True, True]


def test_daily_run_skips_unchanged_partitions_of_named_history_table(
    spark, example, named_outputs
):
    file_inputs = Inputs(spark, example(at(15), at(16)))
    database = named_outputs.folder
    change(
        file_inputs.folder,
        listing_history=[sighting(scraped_at=at(day)) for day in (11, 12, 13)],
    )
    inputs = Inputs(spark, NamedTables(f"{database.prefix}in_"))
    for table in INPUT_TABLES.keys() - {"listing_history"}:
        file_inputs.register(table, inputs.folder.name(table))
    history = inputs.stored("listing_history")
    file_inputs.history.write.partitionBy("scrape_date").saveAsTable(history.name)
    job.run_price_check(spark, inputs.folder, database, DAY, until="listings")

    corrected = file_inputs.snapshot(at(13).date()).withColumn("price", F.lit("Rp9"))
    sinks.replace_days(corrected, history, days=[at(11).date()])
    with unreadable(
        get_table_path(history).parent.glob("*/scrape_date=2024-01-12/*.parquet")
    ):
        job.run_price_check(
            spark, inputs.folder, database, at(16).date(), until="listings"
        )
    copied = job.stored(named_outputs, "listings").filter(F.col("scrape_date") < DAY)
    assert_rows(
        copied.select(F.day("scrape_date"), "price"), [(12, "Rp2.400"), (13, "Rp9")]
    )
