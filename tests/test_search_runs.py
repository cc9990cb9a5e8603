"""Tests for loading search runs into an externally created history table."""

import pytest

from shelfwatch.plans.price_check.runs import load_search_runs
from shelfwatch.plans.rehearsal import until_broken, with_failing_writes
from shelfwatch.sources.named_table import NamedTable
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import SEARCH
from shelfwatch.sources.schemas import DAILY_HISTORY, REJECTS, RUN_LOG
from shelfwatch.sources.stored_table import IncompatibleSchemaError
from shelfwatch.sources.tables import Inputs
from tests.builders import (
    at,
    get_file_mtimes,
    get_table_path,
    search_body,
    sighting,
    unreadable,
)
from tests.compare import assert_rows, read_with_duckdb, collect_sorted_rows

EXISTING_ROWS = [(at(14), "old"), (at(15), "morning"), (at(15, 18), "evening")]


@pytest.fixture
def history(spark, tables):
    rows = [
        sighting(scraped_at=run_at, listing_id=id_) for run_at, id_ in EXISTING_ROWS
    ]
    return Inputs(spark, tables(listing_history=rows)).history


@pytest.fixture
def load(spark, tables, outputs):
    def load_runs(table, *results):
        searches = [
            (run_at, 1, "mie", search_body([{"id": id_}] * 2))
            for run_at, id_ in results
        ]
        inputs = Inputs(
            spark, tables(search_responses=[*searches * 2, (at(14), 2, "teh", "")])
        )
        run_outputs = Outputs(spark, outputs.folder, "runs")
        return load_search_runs(inputs.responses(SEARCH), table, run_outputs)

    return load_runs


def test_load_overwrites_only_matching_runs(
    spark, history, load, outputs, named_outputs
):
    table = named_outputs.table("theirs")
    history_with_note = history.selectExpr("'kept' AS note", "*")
    history_with_note.write.partitionBy("scrape_date").saveAsTable(table.name)
    schema = spark.table(table.name).schema
    with unreadable(get_table_path(table).glob("scrape_date=2024-01-14/*.parquet")):
        assert load(table, (at(15, 18), "first"), (at(16), "next")) == 4
        mtimes_before = get_file_mtimes(get_table_path(table))
        with until_broken():
            load(with_failing_writes(table), (at(15, 18), "lost"))
        assert get_file_mtimes(get_table_path(table)) == mtimes_before
        assert load(table, (at(15, 18), "again")) == 2

    actual = spark.table(table.name)
    loaded_rows = [(at(15, 18), "again", None), (at(16), "next", None)] * 2
    expected = [(*row, "kept") for row in EXISTING_ROWS[:2]] + loaded_rows
    assert_rows(actual.select("scraped_at", "listing_id", "note"), expected)
    assert_rows(read_with_duckdb(table, actual.columns), collect_sorted_rows(actual))
    assert actual.schema == schema
    events = (
        outputs.read("run_log", RUN_LOG)
        .filter("status != 'start'")
        .orderBy("logged_at")
    )
    assert [event.row_count or event.status for event in events.collect()] == [
        4,
        "error",
        2,
    ]
    assert_rows(outputs.read("rejects", REJECTS).select("reason"), zip(["empty"]))


def test_load_preserves_schema_of_path_based_table(spark, history, load, outputs):
    table = outputs.table("theirs")
    history.selectExpr("'kept' AS note", "*").write.partitionBy("scrape_date").parquet(
        table.path
    )
    schema = spark.read.parquet(table.path).schema
    with unreadable(get_table_path(table).glob("scrape_date=2024-01-14/*.parquet")):
        assert load(table.path, (at(15, 18), "again")) == 2

    actual = spark.read.parquet(table.path, mergeSchema=True)
    assert actual.schema == schema
    expected = [(*row, "kept") for row in EXISTING_ROWS[:2]] + [
        (at(15, 18), "again", None)
    ] * 2
    assert_rows(read_with_duckdb(table, ["scraped_at", "listing_id", "note"]), expected)


def test_missing_price_column_raises_without_modifying_table(
    history, load, outputs, any_outputs
):
    table = any_outputs.table("theirs")
    writer = history.drop("price").write.partitionBy("scrape_date")
    (writer.saveAsTable if isinstance(table, NamedTable) else writer.parquet)(
        str(table)
    )
    with pytest.raises(IncompatibleSchemaError, match="no column price"):
        load(table, (at(15), "new"))
    assert_rows(
        table.read(DAILY_HISTORY).select("scraped_at", "listing_id"), EXISTING_ROWS
    )
    assert_rows(
        outputs.read("run_log", RUN_LOG).select("status"), zip(["start", "error"])
    )
