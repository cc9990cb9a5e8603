"""Tests that audits block invalid writes to both path-based and catalog tables."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfwatch import Rules
from shelfwatch.plans.assortment.job import run_assortment
from shelfwatch.plans.price_book import job as price_book
from shelfwatch.plans.price_check import job as price_check
from shelfwatch.plans.rehearsal import stopped_before_logging
from shelfwatch.sources import sinks
from shelfwatch.sources.audit import AuditError, audit
from shelfwatch.sources.schemas import RUN_LOG
from shelfwatch.sources.tables import Inputs
from tests.builders import (
    at,
    detail_body,
    get_file_mtimes,
    get_table_path,
    make_df,
    page_body,
    search_body,
    shop_item,
    showcase_body,
    unreadable,
)
from tests.compare import assert_rows, read_with_duckdb

MONDAY, TUESDAY = at(1).date(), at(2).date()
NON_EMPTY_CHECK = "count(*) > 0"
SUM_NOT_DECREASED_CHECK = "sum(value) >= (SELECT sum(value) FROM replaced)"
WRITE_OPERATIONS = {
    "replace": sinks.replace_table,
    "retry": lambda df, table: sinks.append_daily_snapshot(df, table, "a"),
    "replace days": sinks.replace_days,
}


def values(spark, *numbers, day=MONDAY):
    return make_df(
        spark, "value long, scrape_date date", [(number, day) for number in numbers]
    )


def assert_values(table, *numbers) -> None:
    assert_rows(read_with_duckdb(table, ["value"]), zip(numbers))


def test_audit_reports_all_failed_checks_and_treats_null_as_passing(spark):
    df = values(spark, 11, 11, None)
    failing_checks = [
        "count(DISTINCT value) = count(value)",
        "count_if(value IS NULL) = 0",
    ]
    passing_checks = [
        NON_EMPTY_CHECK,
        SUM_NOT_DECREASED_CHECK,
        "bool_and(string(value) RLIKE '^1{2}$')",
    ]
    with pytest.raises(AuditError) as exc_info:
        audit("table", passing_checks + failing_checks, df, df.limit(0))
    assert exc_info.value.unmet == failing_checks


def test_audit_requires_list_of_aggregate_conditions(spark):
    df = values(spark, 1, -1)
    with pytest.raises(AnalysisException):
        audit("table", ["value > 0"], df, df)
    with pytest.raises(TypeError, match="list of conditions"):
        audit("table", NON_EMPTY_CHECK, df, df)


@pytest.mark.parametrize("write", WRITE_OPERATIONS.values(), ids=WRITE_OPERATIONS)
def test_failed_audit_leaves_files_unchanged_and_allows_next_write(
    spark, any_outputs, write
):
    table = any_outputs.audited(
        {"table": [NON_EMPTY_CHECK, SUM_NOT_DECREASED_CHECK]}
    ).table("table")
    write(values(spark, 1, 2), table)
    mtimes_before = get_file_mtimes(get_table_path(table).parent)
    for df, failing_check in [
        (values(spark), NON_EMPTY_CHECK),
        (values(spark, 2), SUM_NOT_DECREASED_CHECK),
    ]:
        with pytest.raises(AuditError) as exc_info:
            write(df, table)
        assert exc_info.value.unmet == [failing_check]
    assert get_file_mtimes(get_table_path(table).parent) == mtimes_before
    assert write(values(spark, 3), table) == 1
    assert_values(table, 3)


def test_audit_reads_only_replaced_partitions(spark, outputs):
    table = replace(outputs.table("table"), audits=[SUM_NOT_DECREASED_CHECK])
    sinks.replace_days(values(spark, 9).union(values(spark, 1, day=TUESDAY)), table)
    with unreadable(get_table_path(table).glob(f"*={MONDAY}/*.parquet")):
        sinks.replace_days(values(spark, 2, day=TUESDAY), table)
    assert_values(table, 9, 2)


def test_audit_excludes_retained_rows_in_rewritten_files(spark, any_outputs):
    table = any_outputs.table("table")
    sinks.append_daily_snapshot(values(spark, 1, 100).coalesce(1), table)
    audited_table = replace(
        table, audits=["sum(value) = 2", "(SELECT sum(value) FROM replaced) = 1"]
    )
    with pytest.raises(AuditError):
        audited_table.replace_rows(values(spark, 3), F.col("value") == 1, [MONDAY])
    audited_table.replace_rows(values(spark, 2), F.col("value") == 1, [MONDAY])
    assert_values(table, 2, 100)


def test_failed_audit_on_schema_change_preserves_catalog_table(spark, named_outputs):
    outputs = named_outputs.audited({"report": [SUM_NOT_DECREASED_CHECK]})
    outputs.replace("report", values(spark, 5))
    with pytest.raises(AuditError):
        outputs.replace("report", values(spark, 4).drop("scrape_date"))
    database = named_outputs.folder.prefix.rstrip(".")
    assert [table.name for table in spark.catalog.listTables(database)] == ["report"]
    assert_values(outputs.table("report"), 5)


def test_audit_preserves_last_valid_report_when_stock_is_unparseable(
    spark, tables, outputs
):
    name = "Mirasa Goreng 85g"
    url = "shop/mie?s"
    stock_by_run = {at(14): 99, at(15): "banyak"}
    search_response = search_body(
        [{"url": url, "name": name, "price": "2400", "shop": {"city": ""}}]
    )
    folder = tables(
        own_products=[(1, name, "Mirasa", "SOURCE", "Makanan")],
        product_priorities=[(1, MONDAY, "A")],
        product_costs=[(1, run_at.date(), Decimal(3000)) for run_at in stock_by_run],
        search_responses=[
            (run_at, 1, name.lower(), search_response) for run_at in stock_by_run
        ],
        detail_responses=[
            (run_at, url, detail_body((name, 2400, stock_by_run[run_at])))
            for run_at in stock_by_run
        ],
    )
    rules = Rules(audits={"report": [NON_EMPTY_CHECK]})
    price_check.run_price_check(spark, folder, outputs.folder, at(14).date(), rules)
    with pytest.raises(AuditError):
        price_check.run_price_check(spark, folder, outputs.folder, at(15).date(), rules)
    assert_rows(
        price_check.stored(outputs, "report").select("scraped_at"), zip([at(14)])
    )
    errors = outputs.read("run_log", RUN_LOG).filter("status = 'error'")
    assert_rows(
        errors.select("stage", F.col("detail").endswith(NON_EMPTY_CHECK)),
        [("report", True)],
    )
    assert price_check.run_price_check(
        spark, folder, outputs.folder, at(15).date()
    ).isEmpty()


def test_audit_blocks_empty_assortment(spark, empty_folder, outputs):
    rules = Rules(audits={"category_listings": [NON_EMPTY_CHECK]})
    with pytest.raises(AuditError):
        run_assortment(spark, empty_folder, outputs.folder, MONDAY, rules)
    assert not outputs.has("category_listings")


def test_full_price_book_is_audited_before_feeds_are_published(spark, tables, outputs):
    def write_inputs(*listing_ids: str) -> str:
        page = page_body(*map(shop_item, listing_ids), last=True)
        return tables(
            tracked_shops=[("s", "Toko")],
            showcase_responses=[(at(1), "s", showcase_body())],
            shop_page_responses=[(at(1), "s", "etalase", 1, page)],
        )

    rules = Rules(
        audits={
            "price_book": [
                NON_EMPTY_CHECK,
                "count(*) >= (SELECT count(*) FROM replaced)",
            ]
        }
    )
    full_input_folder = write_inputs("1", "2")
    first_run_outputs = price_book.get_price_book_outputs(spark, outputs.folder, MONDAY)
    with stopped_before_logging(first_run_outputs, F.col("status") == "finish"):
        price_book.load_shops(
            Inputs(spark, full_input_folder), first_run_outputs, MONDAY, rules
        )
    price_book.run_price_book(spark, full_input_folder, outputs.folder, MONDAY, rules)
    with pytest.raises(AuditError, match="replaced"):
        price_book.run_price_book(
            spark, write_inputs("1"), outputs.folder, MONDAY, rules, anew=True
        )
    for table in ("price_book", "shop_price_days"):
        assert read_with_duckdb(outputs.table(table), ["source"]).num_rows == 2
