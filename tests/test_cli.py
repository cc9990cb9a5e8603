"""Tests for the command-line interface."""

import json

import pytest

from shelfwatch import cli
from shelfwatch.plans.price_book.job import TABLE
from shelfwatch.queries import QUERIES
from shelfwatch.sources.schemas import PRICE_BOOK
from tests.builders import (
    at,
    page_body,
    search_body,
    shop_item,
    showcase_body,
    sighting,
    write_table,
)
from tests.compare import assert_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_all_queries(capsys):
    cli.main(["list"])
    query_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert query_names == list(QUERIES)


def test_query_result_is_written_under_query_name(spark, odd_folder, outputs):
    io_args = ["--input", odd_folder, "--output", outputs.folder]
    cli.main(["query", "current_period", *io_args, "--as-of", "2024-01-02"])
    output_df = spark.read.parquet(outputs.path("current_period"))
    assert_rows(
        output_df.selectExpr("string(date_key)").distinct(), zip(["2024-01-02"])
    )


def test_loads_rules_from_json_file(tables, outputs, tmp_path):
    folder = tables(
        tracked_shops=[("s", "Toko")],
        showcase_responses=[(at(6), "s", showcase_body())],
        shop_page_responses=[
            (at(6), "s", "etalase", 1, page_body(shop_item("1"), last=True))
        ],
    )
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps({"channel": "bazaar", "service_cities": ["Bogor"]})
    )
    cli.main(
        [
            "price-book",
            "--input",
            folder,
            "--output",
            outputs.folder,
            "--rules",
            str(rules_path),
        ]
    )
    assert_rows(outputs.read(TABLE, PRICE_BOOK).select("web"), zip(["bazaar"]))


def test_load_runs_and_expire_support_catalog_history_table(
    spark, tables, outputs, named_outputs, capsys
):
    searches = [(at(day), 1, "mie", search_body([{"id": day}])) for day in (2, 15)]
    history_args = ["--history", f"table:{named_outputs.table('history')}"]
    io_args = ["--input", tables(search_responses=searches), "--output", outputs.folder]
    cli.main(["load-runs", *io_args, *history_args])
    cli.main(
        [
            "expire",
            *history_args,
            "--archive",
            outputs.path("archive"),
            "--keep-days",
            "7",
        ]
    )
    assert capsys.readouterr().out == "archived 2024-01-02\n"
    assert_rows(named_outputs.read("history", {"listing_id": "string"}), zip(["15"]))
    assert_rows(
        spark.read.parquet(outputs.path("archive")).select("listing_id"), zip(["2"])
    )


def test_price_check_requires_as_of_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["price-check", "--input", "in", "--output", "out"])
    assert "--as-of" in capsys.readouterr().err


def test_query_rejects_unsupported_option():
    with pytest.raises(SystemExit, match="listing_churn does not take --as-of"):
        cli.main(["query", "listing_churn", "--input", "in", "--as-of", "2024-01-02"])


def test_maintenance_commands_print_results(tables, outputs, capsys):
    outputs.log.run_stage("listings", lambda: 4711)
    cli.main(["compact", "--table", outputs.path("run_log")])
    cli.main(["status", "--output", outputs.folder])
    folder = tables(listing_history=[sighting(), sighting(), sighting(price="Rp1")])
    cli.main(["corrections", "--input", folder, "--output", outputs.folder])
    compact_line, *status_lines, corrections_line = capsys.readouterr().out.splitlines()
    assert (compact_line, corrections_line) == (
        "merged 2 files in 1 groups",
        "2 rows differ",
    )
    assert any(outputs.log.run_id in line and " 4711|" in line for line in status_lines)
