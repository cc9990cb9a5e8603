"""Tests that exports, ingestion, reloads and upserts lose no data. Edge-case strings are synthetic."""

import csv
import json
import random
from datetime import date
from pathlib import Path

from shelfwatch.sources import sinks
from shelfwatch.sources.responses import SEARCH
from shelfwatch.sources.schemas import DAILY_HISTORY
from shelfwatch.sources.tables import Inputs
from shelfwatch.upkeep import history, landing, text_export
from tests.builders import at, get_file_mtimes, sighting
from tests.compare import assert_rows, collect_sorted_rows


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(5)
    tokens = [*",\"\\\n\r\t #'a\0﻿\xa0 🔥", '""', "\r\n", "\\N", "null", "nan"]
    random_texts = (
        "".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(400)
    )
    return [None, "", "long " * 20_000, *tokens, *random_texts]


def test_text_export_round_trips_losslessly(spark, tables, tmp_path):
    rows = [
        sighting(
            text,
            text,
            listing_id=text,
            price=text,
            scraped_at=at(index % 3, index / 7001),
        )
        for index, text in enumerate(make_edge_case_texts())
    ]
    rows += [
        sighting(shop=None, same_product=True),
        sighting(shop={}),
        sighting(shop={}),
    ]
    listings_df = Inputs(spark, tables(listing_history=rows)).history
    text_export.export_history(listings_df, str(tmp_path))
    assert_rows(
        text_export.read_export(spark, str(tmp_path)), collect_sorted_rows(listings_df)
    )

    titles = []
    for path in tmp_path.glob("scrape_date=*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            titles += [record["listing_name"] for record in csv.DictReader(file)]
    assert sorted(titles) == sorted(row["listing_name"] or "" for row in rows)


def test_ingestion_preserves_valid_lines_and_records_source_file_of_rejects(
    spark, outputs, tmp_path
):
    rows = [
        (at(15, n / 7001), n, text or "", text)
        for n, text in enumerate(make_edge_case_texts())
    ] * 2
    lines = [
        json.dumps(
            {
                "run_at": run_at.isoformat(),
                "product_id": product_id,
                "keyword": keyword,
                "body": body,
            }
        )
        for run_at, product_id, keyword, body in rows
    ]
    file = tmp_path / "landing" / "run_date=2024-01-15" / "collected.jsonl"
    file.parent.mkdir(parents=True)
    file.write_text("\n".join(["not JSON", *lines, '{"product_id":1}', lines[0][:40]]))
    for _ in range(2):
        loaded_df, rejects_df = landing.ingest_landed_files(
            str(file.parents[1]), SEARCH, outputs
        )

    assert_rows(loaded_df.drop("run_date"), rows)
    assert_rows(
        rejects_df.select("line", "reason"),
        [
            ("not JSON", "unreadable"),
            (lines[0][:40], "unreadable"),
            ('{"product_id":1}', "missing_run_at"),
        ],
    )
    assert {Path(row.file).name for row in rejects_df.collect()} == {file.name}
    summary_df = landing.summarize_search_ingestion(loaded_df, rejects_df).select(
        "responses", "null_bodies", "bad_lines"
    )
    assert_rows(summary_df, [(len(rows), 2, 3)])

    file.write_text(lines[0])
    loaded_df, rejects_df = landing.ingest_landed_files(
        str(file.parents[1]), SEARCH, outputs
    )
    assert rejects_df.isEmpty()
    assert_rows(
        Inputs(spark, outputs.folder).landed(SEARCH, date(2024, 1, 15)), rows[:1]
    )
    assert Inputs(spark, outputs.folder).responses(SEARCH, date(2024, 1, 14)).isEmpty()


def test_reload_day_keeps_latest_run_per_product_and_leaves_other_partitions_untouched(
    spark, tables, outputs
):
    runs = [(1, at(14)), (1, at(15)), (1, at(15, 18)), (2, at(15))]
    rows = [
        sighting(product_id=product_id, scraped_at=run_at)
        for product_id, run_at in runs * 2
    ]
    table_path = outputs.path("days")
    sinks.replace_days(Inputs(spark, tables(listing_history=rows)).history, table_path)
    previous_day_mtimes = get_file_mtimes(f"{table_path}/scrape_date=2024-01-14")
    for _ in range(2):
        assert history.reload_day(spark, table_path, date(2024, 1, 15)) == 2
    stored_df = outputs.read("days", DAILY_HISTORY).select("product_id", "scraped_at")
    assert_rows(stored_df, [runs[0], runs[0], runs[2], runs[3]])
    assert (
        get_file_mtimes(f"{table_path}/scrape_date=2024-01-14") == previous_day_mtimes
    )


def test_late_and_replayed_batches_do_not_overwrite_newer_price(spark, tables, outputs):
    newest_batch = [sighting(price="Rp300", scraped_at=at(9))]
    late_batch = [
        sighting(price="Rp0", scraped_at=at(2)),
        sighting(listing_id="2"),
        sighting(price="nan"),
    ]
    same_timestamp_batch = [
        sighting(price=price, scraped_at=at(9)) for price in ("Rp200", "Rp900")
    ]
    table = history.current_prices(spark, outputs.path("prices"))
    for batch in (newest_batch, late_batch, same_timestamp_batch, [], newest_batch):
        history.upsert_prices(
            table, Inputs(spark, tables(listing_history=batch)).history
        )
    expected = [
        (1, "1", 200, 0, 900, at(2), at(9)),
        (1, "2", 2400, 2400, 2400, at(15), at(15)),
    ]
    assert_rows(table.read(), expected)
