"""Tests for the price book job against manually computed results."""

from datetime import date

import pytest

from shelfwatch.plans.price_book import job, queries, restart
from shelfwatch.sources.schemas import PRICE_BOOK, REJECTS, RUN_LOG
from shelfwatch.sources.tables import Inputs
from tests.builders import (
    at,
    get_table_path,
    page_body,
    shop_item,
    showcase_body,
    unreadable,
)
from tests.compare import assert_rows

MORE = page_body(shop_item("1"), shop_item("1"))
LAST = page_body(shop_item("2"), last=True)


def test_complete_pagination_requires_all_pages_up_to_first_end_marker(spark, tables):
    chains = {
        "one beyond": {0: LAST, 1: MORE, 2: LAST, 3: MORE, 4: LAST},
        "empty end": {1: MORE, 2: page_body(last=True)},
        "lost page": {1: MORE, 3: LAST},
        "broken page": {1: "", 2: LAST},
        "endless": {1: MORE},
        "nothing": {1: None},
    }
    pages = [
        (at(6), "s", name, *page)
        for name, chain in chains.items()
        for page in chain.items()
    ]
    assert_rows(
        queries.shop_page_chains(spark, tables(shop_page_responses=pages * 2)).drop(
            "run_at", "shop_id"
        ),
        [
            ("one beyond", "complete", 4, 2, 3, 5),
            ("empty end", "complete", 2, 2, 2, 2),
            ("lost page", "gap", 2, 3, 0, 0),
            ("broken page", "gap", 1, 2, 0, 0),
            ("endless", "no_last_page", 1, None, 0, 0),
            ("nothing", "no_last_page", 0, None, 0, 0),
        ],
    )


def test_worklist_includes_first_next_and_missing_pages(spark, tables):
    chains = {
        "new": {},
        "open": {1: MORE},
        "gap": {1: "", 2: MORE, 5: LAST},
        "done": {1: LAST},
    }
    folder = tables(
        tracked_shops=[("s", "Toko")],
        showcase_responses=[
            (at(6), "s", showcase_body(*((name, name, 1) for name in chains)))
        ],
        shop_page_responses=[
            (at(6), "s", name, *page)
            for name in chains
            for page in chains[name].items()
        ],
    )
    pending_pages = queries.shop_page_worklist(spark, folder).select(
        "showcase_id", "page"
    )
    assert_rows(pending_pages, [("new", 1), ("open", 2), ("gap", 1), ("gap", 3)])


@pytest.fixture
def shops_folder(tables):
    campaign = {
        "discounted_percentage": 20,
        "original_price_fmt": "Rp1.250",
        "start_date": "2024-01-05",
    }
    promo_item = shop_item(
        "1", campaign=campaign, label_groups=[{"title": "40 terjual"}]
    )
    showcases = showcase_body(
        ("a", "Teh", 1), ("b", "Teh", 1), ("c", "Baru", 1), ("d", "Laris", 2)
    )
    responses = {
        "shelved": showcases,
        "plain": showcase_body(),
        "gappy": showcase_body(),
        "broken": "",
    }
    return tables(
        tracked_shops=[(shop, shop.title()) for shop in (*responses, "silent")],
        showcase_responses=[
            (at(6), *response)
            for response in (responses | {"untracked": showcases}).items()
        ],
        shop_page_responses=[
            *(
                (at(6), "shelved", showcase_id, 1, page_body(promo_item, last=True))
                for showcase_id in "abcd"
            ),
            (
                at(6),
                "plain",
                "etalase",
                1,
                page_body(shop_item("2"), shop_item("3", ""), last=True),
            ),
            (at(6), "gappy", "etalase", 2, LAST),
            (at(6), "untracked", "a", 1, LAST),
        ],
    )


def test_shops_are_loaded_and_logged_independently(spark, shops_folder, outputs):
    price_book = job.run_price_book(spark, shops_folder, outputs.folder)
    assert_rows(
        price_book.select(
            "source",
            "category",
            "normal_price",
            "sale_price",
            "discount",
            "promo",
            "sold",
        ),
        [
            ("Shelved", "Teh", 1250, 1000, 20, "2024-01-05 _ ", 40),
            ("Shelved", "Baru", 1250, 1000, 20, "2024-01-05 _ ", 40),
            ("Plain", None, 1000, 1000, 0, " _ ", None),
        ],
    )
    outcomes = [
        ("Shelved", "finish", "2"),
        ("Plain", "finish", "1"),
        ("Gappy", "finish", "0"),
        ("Broken", "error", "showcase response: empty"),
        ("Silent", "error", "showcase response: missing"),
    ]
    log = outputs.read("run_log", RUN_LOG).select("stage", "status", "detail")
    assert_rows(log, outcomes + [(shop, "start", "") for shop, _, _ in outcomes])
    reasons = outputs.read("rejects", REJECTS).select("reason")
    assert_rows(reasons, zip(["empty", "gap", "unreadable_sale_price"]))
    for feed, shops in {
        "shop_price_days": ["plain"],
        "shop_promotion_days": [],
    }.items():
        feed_df = outputs.read(feed, job.FEED_SCHEMA).select("shop_id", "date_key")
        assert_rows(
            feed_df,
            [(shop, date(2024, 1, 6)) for shop in (*shops, "shelved", "shelved")],
        )


def test_rerun_appends_only_missing_rows(spark, tables, outputs):
    def run_load(*shops_with_pages):
        folder = tables(
            tracked_shops=[(shop, "Same name") for shop in "ab"],
            showcase_responses=[(at(6), shop, showcase_body()) for shop in "ab"],
            shop_page_responses=[
                (at(6), shop, "etalase", 1, LAST) for shop in shops_with_pages
            ],
        )
        return job.run_price_book(
            spark, folder, outputs.folder, date(2024, 1, 6)
        ).count()

    assert [run_load("a"), run_load("a", "b"), run_load("a", "b")] == [1, 2, 2]
    assert outputs.read("shop_price_days", job.FEED_SCHEMA).count() == 2


def test_job_failure_is_logged_for_every_shop(
    spark, shops_folder, outputs, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(job.flows, "tracked_prices", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        job.run_price_book(spark, shops_folder, outputs.folder)
    event_counts = outputs.read("run_log", RUN_LOG).groupBy("status", "detail").count()
    assert_rows(event_counts, [("start", "", 5), ("error", "OSError: disk full", 5)])


def test_interrupted_load_resumes_with_one_finish_event_per_shop(
    spark, tables, outputs
):
    folder = tables(
        tracked_shops=[(shop, "Same name") for shop in "abcde"],
        showcase_responses=[(at(6), shop, showcase_body()) for shop in "abcd"],
        shop_page_responses=[(at(6), shop, "etalase", 1, LAST) for shop in "abcd"],
    )
    inputs = Inputs(spark, folder)
    restart.run_until_half_written(inputs, outputs.folder)
    partial_summary = restart.reconcile(inputs, outputs).first()
    assert 0 < partial_summary.row_count < 4 and partial_summary.finishes == 0
    for num_batches in (3, 1):
        job.run_price_book(spark, folder, outputs.folder, feeds={}, waves=num_batches)
        assert_rows(
            restart.reconcile(inputs, outputs), [(at(6), "Same name", 4, 1, 4, 4, 1)]
        )


def test_rerun_clears_daily_promotion_feed_when_promotions_are_removed(
    spark, tables, any_outputs
):
    def load_and_count_promotions(**fields):
        page = page_body(shop_item("1", **fields), last=True)
        folder = tables(
            tracked_shops=[("s", "Toko")],
            showcase_responses=[(at(6), "s", showcase_body())],
            shop_page_responses=[(at(6), "s", "etalase", 1, page)],
        )
        job.run_price_book(spark, folder, any_outputs.folder)
        return any_outputs.read("shop_promotion_days", job.FEED_SCHEMA).count()

    assert [
        load_and_count_promotions(campaign={"original_price_fmt": "Rp2.000"}),
        load_and_count_promotions(),
    ] == [1, 0]


def test_incremental_load_does_not_reread_finished_shops_or_other_days(
    spark, tables, outputs
):
    def run_load(day, pages_by_shop, **options):
        folder = tables(
            tracked_shops=[(shop, shop) for shop in "ab"],
            showcase_responses=[(at(day), shop, showcase_body()) for shop in "ab"],
            shop_page_responses=[
                (at(day), shop, "etalase", 1, pages_by_shop[shop])
                for shop in pages_by_shop
            ],
        )
        run_outputs = job.get_price_book_outputs(spark, outputs.folder, at(day).date())
        return job.load_shops(
            Inputs(spark, folder), run_outputs, at(day).date(), feeds={}, **options
        )

    price_book_path, log_path = (
        get_table_path(outputs.table(name)) for name in (job.TABLE, "run_log")
    )
    assert run_load(6, {"a": LAST}) == 1
    with unreadable(price_book_path.glob("*.parquet")):
        assert run_load(6, {"a": LAST}) == 0
        with unreadable(log_path.rglob("*.parquet")):
            assert run_load(9, {"a": LAST}) == 1
            assert run_load(9, {"a": LAST, "b": LAST}) == 1
            assert (
                run_load(9, {"b": page_body(shop_item("3"), last=True)}, anew=True) == 1
            )
    output_df = outputs.read(job.TABLE, PRICE_BOOK).select(
        "date", "source", "competitor_id"
    )
    assert_rows(output_df, [(at(6), "a", "2"), (at(9), "b", "3")])
