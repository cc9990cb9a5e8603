"""Tests for the assortment job against hand-computed results."""

from datetime import date

from shelfwatch.plans.assortment.job import run_assortment
from shelfwatch.sources.responses import CATEGORY_FIELDS, CATEGORY_PAGE, FACETS, TREE
from shelfwatch.sources.schemas import REJECTS, RUN_LOG
from tests.builders import at, body
from tests.compare import assert_rows


def test_enriches_listings_with_category_and_brand_and_is_idempotent(
    spark, tables, outputs
):
    leaf_categories = [{"id": 1, "name": "Wajan"}, {"id": 2, "name": "Panci"}]
    subcategories = [
        {"name": "Masak", "child": leaf_categories},
        {"name": "Bare", "child": None},
    ]
    tree_body = body(
        TREE, {"categories": [{"identifier": "dapur", "child": subcategories}]}
    )
    brand_option = {
        "name": "Kilau",
        "value": 7,
        "child": [{"name": "Nested", "value": 8}],
    }
    facet_titles = {"1": "Merek", "2": "Merek Pilihan"}
    listing = dict.fromkeys(CATEGORY_FIELDS, "3") | {"shop": {"id": 5}, "priceInt": 900}
    page_body = body(
        CATEGORY_PAGE, {"data": [listing, listing, listing | {"countReview": "1rb+"}]}
    )
    input_dir = tables(
        tree_responses=[
            (at(8), tree_body),
            (at(8), tree_body),
            (at(8), ""),
            (at(1), tree_body),
        ],
        facet_responses=[
            (
                run_ts,
                category_id,
                body(FACETS, {"filter": [{"title": title, "options": [brand_option]}]}),
            )
            for run_ts in (at(1), at(8))
            for category_id, title in facet_titles.items()
        ],
        category_responses=[(at(8), *key, page_body) for key in ("17", "18", "27")]
        + [(at(1), "1", "7", page_body)],
    )
    for _ in range(2):
        result = run_assortment(spark, input_dir, outputs.folder, date(2024, 1, 8))

    columns = (
        "main_category",
        "sub_category",
        "child_category",
        "brand",
        "price_int",
        "shop_id",
    )
    assert_rows(
        result.select(*columns), [("dapur", "Masak", "Wajan", "Kilau", 900, "5")] * 2
    )
    assert None not in result.select(*CATEGORY_FIELDS.values()).first()
    reject_counts = outputs.read("rejects", REJECTS).groupBy("reason").count()
    assert_rows(reject_counts, [("empty", 1), ("unreadable_count_review", 3)])
    events = outputs.read("run_log", RUN_LOG).select("status", "row_count")
    assert_rows(events, [("start", None), ("finish", 2)] * 2)
