"""Check reports that have no SQL equivalent against exact results on sample and edge-case data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfwatch.expected import load_expected_sql
from shelfwatch.reports import estimates, queries
from tests import brute_force
from tests.compare import assert_rows, run_sql


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(name, folder):
    return run_sql(load_expected_sql(name), folder).to_pandas()


def test_price_leaders_match_reference_pagerank(spark, folder):
    expected = brute_force.price_leaders(
        run_reference_sql("matched_daily_prices", folder)
    )
    assert_rows(queries.shop_price_leaders(spark, folder), expected, tolerance=1e-8)


def test_price_levels_match_least_squares_solution(spark, folder):
    expected = brute_force.price_levels(
        run_reference_sql("matched_daily_prices", folder)
    )
    assert_rows(queries.shop_price_levels(spark, folder), expected, tolerance=1e-8)


def test_market_reach_is_within_five_percent(spark, folder):
    exact_counts = {}
    for category, category_df in run_reference_sql("sightings", folder).groupby(
        "category_name"
    ):
        days = category_df.scrape_date
        weeks = days.map(lambda day: day - timedelta(day.weekday()))
        for grain, period_starts in {
            "day": days,
            "week": weeks,
            "all": days.where(days != days, days.min()),
        }.items():
            for period_start, period_df in category_df.groupby(period_starts):
                exact_counts[category, grain, period_start] = (
                    period_df.listing_id.nunique(),
                    period_df.shop_id.nunique(),
                )
    estimated = queries.approx_market_reach(spark, folder).collect()
    assert sorted(row[:3] for row in estimated) == sorted(exact_counts)
    assert all(
        row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)
        for row in estimated
    )


def test_reach_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    history = spark.range(600_000).selectExpr(
        "'Mie' AS category_name",
        "date_add(DATE '2024-01-01', int(id % 2)) AS scrape_date",
        "string(id div 2) AS listing_id",
        "string(NULL) AS shop_id",
    )
    sketches = estimates.daily_reach_sketches(history)
    assert sketches.agg(F.max(F.length("listings"))).first()[0] < 17_000
    for row in estimates.market_reach(sketches).collect():
        assert (row.listings, row.shops) == (pytest.approx(300_000, rel=0.03), 0)


def test_price_quantile_rank_error_is_within_one_percent(spark, folder):
    priced_df = run_reference_sql("sightings", folder).query("amount > 0")
    amounts_by_group = (
        priced_df.groupby(["category_name", "scrape_date"]).amount.agg(sorted).to_dict()
    )
    estimated = queries.approx_price_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in estimated) == sorted(
        (*key, len(v)) for key, v in amounts_by_group.items()
    )
    for row in estimated:
        amounts = amounts_by_group[row[:2]]
        rank_tolerance = row.sightings / 100 + 1
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * row.sightings
                <= max_rank + rank_tolerance
            )


def test_catalog_matches_have_exact_scores_and_high_recall(spark, folder):
    names_by_product = defaultdict(set)
    for row in run_sql(
        "FROM own_products WHERE product_name IS NOT NULL", folder
    ).to_pylist():
        names_by_product[row["product_id"]].add(row["product_name"])

    def score_match(title, product_id):
        return max(
            brute_force.similarity(title, name) for name in names_by_product[product_id]
        )

    titles = run_reference_sql("category_page_listings", folder).name.dropna().unique()
    best_scores = {
        title: max(score_match(title, product_id) for product_id in names_by_product)
        for title in titles
    }
    matches = queries.approx_catalog_match(spark, folder).collect()
    assert len({row.title for row in matches}) == len(matches)
    assert all(
        row.similarity == score_match(row.title, row.product_id) > 80 for row in matches
    )
    near_best_count = sum(
        row.similarity >= best_scores[row.title] - 5 for row in matches
    )
    assert (
        near_best_count >= 0.95 * sum(score > 80 for score in best_scores.values()) > 0
    )
