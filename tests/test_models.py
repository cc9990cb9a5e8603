"""Tests for model accuracy on held-out rows and for data leakage from those rows."""

from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwatch.expected import load_expected_sql
from shelfwatch.models import convergence, queries
from shelfwatch.sources.responses import CATEGORY_PAGE
from tests import brute_force
from tests.builders import at, body, sighting
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_checked_predictions(query, sql_name, spark, folder):
    """Return model output after checking all but its last column against the reference SQL."""
    result = query(spark, folder).toArrow()
    assert_matches_sql(
        result.select(result.column_names[:-1]), load_expected_sql(sql_name), folder
    )
    return result.to_pandas()


def read_records(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def test_match_model_meets_roc_auc_threshold(spark, folder, sample_folder):
    pairs = get_checked_predictions(
        queries.learned_listing_match, "match_labels", spark, folder
    )
    assert pairs.probability.between(0, 1).all()
    if folder == sample_folder:
        holdout_df = pairs[pairs.held_out & pairs.label.notna()]
        assert brute_force.roc_auc(holdout_df.label, holdout_df.probability) >= 0.8


def test_category_model_meets_accuracy_threshold(spark, folder, sample_folder):
    listings = get_checked_predictions(
        queries.listing_category_model, "category_labels", spark, folder
    )
    assert set(listings.predicted) <= set(listings[~listings.held_out].label.dropna())
    if folder == sample_folder:
        holdout_df = listings[listings.held_out & listings.label.notna()]
        assert (holdout_df.predicted == holdout_df.label).mean() >= 0.8


def test_price_model_outperforms_median_baseline(spark, folder, sample_folder):
    listings = get_checked_predictions(
        queries.listing_price_model, "latest_category_prices", spark, folder
    )
    assert np.isfinite(np.log(listings.predicted_price)).all()
    if folder == sample_folder:
        assert brute_force.price_error_ratio(listings) <= 0.5


def test_forecast_outperforms_best_constant_baseline(spark, folder, sample_folder):
    products = get_checked_predictions(
        queries.undercut_forecast, "undercut_outcomes", spark, folder
    )
    assert products.probability.between(0, 1).all()
    if folder == sample_folder:
        assert brute_force.forecast_error_ratio(products) <= 0.6


def test_shop_segments_form_compact_clusters(spark, folder, sample_folder):
    shops = get_checked_predictions(
        queries.shop_segments, "shop_profiles", spark, folder
    )
    assert set(shops.segment) == {0, 1, 2, 3}
    stable_assignment_rate, unexplained_variance = brute_force.segment_quality(shops)
    assert stable_assignment_rate >= 0.95
    assert unexplained_variance <= 0.65


def test_held_out_labels_do_not_leak_into_match_probabilities(
    spark, odd_folder, tables
):
    history = read_records(odd_folder, "listing_history")
    relabeled_history = [
        row | {"same_product": False} if row["product_id"] % 5 == 0 else row
        for row in history
    ]
    modified_folder = tables(
        listing_history=relabeled_history,
        own_products=read_records(odd_folder, "own_products"),
    )
    before_df, after_df = (
        queries.learned_listing_match(spark, f).drop("label")
        for f in (odd_folder, modified_folder)
    )
    assert_rows(after_df, collect_sorted_rows(before_df), tolerance=1e-6)


def test_target_day_data_does_not_leak_into_forecast(spark, odd_folder, tables):
    history, costs = (
        read_records(odd_folder, table)
        for table in ("listing_history", "product_costs")
    )
    modified_folder = tables(
        listing_history=[row for row in history if row["scraped_at"] < at(12, 0)]
        + [sighting(scraped_at=at(12))],
        product_costs=[row for row in costs if row["date_key"] < date(2024, 1, 12)],
        own_products=read_records(odd_folder, "own_products"),
    )
    before_df, after_df = (
        queries.undercut_forecast(spark, f).drop("undercut")
        for f in (odd_folder, modified_folder)
    )
    assert_rows(after_df, collect_sorted_rows(before_df), tolerance=1e-6)


def test_held_out_categories_are_never_predicted(spark, tables):
    listings = {
        "1": ("Teh Celup", "Minuman"),
        "2": ("Sabun", "Mandi"),
        "3": ("Sampo", "Mandi"),
    }
    listings |= {"5": ("TEH celup", "Rahasia"), "6": (None, None)}
    history = [
        sighting(name, listing_id=listing_id, category_name=label)
        for listing_id, (name, label) in listings.items()
    ]
    result = queries.listing_category_model(spark, tables(listing_history=history))
    assert_rows(
        result.filter("listing_id > '3'"),
        [("5", "Rahasia", True, "Minuman"), ("6", None, False, "Mandi")],
    )


def test_held_out_prices_are_excluded_from_training(spark, tables):
    def predict_prices(prices):
        page = body(
            CATEGORY_PAGE,
            {
                "data": [
                    {"id": listing_id, "priceInt": price}
                    for listing_id, price in prices.items()
                ]
            },
        )
        result = queries.listing_price_model(
            spark, tables(category_responses=[(at(1), "c", "b", page)])
        )
        return result.select("predicted_price")

    assert_rows(predict_prices({1: 2000, 5: 999_999}), zip([2000.0, 2000.0]))
    assert_rows(predict_prices({5: 999_999}), zip([None]))


def test_price_model_fits_small_expensive_category_and_ignores_outliers(spark, tables):
    rng = np.random.default_rng(1)

    def make_page(category, ids, base_price):
        prices = (
            (base_price * np.exp(rng.normal(0, 0.1, len(ids)))).astype(int).tolist()
        )
        data = [
            {"id": listing_id, "name": category, "priceInt": price}
            for listing_id, price in zip(ids, prices)
        ]
        return at(1), category, str(ids), body(CATEGORY_PAGE, {"data": data})

    pages = [
        make_page("teh", range(1000), 10_000),
        make_page("teh", range(2001, 2005), 9_999_999_999),
    ]
    pages.append(make_page("kulkas", range(1000, 1020), 1_000_000))
    result = queries.listing_price_model(spark, tables(category_responses=pages))
    predictions = dict(
        collect_sorted_rows(
            result.filter("held_out").select("listing_id", "predicted_price")
        )
    )
    assert predictions["5"] == pytest.approx(10_000, rel=0.03)
    assert predictions["1005"] == pytest.approx(1_000_000, rel=0.2)


def test_fit_raises_on_non_convergence(spark, sample_folder, monkeypatch):
    monkeypatch.setattr(convergence, "_MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        queries.listing_price_model(spark, sample_folder)


def test_models_handle_single_listing(spark, tables):
    folder = tables(
        listing_history=[sighting(scraped_at=at(14), same_product=True), sighting()],
        product_costs=[(1, date(2024, 1, 15), Decimal(3000))],
    )
    assert_rows(
        queries.learned_listing_match(spark, folder), [(1, "1", True, False, 2 / 3)]
    )
    assert_rows(
        queries.listing_category_model(spark, folder), [("1", None, False, None)]
    )
    assert_rows(queries.undercut_forecast(spark, folder), [(1, 0, True, 0.5)])
    assert_rows(queries.shop_segments(spark, folder), [("s1", 1, 2400.0, 0.0, 0)])
