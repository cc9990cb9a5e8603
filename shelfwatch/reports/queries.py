"""Report queries that run against a folder of input tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import batches, categories, offers
from shelfwatch.plans.assortment import flows as assortment_flows
from shelfwatch.plans.price_book import flows as price_book_flows
from shelfwatch.plans.price_check import flows as price_check_flows
from shelfwatch.plans.price_check.queries import DEFAULT_AS_OF
from shelfwatch.reports import (
    assortment,
    catalog_match,
    estimates,
    market_prices,
    match_quality,
    networks,
    price_trends,
    promotions,
    searches,
    undercuts,
)
from shelfwatch.sources import responses, sinks
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.storage import checkpoint, checkpoint_with_count
from shelfwatch.sources.tables import Inputs


def _read_category_listings(inputs: Inputs, day: date | None = None) -> DataFrame:
    """Read the rows the assortment job would load, parsing only the fields that reports use."""
    page_format = responses.category_page_format(
        ["shop", *assortment_flows.REQUIRED_NUMERIC_COLUMNS]
    )
    page_requests = assortment_flows.plan_page_requests(
        inputs.responses(responses.TREE, day), inputs.responses(responses.FACETS, day)
    )
    return assortment_flows.category_listings(
        inputs.parsed(page_format, day), page_requests.distinct()
    ).good


def _read_price_book_items(inputs: Inputs, day: date) -> DataFrame:
    """Read the items the price book job would load for one day, with their run timestamp."""
    pages = checkpoint(inputs.parsed(responses.SHOP_PAGE, day))
    showcases = inputs.parsed(responses.SHOWCASES, day)
    prices = price_book_flows.tracked_prices(pages, showcases, inputs.shops).good
    return price_book_flows.price_book(prices).good.select(
        "competitor_id", "product", "date"
    )


def _read_shop_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the listings of all shop pages. Pages are not deduplicated, as no report counts rows."""
    return price_book_flows.extract_listing_prices(
        Inputs(spark, folder).parsed(responses.SHOP_PAGE)
    )


def _read_latest_run(
    raw_responses: DataFrame, read_day: Callable[[date], DataFrame], run: str
) -> DataFrame:
    """Read the rows of the latest non-empty run without parsing responses from earlier days."""
    for day in reversed(
        batches.list_snapshot_days(batches.add_run_timestamp(raw_responses))
        or [batches.SENTINEL_DATE]
    ):
        df, row_count = checkpoint_with_count(read_day(day))
        if row_count:
            break
    return df.filter(F.col(run) == df.agg(F.max(run)).scalar())


def match_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many listings each price check filter drops per day."""
    inputs = Inputs(spark, folder)
    return match_quality.match_funnel(inputs.history, inputs.costs, inputs.catalog)


def match_threshold_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall for each similarity threshold against manual labels."""
    return match_quality.threshold_quality(Inputs(spark, folder).history)


def frequent_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words that sellers most often add to titles, as stop word candidates."""
    return match_quality.frequent_added_words(Inputs(spark, folder).history)


def matched_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily per-item price of every matched listing, regardless of city or cost."""
    inputs = Inputs(spark, folder)
    return market_prices.matched_daily_prices(inputs.history, inputs.catalog)


def cheapest_matched_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three cheapest shops per product on the latest day."""
    inputs = Inputs(spark, folder)
    latest_snapshot = inputs.snapshot(inputs.latest_day())
    return market_prices.cheapest_shops(
        market_prices.matched_daily_prices(latest_snapshot, inputs.catalog)
    )


def product_price_position(spark: SparkSession, folder: str) -> DataFrame:
    """Report where our cost falls within each product's daily market price range."""
    prices = matched_daily_prices(spark, folder)
    return market_prices.price_position(prices, Inputs(spark, folder).costs)


def multipack_bargains(spark: SparkSession, folder: str) -> DataFrame:
    """Find nearby multipacks below our per-item cost, which the total-price check misses."""
    prices = matched_daily_prices(spark, folder)
    return market_prices.multipack_bargains(prices, Inputs(spark, folder).costs)


def undercutting_shops(spark: SparkSession, folder: str) -> DataFrame:
    """Rank shops by how many of our products they offer below our cost."""
    prices = matched_daily_prices(spark, folder)
    return market_prices.undercutting_shops(prices, Inputs(spark, folder).costs)


def unit_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest prices with our cost, normalizing sizes to 100 g, ml or sheets."""
    inputs = Inputs(spark, folder)
    day = inputs.latest_day()
    listings = inputs.snapshot(day)
    costs = batches.current_period(inputs.costs, day, "day")
    return market_prices.unit_price_comparison(listings, inputs.catalog, costs)


def last_known_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill missing costs and report the cheap listings that those gaps would hide."""
    inputs = Inputs(spark, folder)
    return market_prices.last_known_costs(inputs.history, inputs.costs)


def candidate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find below-cost candidates added, removed or repriced since the previous snapshot."""
    inputs = Inputs(spark, folder)
    days = inputs.history_days()[-2:] or [batches.SENTINEL_DATE]
    costs = inputs.costs.filter(F.col("date_key").isin(days))
    listings = inputs.snapshot(*days)
    savings = price_check_flows.compute_daily_savings(listings, costs, inputs.catalog)
    return undercuts.candidate_changes(savings, days[-1])


def undercut_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each product's undercut streaks to tell lasting cost problems from one-day offers."""
    inputs = Inputs(spark, folder)
    savings = price_check_flows.compute_daily_savings(
        inputs.history, inputs.costs, inputs.catalog
    )
    shortlist = price_check_flows.build_shortlist(savings)
    return undercuts.undercut_streaks(shortlist, inputs.history_days())


def undercut_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate below-cost candidates by week, priority class and seller city, with subtotals."""
    return undercuts.undercut_cube(
        price_check_flows.build_candidates(Inputs(spark, folder), None)
    )


def sudden_price_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Find listings priced well below their own average over the past week."""
    return price_trends.sudden_price_drops(Inputs(spark, folder).history)


def category_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute marketplace inflation per category as a chained index over like-for-like listings."""
    return price_trends.category_price_index(Inputs(spark, folder).history)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers in each product's search results, such as bait, placeholder and bulk prices."""
    return price_trends.price_outliers(Inputs(spark, folder).history)


def listing_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, returning and removed listings for each snapshot day."""
    return price_trends.listing_churn(Inputs(spark, folder).history)


def search_coverage(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile the day's planned searches with the landed responses and flag those to retry."""
    inputs = Inputs(spark, folder)
    search_responses = inputs.parsed(responses.search_format([]), as_of)
    return searches.search_coverage(
        price_check_flows.plan_searches(inputs, as_of), search_responses
    )


def fallback_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Find keywords that fell back to suggestions, with the suggestion that found most listings."""
    return searches.fallback_keywords(Inputs(spark, folder).history)


def search_detail_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each listing's search price is available on its detail page."""
    inputs = Inputs(spark, folder)
    search_responses = inputs.parsed(responses.search_format(["price", "url"]))
    listings = price_check_flows.build_search_listings(search_responses)
    return searches.confirm_search_prices(listings, inputs.parsed(responses.DETAIL))


def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Derive sell-through, restocking and stock-outs of cheap offers from their stock levels."""
    details = Inputs(spark, folder).parsed(responses.DETAIL)
    return searches.stock_movements(offers.extract_offers_with_fallback(details))


def assortment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up assortment size and prices at every level of the category tree."""
    return assortment.assortment_rollup(_read_category_listings(Inputs(spark, folder)))


def brand_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's share of reviews and the brand concentration per leaf category."""
    return assortment.brand_shares(_read_category_listings(Inputs(spark, folder)))


def brand_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find brands in the latest assortment that we do not sell, with their demand indicators."""
    inputs = Inputs(spark, folder)
    raw_responses = inputs.table(responses.CATEGORY_PAGE.table)
    latest_listings = _read_latest_run(
        raw_responses, lambda day: _read_category_listings(inputs, day), "scraped_at"
    )
    return assortment.brand_gaps(latest_listings, inputs.catalog)


def assortment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find listings added, removed or repriced on each category page between runs."""
    pages = Inputs(spark, folder).parsed(responses.category_page_format(["price_int"]))
    return assortment.assortment_changes(pages)


def category_tree_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find leaf categories added, removed, moved or renamed between runs."""
    leaves = assortment_flows.extract_leaf_categories(
        Inputs(spark, folder).parsed(responses.TREE)
    )
    return assortment.category_tree_changes(leaves)


def promo_calendar(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build a daily calendar of shop promotions for the month of `as_of`."""
    return promotions.promo_calendar(_read_shop_prices(spark, folder), as_of)


def inflated_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each new promotion's claimed discount against the shop's previous price."""
    return promotions.inflated_discounts(_read_shop_prices(spark, folder))


def shop_sales_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute units sold per day for each shop listing from its sold labels, in any format."""
    return promotions.sales_velocity(_read_shop_prices(spark, folder))


def promo_sales_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much faster each shop's listings sell while they are discounted."""
    return promotions.promo_sales_lift(_read_shop_prices(spark, folder))


def product_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of our products that the marketplace treats as interchangeable."""
    return networks.product_groups(Inputs(spark, folder).history)


def shop_rivals(spark: SparkSession, folder: str) -> DataFrame:
    """Find each shop's five closest competitors by product overlap in search results."""
    return networks.shop_rivals(Inputs(spark, folder).history)


def shop_price_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Score shops on price leadership, favoring those that undercut other undercutting shops."""
    return networks.price_leaders(matched_daily_prices(spark, folder))


def shop_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each shop's price level, adjusted for its product mix."""
    return networks.price_levels(matched_daily_prices(spark, folder))


def approx_market_reach(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct listings and shops per category and period.

    The estimates come from daily sketches, which are written to `target`.
    """
    inputs = Inputs(spark, folder)
    outputs = Outputs(spark, target)
    sketches = estimates.daily_reach_sketches(inputs.history)
    sinks.replace_days(
        sketches, outputs.path("reach_sketches"), days=inputs.history_days()
    )
    return estimates.market_reach(
        outputs.read("reach_sketches", estimates.REACH_SKETCHES_SCHEMA)
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price quantiles per category and day, for price bands and sanity checks."""
    return estimates.price_quantiles(Inputs(spark, folder).history)


def price_book_catalog_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best matching catalog product for each item in the latest price book."""
    inputs = Inputs(spark, folder)
    raw_responses = inputs.table(responses.SHOP_PAGE.table)
    latest_items = _read_latest_run(
        raw_responses, lambda day: _read_price_book_items(inputs, day), "date"
    )
    return catalog_match.price_book_matches(latest_items, inputs.catalog)


def approx_catalog_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most similar product in the full catalog for every category page title."""
    inputs = Inputs(spark, folder)
    pages = inputs.parsed(responses.category_page_format(["name"]))
    titles = categories.decode_category_pages(pages).select("name")
    return catalog_match.approx_catalog_matches(titles, inputs.catalog)
