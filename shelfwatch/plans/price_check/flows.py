"""DataFrame transformations for the price check, composed from operators. No tables are written."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import batches, catalog, matching, offers, pricing, search
from shelfwatch.operators.batches import Split
from shelfwatch.operators.skew import lookup_join
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources import schemas
from shelfwatch.sources.storage import checkpoint
from shelfwatch.sources.tables import Inputs

# Columns selected for listings priced below our cost.
_BELOW_COST_COLUMNS = (
    *matching.TITLE_KEYS,
    "comp_price",
    "cogs",
    "url",
    "city",
    "scrape_date",
)


def plan_searches(
    inputs: Inputs, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the month's eligible priority products with their search keywords."""
    eligible = catalog.filter_eligible_products(
        inputs.catalog,
        rules.blocked_words,
        rules.blocked_categories,
        rules.on_sale_status,
    )
    watchlist = catalog.build_watchlist(
        eligible, batches.current_period(inputs.priorities, as_of, "month")
    )
    return catalog.add_search_keyword(watchlist).select("product_id", "keyword")


def build_search_listings(responses: DataFrame) -> DataFrame:
    """Convert parsed search responses to the listing history schema."""
    listings = batches.add_run_timestamp(search.search_with_fallback(responses))
    return batches.enforce_schema(listings, schemas.SEARCH_LISTINGS)


def find_below_cost_listings(
    listings: DataFrame,
    costs: DataFrame,
    as_of: date | None,
    rules: Rules = DEFAULT_RULES,
) -> Split:
    """Return below-cost listings in the service area, rejecting those with unparseable prices.

    Uses the costs for `as_of`, or for each listing's scrape date if `as_of` is None. The cost
    date is kept in the `date_key` column.
    """
    if as_of is not None:
        costs = batches.current_period(costs, as_of, "day")
    with_date_key = listings.withColumn(
        "date_key", F.lit(as_of) if as_of else F.col("scrape_date")
    )
    in_service_area = pricing.filter_service_area(with_date_key, rules.service_cities)
    valid, rejects = batches.split_rejects(
        pricing.parse_prices(in_service_area, {"comp_price": "price"}),
        {"unreadable_price": F.col("comp_price").isNull()},
    )
    below_cost = pricing.filter_below_cost(valid, pricing.deduplicate_costs(costs))
    return Split(below_cost.select(*_BELOW_COST_COLUMNS, "date_key"), rejects)


def match_products(
    listings: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return listings that match our product on size, brand and name, with their pack count.

    The cheapest filters run first, to minimize the number of titles shuffled and scored.
    """
    pairs = matching.filter_matching_size(matching.add_sizes(listings))
    pairs = matching.resolve_brand(
        catalog.join_catalog(pairs, products, ["brand_name"])
    )
    scored = matching.score_name_pairs(
        matching.filter_matching_brand(pairs), rules=rules
    )
    return matching.add_pack_count(
        matching.filter_similar_pairs(scored, rules.match_similarity)
    )


def compute_unit_savings(pairs: DataFrame) -> Split:
    """Add per-unit savings to matched pairs, rejecting rows with a null or zero pack count."""
    pack_count = F.col("pack_count")
    valid, rejects = batches.split_rejects(
        pairs,
        {"unreadable_pack_count": pack_count.isNull(), "empty_pack": pack_count == 0},
    )
    return Split(pricing.add_unit_savings(valid), rejects)


def tag_candidates(
    savings: DataFrame, priorities: DataFrame, as_of: date | None
) -> DataFrame:
    """Convert `compute_unit_savings` output to candidate rows with their monthly priority tag."""
    if as_of is not None:
        priorities = batches.current_period(priorities, as_of, "month")
    tagged = catalog.join_priority(savings, priorities)
    with_comp_name = tagged.withColumn("comp_name", F.lower("listing_name"))
    return batches.select_output_columns(with_comp_name, schemas.CANDIDATES)


def compute_daily_savings(
    history: DataFrame,
    costs: DataFrame,
    products: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute unit savings for each day at that day's costs, matching each distinct title once."""
    below_cost = checkpoint(find_below_cost_listings(history, costs, None, rules).good)
    matches = match_products(
        below_cost.select(*matching.TITLE_KEYS).distinct(), products, rules
    )
    match_lookup = matches.drop("own_size", "comp_size", "origin")
    return compute_unit_savings(
        lookup_join(below_cost, match_lookup, matching.TITLE_KEYS)
    ).good


def build_candidates(
    inputs: Inputs, day: date | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return below-cost listings that match our products for `day`, or for all days if None."""
    if day is None:
        savings = compute_daily_savings(
            inputs.history, inputs.costs, inputs.catalog, rules
        )
    else:
        below_cost = find_below_cost_listings(
            inputs.snapshot(day), inputs.costs, day, rules
        ).good
        savings = compute_unit_savings(
            match_products(below_cost, inputs.catalog, rules)
        ).good
    return tag_candidates(savings, inputs.priorities, day)


def build_shortlist(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the candidates that qualify for a detail page request."""
    return pricing.shortlist_candidates(
        candidates, rules.shortlist_gap, rules.clear_similarity
    )


def get_shortlist_offers(
    candidates: DataFrame, details: DataFrame, rules: Rules = DEFAULT_RULES
) -> Split:
    """Join shortlisted candidates to their offers, rejecting rows with an invalid detail URL."""
    valid, rejects = offers.validate_detail_urls(build_shortlist(candidates, rules))
    return Split(
        offers.join_offers(valid, offers.extract_offers_with_fallback(details)), rejects
    )


def stock_offers(shortlist_offers: DataFrame) -> Split:
    """Convert shortlist offers to deduplicated offer history rows, rejecting null prices."""
    valid, rejects = batches.split_rejects(
        shortlist_offers, {"unreadable_price": F.col("price").isNull()}
    )
    stock_offers = batches.select_output_columns(valid, schemas.DAILY_STOCK_OFFERS)
    return Split(batches.dedupe_batch(stock_offers), rejects)


def build_price_report(
    latest_offers: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return well-stocked offers below our cost, scored by name similarity to our product."""
    below_cost = pricing.report_gap(
        offers.filter_in_stock(latest_offers, rules.ample_stock), rules.report_gap
    )
    with_product_name = catalog.join_catalog(below_cost, products, ["product_name"])
    scored = matching.score_name_pairs(with_product_name, "product_name", "name", rules)
    return batches.select_output_columns(scored, schemas.PRICE_REPORT)
