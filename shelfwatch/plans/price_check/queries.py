"""Queries that run the price check and its stages on a folder of input tables.

Stages that write use a temporary folder and return the data read back from it. To persist
the tables, call `job.run_price_check` with an output folder.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import matching, offers
from shelfwatch.plans.price_check import flows, job, outcomes, restart, restatement
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources import schemas
from shelfwatch.sources.named_table import NamedTables, create_temp_database
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import DETAIL, SEARCH
from shelfwatch.sources.storage import checkpoint, create_temp_folder
from shelfwatch.sources.tables import Inputs, TableLocation

# Default business date for queries. Fixed so that results never depend on the system clock.
DEFAULT_AS_OF = date(2024, 1, 15)

# Columns of the listings table used by analysts.
LISTING_OVERVIEW_COLUMNS = (
    "product_id",
    "keyword",
    "search_type",
    "listing_id",
    "listing_name",
    "price",
    "original_price",
    "count_review",
    "category_name",
    "url",
    "shop_id",
    "shop.city",
    "scraped_at",
    "scrape_date",
)

# Adds a city and relaxes the shortlist and stock thresholds, but excludes pet supplies.
EXTENDED_RULES = replace(
    DEFAULT_RULES,
    blocked_categories=(*DEFAULT_RULES.blocked_categories, "Hewan Peliharaan"),
    service_cities=(*DEFAULT_RULES.service_cities, "Semarang"),
    shortlist_gap=0.05,
    clear_similarity=40,
    ample_stock=20,
)

_INPUT_TABLES = (
    "own_products",
    "product_priorities",
    "product_costs",
    "listing_history",
    SEARCH.table,
    DETAIL.table,
)


def price_check_daily(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full price check and report well-stocked, below-cost offers in the service area."""
    return job.run_price_check(
        spark, folder, create_temp_folder(spark, "price-check"), as_of, rules
    )


def price_check_loop(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = EXTENDED_RULES,
) -> DataFrame:
    """Return each searched product's outcome, using the extended rules to both plan and check."""
    inputs = Inputs(spark, folder)
    outputs = job.get_daily_outputs(
        spark, create_temp_folder(spark, "price-check"), as_of
    )
    job.run_stages(inputs, outputs, as_of, rules)
    return outcomes.get_product_outcomes(inputs, outputs, as_of, rules)


def daily_detail_requests(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    target: str | None = None,
) -> DataFrame:
    """Return the detail requests for the day's run in `target`, flagging those still pending."""
    inputs = Inputs(spark, folder)
    outputs = job.get_daily_outputs(
        spark, target or create_temp_folder(spark, "price-check"), as_of
    )
    job.run_stages(inputs, outputs, as_of, rules, until="detail_requests")
    return outcomes.get_detail_request_status(inputs, outputs, as_of)


def named_tables_catch_up(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run three days of price checks using only Spark catalog tables and return daily counts."""
    outputs = create_temp_database(spark, "price_check")
    inputs = NamedTables(f"{outputs.prefix}given_")
    for table in _INPUT_TABLES:
        Inputs(spark, folder).register(table, inputs.name(table))
    job.catch_up(
        spark,
        inputs,
        outputs,
        [as_of - timedelta(days_ago) for days_ago in range(3)],
        rules,
    )
    return outcomes.compute_daily_counts(Outputs(spark, outputs))


def price_check_restart(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return table counts after a price check is interrupted mid-stage, resumed and then rerun."""
    outputs = Outputs(spark)
    restart.run_until_written(spark, folder, outputs.folder, as_of, "listings")
    for _ in ("resume", "repeat"):
        job.run_price_check(spark, folder, outputs.folder, as_of)
    return restart.compute_table_counts(outputs)


def last_good_report(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    place: TableLocation | None = None,
) -> DataFrame:
    """Simulate two write failures and return the results visible to buyers after each attempt."""
    place = place or create_temp_folder(spark, "price-check")
    return restart.simulate_write_failures(Inputs(spark, folder), place, as_of)


def search_worklist(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the search requests: the month's eligible priority products and their keywords."""
    return flows.plan_searches(Inputs(spark, folder), as_of, rules)


def search_listings_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append listings from all landed search responses to the history and return them."""
    responses = Inputs(spark, folder).responses(SEARCH)
    outputs = Outputs(spark)
    outputs.log.run_stage("listings", lambda: job.append_listings(responses, outputs))
    return job.stored(outputs, "listings").select(*LISTING_OVERVIEW_COLUMNS)


def below_cost_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest below-cost listings in the service area, before name matching."""
    inputs = Inputs(spark, folder)
    day = inputs.latest_day()
    return flows.find_below_cost_listings(
        inputs.snapshot(day), inputs.costs, day
    ).good.drop("date_key")


def _get_keyword_title_pairs(inputs: Inputs) -> DataFrame:
    """Return the distinct non-null (keyword, title) pairs in the listing history."""
    return inputs.history.select("keyword", "listing_name").dropna().distinct()


def name_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the similarity of each title to its search keyword, from 0 to 99."""
    return matching.score_name_pairs(_get_keyword_title_pairs(Inputs(spark, folder)))


def listing_size_and_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Extract sizes from each keyword and title, and the pack count from the title."""
    return matching.add_pack_count(
        matching.add_sizes(_get_keyword_title_pairs(Inputs(spark, folder)))
    )


def keyword_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the brands a listing must mention, with their source, per product and keyword."""
    inputs = Inputs(spark, folder)
    return matching.get_required_brands(inputs.history, inputs.catalog)


def match_candidates(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest below-cost listings that match our products on name, brand and size."""
    inputs = Inputs(spark, folder)
    outputs = Outputs(spark)

    def write_candidates() -> int:
        day = inputs.latest_day()
        return job.replace_candidates(inputs.snapshot(day), inputs, outputs, day, rules)

    outputs.log.run_stage("candidates", write_candidates)
    return job.stored(outputs, "candidates")


def candidates_backfill(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill each day's candidates at that day's costs. Reruns overwrite `target` partitions."""
    inputs = Inputs(spark, folder)
    return restatement.backfill(
        inputs.history, inputs.costs, inputs, Outputs(spark, target), rules
    )


def detail_worklist(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the latest shortlist's detail requests. Invalid URLs go to the rejects in `target`."""
    inputs = Inputs(spark, folder)
    outputs = Outputs(spark, target)
    candidates = checkpoint(flows.build_candidates(inputs, inputs.latest_day(), rules))
    job.replace_detail_requests(candidates, outputs, rules)
    return job.stored(outputs, "detail_requests")


def detail_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each detail page's offers: its variants if it has several, else its base product."""
    return offers.extract_offers_with_fallback(
        Inputs(spark, folder).responses(DETAIL)
    ).drop("price_text")


def stock_offers_load(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Append the latest shortlist's variants to the offer history and return them."""
    inputs = Inputs(spark, folder)
    outputs = Outputs(spark)

    def write_stock_offers() -> int:
        day = inputs.latest_day()
        candidates = checkpoint(flows.build_candidates(inputs, day, rules))
        url_rejects = offers.validate_detail_urls(
            flows.build_shortlist(candidates, rules)
        ).rejects
        with outputs.rejecting("detail_requests", url_rejects):
            return job.append_stock_offers(candidates, inputs, outputs, day, rules)

    outputs.log.run_stage("stock_offers", write_stock_offers)
    return outputs.read("stock_offers", schemas.STOCK_OFFERS)


def below_cost_report(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report well-stocked offers below our cost for the latest day in the history."""
    inputs = Inputs(spark, folder)
    outputs = Outputs(spark)

    def write_report() -> int:
        day = inputs.latest_day()
        candidates = flows.build_candidates(inputs, day, rules)
        shortlist_offers = flows.get_shortlist_offers(
            candidates, inputs.parsed(DETAIL, day), rules
        ).good
        return job.replace_report(
            flows.stock_offers(shortlist_offers).good, inputs.catalog, outputs, rules
        )

    outputs.log.run_stage("report", write_report)
    return job.stored(outputs, "report")
