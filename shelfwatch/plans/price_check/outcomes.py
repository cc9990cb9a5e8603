"""Price check status and metrics, computed from its output tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.days import utc_day
from shelfwatch.operators import offers
from shelfwatch.operators.batches import union_batches
from shelfwatch.operators.skew import skew_join
from shelfwatch.plans.price_check import flows, job
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import DETAIL
from shelfwatch.sources.tables import Inputs

# Ranked from best to worst; a request takes the best outcome among its responses.
_OUTCOMES = ["offers", "no_offers", "unusable", "missing"]


def get_detail_request_status(
    inputs: Inputs, outputs: Outputs, as_of: date
) -> DataFrame:
    """Return each stored detail request with the day's response count, `outcome` and `is_due`."""
    requests = job.stored(outputs, "detail_requests")
    outcome_rank = (
        F.when(F.isnotnull("reason"), 2)
        .when(F.size(offers.offer_array()) == 0, 1)
        .otherwise(0)
    )
    response_stats = (
        inputs.parsed(DETAIL, as_of, requests.select("url"))
        .groupBy("url")
        .agg(
            F.count_distinct("run_at").alias("responses"),
            F.min(outcome_rank).alias("earned"),
        )
    )
    outcome = F.lit(_OUTCOMES)[F.coalesce("earned", F.lit(3))]
    return requests.join(response_stats, "url", "left").select(
        *requests.columns,
        F.zeroifnull("responses").alias("responses"),
        outcome.alias("outcome"),
        outcome.isin("unusable", "missing").alias("is_due"),
    )


def get_product_outcomes(
    inputs: Inputs, outputs: Outputs, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each searched product's stage counts and cheapest reported offer in a finished run."""

    def count_by_product(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("product_id").agg(F.count("*").alias(count_column))

    shortlist = flows.build_shortlist(job.stored(outputs, "candidates"), rules)
    status = get_detail_request_status(inputs, outputs, as_of).select("url", "is_due")
    requests = skew_join(
        shortlist.select("product_id", "url").distinct(), status, ["url"]
    )
    report = job.stored(outputs, "report")
    cheapest_offer = F.min(F.struct("price", "url"))
    metric_dfs = (
        count_by_product(
            outputs.read_load("listings", job.TABLE_SCHEMAS["listings"]), "listings"
        ),
        count_by_product(job.stored(outputs, "candidates"), "candidates"),
        requests.groupBy("product_id").agg(
            F.count("*").alias("requests"), F.count_if("is_due").alias("unanswered")
        ),
        count_by_product(
            outputs.read_load("stock_offers", job.TABLE_SCHEMAS["stock_offers"]),
            "offers",
        ),
        report.groupBy("product_id").agg(
            F.count("*").alias("report_rows"),
            cheapest_offer["price"].alias("best_price"),
            cheapest_offer["url"].alias("best_url"),
        ),
    )
    products = job.stored(outputs, "search_requests").select("product_id").distinct()
    for metric_df in metric_dfs:
        products = products.join(metric_df, "product_id", "left")
    return products.fillna(0, products.drop("best_price").columns)


def compute_daily_counts(outputs: Outputs) -> DataFrame:
    """Count rows, distinct products and distinct URLs per day for each price check table."""

    def read_with_scrape_date(table: str) -> DataFrame:
        df = job.stored(outputs, table)
        day = (
            F.col("scrape_date")
            if "scrape_date" in df.columns
            else utc_day("scraped_at")
        )
        label = F.lit(table).alias("table_name")
        return df.select(label, day.alias("scrape_date"), "product_id", "url")

    return (
        union_batches(*map(read_with_scrape_date, job.TABLE_SCHEMAS))
        .groupBy("table_name", "scrape_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("url").alias("urls"),
        )
    )
