"""Pipeline steps from the listing history to the shortlist of below-cost candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import catalog, matching, pricing
from shelfwatch.plans.price_check import flows
from shelfwatch.sources.tables import Inputs

_NAME_COLUMNS = ("keyword", "listing_name")
_OBSERVATION_KEY = ("scraped_at", "product_id", "listing_id")


def _read_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).history.select(*matching.TITLE_KEYS).distinct()


def _get_below_cost_observations(inputs: Inputs) -> DataFrame:
    history_df = inputs.history.withColumnRenamed("scrape_date", "date_key")
    prices_df = pricing.parse_prices(history_df, {"comp_price": "price"})
    return pricing.filter_below_cost(prices_df, pricing.deduplicate_costs(inputs.costs))


def in_service_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return history rows whose seller is in the service area."""
    return pricing.filter_service_area(Inputs(spark, folder).history).select(
        *_OBSERVATION_KEY, "city"
    )


def parse_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the history's price strings into numeric amounts."""
    price_columns = {"amount": "price", "original_amount": "original_price"}
    raw_prices_df = Inputs(spark, folder).history.select(
        *_OBSERVATION_KEY, *price_columns.values()
    )
    return pricing.parse_prices(raw_prices_df, price_columns)


def distinct_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct costs for each product and day."""
    return pricing.deduplicate_costs(Inputs(spark, folder).costs)


def below_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Join history rows from all cities to each same-day cost that exceeds their price."""
    return _get_below_cost_observations(Inputs(spark, folder)).select(
        *_OBSERVATION_KEY, "comp_price", "cogs"
    )


def add_unit_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-unit savings for each below-cost history row."""
    savings_df = pricing.add_unit_savings(
        matching.add_pack_count(_get_below_cost_observations(Inputs(spark, folder)))
    )
    return savings_df.select(
        *_OBSERVATION_KEY, "comp_price", "cogs", "pack_count", "perc_cheaper"
    )


def add_clean_names(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each keyword and title to letters and spaces."""
    return matching.add_clean_names(_read_distinct_titles(spark, folder), _NAME_COLUMNS)


def add_name_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct title with the trigrams used for matching, separated by spaces."""
    titles_df = Inputs(spark, folder).history.select("listing_name").dropna().distinct()
    trigrams_df = matching.add_name_trigrams(titles_df, "listing_name")
    return trigrams_df.withColumn("trigrams", F.array_join("trigrams", " "))


def score_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Score the similarity of each keyword-title pair; the score is null for a missing title."""
    return matching.score_name_pairs(_read_distinct_titles(spark, folder))


def similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keyword-title pairs that pass the similarity threshold."""
    return matching.filter_similar_pairs(score_name_pairs(spark, folder))


def attach_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Join each title to every catalog brand for its product."""
    return catalog.join_catalog(
        _read_distinct_titles(spark, folder),
        Inputs(spark, folder).catalog,
        ["brand_name"],
    )


def resolve_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the brand that each title must mention, per catalog row."""
    return matching.resolve_brand(attach_catalog(spark, folder))


def same_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles that mention the expected brand, per catalog row."""
    return matching.filter_matching_brand(resolve_brand(spark, folder))


def add_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the product size from each keyword and title."""
    return matching.add_sizes(_read_distinct_titles(spark, folder))


def same_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles whose size string matches their keyword's."""
    return matching.filter_matching_size(add_sizes(spark, folder))


def add_pack_count(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the number of items per pack from each title."""
    return matching.add_pack_count(_read_distinct_titles(spark, folder))


def attach_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Join each searched product and day to all of its priority tags for that month."""
    inputs = Inputs(spark, folder)
    searched_df = inputs.history.select(
        "product_id", F.col("scrape_date").alias("date_key")
    )
    return catalog.join_priority(searched_df.distinct(), inputs.priorities)


def result_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest candidates in the output schema without writing the table."""
    inputs = Inputs(spark, folder)
    return flows.build_candidates(inputs, inputs.latest_day())


def shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest candidates that qualify for a detail page request."""
    return flows.build_shortlist(result_layout(spark, folder))
