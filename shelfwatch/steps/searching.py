"""Pipeline steps from our product catalog to search result listings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import batches, catalog, search
from shelfwatch.plans.price_check.queries import DEFAULT_AS_OF, LISTING_OVERVIEW_COLUMNS
from shelfwatch.sources.responses import search_format
from shelfwatch.sources.tables import Inputs

_RESULT_COLUMNS = (
    "run_at",
    "product_id",
    "keyword",
    "search_type",
    "id",
    "name",
    "price",
    "url",
    "shop.city",
)


def _read_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).responses(
        search_format([*LISTING_OVERVIEW_COLUMNS, "shop"])
    )


def eligible_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog rows that are available for sale and not excluded by name or category."""
    return catalog.filter_eligible_products(Inputs(spark, folder).catalog)


def watchlist(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the catalog rows on the priority list for the month of `as_of`."""
    inputs = Inputs(spark, folder)
    priorities_df = batches.current_period(inputs.priorities, as_of, "month")
    return catalog.build_watchlist(inputs.catalog, priorities_df)


def add_search_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Add the search keyword to every catalog row."""
    return catalog.add_search_keyword(Inputs(spark, folder).catalog)


def decode_search_results(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the direct results from each search response."""
    return search.decode_search_results(_read_search_responses(spark, folder)).select(
        *_RESULT_COLUMNS
    )


def decode_related_results(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the related results from each search response, even if it has direct results."""
    return search.decode_related_results(_read_search_responses(spark, folder)).select(
        *_RESULT_COLUMNS
    )


def conform_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Conform all related results to the listing history schema."""
    related_df = search.decode_related_results(_read_search_responses(spark, folder))
    return batches.add_run_timestamp(search.conform_listings(related_df)).select(
        *LISTING_OVERVIEW_COLUMNS
    )


def search_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return each search response's direct results, falling back to its related results."""
    listings_df = search.search_with_fallback(_read_search_responses(spark, folder))
    return batches.add_run_timestamp(listings_df).select(*LISTING_OVERVIEW_COLUMNS)
