"""Pipeline steps from product detail responses to the offers in the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import offers, pricing
from shelfwatch.plans.price_check import flows
from shelfwatch.sources.responses import DETAIL
from shelfwatch.sources.schemas import STOCK_OFFERS
from shelfwatch.sources.tables import Inputs


def _read_detail_components(spark: SparkSession, folder: str) -> DataFrame:
    return offers.decode_product_details(Inputs(spark, folder).responses(DETAIL))


def decode_product_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return each detail page's components, with an entry count where the entries are objects."""
    entry_count = F.array_size("component.data").alias("entries")
    return _read_detail_components(spark, folder).select(
        "run_at", "url", "component.name", entry_count
    )


def variant_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract variant offers from detail pages with multiple variants."""
    return offers.extract_variant_offers(_read_detail_components(spark, folder))


def base_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the base product offer from each detail page, whether or not it has variants."""
    return offers.extract_base_offers(_read_detail_components(spark, folder))


def offers_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offers selected from each detail page with their raw price strings."""
    return offers.extract_offers_with_fallback(Inputs(spark, folder).responses(DETAIL))


def in_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offers with sufficient stock."""
    return offers.filter_in_stock(offers_with_fallback(spark, folder))


def attach_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Join shortlisted candidates from all days to their offers."""
    shortlist_df = flows.build_shortlist(
        flows.build_candidates(Inputs(spark, folder), None)
    )
    joined_df = offers.join_offers(shortlist_df, offers_with_fallback(spark, folder))
    return joined_df.select(*STOCK_OFFERS)


def report_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return shortlisted offers that pass the report's savings threshold, regardless of stock."""
    return pricing.report_gap(attach_offers(spark, folder))
