"""Queries that run the assortment job and build its worklists from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.plans.assortment import flows
from shelfwatch.plans.assortment.job import run_assortment
from shelfwatch.sources.responses import CATEGORY_PAGE, FACETS, TREE
from shelfwatch.sources.storage import create_temp_folder
from shelfwatch.sources.tables import Inputs

# Analyst-facing columns of the assortment table.
ASSORTMENT_OVERVIEW_COLUMNS = (
    "scraped_at",
    "category_id",
    "main_category",
    "sub_category",
    "child_category",
    "brand",
    "listing_id",
    "name",
    "url",
    "price",
    *flows.REQUIRED_NUMERIC_COLUMNS,
    "shop_id",
    "shop_location",
)


def category_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaf categories of every run, each with its ancestors and request slug."""
    return flows.extract_leaf_categories(Inputs(spark, folder).responses(TREE))


def category_brand_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category pages to request: each leaf paired with every brand in its facets."""
    inputs = Inputs(spark, folder)
    return flows.plan_page_requests(inputs.responses(TREE), inputs.responses(FACETS))


def category_page_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned category pages that have no valid response, with the failure reason."""
    pages = Inputs(spark, folder).parsed(CATEGORY_PAGE.shallow())
    return flows.find_failed_page_requests(
        category_brand_worklist(spark, folder), pages
    )


def category_assortment_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the assortment job and return the listings written for each leaf category and brand."""
    listings = run_assortment(spark, folder, create_temp_folder(spark, "assortment"))
    return listings.select(*ASSORTMENT_OVERVIEW_COLUMNS)
