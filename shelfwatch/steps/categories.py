"""Pipeline steps from the category tree to listings per leaf category and brand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import categories
from shelfwatch.plans.assortment.queries import category_brand_worklist
from shelfwatch.sources.responses import FACETS, TREE, category_page_format
from shelfwatch.sources.tables import Inputs


def _read_category_tree(spark: SparkSession, folder: str) -> DataFrame:
    return categories.decode_category_tree(Inputs(spark, folder).responses(TREE))


def _read_facets(spark: SparkSession, folder: str) -> DataFrame:
    return categories.decode_facets(Inputs(spark, folder).responses(FACETS))


def decode_category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-level categories of each tree response with their child counts."""
    branch_count = F.zeroifnull(F.array_size("child")).alias("branches")
    return _read_category_tree(spark, folder).select(
        "run_at", "identifier", branch_count
    )


def flatten_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each tree response into leaf categories with their ancestors."""
    return categories.flatten_categories(_read_category_tree(spark, folder))


def add_category_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Return each leaf category's distinct URLs with the slugs used to request them."""
    urls_df = flatten_categories(spark, folder).select("category_id", "url").distinct()
    return categories.add_category_slug(urls_df)


def decode_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's facets with their option counts."""
    option_count = F.zeroifnull(F.array_size("options")).alias("options")
    return _read_facets(spark, folder).select(
        "run_at", "category_id", "title", option_count
    )


def brand_options(spark: SparkSession, folder: str) -> DataFrame:
    """Extract brand options from each category's facets, including categories not in the tree."""
    return categories.extract_brand_options(_read_facets(spark, folder))


def decode_category_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract listings from all category pages, including pages that were not requested."""
    pages_df = Inputs(spark, folder).responses(
        category_page_format(["url", "name", "price"])
    )
    return categories.decode_category_pages(pages_df)


def label_category_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Add categories and brand to listings from requested pages, including unparseable listings."""
    listings_df = decode_category_pages(spark, folder)
    return categories.label_category_listings(
        listings_df, category_brand_worklist(spark, folder)
    )
