"""Operators for the marketplace's category tree, brand facets and category page listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.skew import lookup_join, skew_join
from shelfwatch.rules import DEFAULT_RULES
from shelfwatch.sources.responses import CATEGORY_FIELDS, filter_valid_responses

# Precedes the category path in a category URL.
_PATH_PREFIX = ".com/p/"

PAGE_KEYS = ("run_at", "category_id", "brand_value")


def decode_category_tree(responses: DataFrame) -> DataFrame:
    """Return one row per top-level category, with its `identifier` and `child` subcategories."""
    return filter_valid_responses(responses).select(
        "run_at", F.inline("payload.categories")
    )


def flatten_categories(tree: DataFrame) -> DataFrame:
    """Return one row per third-level category with its two ancestors, dropping empty branches."""
    branches = tree.select("run_at", "identifier", F.explode("child").alias("branch"))
    return branches.select("*", F.explode("branch.child").alias("leaf")).select(
        "run_at",
        F.col("leaf.id").alias("category_id"),
        F.col("identifier").alias("main_category"),
        F.col("branch.name").alias("sub_category"),
        F.col("leaf.name").alias("child_category"),
        "leaf.url",
    )


def add_category_slug(leaves: DataFrame) -> DataFrame:
    """Add the category `slug` used in requests: its URL path with `/` replaced by `_`."""
    path = F.substring_index("url", _PATH_PREFIX, -1)
    return leaves.withColumn("slug", F.translate(path, "/", "_"))


def decode_facets(responses: DataFrame) -> DataFrame:
    """Return one row per category and facet, with its `title` and top-level `options`."""
    return filter_valid_responses(responses).select(
        "run_at", "category_id", F.inline("payload.filter")
    )


def extract_brand_options(
    facets: DataFrame, title: str = DEFAULT_RULES.brand_facet
) -> DataFrame:
    """Return one row per brand facet option, with the `brand` and the `brand_value` to request."""
    brands = F.inline("options").alias("brand", "brand_value")
    return facets.filter(F.col("title") == title).select(
        "run_at", "category_id", brands
    )


def build_category_brand_worklist(leaves: DataFrame, brands: DataFrame) -> DataFrame:
    """List the pages to request by joining each leaf category to its brands from the same run."""
    return skew_join(brands, leaves, ["run_at", "category_id"]).select(
        *leaves.drop("url").columns, "brand", "brand_value"
    )


def decode_category_pages(responses: DataFrame) -> DataFrame:
    """Return one row per category page listing, with values still as strings. Ads are ignored."""
    listings = filter_valid_responses(responses).select(
        *PAGE_KEYS, F.inline("payload.data")
    )
    return listings.withColumnsRenamed(CATEGORY_FIELDS)


def label_category_listings(listings: DataFrame, worklist: DataFrame) -> DataFrame:
    """Enrich listings with the categories and brand of each worklist row matching `PAGE_KEYS`."""
    return lookup_join(listings, worklist.drop("slug"), PAGE_KEYS)
