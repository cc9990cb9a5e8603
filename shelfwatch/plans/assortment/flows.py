"""Transformations for the assortment job, composed from operators. Performs no writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import number
from shelfwatch.operators import batches, categories
from shelfwatch.operators.batches import Split
from shelfwatch.operators.skew import skew_join
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources.schemas import CATEGORY_LISTINGS

# A listing is loaded only if all of these columns parse as numbers.
REQUIRED_NUMERIC_COLUMNS = ("price_int", "count_review", "discount_percentage")


def extract_leaf_categories(trees: DataFrame) -> DataFrame:
    """Extract leaf categories from parsed tree responses, with ancestors and request slug."""
    leaves = categories.flatten_categories(categories.decode_category_tree(trees))
    return categories.add_category_slug(leaves)


def plan_page_requests(
    trees: DataFrame, facets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the worklist of category pages to request from parsed tree and facet responses."""
    brands = categories.extract_brand_options(
        categories.decode_facets(facets), rules.brand_facet
    )
    return categories.build_category_brand_worklist(
        extract_leaf_categories(trees), brands
    )


def find_failed_page_requests(worklist: DataFrame, pages: DataFrame) -> DataFrame:
    """Return distinct requests from `plan_page_requests` whose response is invalid or `missing`."""
    requests = (
        worklist.select(*categories.PAGE_KEYS, "slug")
        .dropna(subset="brand_value")
        .distinct()
    )
    responses = (
        pages.select(*categories.PAGE_KEYS, "reason")
        .fillna({"reason": "usable"})
        .distinct()
    )
    outcomes = skew_join(requests, responses, categories.PAGE_KEYS, "left").fillna(
        {"reason": "missing"}
    )
    return outcomes.filter(F.col("reason") != "usable")


def category_listings(pages: DataFrame, worklist: DataFrame) -> Split:
    """Return typed listings from the requested pages, along with rejects.

    Rejects are listings from any page with a missing or unparseable required numeric column.
    """
    valid_listings, rejects = batches.split_rejects(
        categories.decode_category_pages(pages),
        {
            f"unreadable_{name}": number(name).isNull()
            for name in REQUIRED_NUMERIC_COLUMNS
        },
    )
    labelled = categories.label_category_listings(valid_listings, worklist).withColumns(
        {"shop_id": F.col("shop.id"), "shop_location": F.col("shop.location")}
    )
    return Split(
        batches.enforce_schema(batches.add_run_timestamp(labelled), CATEGORY_LISTINGS),
        rejects,
    )
