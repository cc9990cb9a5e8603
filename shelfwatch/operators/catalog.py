"""Operators for our product catalog and its monthly priority list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.names import build_alternation_pattern, search_keyword
from shelfwatch.operators.skew import skew_join
from shelfwatch.rules import DEFAULT_RULES


def filter_eligible_products(
    catalog: DataFrame,
    blocked_words: Sequence[str] = DEFAULT_RULES.blocked_words,
    blocked_categories: Sequence[str] = DEFAULT_RULES.blocked_categories,
    status: str = DEFAULT_RULES.on_sale_status,
) -> DataFrame:
    """Keep products on sale whose name and category are non-null and not blocked.

    Blocked words match as substrings, including inside other words.
    """
    return catalog.dropna(subset=["product_name", "l1_category_name"]).filter(
        (F.col("source_status") == status)
        & ~F.col("l1_category_name").isin(*blocked_categories)
        & ~F.lower("product_name").rlike(build_alternation_pattern(blocked_words))
    )


def build_watchlist(catalog: DataFrame, priorities: DataFrame) -> DataFrame:
    """Filter the catalog to products on the priority list, regardless of their tag."""
    return skew_join(
        catalog, priorities.select("product_id").distinct(), ["product_id"], "semi"
    )


def add_search_keyword(catalog: DataFrame) -> DataFrame:
    """Add the `keyword` to search the marketplace for."""
    return catalog.withColumn("keyword", search_keyword("product_name"))


def join_catalog(
    df: DataFrame, catalog: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join catalog `columns` on `product_id`. Duplicate catalog keys fan out."""
    return skew_join(df, catalog.select("product_id", *columns), ["product_id"], "left")


def join_priority(pairs: DataFrame, priorities: DataFrame) -> DataFrame:
    """Left join `pareto_tag` on product and `date_key` month. Duplicate priority keys fan out."""
    by_month = pairs.withColumn("month_year", F.trunc("date_key", "month"))
    return skew_join(by_month, priorities, ["product_id", "month_year"], "left").drop(
        "month_year"
    )
