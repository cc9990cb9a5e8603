"""Reports on marketplace assortment size, brand coverage and changes between runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import number
from shelfwatch.operators.batches import build_timeline
from shelfwatch.operators.order_statistics import add_rank, compute_exact_quantiles
from shelfwatch.operators.skew import skew_join
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources.responses import filter_valid_responses
from shelfwatch.sources.storage import checkpoint

_CATEGORY_LEVELS = ("main_category", "sub_category", "child_category")


def assortment_rollup(listings: DataFrame) -> DataFrame:
    """Roll up listing, brand, shop and price metrics per run and category tree node."""
    categorized = checkpoint(
        listings.dropna(subset="listing_id")
        .withColumn("brand", F.lower("brand"))
        .select(
            "scraped_at",
            *_CATEGORY_LEVELS,
            "listing_id",
            "price_int",
            "shop_id",
            "brand",
        )
    )

    def build_ancestor(depth: int) -> Column:
        level_cols = (
            F.when(F.lit(i < depth), F.col(name)).alias(name)
            for i, name in enumerate(_CATEGORY_LEVELS)
        )
        return F.struct("scraped_at", F.lit(depth).alias("depth"), *level_cols)

    ancestors = F.array(
        *(build_ancestor(depth) for depth in range(len(_CATEGORY_LEVELS) + 1))
    )
    exploded = categorized.withColumn("node", F.explode(ancestors))
    min_prices = exploded.groupBy("node", "listing_id").agg(
        F.min("price_int").alias("price")
    )
    aggregates = (F.count("*").alias("listings"), F.min("price").alias("lowest_price"))
    price_stats = compute_exact_quantiles(
        min_prices.drop("listing_id"),
        ["node"],
        "price",
        {"median_price": 0.5},
        aggregates,
    )
    distinct_counts = exploded.groupBy("node").agg(
        F.count_distinct("brand").alias("brands"),
        F.count_distinct("shop_id").alias("shops"),
    )
    return price_stats.join(distinct_counts, "node").select(
        "node.*", "listings", "brands", "shops", "lowest_price", "median_price"
    )


def _aggregate_demand(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct listings per group and sum each listing's maximum review count."""
    per_listing = listings.groupBy(*keys, "listing_id").agg(
        F.max("count_review").alias("reviews")
    )
    return per_listing.groupBy(*keys).agg(
        F.count("*").alias("listings"), F.sum("reviews").alias("reviews")
    )


def brand_shares(listings: DataFrame) -> DataFrame:
    """Compute brand review shares and the Herfindahl index per run and leaf category."""
    leaf_keys = ("scraped_at", "category_id")
    branded = listings.dropna(subset=["brand", "listing_id"]).withColumn(
        "brand", F.lower("brand")
    )
    brands = add_rank(
        _aggregate_demand(branded, [*leaf_keys, "brand"]),
        leaf_keys,
        "reviews",
        "brand_rank",
    )
    totals = brands.groupBy(*leaf_keys).agg(
        F.sum("reviews").alias("total"), F.sum(F.pow("reviews", 2)).alias("squares")
    )
    return skew_join(brands, totals, leaf_keys).select(
        *leaf_keys,
        "brand",
        "listings",
        "reviews",
        F.try_divide("reviews", "total").alias("review_share"),
        F.try_divide("squares", F.pow("total", 2)).alias("concentration"),
        F.col("brand_rank").cast("int"),
    )


def brand_gaps(
    listings: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find brands in a single run's listings that have no product on sale in our catalog."""
    branded = (
        listings.dropna(subset="listing_id")
        .withColumn("brand", F.trim(F.lower("brand")))
        .filter(F.col("brand") != "")
    )
    brand_stats = branded.groupBy("brand").agg(
        F.count_distinct("shop_id").alias("shops"),
        F.count_distinct("category_id").alias("leaves"),
        F.min("price_int").alias("lowest_price"),
    )
    catalog_brands = catalog.groupBy(F.trim(F.lower("brand_name")).alias("brand")).agg(
        F.bool_or(F.col("source_status").eqNullSafe(rules.on_sale_status)).alias(
            "on_sale"
        )
    )
    in_catalog = F.isnotnull("on_sale").alias("in_catalog")
    return (
        _aggregate_demand(branded, ["brand"])
        .join(brand_stats, "brand")
        .join(catalog_brands, "brand", "left")
        .filter(~F.col("on_sale").eqNullSafe(True))
        .select(
            "brand",
            "listings",
            "shops",
            "leaves",
            "reviews",
            "lowest_price",
            in_catalog,
        )
    )


def _assign_run_comparisons(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each row to the comparisons with its group's previous and next runs.

    In the output, `run_at` and `previous_run_at` identify the comparison, and `is_new` flags
    rows from the newer run.
    """
    df = checkpoint(df)
    with_timeline = skew_join(df, build_timeline(df, "run_at", keys), [*keys, "run_at"])
    sides = F.stack(
        F.lit(2), "run_at", "previous", F.lit(True), "next", "run_at", F.lit(False)
    )
    comparisons = with_timeline.select(
        *df.drop("run_at").columns, sides.alias("run_at", "previous_run_at", "is_new")
    )
    return comparisons.dropna(subset=["run_at", "previous_run_at"])


def _comparison_aggregates(column: str) -> list[Column]:
    """Build aggregates for row presence and the minimum of `column` on each comparison side."""
    sides = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    return [
        *(F.bool_or(is_side).alias(f"in_{side}") for side, is_side in sides.items()),
        *(
            F.min(F.when(sides[side], F.col(column))).alias(f"{side}_{column}")
            for side in sides
        ),
    ]


def assortment_changes(pages: DataFrame) -> DataFrame:
    """Detect listings added, removed or repriced since each page's previous valid response."""
    page_keys = ("category_id", "brand_value")
    # inline_outer keeps a null row for an empty page, so it still counts as a response.
    listings = filter_valid_responses(pages).select(
        *page_keys, "run_at", F.inline_outer("payload.data")
    )
    prices = listings.select(
        *page_keys,
        "run_at",
        F.col("id").alias("listing_id"),
        number("priceInt").alias("price"),
    )
    group_keys = (*page_keys, "run_at", "listing_id", "previous_run_at")
    change_type = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(F.col("old_price") != F.col("new_price"), "repriced")
    )
    return (
        _assign_run_comparisons(prices, page_keys)
        .dropna(subset="listing_id")
        .groupBy(*group_keys)
        .agg(*_comparison_aggregates("price"))
        .select(*group_keys, change_type.alias("change_type"), "old_price", "new_price")
        .dropna(subset="change_type")
    )


def category_tree_changes(leaves: DataFrame) -> DataFrame:
    """Detect leaf categories added, removed, moved or renamed between consecutive runs."""
    categories = leaves.dropna(subset="category_id").select(
        "run_at",
        "category_id",
        *_CATEGORY_LEVELS[:2],
        F.col("child_category").alias("name"),
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    old_name = F.min("old_name")
    new_name = F.min("new_name")
    change_type = (
        F.when(~F.bool_or(in_old), "added")
        .when(~F.bool_or(in_new), "removed")
        .when(F.bool_or(in_old != in_new), "moved")
        .when(~old_name.eqNullSafe(new_name), "renamed")
    )
    return (
        _assign_run_comparisons(categories, [])
        .groupBy("run_at", "category_id", *_CATEGORY_LEVELS[:2])
        .agg(*_comparison_aggregates("name"))
        .groupBy("run_at", "category_id")
        .agg(
            change_type.alias("change_type"),
            old_name.alias("old_name"),
            new_name.alias("new_name"),
        )
        .dropna(subset="change_type")
    )
