"""Reports comparing market unit prices for our products with our costs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import saving_ratio
from shelfwatch.functions.sizes import parse_size
from shelfwatch.operators import matching, pricing
from shelfwatch.operators.batches import union_batches, with_computed
from shelfwatch.operators.order_statistics import add_rank, compute_exact_quantiles
from shelfwatch.operators.skew import lookup_join
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources.storage import checkpoint

_PRODUCT_DAY_KEYS = ("product_id", "scrape_date")
_QUARTILES = {
    "lowest_price": 0.0,
    "lower_quartile": 0.25,
    "median_price": 0.5,
    "upper_quartile": 0.75,
}


def _is_below_cost_per_item() -> Column:
    return F.col("price") < F.col("cogs") * F.col("pack_count").cast("decimal(15,0)")


def matched_daily_prices(
    history: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest price and unit price per day, product and matched listing.

    Ties within a run are broken by lowest price, then largest pack, then shop and city in
    ascending order.
    """
    flagged = matching.add_title_match_flags(
        pricing.get_priced_listings(history), history, catalog, rules
    )
    sort_key = F.struct(
        -F.unix_micros("scraped_at"),
        "price",
        (-F.col("pack_count")).alias("minus_pack_count"),
        F.isnull("shop_id"),
        "shop_id",
        F.isnull("shop.city"),
        F.col("shop.city").alias("city"),
    )
    group_keys = ("scrape_date", "product_id", "listing_id")
    return (
        flagged.filter("is_similar AND has_brand AND has_size AND pack_count > 0")
        .groupBy(*group_keys)
        .agg(F.min(sort_key).alias("row"))
        .withColumn("pack_count", -F.col("row.minus_pack_count"))
        .select(*group_keys, "row.shop_id", "row.city", "row.price", "pack_count")
        .withColumn("unit_price", F.col("price") / F.col("pack_count"))
    )


def cheapest_shops(prices: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` shops per product by lowest unit price, given a single day's prices."""
    offers = checkpoint(
        prices.dropna(subset="shop_id")
        .groupBy("product_id", "shop_id")
        .agg(F.min(F.struct("unit_price", "listing_id")).alias("best"))
        .select("product_id", "shop_id", "best.*")
    )
    market_stats = offers.groupBy("product_id").agg(
        F.count("*").alias("shops"), F.min("unit_price").alias("lowest")
    )
    rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy("unit_price", "listing_id")
    )
    top_offers = offers.withColumn("price_rank", rank).filter(
        F.col("price_rank") <= top_n
    )
    price_ratio = (F.col("unit_price") / F.col("lowest")).alias("price_ratio")
    return top_offers.join(market_stats, "product_id").select(
        "product_id",
        "price_rank",
        "shop_id",
        "listing_id",
        "unit_price",
        "shops",
        price_ratio,
    )


def price_position(prices: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute matched price quartiles per product and day, and compare our cost to the prices."""
    unit_prices = prices.select(*_PRODUCT_DAY_KEYS, "price", "pack_count", "unit_price")
    aggregates = (
        F.count("*").alias("listings"),
        F.min("cogs").alias("cogs"),
        F.sum(_is_below_cost_per_item().cast("long")).alias("below_cost"),
    )
    with_cost = pricing.add_daily_cost(unit_prices, costs, "left")
    cost_ratio = (F.col("cogs") / F.col("median_price")).alias("cost_ratio")
    return compute_exact_quantiles(
        with_cost, _PRODUCT_DAY_KEYS, "unit_price", _QUARTILES, aggregates
    ).select(
        *_PRODUCT_DAY_KEYS, "listings", *_QUARTILES, "cogs", cost_ratio, "below_cost"
    )


def multipack_bargains(
    prices: DataFrame, costs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find multipacks in the service area where unit price < our unit cost <= pack price."""
    packs = prices.filter(
        F.col("city").isin(*rules.service_cities) & (F.col("pack_count") > 1)
    )
    savings = saving_ratio("cogs", "price", "pack_count").alias("perc_cheaper")
    return (
        pricing.add_daily_cost(packs, costs)
        .filter((F.col("price") >= F.col("cogs")) & _is_below_cost_per_item())
        .select(
            "scrape_date",
            "product_id",
            "listing_id",
            "price",
            "pack_count",
            "cogs",
            savings,
        )
    )


def undercutting_shops(prices: DataFrame, costs: DataFrame) -> DataFrame:
    """Measure how often each shop prices below our cost and rank shops by products undercut."""
    observations = pricing.add_daily_cost(
        prices.dropna(subset="shop_id"), costs
    ).select(
        "shop_id",
        "product_id",
        _is_below_cost_per_item().alias("undercuts"),
        (F.col("unit_price") / F.col("cogs")).alias("ratio"),
    )
    undercut_product = F.when(F.col("undercuts"), F.col("product_id"))
    aggregates = (
        F.count("*").alias("sightings"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct(undercut_product).alias("undercut_products"),
        F.avg(F.col("undercuts").cast("int")).alias("undercut_share"),
    )
    shop_stats = compute_exact_quantiles(
        observations, ["shop_id"], "ratio", {"median_ratio": 0.5}, aggregates
    )
    return add_rank(shop_stats, [], "undercut_products", "shop_rank")


def unit_price_comparison(
    listings: DataFrame,
    catalog: DataFrame,
    costs: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare price and cost per 100 base units for a day's highly similar listings of any size."""

    def extract_quantity(df: DataFrame, name_col: str, quantity_col: str) -> DataFrame:
        base_unit, amount = parse_size(name_col)
        with_quantity = with_computed(df, base_unit=base_unit, **{quantity_col: amount})
        return with_quantity.filter(F.col(quantity_col) > 0)

    product_names = catalog.groupBy("product_id").agg(
        F.min("product_name").alias("product_name")
    )
    keys = ("product_id", "listing_id", "listing_name", "price")
    unique_listings = (
        pricing.get_priced_listings(listings)
        .select(*keys, "scrape_date", "keyword")
        .distinct()
    )
    comparable = lookup_join(
        extract_quantity(unique_listings, "listing_name", "content"),
        extract_quantity(product_names, "product_name", "own_content").drop(
            "product_name"
        ),
        ["product_id", "base_unit"],
    )
    packs = matching.add_pack_count(comparable).filter(F.col("pack_count") > 0)
    scored = matching.score_name_pairs(packs, rules=rules)
    similar = matching.filter_similar_pairs(scored, rules.clear_similarity)
    quantity = F.col("content") * F.col("pack_count")
    comparison = pricing.add_daily_cost(similar, costs, "left").select(
        *keys,
        "base_unit",
        quantity.alias("quantity"),
        (100 * F.col("price") / quantity).alias("price_per_100"),
        (100 * F.col("cogs") / F.col("own_content")).alias("cost_per_100"),
    )
    return comparison.distinct()


def last_known_costs(history: DataFrame, costs: DataFrame) -> DataFrame:
    """Forward-fill positive costs per searched product and day, and count below-cost listings.

    Searches and costs are each reduced to one row per product and day before the union, so the
    window partitions of the as-of lookup are bounded by the number of days.
    """
    searches = history.select(
        *_PRODUCT_DAY_KEYS, F.lit(True).alias("is_search")
    ).distinct()
    daily_costs = pricing.get_lowest_daily_costs(costs).select(
        *_PRODUCT_DAY_KEYS,
        F.struct(F.col("scrape_date").alias("cost_date"), "cogs").alias("cost"),
    )
    as_of_window = Window.partitionBy("product_id").orderBy("scrape_date")
    filled_costs = checkpoint(
        union_batches(searches, daily_costs)
        .withColumn("cost", F.last("cost", ignorenulls=True).over(as_of_window))
        .filter("is_search")
        .select(*_PRODUCT_DAY_KEYS, "cost.*")
    )
    below_cost_counts = (
        lookup_join(
            pricing.get_priced_listings(history),
            filled_costs.drop("cost_date"),
            _PRODUCT_DAY_KEYS,
        )
        .filter(F.col("price") < F.col("cogs"))
        .groupBy(*_PRODUCT_DAY_KEYS)
        .agg(F.count_distinct("listing_id").alias("cheap_listings"))
    )
    with_age = filled_costs.withColumn(
        "age_days", F.datediff("scrape_date", "cost_date")
    )
    return with_age.join(below_cost_counts, list(_PRODUCT_DAY_KEYS), "left").fillna(
        {"cheap_listings": 0}
    )
