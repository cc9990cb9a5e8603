"""Graph-based reports on substitute products, competing shops and price leadership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import matching
from shelfwatch.operators.closest_sets import find_closest_sets
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.fixed_point import solve_fixed_point
from shelfwatch.operators.skew import skew_join
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources.storage import checkpoint


def product_groups(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Group searched products into connected components linked by shared matching listings.

    Each listing links its products to the one with the smallest ID, avoiding all-pairs edges.
    """
    search_results = (
        history.select(*matching.TITLE_KEYS, "listing_id").dropna().distinct()
    )
    scored = matching.score_name_pairs(search_results, rules=rules)
    similar = matching.filter_similar_pairs(scored, rules.match_similarity)
    matches = checkpoint(similar.select("product_id", "listing_id"))
    anchors = matches.groupBy("listing_id").agg(F.min("product_id").alias("anchor"))
    edges = skew_join(matches, anchors, ["listing_id"]).select("product_id", "anchor")
    products = checkpoint(
        history.select("product_id")
        .distinct()
        .join(
            connected_components(edges).toDF("product_id", "group_id"),
            "product_id",
            "left",
        )
        .join(
            anchors.groupBy(F.col("anchor").alias("product_id")).count(),
            "product_id",
            "left",
        )
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
    )
    groups = products.groupBy("group_id").agg(
        F.count("*").alias("group_products"),
        F.zeroifnull(F.sum("count")).alias("group_listings"),
    )
    return skew_join(products, groups, ["group_id"]).select(
        "product_id", *groups.columns
    )


def shop_rivals(history: DataFrame, top_n: int = 5, min_shared: int = 2) -> DataFrame:
    """Find each shop's `top_n` competitors by overlap of the product searches they appear in."""
    competitors = find_closest_sets(
        history.select("shop_id", "product_id"), top_n, min_shared
    )
    return competitors.toDF(
        "shop_id", "rival_rank", "rival_id", "shared_products", "overlap"
    )


def price_leaders(prices: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute shop PageRank, with edges from pricier shops to the cheapest per product and day."""
    group_keys = ("product_id", "scrape_date")
    offers = checkpoint(
        prices.dropna(subset="shop_id")
        .groupBy(*group_keys, "shop_id")
        .agg(F.min("unit_price").alias("price"))
    )
    leaders = offers.groupBy(*group_keys).agg(
        F.min(F.struct("price", "shop_id")).alias("leader")
    )
    pair_counts = checkpoint(
        skew_join(offers, leaders, group_keys)
        .groupBy(
            F.col("shop_id").alias("source"), F.col("leader.shop_id").alias("target")
        )
        .agg(
            F.count_if(F.col("price") > F.col("leader.price")).alias("losses"),
            F.count_if(F.col("shop_id") == F.col("leader.shop_id")).alias("leads"),
        )
    )
    shops = pair_counts.groupBy("source").agg(
        F.sum("losses").alias("all_losses"), F.sum("leads").alias("leads")
    )
    weight = (damping * F.col("losses") / F.col("all_losses")).alias("weight")
    edges = skew_join(
        pair_counts.filter(F.col("losses") > 0), shops.drop("leads"), ["source"]
    )
    # Teleport and dangling-node mass is uniform, so any constant works once scores are normalized.
    base_scores = shops.select(F.col("source").alias("node"), F.lit(1.0).alias("value"))
    scores = solve_fixed_point(base_scores, [edges.select("source", "target", weight)])
    normalized_score = F.col("value") / scores.agg(F.sum("value")).scalar()
    return scores.select(
        F.col("node").alias("shop_id"), normalized_score.alias("leader_score")
    ).join(shops.select(F.col("source").alias("shop_id"), "leads"), "shop_id")


def price_levels(prices: DataFrame) -> DataFrame:
    """Estimate each shop's price level by fitting log price = product effect + shop effect.

    Shop effects have a ridge penalty of 1. After eliminating the product effects and scaling each
    shop effect by sqrt(product count + 1), the normal equations become a fixed-point problem whose
    symmetric matrix factors into shop-to-product and product-to-shop weights.
    """
    observations = checkpoint(
        prices.dropna(subset="shop_id")
        .groupBy(F.col("product_id").cast("string").alias("product"), "shop_id")
        .agg(F.avg(F.log("unit_price")).alias("log_price"))
    )
    products = observations.groupBy("product").agg(
        F.count("*").alias("sellers"), F.avg("log_price").alias("market")
    )
    shops = observations.groupBy("shop_id").agg(F.count("*").alias("products"))
    scale = F.sqrt(F.col("products") + 1)
    matrix_entries = checkpoint(
        skew_join(
            skew_join(observations, products, ["product"]), shops, ["shop_id"]
        ).select(
            "shop_id",
            "product",
            (1 / (scale * F.sqrt("sellers"))).alias("weight"),
            ((F.col("log_price") - F.col("market")) / scale).alias("premium"),
        )
    )
    factors = [
        matrix_entries.select(*endpoints, "weight").toDF("source", "target", "weight")
        for endpoints in (("shop_id", "product"), ("product", "shop_id"))
    ]
    premiums = matrix_entries.groupBy("shop_id").sum("premium").toDF("node", "value")
    effects = solve_fixed_point(premiums, factors).toDF("shop_id", "effect")
    price_level = F.exp(F.col("effect") / scale).alias("price_level")
    return effects.join(shops, "shop_id").select("shop_id", price_level, "products")
