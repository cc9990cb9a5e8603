"""Match marketplace titles to catalog products when no search links them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.names import words
from shelfwatch.functions.sizes import size
from shelfwatch.operators import name_search
from shelfwatch.operators.batches import with_computed
from shelfwatch.operators.matching import add_normalized_names
from shelfwatch.operators.skew import force_shuffle_join, skew_join
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources.storage import checkpoint

_BLOCKING_KEYS = ("word", "size")


def _best_product() -> Column:
    return F.min_by("product_id", F.struct(-F.col("similarity"), "product_id"))


def _build_catalog_entries(catalog: DataFrame, rules: Rules) -> DataFrame:
    """Index the products on sale by leading word, size and normalized name.

    Products that share all three and have no alternative name are deduplicated into one entry,
    with the smallest `product_id` and the product count in `products`.
    """
    entry_keys = (*_BLOCKING_KEYS, "product")
    on_sale = with_computed(
        catalog.filter(F.col("source_status") == rules.on_sale_status),
        word=F.regexp_substr(F.lower("product_name"), F.lit("[a-z]{3,}")),
        size=size("product_name"),
    ).dropna(subset=_BLOCKING_KEYS)
    normalized = add_normalized_names(on_sale, {"product": "product_name"}, rules)
    entries = checkpoint(normalized.select("product_id", *entry_keys).distinct())
    multi_name_id = F.when(F.col("count") > 1, F.col("product_id")).alias("apart")
    return checkpoint(
        skew_join(entries, entries.groupBy("product_id").count(), ["product_id"])
        .groupBy(*entry_keys, multi_name_id)
        .agg(F.min("product_id").alias("product_id"), F.count("*").alias("products"))
        .drop("apart")
    )


def price_book_matches(
    price_book: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each price book item to the best product on sale and count the qualifying products.

    A product qualifies if the title contains its first word of three or more letters, the sizes
    match, and the name similarity passes the `rules.clear_similarity` threshold.
    """
    items = checkpoint(
        price_book.select("competitor_id", F.col("product").alias("text"))
        .dropna()
        .distinct()
    )
    with_size = with_computed(
        items.select("text").distinct(), size=size("text")
    ).dropna()
    titles = checkpoint(add_normalized_names(with_size, {"title": "text"}, rules))
    titles = titles.withColumn("word", F.explode(words("text")))
    entries = _build_catalog_entries(catalog, rules)
    scores = name_search.find_matches_within_blocks(
        titles, entries, _BLOCKING_KEYS, rules.clear_similarity
    )
    matches = (
        skew_join(
            skew_join(titles, scores, [*_BLOCKING_KEYS, "title"]),
            entries,
            [*_BLOCKING_KEYS, "product"],
        )
        .groupBy("text", "product_id", "products")
        .agg(F.max("similarity").alias("similarity"))
        .groupBy("text")
        .agg(
            _best_product().alias("own_product_id"),
            F.max("similarity").alias("similarity"),
            F.sum("products").alias("products"),
        )
    )
    return skew_join(items, matches, ["text"], "left").select(
        "competitor_id",
        F.col("text").alias("product"),
        "own_product_id",
        "similarity",
        F.zeroifnull("products").alias("qualifying_products"),
    )


def approx_catalog_matches(
    titles: DataFrame,
    catalog: DataFrame,
    threshold: int = 80,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find each title's most similar product above `threshold` using approximate search.

    `titles` must have a single column. Reported scores are exact, but there is a small chance
    of missing a title's best match.
    """
    unique_titles = titles.toDF("text").dropna().distinct()
    unique_titles = checkpoint(
        add_normalized_names(unique_titles, {"title": "text"}, rules)
    )
    normalized = add_normalized_names(catalog, {"product": "product_name"}, rules)
    products = checkpoint(
        normalized.groupBy("product").agg(F.min("product_id").alias("product_id"))
    )
    candidates = name_search.find_approx_nearest_matches(
        unique_titles, products, threshold
    )
    best_matches = (
        skew_join(candidates, force_shuffle_join(products), ["product"])
        .groupBy("title")
        .agg(
            _best_product().alias("product_id"), F.max("similarity").alias("similarity")
        )
    )
    matched = skew_join(unique_titles, force_shuffle_join(best_matches), ["title"])
    return matched.select(F.col("text").alias("title"), "product_id", "similarity")
