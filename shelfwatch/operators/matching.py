"""Match listing titles to the product that was searched for.

A pair is a row with our `keyword` and the seller's `listing_name`.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import names, sizes
from shelfwatch.operators.batches import with_computed
from shelfwatch.operators.catalog import join_catalog
from shelfwatch.operators.skew import lookup_join
from shelfwatch.rules import DEFAULT_RULES, Rules

# The only history columns that title matching depends on.
TITLE_KEYS = ("product_id", "keyword", "listing_name")

_MIN_BRAND_WORD_LENGTH = 3


def add_clean_names(pairs: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add `<column>_clean` for each column: lower-case ASCII letters and spaces only."""
    return with_computed(
        pairs, **{f"{name}_clean": names.clean_name(name) for name in columns}
    )


def add_normalized_names(
    df: DataFrame, columns: Mapping[str, str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each `{output column: name column}`, add the name's normalized match key."""
    clean_cols = {output_col: f"{name}_clean" for output_col, name in columns.items()}
    match_keys = {
        output_col: names.build_match_key(
            clean_cols[output_col], rules.stop_words, rules.retailers
        )
        for output_col in clean_cols
    }
    return with_computed(add_clean_names(df, columns.values()), **match_keys).drop(
        *clean_cols.values()
    )


def add_name_trigrams(
    df: DataFrame, column: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the `trigrams` of a name's match key (stop words removed, retailer name shortened)."""
    normalized = add_normalized_names(df, {"essence": column}, rules)
    return normalized.withColumn("trigrams", names.trigrams("essence")).drop("essence")


def score_name_pairs(
    pairs: DataFrame,
    left: str = "keyword",
    right: str = "listing_name",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the `similarity` of two name columns, from 0 to 99; null if a name is null."""
    match_key_cols = {"left_essence": left, "right_essence": right}
    normalized = add_normalized_names(pairs, match_key_cols, rules)
    return with_computed(
        normalized, similarity=names.trigram_score(*match_key_cols)
    ).drop(*match_key_cols)


def filter_similar_pairs(
    pairs: DataFrame, threshold: int = DEFAULT_RULES.match_similarity
) -> DataFrame:
    """Keep the scored pairs whose similarity exceeds `threshold`."""
    return pairs.filter(F.col("similarity") > threshold)


def resolve_brand(pairs: DataFrame) -> DataFrame:
    """Replace the catalog's `brand_name` with the brand a listing must mention; add its `origin`.

    The catalog brand is used only if the keyword contains it. Otherwise, fall back to the keyword's
    first word, or its second if the first is too short (e.g. `my` or `dr`).
    """
    keyword = F.lower("keyword")
    brand = F.lower("brand_name")
    first_word = F.substring_index(keyword, " ", 1)
    second_word = F.get(F.split(keyword, " ", 3), 1)
    has_brand = F.contains(keyword, brand)
    is_long_enough = F.length(first_word) >= _MIN_BRAND_WORD_LENGTH

    def select_by_origin(
        if_catalog: Column | str,
        if_first_word: Column | str,
        if_second_word: Column | str,
    ):
        return (
            F.when(has_brand, if_catalog)
            .when(is_long_enough, if_first_word)
            .otherwise(if_second_word)
        )

    return pairs.withColumns(
        {
            "brand_name": select_by_origin(brand, first_word, second_word),
            "origin": select_by_origin("catalog", "first_word", "second_word"),
        }
    )


def get_required_brands(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct resolved brands and origins for each searched product and keyword."""
    keywords = searches.select("product_id", "keyword").distinct()
    brands = catalog.select("product_id", "brand_name").distinct()
    return resolve_brand(join_catalog(keywords, brands, ["brand_name"])).distinct()


def filter_matching_brand(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose title contains the resolved brand. Null brands fail; empty brands pass."""
    return pairs.filter(F.contains(F.lower("listing_name"), F.col("brand_name")))


def add_sizes(pairs: DataFrame) -> DataFrame:
    """Add `own_size` from the keyword and `comp_size` from the title, both as strings."""
    return with_computed(
        pairs, own_size=sizes.size("keyword"), comp_size=sizes.size("listing_name")
    )


def sizes_match() -> Column:
    """Return whether both sizes are non-null and equal; never null. Units are not compared."""
    return F.coalesce(F.col("own_size") == F.col("comp_size"), F.lit(False))


def filter_matching_size(pairs: DataFrame) -> DataFrame:
    """Keep the pairs with matching sizes and label them in `size_match`."""
    return pairs.filter(sizes_match()).withColumn("size_match", F.lit("units matched"))


def add_pack_count(pairs: DataFrame) -> DataFrame:
    """Add `pack_count`, the number of items included in the listing's price."""
    tokens = with_computed(pairs, pack_token=sizes.extract_pack_token("listing_name"))
    return with_computed(tokens, pack_count=sizes.pack_count("pack_token")).drop(
        "pack_token"
    )


def _compute_title_match_flags(
    history: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    search_keys = ["product_id", "keyword"]
    # Resolved brands are substrings of the keyword, which bounds the size of the collected set.
    brands = (
        get_required_brands(history, catalog)
        .groupBy(*search_keys)
        .agg(F.collect_set("brand_name").alias("brands"))
    )
    titles = lookup_join(
        history.select(*TITLE_KEYS).dropna().distinct(), brands, search_keys
    )
    has_brand = F.exists(
        "brands", lambda brand: F.contains(F.lower("listing_name"), brand)
    )
    with_brand_flag = with_computed(titles, has_brand=has_brand).drop("brands")
    scored = score_name_pairs(add_pack_count(add_sizes(with_brand_flag)), rules=rules)
    return scored.withColumns(
        {
            "is_similar": F.col("similarity") > rules.match_similarity,
            "has_size": sizes_match(),
        }
    )


def add_title_match_flags(
    listings: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add `is_similar`, `has_brand`, `has_size` and `pack_count` to rows taken from `history`.

    All are null if the title is null. Titles repeat across runs, so each is evaluated once and
    joined back on a 128-bit hash, which avoids carrying the listings' text through the join.
    """
    hash_keys = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), *TITLE_KEYS) for seed in (1, 2)
    }
    match_flags = _compute_title_match_flags(history, catalog, rules).withColumns(
        hash_keys
    )
    match_flags = match_flags.select(
        *hash_keys, "is_similar", "has_brand", "has_size", "pack_count"
    )
    return lookup_join(
        listings.withColumns(hash_keys), match_flags, list(hash_keys), "left"
    ).drop(*hash_keys)
