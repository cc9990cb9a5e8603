"""Classifier that predicts whether a listing matches our product, trained on manual labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.names import clean_name, words
from shelfwatch.functions.numbers import amount
from shelfwatch.functions.sizes import UNITS, parse_size
from shelfwatch.models.logistic import fit_probability
from shelfwatch.operators import matching
from shelfwatch.operators.batches import with_computed
from shelfwatch.operators.skew import skew_join
from shelfwatch.sources.storage import checkpoint

_PAIR_KEYS = ("product_id", "listing_id")
_FEATURE_COLUMNS = ("similarity", "has_words", "has_size", "has_both", "price_distance")


def _count_missing_words() -> Column:
    """Count keyword tokens over 3 characters missing from the title, allowing one edit each."""
    title_words = F.col("title_words")
    keyword_tokens = F.filter(
        words(clean_name("keyword")), lambda word: F.length(word) > 3
    )

    def is_missing(word: Column) -> Column:
        return ~F.exists(
            title_words, lambda title_word: F.levenshtein(word, title_word) <= 1
        )

    return F.array_size(
        F.filter(F.array_except(keyword_tokens, F.lit(list(UNITS))), is_missing)
    )


def _has_size() -> Column:
    """Check whether the title's quantity matches our product's after unit conversion.

    If a missing quantity makes that inconclusive, check that the title has every keyword number.
    """

    def extract_numbers(name: str) -> Column:
        return F.regexp_extract_all(F.translate(name, ".,", ""), F.lit(r"\d+"), 0)

    # Decimal separators are stripped from the keyword, so also check the catalog name's quantity.
    expected = F.array(parse_size("keyword")[1], "own_quantity")
    actual = parse_size("listing_name")[1]
    has_quantity = F.exists(
        expected, lambda quantity: F.abs(quantity - actual) < 0.01 * quantity
    )
    has_numbers = (
        F.array_size(
            F.array_except(extract_numbers("keyword"), extract_numbers("listing_name"))
        )
        == 0
    )
    return F.coalesce(has_quantity, has_numbers)


def _add_features(titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the `_FEATURE_COLUMNS` to `titles`, which must have a `log_price` column."""
    titles = checkpoint(
        matching.add_pack_count(matching.score_name_pairs(titles)).withColumn(
            "log_price", F.col("log_price") - F.log("pack_count")
        )
    )
    median_prices = titles.groupBy("product_id").agg(
        F.percentile_approx("log_price", 0.5).alias("usual")
    )
    quantities = catalog.groupBy("product_id").agg(
        F.min(parse_size("product_name")[1]).alias("own_quantity")
    )
    enriched = skew_join(
        titles, median_prices.join(quantities, "product_id", "left"), ["product_id"]
    )
    title_words = F.array_union(
        words("listing_name"), words(clean_name("listing_name"))
    )
    tokenized = with_computed(enriched, title_words=title_words)
    has_words = F.col("missing") == 0
    return with_computed(
        tokenized, missing=_count_missing_words(), has_size=_has_size()
    ).withColumns(
        {
            "has_words": has_words,
            "has_both": has_words & F.col("has_size"),
            "price_distance": F.tanh(F.abs(F.col("log_price") - F.col("usual"))),
        }
    )


def predict_match_probabilities(
    history: DataFrame, catalog: DataFrame, held_out: Column
) -> DataFrame:
    """Return each product-listing pair with its majority-vote `label` and match `probability`.

    Pairs where `held_out` is true are scored but excluded from training. If a title changed,
    each version's features are weighted by its number of observations.
    """
    vote = F.when(F.col("same_product"), 1).when(~F.col("same_product"), -1)
    titles = (
        history.dropna(subset="listing_id")
        .groupBy("listing_id", *matching.TITLE_KEYS)
        .agg(
            F.count("*").alias("rows"),
            F.sum(vote).alias("votes"),
            F.avg(F.log(amount("price"))).alias("log_price"),
        )
    )
    weight, net_votes = F.col("rows"), F.sum("votes")
    weighted_means = (
        (F.sum(F.col(name).cast("double") * weight) / F.sum(weight)).alias(name)
        for name in _FEATURE_COLUMNS
    )
    pairs = checkpoint(
        _add_features(titles, catalog)
        .groupBy(*_PAIR_KEYS)
        .agg(F.when(net_votes != 0, net_votes > 0).alias("label"), *weighted_means)
        .withColumn("held_out", held_out)
    )
    probability = fit_probability(
        pairs.filter(~F.col("held_out")), _FEATURE_COLUMNS, "label"
    )
    return pairs.select(
        *_PAIR_KEYS, "label", "held_out", probability.alias("probability")
    )
