"""Naive Bayes classifier that predicts a listing's category from its title.

The model is a table of word and category counts that is joined rather than collected to the
driver, so neither the vocabulary nor the number of categories is limited by one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.names import words
from shelfwatch.operators.skew import skew_join
from shelfwatch.sources.storage import checkpoint

# Smoothing pseudo-count per word, distributed by category prior. Dampens the effect of rare words.
_PRIOR_LISTINGS = 2.0

# Keep a (word, category) pair only if its lift exceeds this threshold. This prunes generic
# marketing words, which would otherwise join every title to every category.
_MIN_LIFT = 1.25


def _latest_non_null(name: str) -> Column:
    """Aggregate a column to its latest non-null value, breaking ties by the smallest value."""
    return F.min_by(
        name, F.when(F.isnotnull(name), F.struct(-F.unix_micros("scraped_at"), name))
    )


def predict_categories(history: DataFrame, held_out: Column) -> DataFrame:
    """Return each listing's latest category as `label` and the one `predicted` from its title.

    Listings where `held_out` is true are excluded from training. Titles with no word in the
    vocabulary fall back to the most common category.
    """
    listings = checkpoint(
        history.dropna(subset="listing_id")
        .groupBy("listing_id")
        .agg(
            words(_latest_non_null("listing_name")).alias("words"),
            _latest_non_null("category_name").alias("label"),
        )
        .withColumn("held_out", held_out)
    )
    train_df = listings.filter(~F.col("held_out") & F.isnotnull("label"))
    category_counts = checkpoint(
        train_df.groupBy(F.col("label").alias("category")).count()
    )
    priors = category_counts.select(
        "category",
        (F.col("count") / category_counts.agg(F.sum("count")).scalar()).alias("prior"),
    )
    word = F.explode("words").alias("word")
    word_counts = (
        train_df.select(F.col("label").alias("category"), word)
        .groupBy("category", "word")
        .count()
    )
    word_totals = word_counts.groupBy("word").agg(F.sum("count").alias("uses"))
    lift = (F.col("count") / F.col("prior") + _PRIOR_LISTINGS) / (
        F.col("uses") + _PRIOR_LISTINGS
    )
    model = (
        skew_join(word_counts.join(word_totals, "word"), priors, ["category"]).filter(
            lift > _MIN_LIFT
        )
        # Decimal sums are order-independent, so identical titles always get identical scores.
        .withColumn("lift", F.log(lift).cast("decimal(8,6)"))
    )
    predictions = (
        skew_join(listings.select("listing_id", word), model, ["word"])
        .groupBy("listing_id", "category", "prior")
        .agg((F.sum("lift") + F.log("prior")).alias("score"))
        .groupBy("listing_id")
        .agg(F.max_by("category", F.struct("score", "category")).alias("best"))
    )
    most_common = category_counts.agg(
        F.max_by("category", F.struct("count", "category"))
    ).scalar()
    return listings.join(predictions, "listing_id", "left").select(
        "listing_id",
        "label",
        "held_out",
        F.coalesce("best", most_common).alias("predicted"),
    )
