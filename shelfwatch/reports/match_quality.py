"""Reports on name-matching quality and drop-off in the matching funnel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.names import words
from shelfwatch.operators import matching, pricing
from shelfwatch.operators.skew import skew_join
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources.storage import checkpoint


def match_funnel(
    history: DataFrame,
    costs: DataFrame,
    catalog: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the daily count and share of history rows by their first failed check."""
    highest_costs = costs.groupBy(
        "product_id", F.col("date_key").alias("scrape_date")
    ).agg(F.max("cogs").alias("cogs"))
    in_service_area = F.col("shop.city").isin(*rules.service_cities)
    df = pricing.parse_prices(
        history.withColumn("is_nearby", in_service_area), {"amount": "price"}
    )
    df = matching.add_title_match_flags(df, history, catalog, rules)
    df = skew_join(df, highest_costs, ["product_id", "scrape_date"], "left")
    checks = {
        "outside_area": F.col("is_nearby"),
        "bad_price": F.col("amount").isNotNull(),
        "no_cost": F.col("cogs").isNotNull(),
        "not_cheaper": pricing.exceeds_price("cogs", "amount"),
        "dissimilar": F.col("is_similar"),
        "other_brand": F.col("has_brand"),
        "other_size": F.col("has_size"),
        "bad_pack": F.col("pack_count") > 0,
    }
    failures = (
        F.when(~passed.eqNullSafe(True), outcome) for outcome, passed in checks.items()
    )
    outcome = F.coalesce(*failures, F.lit("candidate")).alias("outcome")
    counts = df.groupBy("scrape_date", outcome).agg(F.count("*").alias("row_count"))
    day_total = F.sum("row_count").over(Window.partitionBy("scrape_date"))
    return counts.withColumn("share", F.col("row_count") / day_total)


def threshold_quality(
    history: DataFrame,
    thresholds: Sequence[int] = range(0, 100, 10),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute precision and recall per threshold, with and without the size check.

    Manual labels are the ground truth: a pair is a true match only if all its labels are
    positive. All settings are evaluated in a single pass.
    """
    labeled = (
        history.dropna(subset=["listing_name", "same_product"])
        .groupBy("keyword", "listing_name")
        .agg(F.bool_and("same_product").alias("is_match"))
    )
    pairs = matching.add_sizes(matching.score_name_pairs(labeled, rules=rules))
    is_match = F.col("is_match")

    def build_confusion_counts(threshold: int, with_size: bool) -> Column:
        accepted = (F.col("similarity") > threshold) & (
            matching.sizes_match() | (not with_size)
        )
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.lit(with_size).alias("with_size"),
            F.count_if(accepted & is_match).alias("true_positives"),
            F.count_if(accepted & ~is_match).alias("false_positives"),
            F.count_if(~accepted & is_match).alias("false_negatives"),
        )

    aggregates = [
        build_confusion_counts(t, with_size)
        for t in thresholds
        for with_size in (False, True)
    ]
    counts = pairs.agg(F.array(*aggregates).alias("settings")).select(
        F.inline("settings")
    )
    tp = F.col("true_positives")
    return counts.withColumns(
        {
            "match_precision": F.try_divide(tp, tp + F.col("false_positives")),
            "match_recall": F.try_divide(tp, tp + F.col("false_negatives")),
        }
    )


def frequent_added_words(history: DataFrame, per_mille: int = 5) -> DataFrame:
    """Find frequent words that appear in a title but not in its search keyword.

    A word must account for at least `per_mille` / 1000 of all such occurrences. Each distinct
    keyword-title pair is tokenized once and weighted by its row count, so the counts are exact.
    """
    titles = history.groupBy("keyword", "listing_name").count()
    added_word = F.explode(
        F.array_except(words("listing_name"), words("keyword"))
    ).alias("word")
    counts = checkpoint(
        titles.select(added_word, "count")
        .groupBy("word")
        .agg(F.sum("count").alias("occurrences"))
    )
    with_total = counts.withColumn(
        "total_words", counts.agg(F.sum("occurrences")).scalar()
    )
    return with_total.filter(
        F.col("occurrences") * 1000 >= F.col("total_words") * per_mille
    )
