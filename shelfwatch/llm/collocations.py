"""Mine collocations: phrases whose parts rarely occur separately.

Each split of a phrase is scored by symmetric conditional probability (da Silva and Lopes, 1999):
the squared phrase count divided by the product of the two parts' counts. A phrase's score is the
minimum over its splits. Every part of a frequent phrase is frequent, so no other counts are needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.phrase_counts import CountingConfig, count_phrases
from shelfwatch.operators.skew import skew_join
from shelfwatch.sources.storage import materialize_to_parquet

_SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for selecting the `top` phrases per language with at least `min_count` occurrences.

    A phrase is excluded if a longer one accounts for `nested_percent` or more of its occurrences.
    """

    min_count: int = 10
    nested_percent: int = 50
    top: int = 2000


def _split_phrases(counts: DataFrame) -> DataFrame:
    """Explode multi-word phrases to one row per split position (`cut`), with `head` and `tail`."""
    words = F.split("phrase", " ")
    split_pos = F.col("cut")
    multiword_phrases = counts.filter(F.col("phrase").contains(" "))
    return multiword_phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    ).withColumns(
        {
            "head": F.array_join(F.slice(words, 1, split_pos), " "),
            "tail": F.array_join(F.slice(words, split_pos + 1, F.size(words)), " "),
        }
    )


def _score_weakest_splits(splits: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each phrase's minimum `score` and its counts. Decimals keep large products exact."""
    for part, name in (("head", "first_part"), ("tail", "last_part")):
        splits = skew_join(splits, counts.toDF("lang", part, name), ["lang", part])
    phrase_count, head_count, tail_count = (
        F.col(name).cast("decimal(19,0)")
        for name in ("occurrences", "first_part", "last_part")
    )
    score = F.call_function(
        "div", _SCORE_SCALE * phrase_count * phrase_count, head_count * tail_count
    ).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "first_part", "last_part")).alias(
        "weakest"
    )
    return (
        splits.groupBy("lang", "phrase", "occurrences")
        .agg(weakest_split)
        .select("*", "weakest.*")
    )


def _drop_nested_phrases(
    scored: DataFrame, splits: DataFrame, nested_percent: int
) -> DataFrame:
    parts = splits.select(
        "lang", F.explode(F.array("head", "tail")).alias("phrase"), "occurrences"
    )
    subphrases = parts.filter(F.col("phrase").contains(" "))
    max_parent_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("occurrences").alias("longer")
    )
    parent_count, phrase_count = (
        F.col(name).cast("decimal(19,0)") for name in ("longer", "occurrences")
    )
    is_standalone = parent_count.isNull() | (
        100 * parent_count < nested_percent * phrase_count
    )
    return skew_join(scored, max_parent_counts, ["lang", "phrase"], "left").filter(
        is_standalone
    )


def _top_k_per_language(scored: DataFrame, k: int) -> DataFrame:
    """Rank the top `k` per language. A salted first pass avoids sorting a language in one task."""

    def select_top_k(df: DataFrame, *salt_cols: Column) -> DataFrame:
        order = F.desc("score"), F.desc("occurrences"), "phrase"
        rank = F.row_number().over(
            Window.partitionBy("lang", *salt_cols).orderBy(*order)
        )
        return df.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= k)

    num_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return select_top_k(
        select_top_k(scored, F.pmod(F.xxhash64("phrase"), F.lit(num_buckets)))
    )


def rank_phrases(
    counts: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Score and rank materialized `count_phrases` output, as described in `mine_collocations`."""
    splits = _split_phrases(counts)
    scored = _drop_nested_phrases(
        _score_weakest_splits(splits, counts), splits, config.nested_percent
    )
    totals = counts.filter("phrase = ''").select(
        "lang", F.col("occurrences").alias("words")
    )
    return skew_join(_top_k_per_language(scored, config.top), totals, ["lang"]).select(
        "lang",
        "rank",
        "phrase",
        "occurrences",
        "first_part",
        "last_part",
        "words",
        "score",
    )


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    counting_config: CountingConfig = CountingConfig(),
) -> DataFrame:
    """Return the top-scoring word bigrams and trigrams in `text` per `lang`, with a 1-based `rank`.

    Each row has the phrase's `occurrences`, the `first_part` and `last_part` counts of its
    lowest-scoring split, the language's total `words`, and that split's `score` in integer
    millionths. Ties between splits go to the earlier one. Ties between phrases are broken by
    descending frequency, then by byte order.

    A null `lang` is treated as `und`. Null and empty texts are skipped, long texts are not
    truncated, and duplicate rows are each counted. Other columns are ignored, and empty input
    produces empty output.
    """
    counts = materialize_to_parquet(
        count_phrases(docs, config.min_count, counting_config), "phrases"
    )
    return rank_phrases(counts, config)
