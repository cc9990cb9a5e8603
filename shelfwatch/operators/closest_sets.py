"""Exact top-k set similarity join on Jaccard similarity, without an all-pairs comparison.

Items are processed in tiers of increasing frequency, and a pair is generated in the tier of its
rarest shared item. Rare items occur in few sets, so they are cheap to join, and they determine
most rankings. In later tiers, three exact pruning rules avoid pairing all sets that contain a
frequent item:

* a set with too few remaining items cannot form a new pair;
* a set stops probing once its remaining items cannot change its top k;
* among sets with identical remaining items, only the k + 1 smallest can enter any ranking.

Most sets are narrow, meaning they have few frequent items, and are never joined to each other on
those items. Instead, they traverse a prefix tree of their item combinations and are compared only
with the few smallest sets containing each combination.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.batches import union_batches
from shelfwatch.operators.skew import skew_join, tiled_join
from shelfwatch.sources.storage import (
    checkpoint,
    checkpoint_with_count,
    materialize_to_parquet,
)

_PAIR_KEYS = ("owner", "other", "size", "other_size")
_TIER_GROWTH = 4.0


def _jaccard_similarity(shared_count: Column) -> Column:
    return shared_count / (F.col("size") + F.col("other_size") - shared_count)


def _assign_tiers(
    members: DataFrame, max_rare_freq: int, max_narrow_items: int
) -> DataFrame:
    """Keep items that occur in multiple sets, adding the item's frequency `tier`, the set's `size`
    and a `narrow` flag for sets with at most `max_narrow_items` beyond the first tier.
    """
    members = checkpoint(members.toDF("owner", "item").dropna().distinct())
    item_counts = members.groupBy("item").count().filter(F.col("count") > 1)
    tier = F.greatest(
        F.lit(0), F.ceil(F.log(_TIER_GROWTH, F.col("count") / max_rare_freq))
    )
    tiers = item_counts.select("item", tier.alias("tier"))
    tiered = checkpoint(skew_join(members, tiers, ["item"], "left"))
    is_narrow = F.count_if(F.col("tier") > 0) <= max_narrow_items
    sizes = tiered.groupBy("owner").agg(
        F.count("*").alias("size"), is_narrow.alias("narrow")
    )
    return checkpoint(skew_join(tiered.dropna(subset="tier"), sizes, ["owner"]))


def _find_narrow_pairs(members: DataFrame, top_k: int) -> Iterator[DataFrame]:
    """Yield top-k candidate pairs of narrow sets, with their count of `shared` frequent items.

    Each set is paired with the smallest sets containing each of its items. If more sets may share
    a prefix, it is extended by each later item and the step repeats. No nearest neighbour is
    missed: the items two sets share lead either to a prefix where they are paired, or to one whose
    smaller sets are all at least as similar. Work per set is bounded by its item combinations,
    regardless of the number of sets.
    """
    frequent_items = members.filter("narrow AND tier > 0")
    sets = frequent_items.groupBy("owner", "size").agg(
        F.collect_list("item").alias("items")
    )
    prefixes = sets.withColumn(
        "path", F.explode(F.transform("items", lambda item: F.array(item)))
    )
    size_rank = F.row_number().over(Window.partitionBy("path").orderBy("size", "owner"))
    candidate = F.expr(
        "struct(owner AS other, size AS other_size, items AS other_items)"
    )
    suffix_items = F.filter("items", lambda item: item > F.element_at("path", -1))
    next_prefix = F.explode(
        F.transform(suffix_items, lambda item: F.array_append("path", item))
    )
    prefixes, count = checkpoint_with_count(prefixes)
    while count:
        smallest_sets = prefixes.withColumn("place", size_rank).filter(
            F.col("place") <= top_k + 2
        )
        candidates = smallest_sets.groupBy("path").agg(
            F.collect_list(candidate).alias("holders")
        )
        joined = materialize_to_parquet(
            skew_join(prefixes, candidates.filter("size(holders) > 1"), ["path"]), "met"
        )
        pairs = joined.select("*", F.inline("holders")).filter("owner != other")
        yield pairs.selectExpr(
            *_PAIR_KEYS, "size(array_intersect(items, other_items)) AS shared"
        )
        to_extend = joined.filter(F.size("holders") > top_k + 1).drop("holders")
        prefixes, count = checkpoint_with_count(
            to_extend.withColumn("path", next_prefix)
        )


def _summarise_remaining_items(
    members: DataFrame, tier: int, min_shared: int
) -> DataFrame:
    """Summarise each set's items from `tier` onward, keeping sets with at least `min_shared`.

    `left` is their count, `digest` their 128-bit hash and `later` the count in subsequent tiers.
    """
    digest = F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)))
    remaining = (
        members.filter(F.col("tier") >= tier)
        .groupBy("owner", "size")
        .agg(
            F.count("*").alias("left"),
            F.count_if(F.col("tier") > tier).alias("later"),
            digest.alias("digest"),
        )
    )
    return checkpoint(remaining.filter(F.col("left") >= min_shared))


def _find_candidate_pairs(
    items: DataFrame, remaining: DataFrame, ranking: DataFrame, top_k: int
) -> DataFrame:
    """Return the candidate pairs that survive pruning, with their `shared` count in this tier.

    The `lane` join key prevents narrow sets from pairing with each other on frequent items.
    """
    thresholds = ranking.filter(F.col("rank") == top_k).select(
        "owner", F.col("overlap").alias("bar")
    )
    probe_sets = (
        remaining.join(thresholds, "owner", "left")
        .fillna({"bar": 0.0})
        .filter(F.col("left") / F.col("size") >= F.col("bar"))
        .select("owner", "later", "bar")
    )
    size_rank = F.row_number().over(
        Window.partitionBy("digest").orderBy("size", "owner")
    )
    candidates = remaining.withColumn("place", size_rank).filter(
        F.col("place") <= top_k + 1
    )
    candidate_items = skew_join(
        items, candidates.select("owner", "later"), ["owner"]
    ).withColumnsRenamed(
        {"owner": "other", "size": "other_size", "later": "other_later"}
    )
    probe_keys = F.when(F.col("lane"), F.lit([False])).otherwise(F.lit([False, True]))
    candidate_items = candidate_items.withColumn("lane", F.explode(probe_keys))
    return (
        tiled_join(
            skew_join(items, probe_sets, ["owner"]), candidate_items, ["item", "lane"]
        )
        .filter(F.col("owner") != F.col("other"))
        .groupBy(*_PAIR_KEYS, "later", "other_later", "bar")
        .agg(F.count("*").alias("shared"))
    )


def _add_later_items(
    pairs: DataFrame, later_items: DataFrame, min_shared: int
) -> DataFrame:
    """Prune pairs by upper bound, then count later-tier matches from the shorter item list."""
    upper_bound = F.col("shared") + F.least("later", "other_later")
    pairs = checkpoint(
        pairs.filter(
            (upper_bound >= min_shared)
            & (_jaccard_similarity(upper_bound) >= F.col("bar"))
        )
    )
    is_shorter = F.col("later") <= F.col("other_later")
    oriented_pairs = pairs.select(
        *_PAIR_KEYS,
        F.when(is_shorter, F.col("owner")).otherwise(F.col("other")).alias("short"),
        F.when(is_shorter, F.col("other")).otherwise(F.col("owner")).alias("long"),
    )
    later_items = later_items.select("owner", "item")
    probe_items = skew_join(
        oriented_pairs, later_items.toDF("short", "item"), ["short"]
    )
    matches = skew_join(
        probe_items, later_items.toDF("long", "item"), ["long", "item"], "semi"
    )
    counts = pairs.select(*_PAIR_KEYS, "shared").union(
        matches.select(*_PAIR_KEYS, F.lit(1))
    )
    return counts.groupBy(*_PAIR_KEYS).agg(F.sum("shared").alias("shared"))


def _rank_pairs(pairs: DataFrame, top_k: int) -> DataFrame:
    """Deduplicate pairs and keep each owner's `top_k` by Jaccard similarity.

    A pair generated again in a later tier omits its rarer items, so the maximum count is used.
    """
    deduped = pairs.groupBy(*_PAIR_KEYS).agg(F.max("shared").alias("shared"))
    window = Window.partitionBy("owner").orderBy(
        F.desc("overlap"), F.desc("shared"), "other"
    )
    scored = deduped.withColumn("overlap", _jaccard_similarity(F.col("shared")))
    return scored.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= top_k
    )


def find_closest_sets(
    members: DataFrame,
    top_k: int,
    min_shared: int = 1,
    max_rare_freq: int = 64,
    max_narrow_items: int = 12,
) -> DataFrame:
    """Find each set's `top_k` most similar sets that share at least `min_shared` items.

    Takes `(owner, item)` rows and returns `owner, rank, other, shared, overlap`. Ties are broken
    by most shared items, then smallest id. `max_rare_freq` caps the item frequency of the first
    tier and `max_narrow_items` the frequent items in a narrow set; both affect only performance.
    """
    members = _assign_tiers(members, max_rare_freq, max_narrow_items)
    tiers = members.agg(F.sort_array(F.collect_set("tier"))).first()[0]
    empty_pairs = members.select("owner", "owner", "size", "size", "size").limit(0)
    candidates = union_batches(
        empty_pairs.toDF(*_PAIR_KEYS, "shared"), *_find_narrow_pairs(members, top_k)
    )
    ranking = checkpoint(
        _rank_pairs(candidates.filter(F.col("shared") >= min_shared), top_k)
    )
    for tier in tiers:
        skip_narrow = (F.col("narrow") & F.lit(tier > 0)).alias("lane")
        items = members.filter(F.col("tier") == tier).select(
            "owner", "size", "item", skip_narrow
        )
        pairs = _find_candidate_pairs(
            items, _summarise_remaining_items(members, tier, min_shared), ranking, top_k
        )
        if tier != tiers[-1]:
            pairs = _add_later_items(
                pairs, members.filter(F.col("tier") > tier), min_shared
            )
        candidates = pairs.filter(F.col("shared") >= min_shared).select(
            *_PAIR_KEYS, "shared"
        )
        ranking = checkpoint(
            _rank_pairs(candidates.union(ranking.select(*_PAIR_KEYS, "shared")), top_k)
        )
    return ranking.select("owner", "rank", "other", "shared", "overlap")
