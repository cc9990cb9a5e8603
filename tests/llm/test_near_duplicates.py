"""Tests for near-duplicate clustering against brute force, and for sequential test error bounds."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import near_duplicates
from shelfwatch.llm.minhash import SimilarityConfig
from shelfwatch.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.compare import assert_rows
from tests.llm.documents import assert_columns_preserved, make_corpus, generate_text

STRICT_SIMILARITY = SimilarityConfig(threshold=0.85)


def shingles(text: str) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def reference_clusters(texts: list[str]) -> list[tuple]:
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 85 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_text_with_shingles(seed: int, shingle_count: int) -> str:
    return " ".join(f"w{seed}_{i}" for i in range(shingle_count + 4))


def compute_signatures(texts: list[str]) -> np.ndarray:
    signatures = STRICT_SIMILARITY.sign(pa.array(texts)).field("signature").to_pylist()
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(texts), -1)


@pytest.mark.parametrize("block_rows", [8, 256])
def test_clusters_match_brute_force_for_dense_groups_chains_and_borderline_pairs(
    spark, block_rows
):
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(1, 110), rng.randint(1, 3), rng)
        for _ in range(150)
    ]
    chain = [generate_text(2, 150)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts += [
        *chain,
        *[generate_text(3)] * 40,
        *(f"{generate_text(4, 80)} {generate_text(n, 9)}" for n in range(10, 40)),
    ]
    texts += [
        make_text_with_shingles(1, 100),
        make_text_with_shingles(1, 85),
        make_text_with_shingles(2, 100),
        make_text_with_shingles(2, 84),
    ]
    texts += [
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "",
        " ",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    assert_rows(
        cluster_near_duplicates(
            make_corpus(spark, texts), STRICT_SIMILARITY, block_rows
        ),
        reference_clusters(texts),
    )


def test_keeps_pairs_at_threshold_and_prunes_dissimilar_candidates():
    def count_retained_pairs(shared_shingles: int) -> int:
        texts = [
            make_text_with_shingles(seed, size)
            for seed in range(200)
            for size in (100, shared_shingles)
        ]
        candidate_mask = np.kron(np.eye(200), [[0, 1], [0, 0]]).astype(bool)
        return STRICT_SIMILARITY.survivors(
            compute_signatures(texts), candidate_mask
        ).sum()

    assert count_retained_pairs(85) == 200
    assert count_retained_pairs(60) == 0


def test_pruning_bounds_match_posterior():
    similarity = (np.arange(200_000) + 0.5) / 200_000
    match_probability = similarity + (1 - similarity) / 256

    def posterior(num_matches: int, num_hashes: int) -> float:
        density = match_probability**num_matches * (1 - match_probability) ** (
            num_hashes - num_matches
        )
        return density[similarity >= 0.85].sum() / density.sum()

    step_miss_probability = STRICT_SIMILARITY.miss_probability / len(
        STRICT_SIMILARITY.least_matches
    )
    for num_hashes, min_matches in STRICT_SIMILARITY.least_matches.items():
        assert (
            posterior(min_matches - 1, num_hashes)
            < step_miss_probability
            <= posterior(min_matches, num_hashes)
        )
    assert (
        1 - 0.85**STRICT_SIMILARITY.band_hashes
    ) ** STRICT_SIMILARITY.bands <= STRICT_SIMILARITY.miss_probability


def test_hash_matches_behave_like_independent_trials():
    signatures = compute_signatures(
        [
            make_text_with_shingles(seed, size)
            for seed in range(2000)
            for size in (100, 85)
        ]
    )
    match_rates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.85, abs=0.003)
    assert match_rates.var() == pytest.approx(
        0.85 * 0.15 / STRICT_SIMILARITY.hashes, rel=0.15
    )


@pytest.mark.parametrize("words", [1, 4, 6])
def test_unrelated_short_texts_have_distinct_signatures_and_are_pruned(words):
    texts = [" ".join(f"w{seed}_{i}" for i in range(words)) for seed in range(20_000)]
    signatures = compute_signatures(texts)
    assert len(set(map(bytes, signatures))) == len(texts)
    assert not STRICT_SIMILARITY.survivors(
        signatures[:1000], np.triu(np.ones((1000, 1000), bool), 1)
    ).any()


def test_tiling_is_linear_for_large_cluster_with_few_outliers(spark):
    members_df = spark.range(100_000).selectExpr(
        "0L AS pivot", "id AS node", "if(id < 5, id, 5) AS label", "0.004 AS room"
    )
    tile_sizes_df = (
        near_duplicates._tiles_across_classes(members_df).groupBy("low", "high").count()
    )
    total_rows, max_tile_rows = tile_sizes_df.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    assert total_rows < 103_000 and max_tile_rows < 350


def test_templated_pages_just_below_threshold_are_not_paired(spark, monkeypatch):
    tiled_node_counts = []
    original_tiling = near_duplicates._tiles_across_classes

    def tiling_spy(members_df):
        tiled_node_counts.append(members_df.select("node").distinct().count())
        return original_tiling(members_df)

    monkeypatch.setattr(near_duplicates, "_tiles_across_classes", tiling_spy)
    texts = [
        f"{generate_text(1, 104)} {make_text_with_shingles(seed, 6)}"
        for seed in range(600)
    ]
    texts.append(f"{texts[0]} more")
    assert_rows(
        cluster_near_duplicates(
            make_corpus(spark, texts), STRICT_SIMILARITY, block_rows=4
        ),
        reference_clusters(texts),
    )
    assert tiled_node_counts[0] < 30


def test_texts_without_a_candidate_are_not_shuffled(spark, set_conf, monkeypatch):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined_row_counts = []
    original_join = near_duplicates.skew_join

    def join_spy(df, *args):
        if "text" in df.columns:
            joined_row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(near_duplicates, "skew_join", join_spy)
    texts = [make_text_with_shingles(seed, 40) for seed in range(300)]
    texts += [f"{text} more" for text in texts[:10]]
    assert_rows(
        cluster_near_duplicates(make_corpus(spark, texts), STRICT_SIMILARITY),
        reference_clusters(texts),
    )
    assert 20 <= sum(joined_row_counts) < 40


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_rows(
        cluster_near_duplicates(odd_docs).drop("n_shingles"),
        [
            *((doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5, None, -7)),
            (4, 4, False),
            (5, 4, False),
            (None, 5, False),
        ],
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert_rows(deduplicated_df.select("doc_id"), zip([1, 2, 3, 4, 5, None, -7]))
    assert_columns_preserved(deduplicated_df)
    assert cluster_near_duplicates(no_docs).isEmpty()
