"""Tests for phrase counts and collocations against brute force, HAT-trie bursts and spill runs."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import phrase_counts
from shelfwatch.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    rank_phrases,
)
from shelfwatch.llm.hat_trie import HatTrie, pack_phrases
from shelfwatch.llm.phrase_counts import CountingConfig
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.documents import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, generate_text

LOW_MEMORY_CONFIG = CountingConfig(
    trie_phrases=300, burst_size=16, partition_bytes=5000, fan_out=3
)


def reference_counts(rows: list[tuple]) -> Counter:
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for width in range(4):
                for start in range(len(words) - max(width - 1, 0)):
                    counts[
                        "und" if lang is None else lang,
                        tuple(words[start : start + width]),
                    ] += 1
    return counts


def reference_collocations(
    rows: list[tuple], config: CollocationConfig = CollocationConfig()
) -> list[tuple]:
    counts = reference_counts(rows)
    max_extension_counts = Counter()
    phrases_by_lang = {}
    frequent = {
        key: n for key, n in counts.items() if len(key[1]) > 1 and n >= config.min_count
    }
    for (lang, words), joint_count in frequent.items():
        for subphrase in (words[1:], words[:-1]):
            max_extension_counts[lang, subphrase] = max(
                max_extension_counts[lang, subphrase], joint_count
            )
    for (lang, words), joint_count in frequent.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [
            10**6 * joint_count**2 // (left * right) for left, right in split_counts
        ]
        if (
            100 * max_extension_counts[lang, words]
            < config.nested_percent * joint_count
        ):
            weakest_split = split_counts[scores.index(min(scores))]
            row = (
                " ".join(words),
                joint_count,
                *weakest_split,
                counts[lang, ()],
                min(scores),
            )
            phrases_by_lang.setdefault(lang, []).append(row)
    for phrases in phrases_by_lang.values():
        phrases.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [
        (lang, rank, *row)
        for lang, phrases in phrases_by_lang.items()
        for rank, row in enumerate(phrases[: config.top], 1)
    ]


def make_random_rows() -> list[tuple]:
    rng = random.Random(2)
    fragments = [
        *"a a a B b É é 🔥 ｚ x\x01 x y\xa0z \x1c \0".split(" "),
        *".,;:!?\n\v\f\r\t",
    ]
    fragments += [
        "New York City",
        "new york",
        "ice cream",
        *generate_text(1, 12).split(),
    ]
    texts = (" ".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(500))
    return [
        (0, text, rng.choice(["en", "en", "de", "", "und", None])) for text in texts
    ]


def make_spill_batches(
    rows: list[tuple], config: CountingConfig, num_partitions: int
) -> list[pa.RecordBatch]:
    batch = pa.record_batch(
        {"lang": ["en"] * len(rows), "text": [row[1] for row in rows]}
    )
    spills = phrase_counts._spill_runs([batch], config, num_partitions)
    return [runs.slice(i, 1) for runs in spills for i in range(len(runs))]


@pytest.mark.parametrize(
    ("selection", "counting"),
    [
        (CollocationConfig(), CountingConfig()),
        (CollocationConfig(2, 30, 150), LOW_MEMORY_CONFIG),
    ],
)
def test_collocations_match_brute_force(spark, selection, counting):
    rows = make_random_rows()
    expected = reference_collocations(rows, selection)
    assert {row[2].count(" ") for row in expected} == {1, 2}
    assert_rows(
        mine_collocations(make_df(spark, DOCUMENT_SCHEMA, rows), selection, counting),
        expected,
    )


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 10**15
    counts = {
        "": 4 * large_count,
        "a": large_count + 1,
        "b": large_count,
        "a b": large_count,
    }
    rows = (("en", *row) for row in counts.items())
    ranked_df = rank_phrases(
        make_df(spark, "lang string, phrase string, occurrences long", rows)
    )
    assert_rows(
        ranked_df,
        [
            (
                "en",
                1,
                "a b",
                large_count,
                large_count + 1,
                large_count,
                4 * large_count,
                999_999,
            )
        ],
    )


@pytest.mark.parametrize("burst_size", [1, 7, 200])
def test_trie_containers_burst_at_every_depth_and_preserve_counts(burst_size):
    rng = np.random.default_rng(1)
    trie = HatTrie(burst_size)
    expected = Counter()
    for _ in range(8):
        phrases = pack_phrases(
            [rng.zipf(skew, 500) % 2**21 for skew in (2.0, 2.0, 1.1)]
        )
        trie.add(*np.unique(phrases, return_counts=True))
        expected.update(phrases.tolist())
    containers = [
        dict(zip(keys.tolist(), counts.tolist())) for keys, counts in trie.containers()
    ]
    assert max(map(len, containers)) <= burst_size
    assert {
        key: n for container in containers for key, n in container.items()
    } == expected
    assert [key for container in containers for key in sorted(container)] == sorted(
        expected
    )


def test_runs_are_sorted_and_preserve_counts_across_chunks_and_spills(monkeypatch):
    monkeypatch.setattr(phrase_counts, "_WORDS_AT_ONCE", 97)
    rows = [(0, generate_text(1, 3000), "en"), (0, "a a a a", "en")]
    totals = Counter()
    partition_by_phrase = {}
    for run in make_spill_batches(rows, LOW_MEMORY_CONFIG, 5):
        word_columns, counts = phrase_counts._Phrases.read(run)
        phrases = list(zip(*(words.to_pylist() for words in word_columns)))
        assert phrases == sorted(set(phrases))
        for phrase, count in zip(phrases, counts):
            assert (
                partition_by_phrase.setdefault(phrase, run["partition"][0])
                == run["partition"][0]
            )
            totals["en", tuple(word.decode() for word in phrase if word)] += count
    assert totals == reference_counts(rows)


def test_common_leading_bigram_does_not_skew_partitions():
    partition_sizes = Counter()
    for run in make_spill_batches(
        [(0, f"of the w{i}") for i in range(20_000)], CountingConfig(), 32
    ):
        partition_sizes[run["partition"][0]] += len(
            phrase_counts._Phrases.read(run).counts
        )
    assert max(partition_sizes.values()) < 1.2 * partition_sizes.total() / 32


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_rows(mine_collocations(odd_docs), reference_collocations(EDGE_CASE_ROWS))
    assert mine_collocations(odd_docs.filter("doc_id IN (1, 2, 3)")).isEmpty()
    assert mine_collocations(no_docs).isEmpty()
