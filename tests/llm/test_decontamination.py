"""Decontamination tests using hand-computed cases and brute force. Benchmark items are synthetic."""

import random

import pytest

from shelfwatch.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_benchmark_passages,
)
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.documents import (
    LONG_TEXT,
    assert_columns_preserved,
    make_corpus,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def test_matches_ignore_case_and_punctuation_and_map_to_original_offsets(spark):
    items = [
        (10, "What is the capital of the very small island state?", "Port Émile"),
        (9, ""),
    ]
    items.append(
        (2, "capital of the very small island state -- port Émile, or not", None)
    )
    items_df = make_df(spark, "item_id long, question string, answer string", items)
    passage = "WHAT is\nthe capital, of the very-small island state?! Port Émile or"
    texts = [
        f"🔥 Quiz: {passage} maybe? (port  Émile)",
        "Airport Émile, port émile, port Émiles",
    ]
    result_df = find_benchmark_passages(
        make_corpus(spark, texts), Benchmark(items_df, ["question", "answer"])
    )
    contaminated, clean = result_df.orderBy("doc_id").collect()
    assert [texts[0][span.start : span.end] for span in contaminated.hit_spans] == [
        passage,
        "port  Émile",
    ]
    assert (contaminated.n_words, contaminated.n_hit, contaminated.hit_items) == (
        18,
        15,
        ["10", "2"],
    )
    assert (clean.n_hit, clean.hit_spans, clean.hit_items) == (0, [], [])


def test_full_window_matches_at_any_item_offset_but_shorter_excerpt_does_not(spark):
    item = [f"w{i}" for i in range(37)]
    excerpts = [
        item[start : start + length]
        for length in (9, 10, 11)
        for start in range(38 - length)
    ]
    benchmark = Benchmark(make_df(spark, ITEM_SCHEMA, [(1, " ".join(item))]))
    result_df = find_benchmark_passages(
        make_corpus(spark, map(" ".join, excerpts)), benchmark
    )
    expected = [len(words) if len(words) >= 10 else 0 for words in excerpts]
    assert_rows(result_df.select("doc_id", "n_hit"), enumerate(expected))


@pytest.mark.parametrize(
    "window, automaton_bytes", [(5, 2**23), (5, 120), (6, 2**23), (1, 2**23)]
)
def test_single_and_multiple_automata_match_brute_force(spark, window, automaton_bytes):
    rng = random.Random(1)
    texts = [rng.choices("abc", k=rng.randrange(30)) for _ in range(100)] * 2
    items = [(i % 17, rng.choices("abc", k=rng.randint(3, 9))) for i in range(20)]

    def reference_hits(words: list[str]) -> tuple:
        hit_positions, hit_items = set(), set()
        for item_id, item in items:
            width = min(window, len(item))
            windows = [
                item[start : start + width] for start in range(len(item) - width + 1)
            ]
            for start in range(len(words)):
                if words[start : start + width] in windows:
                    hit_positions.update(range(start, start + width))
                    hit_items.add(str(item_id))
        return len(words), len(hit_positions), sorted(hit_items)

    items_df = make_df(
        spark, ITEM_SCHEMA, [(item_id, " ".join(item)) for item_id, item in items]
    )
    benchmark = Benchmark(items_df, window=window, automaton_bytes=automaton_bytes)
    assert (len(benchmark.portions()) > 1) == (automaton_bytes < 1000)
    result_df = find_benchmark_passages(
        make_corpus(spark, map(" ".join, texts)), benchmark
    )
    assert_rows(
        result_df.select("n_words", "n_hit", "hit_items"), map(reference_hits, texts)
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    items = [(1, suffix), (1, suffix), (None, generate_text(5)), (3, None), (4, "?!")]
    benchmark = Benchmark(make_df(spark, ITEM_SCHEMA, items))
    result_df = find_benchmark_passages(odd_docs, benchmark)
    hits_df = result_df.filter("n_hit > 0").select("doc_id", "n_hit", "hit_items")
    assert_rows(hits_df, [(-7, 12, ["1"]), (5, 60, []), (None, 60, [])])
    assert_columns_preserved(result_df)
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert clean_df.columns == odd_docs.columns
    assert_rows(clean_df.select("doc_id"), zip([1, 2, 3, 4, 4, 5, None]))
    assert (
        drop_contaminated(odd_docs, Benchmark(make_df(spark, ITEM_SCHEMA, []))).count()
        == 10
    )
    assert find_benchmark_passages(no_docs, benchmark).isEmpty()
