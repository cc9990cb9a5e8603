"""Tests for quality rules: text metrics against brute force, and per-group adaptive thresholds."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import quality_rules as rules
from shelfwatch.llm import queries
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.documents import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    make_corpus,
    generate_text,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)


def measured(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\t", "a\n", "\n", "\r\n", "#🔥\xa0", "\x0b\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += ["a " * count for count in range(7, 11)]
    assert_rows(
        rules.add_text_metrics(make_corpus(spark, texts)).select(*METRIC_COLUMNS),
        map(measured, texts),
    )


def test_base_rule_enforces_min_words_and_max_repetition(spark):
    repeated = f"{generate_text(1, 15)} x {generate_text(1, 15)} "
    texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        repeated + generate_text(3, 69),
        repeated + generate_text(3, 68),
    ]
    evaluated = rules.evaluate_documents(make_corpus(spark, texts)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows(
        evaluated,
        [(0, True, False), (1, False, True), (2, False, True), (3, True, False)],
    )


def test_thresholds_adapt_per_source_and_small_sources_fall_back_to_language(spark):
    def make_code_text(seed: int) -> str:
        return generate_text(seed).replace(" ", " $")

    rows = [(0, generate_text(seed), "en", "news") for seed in range(100)]
    rows += [
        (0, make_code_text(seed), lang, "code")
        for seed in range(12)
        for lang in ("en", None)
    ]
    probe_groups = [
        ("en", "news"),
        ("en", "code"),
        ("en", "tiny"),
        (None, None),
        ("rare", "code"),
    ]
    rows += [
        (doc_id, make_code_text(0), *group)
        for doc_id, group in enumerate(probe_groups, 1)
    ]
    filtered = rules.filter_by_rules(
        make_df(spark, DOCUMENT_SCHEMA, rows), rules.QualityRules(prior_documents=10)
    )
    assert_rows(filtered.groupBy("doc_id").count(), [(0, 124), (2, 1), (4, 1)])


def test_threshold_adapts_to_narrow_range_and_tolerates_noise_in_short_texts(spark):
    def make_capitalized_text(
        seed: int, num_capitalized: int, num_words: int = 200
    ) -> str:
        tokens = generate_text(seed, num_words).split()
        return " ".join(
            [*map(str.title, tokens[:num_capitalized]), *tokens[num_capitalized:]]
        )

    texts = [
        make_capitalized_text(0, 120),
        make_capitalized_text(1, 5, 25),
        *(make_capitalized_text(n, 10 + n % 6) for n in range(2, 100)),
    ]
    evaluated = rules.evaluate_documents(make_corpus(spark, texts))
    failed = evaluated.filter(F.array_contains("failed_signals", "capitals"))
    assert_rows(failed.select("doc_id"), zip([0]))


def test_sketches_are_mergeable_and_approximate_quartiles(spark):
    texts = [generate_text(seed, 25) for seed in range(400)]
    docs = rules.add_text_metrics(make_corpus(spark, texts))
    quartile_rules = rules.QualityRules(spreads=0)
    sketches = (
        rules.sketch_signals(docs.filter(f"doc_id % 2 = {parity}")) for parity in (0, 1)
    )
    merged = rules.compute_adaptive_thresholds(
        next(sketches).union(next(sketches)), quartile_rules
    ).first()
    assert (
        merged
        == rules.compute_adaptive_thresholds(
            rules.sketch_signals(docs), quartile_rules
        ).first()
    )
    exact_quartiles = np.quantile(
        [measured(text)[1] / 25 for text in texts], [0.25, 0.75]
    )
    assert tuple(merged.fences["word_length"]) == pytest.approx(
        tuple(exact_quartiles), rel=0.015
    )


def test_evaluation_matches_brute_force_with_distinct_thresholds_per_group(spark):
    rng = random.Random(4)
    strict_rules = rules.QualityRules(spreads=1.0)
    group_sizes = {
        ("en", "a"): 150,
        ("en", "b"): 21,
        ("en", "c"): 19,
        ("de", "a"): 6,
        (None, None): 1,
    }
    rows = []
    for extra_chars, (group, size) in enumerate(group_sizes.items()):
        for _ in range(size):
            text = generate_text(len(rows), 80).replace(" ", "x" * extra_chars + " ")
            rows.append(
                (len(rows), text.replace(" ", " #", rng.choice([0] * 9 + [30])), *group)
            )

    def compute_signals(text: str) -> tuple[float, float, float]:
        num_words, num_chars, num_symbols = measured(text)[:3]
        return num_chars / num_words, num_symbols / num_chars, num_chars

    def compute_thresholds(group: tuple, signal_index: int) -> np.ndarray:
        values = sorted(
            compute_signals(row[1])[signal_index]
            for row in rows
            if row[2:][: len(group)] == group
        )
        q1, q3 = (
            (
                1.02
                ** round(
                    math.log(
                        1 + 1000 * values[math.ceil(quantile * len(values)) - 1], 1.02
                    )
                )
                - 1
            )
            / 1000
            for quantile in (0.25, 0.75)
        )
        spread = q3 - q1 or strict_rules.signals[signal_index].least_spread
        thresholds = np.array([q1 - spread, q3 + spread, q3])
        if not group:
            return thresholds
        return np.average(
            [thresholds, compute_thresholds(group[:-1], signal_index)],
            0,
            [len(values) ** 2, 20**2],
        )

    group_thresholds = {
        group: (compute_thresholds(group, 0), compute_thresholds(group, 1))
        for group in group_sizes
    }

    def passes_rules(text: str, *group: str) -> bool:
        (word_length, symbol_ratio, num_chars), (
            (min_length, max_length, _),
            (_, max_ratio, q3_ratio),
        ) = (compute_signals(text), group_thresholds[group])
        return bool(
            min_length <= word_length <= max_length
            and symbol_ratio <= max_ratio + math.sqrt(q3_ratio / num_chars)
        )

    expected = [(row[0], passes_rules(*row[1:])) for row in rows]
    assert 0.5 < np.mean([passed for _, passed in expected]) < 0.95
    assert len(
        {length_thresholds[1] for length_thresholds, _ in group_thresholds.values()}
    ) == len(group_sizes)
    two_signal_rules = replace(strict_rules, signals=strict_rules.signals[:2])
    evaluated = rules.evaluate_documents(
        make_df(spark, DOCUMENT_SCHEMA, rows), two_signal_rules
    )
    assert_rows(evaluated.select("doc_id", "kept"), expected)


def test_rejects_junk_and_keeps_well_formed_documents(spark, sample_folder):
    labels = spark.read.parquet(f"{sample_folder}/labels.parquet")
    evaluated = queries.quality_rules(spark, sample_folder).filter("n_words >= 20")
    pass_rates = (
        evaluated.join(labels, "doc_id")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    (_, junk_pass_rate), (_, good_pass_rate) = collect_sorted_rows(pass_rates)
    assert junk_pass_rate <= 0.02 and good_pass_rate >= 0.99


def test_plan_has_no_python_udfs(spark, capsys):
    docs = rules.add_text_metrics(make_corpus(spark, ["a"]))
    rules.apply_thresholds(
        docs, rules.compute_adaptive_thresholds(rules.sketch_signals(docs))
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    evaluated = rules.evaluate_documents(odd_docs.withColumn("kept", F.lit("replaced")))
    failed = [(1, 0), (2, 0), (3, 0), (None, 4)]
    passed = [(4, 60), (4, 60), (5, 60), (5, 60), (None, 60), (-7, 100_000)]
    expected = [(*row, False) for row in failed] + [(*row, True) for row in passed]
    assert_rows(evaluated.select("doc_id", "n_words", "kept"), expected)
    assert_columns_preserved(evaluated)
    assert rules.evaluate_documents(no_docs).isEmpty()
