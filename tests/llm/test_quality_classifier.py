"""Tests for ordinal regression on known weights and quality grading on held-out documents."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import quality_classifier
from shelfwatch.llm.corpus import CLEAN, Corpus
from shelfwatch.llm.ordinal import SparseRows, fit_cumulative_link
from shelfwatch.llm.quality_classifier import (
    fit_grade_model,
    grade_documents,
    filter_by_grade,
)
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.documents import assert_columns_preserved, make_corpus, generate_text

RATINGS_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([1.5, -2.0, 0.0])
    thresholds = np.array([-2.0, 0.0, 0.5, 3.0])
    features = rng.normal(size=(20_000, 3))
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.tile([0, 1, 2], len(features)), features.ravel(), np.arange(0, 60_001, 3)
    )
    fitted = fit_cumulative_link(rows, ranks, 3, penalty=1.0)
    assert np.concatenate(fitted) == pytest.approx(
        np.append(weights, thresholds), abs=0.08
    )


def test_fit_minimizes_reference_loss():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(200, 4))
    ranks = np.searchsorted([-1, 1], features @ [2, -1, 0, 0] + rng.logistic(size=200))

    def loss(params: np.ndarray) -> float:
        total = 3 * np.abs(params[:4]).sum()
        for row, rank in zip(features, ranks):
            tail_probs = [
                1,
                *(
                    1 / (1 + math.exp(threshold - row @ params[:4]))
                    for threshold in params[4:]
                ),
                0,
            ]
            total -= math.log(tail_probs[rank] - tail_probs[rank + 1])
        return total

    rows = SparseRows(np.tile(range(4), 200), features.ravel(), np.arange(0, 801, 4))
    fitted = np.concatenate(fit_cumulative_link(rows, ranks, 4, penalty=3.0))
    assert all(
        loss(fitted + step) > loss(fitted)
        for step in (*np.eye(6) / 50, *-np.eye(6) / 50)
    )


@pytest.mark.parametrize(("max_rows", "missed"), [(20_000, 0.02), (600, 0.1)])
def test_rejects_junk_and_toxic_but_keeps_clean_held_out_documents(
    spark, data_folder, max_rows, missed
):
    corpus = Corpus(spark, str(data_folder / "sf0.1"))
    model = fit_grade_model(
        corpus.documents, corpus.ratings.filter("doc_id % 4 > 0"), max_rows
    )
    held_out = corpus.documents.join(corpus.ratings.filter("doc_id % 4 = 0"), "doc_id")
    graded = grade_documents(held_out, model, CLEAN)
    means = graded.groupBy("grade").agg(
        F.expr("avg(int(kept))"), F.avg("expected_grade")
    )
    toxic, junk, clean = collect_sorted_rows(means)
    assert toxic[1] <= missed and junk[1] <= 0.1 and clean[1] >= 0.99
    assert toxic[2] < 0.5 < junk[2] < 1.5 < clean[2]


def test_detects_unseen_forms_of_toxic_stem(spark):
    # "grubb" is a synthetic toxic stem; each text that contains it uses unique suffixes.
    def make_text(seed: int) -> str:
        suffix = f"{seed:03}".translate(str.maketrans("0123456789", "aeioulmnst"))
        return generate_text(seed) + f" grubb{suffix} grubb{suffix}s" * (seed % 2)

    docs = make_corpus(spark, map(make_text, range(120)))
    model = fit_grade_model(
        docs, make_df(spark, RATINGS_SCHEMA, ((n, 1 - n % 2) for n in range(100)))
    )
    filtered = filter_by_grade(docs.filter("doc_id >= 100"), model, min_grade=1)
    assert_rows(filtered.select("doc_id"), zip(range(100, 120, 2)))


@pytest.fixture(scope="module")
def rated(spark):
    # Synthetic texts; every other one is deliberately corrupted with punctuation.
    texts = [
        generate_text(seed).replace(" ", "!! " if seed % 2 else " ")
        for seed in range(100, 200)
    ]
    return make_corpus(spark, texts), make_df(
        spark, RATINGS_SCHEMA, ((n, 1 if n % 2 else 5) for n in range(100))
    )


def test_grades_match_reference_implementation(rated):
    docs, ratings = rated
    model = fit_grade_model(
        docs, ratings.withColumn("grade", F.expr("grade + int(doc_id > 80)"))
    )
    weights = dict(zip(model.columns, model.weights))

    def compute_expected_row(text: str) -> tuple:
        features = quality_classifier.extract_text_features(pa.array([text]))
        score = sum(
            weights.get(column, 0) * value
            for column, value in zip(features.columns, features.values)
        )
        tail_probs = [
            1,
            *(1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds),
            0,
        ]
        return (
            text,
            float(-np.diff(tail_probs) @ [1, 2, 5, 6]),
            tail_probs[2],
            tail_probs[2] >= 0.5,
        )

    result = grade_documents(docs, model, min_grade=5).drop("doc_id", "lang", "source")
    assert_rows(
        result,
        (
            compute_expected_row(text)
            for (text,) in collect_sorted_rows(docs.select("text"))
        ),
    )


def test_training_sample_respects_size_limits_regardless_of_partitioning(rated):
    docs, ratings = rated
    sample = quality_classifier._sample_training_data(
        docs, ratings.union(ratings), 30, 10**6
    )
    assert len(sample) == 30
    capped_sample = quality_classifier._sample_training_data(
        docs.union(docs).repartition(5), ratings, 30, 500
    )
    assert 400 < sum(map(len, capped_sample["columns"].to_pylist())) <= 500
    assert capped_sample.to_pylist() == sample.to_pylist()[: len(capped_sample)]


def test_handles_edge_cases_and_empty_input(spark, rated, odd_docs, no_docs):
    model = fit_grade_model(*rated)
    graded = grade_documents(odd_docs, model, min_grade=3)
    blank_docs = graded.filter("doc_id BETWEEN 1 AND 3")
    assert_rows(
        blank_docs.select("expected_grade", "tail_probability", "kept"),
        [(1, 0, False)] * 3,
    )
    assert_columns_preserved(graded)
    filtered = filter_by_grade(odd_docs.filter("lang = 'xx'"), model, min_grade=3)
    assert filtered.columns == odd_docs.columns
    assert_rows(filtered.select("doc_id"), zip([4, 4, 5, 5, None, -7]))
    assert grade_documents(no_docs, model, 3).isEmpty()


@pytest.mark.parametrize(
    ("ratings", "verdicts"),
    [
        ([(4, None), (None, 1), (99, 1)], [(None, True)]),
        ([(4, 2), (1, 2)], [(2.0, True)]),
        ([(4, 0), (4, 2), (4, 2)], [(0.0, False), (1.0, True)]),
    ],
)
def test_degenerate_ratings_give_well_defined_results(
    spark, odd_docs, ratings, verdicts
):
    model = fit_grade_model(odd_docs, make_df(spark, RATINGS_SCHEMA, ratings))
    graded = grade_documents(odd_docs, model, min_grade=2)
    assert_rows(graded.select("expected_grade", "kept").distinct(), verdicts)
