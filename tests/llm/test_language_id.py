"""Tests for rank-order language identification against brute force and on held-out documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import queries
from shelfwatch.llm.corpus import Corpus
from shelfwatch.llm.language_id import identify_languages, fit_language_profiles
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.documents import DOCUMENT_SCHEMA, assert_columns_preserved, make_corpus

SENTENCES = {
    "en": "The shop on the corner sells the tea that they want, and then some.",
    "id": "Toko di sudut jalan menjual teh yang mereka inginkan dan lainnya.",
    "ru": "Магазин на углу продаёт чай, который они хотят.",
}


def build_ngram_profile(text: str, size: int) -> list[str]:
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    counts = Counter(
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_distances_match_brute_force_and_ties_break_alphabetically(spark):
    training_texts = SENTENCES | {"zz": SENTENCES["en"]}
    labelled_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(0, text, lang) for lang, text in training_texts.items()],
    )
    texts = ["THEN the other 12", "jalan-jalan yang", "который час", "你好"]

    def predict_language(text: str) -> tuple[str, float]:
        def rank_distance(lang: str) -> int:
            ranks = {
                ngram: rank
                for rank, ngram in enumerate(
                    build_ngram_profile(training_texts[lang], 40)
                )
            }
            return sum(
                abs(ranks.get(ngram, doc_rank + 40) - doc_rank)
                for doc_rank, ngram in enumerate(doc_profile)
            )

        doc_profile = build_ngram_profile(text, 40)
        best_lang = min(training_texts, key=rank_distance)
        return best_lang, 1 - rank_distance(best_lang) / (40 * len(doc_profile))

    predictions_df = identify_languages(
        make_corpus(spark, texts), fit_language_profiles(labelled_df, size=40)
    )
    assert_rows(
        predictions_df.select("text", "lang_pred", "score"),
        [(t, *predict_language(t)) for t in texts],
    )
    assert [predict_language(text)[0] for text in texts] == ["en", "id", "ru", "en"]
    with pytest.raises(ValueError, match="more than 3 values"):
        fit_language_profiles(labelled_df, max_languages=3)


def test_identifies_language_of_held_out_documents(spark, sample_folder):
    docs_df = Corpus(spark, sample_folder).documents
    held_out_df = (
        queries.language_id(spark, sample_folder)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 0.15 < count / docs_df.count() < 0.25 and accuracy >= 0.98


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    profiles = fit_language_profiles(odd_docs)
    predictions_df = identify_languages(
        odd_docs.withColumn("score", F.lit("replaced")), profiles
    )
    counts_df = predictions_df.groupBy("lang_pred", F.col("score") > 0).count()
    assert_rows(counts_df, [("und", False, 3), ("xx", True, 6), ("yy", True, 1)])
    assert_columns_preserved(predictions_df)
    assert identify_languages(no_docs, profiles).isEmpty()
    for text, case_profiles in (
        ("12 + ́", profiles),
        ("word", fit_language_profiles(no_docs)),
    ):
        undetermined_df = identify_languages(make_corpus(spark, [text]), case_profiles)
        assert_rows(undetermined_df.select("lang_pred", "score"), [("und", 0.0)])
