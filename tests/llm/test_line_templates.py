"""Line deduplication tests using hand-computed cases and brute force. All lines are synthetic."""

import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import line_templates
from shelfwatch.llm.line_templates import drop_recurring_lines
from tests.compare import assert_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    generate_text,
)


@cache
def masked(line: str) -> list[str | None]:
    tokens = line.split()
    masked_tokens = [
        None if re.search(r"[0-9@]|://", token) else token for token in tokens
    ]
    return tokens if 3 * sum(map(bool, masked_tokens)) < len(tokens) else masked_tokens


def share_a_template(left: list, right: list) -> bool:
    if not left or len(left) != len(right) or left[:2] != right[:2]:
        return False
    num_matches = sum(
        token is not None and token == other for token, other in zip(left, right)
    )
    return all(num_matches >= 0.7 * sum(map(bool, line)) for line in (left, right))


def test_long_lines_with_scattered_edits_match_within_similarity_threshold(spark):
    def make_edited_line(num_words: int, positions, replacement: str) -> str:
        tokens = generate_text(num_words, num_words).split()
        return " ".join(
            replacement if i in positions else token for i, token in enumerate(tokens)
        )

    similar_cases = {
        26: (3, 12, 24),
        90: (10, 70),
        120: (5, 60, 110),
        100: range(2, 92, 3),
    }
    cases = similar_cases | {200: range(2, 185, 3)}
    texts = [
        make_edited_line(*case, name)
        for name in ("ana", "budi")
        for case in cases.items()
    ]
    emptied_df = drop_recurring_lines(make_corpus(spark, texts)).filter("text = ''")
    expected = [make_edited_line(*case, "<*>") for case in similar_cases.items()]
    templates_df = emptied_df.select("doc_id", F.col("dropped_lines.template")[0])
    assert_rows(templates_df, enumerate(expected, len(cases)))


def test_variable_fields_become_wildcards_and_prose_is_preserved(spark):
    def make_page(number: int, author: str, topic: str) -> str:
        byline = f"Posted by {author} in {topic} with no replies"
        return f"{byline}\n{generate_text(number)}\n\n{number} 7{number} 1\nPage {number} of 9"

    pages = [
        make_page(1, "ana", "Tea"),
        make_page(2, "budi", "Rice"),
        make_page(3, "cici", "Soap"),
    ]
    cleaned_df = drop_recurring_lines(
        make_corpus(spark, pages), min_documents=3, keep_first=False
    )
    dropped_lines = [
        {"line": 0, "template": "Posted by <*> in <*> with no replies"},
        {"line": 4, "template": "Page <*> of <*>"},
    ]
    expected = [
        (f"{generate_text(number)}\n\n{number} 7{number} 1", dropped_lines)
        for number in (1, 2, 3)
    ]
    assert_rows(cleaned_df.select("text", "dropped_lines"), expected)


def test_keeps_passage_in_first_document_and_its_exact_duplicates(spark):
    passage = generate_text(0, 80)
    listing = "Step 1 of many\nStep 2 of many"
    texts = [
        f"{generate_text(1)}\n{passage}",
        f"{passage}\n{generate_text(2)}",
        f"{generate_text(1)}\n{passage}",
        passage,
    ]
    cleaned_df = drop_recurring_lines(make_corpus(spark, [*texts, listing, listing]))
    expected = [texts[0], generate_text(2), texts[0], "", listing, listing]
    assert_rows(cleaned_df.select("doc_id", "text"), enumerate(expected))


@pytest.mark.parametrize(
    ("min_documents", "tile_rows"), [(4, 256), (2, 256), (4, 3), (2, 3)]
)
def test_small_vocabulary_lines_match_brute_force(
    spark, monkeypatch, min_documents, tile_rows
):
    monkeypatch.setattr(line_templates, "_TILE_ROWS", tile_rows)
    monkeypatch.setattr(line_templates, "_FIRST_ROWS", tile_rows)
    rng = random.Random(1)
    tokens = ["a", "b", "c", "d", "1", "22"]

    def make_random_line() -> str:
        return " ".join(rng.choices(tokens, [9, 2, 1, 1, 1, 1], k=rng.randrange(16)))

    texts = ["\n".join(make_random_line() for _ in range(5)) for _ in range(200)] * 2
    corpus_lines = [
        (masked(line), text) for text in set(texts) for line in text.split("\n")
    ]

    def should_keep(line: str) -> bool:
        masked_line = masked(line)
        return (
            len(
                {
                    text
                    for other, text in corpus_lines
                    if share_a_template(masked_line, other)
                }
            )
            < min_documents
        )

    expected = ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]
    assert 0.2 < len("".join(expected)) / len("".join(texts)) < 0.95
    docs_df = make_corpus(spark, texts).repartition(5)
    cleaned_df = drop_recurring_lines(docs_df, min_documents, keep_first=False)
    assert_rows(cleaned_df.select("doc_id", "text"), enumerate(expected))
    dropped_counts = (
        sum(not should_keep(line) for line in text.split("\n")) for text in texts
    )
    assert_rows(
        cleaned_df.select("doc_id", F.size("dropped_lines")), enumerate(dropped_counts)
    )


@pytest.mark.parametrize("tile_rows", [256, 3])
def test_keep_first_matches_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(line_templates, "_TILE_ROWS", tile_rows)
    monkeypatch.setattr(line_templates, "_FIRST_ROWS", tile_rows)
    rng = random.Random(2)

    def make_random_line() -> str:
        return " ".join(rng.choices("abcd1", [9, 2, 1, 1, 1], k=rng.randrange(16)))

    texts = ["\n".join(make_random_line() for _ in range(5)) for _ in range(150)] * 2
    rng.shuffle(texts)

    def reference_dedup(text: str) -> str:
        earlier_lines = [
            masked(line)
            for doc in texts[: texts.index(text)]
            for line in doc.split("\n")
        ]
        return "\n".join(
            line
            for line in text.split("\n")
            if not any(share_a_template(masked(line), other) for other in earlier_lines)
        )

    cleaned_df = drop_recurring_lines(make_corpus(spark, texts).repartition(5))
    assert_rows(
        cleaned_df.select("doc_id", "text"), enumerate(map(reference_dedup, texts))
    )


def test_leaf_shared_by_all_documents_is_fully_deduplicated(spark):
    text = F.concat(
        F.lit("Sent from my phone by "), F.translate("id", "0123456789", "abcdefghij")
    )
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    assert_rows(
        drop_recurring_lines(docs_df).filter("text != ''").select("doc_id"), zip([0])
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    with_footer_df = odd_docs.withColumn(
        "text", F.concat("text", F.lit("\nAll rights reserved"))
    )
    cleaned_df = drop_recurring_lines(with_footer_df, keep_first=False)
    assert_rows(
        cleaned_df.select("doc_id", "text"), [row[:2] for row in EDGE_CASE_ROWS]
    )
    assert_columns_preserved(cleaned_df)
    assert drop_recurring_lines(no_docs).isEmpty()
