"""Tests for fill-in-the-middle (FIM) against a reference implementation, and for chunk caching."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import chunks
from shelfwatch.llm.fill_in_middle import FimConfig, apply_fim, invert_fim
from tests.compare import assert_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    generate_text,
)

RESULT_COLUMNS = ("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output")


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, config: FimConfig = FimConfig()
) -> tuple:
    text, terminators = text or "", re.escape(config.terminators)
    units = re.findall(f"[^{terminators}]*[{terminators}]|[^{terminators}]+", text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.marks)
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if draws[3] % 100 < config.spm_percent else "psm"
    parts = dict(zip("psm", map(str.__add__, config.marks, (prefix, suffix, middle))))
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(map(parts.get, form)),
        text,
    )


def rearrange_and_restore(docs_df, config: FimConfig = FimConfig()):
    restored_text = invert_fim(F.col("output"), F.col("form"), config)
    return apply_fim(docs_df, config).select(*RESULT_COLUMNS, restored_text)


def make_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    fragments = ["\n", "\n\n", "\r\n", "é", "🔥" * 40, "<", "S>x", "<M", " ", ". ", "]"]
    fragments += [generate_text(seed, 50) for seed in range(4)]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def get_line_end_offsets(
    texts: list[str], cache: chunks.SummaryCache
) -> list[list[int]]:
    index = chunks.UnitIndex(pa.array(texts), cache)
    return [
        [
            index.chars(text_idx, unit_idx + 1)
            for unit_idx in range(index.count(text_idx))
        ]
        for text_idx in range(len(texts))
    ]


@pytest.mark.parametrize(
    "how", [FimConfig(), FimConfig(3, 60, 20, ".]é", "«a»", "«b»", "«c»")]
)
def test_outputs_match_reference_and_round_trip(spark, how):
    texts = [
        *make_random_texts(400),
        "\n" * 5000,
        "a" * 5000,
        "<P>",
        "a\n<S>\nb",
        "\n",
        "<M",
    ]
    expected = [reference_fill_in_middle(*row, how) for row in enumerate(texts)]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_rows(rearrange_and_restore(make_corpus(spark, texts), how), expected)


def test_repeated_passage_hits_cache_at_any_offset():
    passage = "\n".join(generate_text(seed, 12) for seed in range(400))
    cache = chunks.SummaryCache("\n")
    for shift in range(20):
        get_line_end_offsets([f"{generate_text(shift, shift)}{passage}{shift}"], cache)
    assert cache.summarised_bytes < 2 * len(passage)


@pytest.mark.parametrize("capacity", [0, 5000, 2**20])
def test_fingerprint_collisions_and_full_cache_do_not_change_line_offsets(
    monkeypatch, capacity
):
    monkeypatch.setattr(chunks, "fingerprint", lambda chunk: len(chunk) % 3)
    texts = make_random_texts(100)
    expected = [
        [line.end() for line in re.finditer(r"[^\n]*\n|[^\n]+", text)] for text in texts
    ]
    assert get_line_end_offsets(texts, chunks.SummaryCache("\n", capacity)) == expected


@pytest.mark.parametrize("mark", ["", "<P>", "<P>x", ">x", "##"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError, match="impossible to restore"):
        FimConfig(middle_mark=mark)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    colliding_df = odd_docs.withColumns(
        dict.fromkeys(RESULT_COLUMNS[1:], F.lit("replaced"))
    )
    assert_rows(
        rearrange_and_restore(colliding_df),
        (reference_fill_in_middle(*row[:2]) for row in EDGE_CASE_ROWS),
    )
    assert_columns_preserved(apply_fim(colliding_df))
    assert apply_fim(no_docs).isEmpty()


@pytest.mark.parametrize("line", ["\n", "0\n", "é🔥\n"])
def test_heavily_repeated_line_yields_few_small_distinct_chunks(line):
    cache = chunks.SummaryCache("\n")
    num_lines = 1_000_000
    index = chunks.UnitIndex(pa.array(["", line * num_lines, "end"]), cache)
    assert [index.count(text_idx) for text_idx in range(3)] == [0, num_lines, 1]
    for num_units in (1, 4096, 4097, 777_777, num_lines):
        assert index.chars(1, num_units) == num_units * len(line)
    assert cache.summarised_bytes < 50_000
