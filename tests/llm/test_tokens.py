"""Tests that encoding, packing and token files exactly reproduce whole-text token IDs."""

import json
import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfwatch.llm import queries
from shelfwatch.llm.packing import PackingConfig, assemble_sequences, pack_documents
from shelfwatch.llm.token_files import read_token_files, write_token_files
from shelfwatch.llm.tokenization import Encoder, Vocabulary
from tests.compare import assert_rows, sort_rows
from tests.llm.documents import EDGE_CASE_ROWS, make_corpus

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


def reference_token_bytes(
    path: Path, texts: list[str | None], end_id: int
) -> list[bytes]:
    encode = Tokenizer.from_file(str(path)).encode_batch
    encodings = encode([text or "" for text in texts], add_special_tokens=False)
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


@pytest.mark.parametrize(
    ("name", "prefix_space"), [(BYTES, False), (WORDS, False), (BYTES, True)]
)
def test_piecewise_encoding_matches_whole_text_encoding(
    tokenizers, tmp_path, name, prefix_space
):
    tokenizer_config = json.loads((tokenizers / name).read_text(encoding="utf-8"))
    if prefix_space:
        tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / name).write_text(json.dumps(tokenizer_config))
    rng = random.Random(1)
    fragments = [*"   \n\n\t\r..,'aAsΣİé1<!\0\x1c\x85\xa0́  　﻿🔥", "'ll", "word"]
    fragments += ["<|endoftext|>", "<|startoftext|>", "x" * 40]
    encoder = Encoder(path.read_text())
    for _ in range(2):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(10_000)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], 7)
        assert list(map(bytes, np.split(ids, offsets[1:-1]))) == reference_token_bytes(
            path, texts, 7
        )
    assert encoder.encode(pa.array([""]), 7)[0].tolist() == [7]


@pytest.fixture(scope="module")
def words(spark, tokenizers):
    return Vocabulary.load(spark, tokenizers / WORDS, end_id=1)


def make_docs_with_lengths(spark, lengths):
    """Build a single-partition corpus of documents with the given token counts."""
    return make_corpus(spark, ("a " * (length - 1) for length in lengths)).coalesce(1)


def sequence_lengths(segments: list[dict]) -> list[int]:
    """Return each sequence's length, asserting that its segments are contiguous and non-empty."""
    end_offsets = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert (
            segment["offset"] == end_offsets[segment["sequence_id"]]
            and segment["length"] > 0
        )
        end_offsets[segment["sequence_id"]] += segment["length"]
    return list(end_offsets.values())


def test_packing_evicts_fullest_window_and_merges_partial_windows(spark, words):
    config = PackingConfig(capacity=10, open_windows=2, max_padding=3)
    segments = pack_documents(
        make_docs_with_lengths(spark, [5, 7, 2, 6, 4, 3, 22]), words, config
    )
    sequences = assemble_sequences(segments, 10)
    assert_rows(
        sequences.selectExpr("doc_ids", "offsets", "length", "length(ids) div 4"),
        [
            ([1, 2], [0, 7], 9, 10),
            ([3, 4], [0, 6], 10, 10),
            ([0, 5, 6], [0, 5, 8], 10, 10),
            *[([6], [0], 10, 10)] * 2,
        ],
    )


def reference_best_fit_packing(
    lengths: list[int], config: PackingConfig
) -> list[list[tuple]]:
    """Best-fit pack into lists of (doc_id, start, length), keeping open windows in LRU order."""

    def free_space(window: list) -> int:
        return config.capacity - sum(length for _, _, length in window)

    def place_segment(segment: tuple, window: list) -> tuple:
        doc_id, start, length = segment
        placed_length = min(length, free_space(window))
        open_windows[:] = [other for other in open_windows if other is not window]
        window.append((doc_id, start, placed_length))
        (open_windows if free_space(window) else closed_windows).append(window)
        return doc_id, start + placed_length, length - placed_length

    def find_best_fit(segment: tuple) -> list | None:
        return min(
            (window for window in open_windows if free_space(window) >= segment[2]),
            key=free_space,
            default=None,
        )

    open_windows, closed_windows = [], []
    for doc_id, length in enumerate(lengths):
        for start in range(0, length, config.capacity):
            segment = doc_id, start, min(config.capacity, length - start)
            if (
                not find_best_fit(segment)
                and len(open_windows) == config.open_windows
                and segment[2] < config.capacity
            ):
                if (
                    free_space(fullest := min(open_windows, key=free_space))
                    > config.max_padding
                ):
                    segment = place_segment(segment, fullest)
                else:
                    closed_windows.append(open_windows.pop(open_windows.index(fullest)))
            place_segment(segment, find_best_fit(segment) or [])

    remaining = [
        segment for window in sorted(open_windows, key=free_space) for segment in window
    ]
    windows_needed = math.ceil(
        sum(length for _, _, length in remaining)
        / (config.capacity - config.max_padding)
    )
    open_windows, max_windows = [], len(closed_windows) + windows_needed
    for segment in sorted(remaining, key=lambda segment: -segment[2]):
        while segment[2]:
            can_open = len(open_windows) + len(closed_windows) < max_windows
            segment = place_segment(
                segment,
                find_best_fit(segment)
                or ([] if can_open else max(open_windows[::-1], key=free_space)),
            )
    return closed_windows + open_windows


@pytest.mark.parametrize("how", [PackingConfig(32, 3, 2), PackingConfig(50, 12, 0)])
def test_packing_matches_reference_implementation(spark, words, how):
    lengths = random.Random(1).choices(range(1, 90), k=300)
    segments = (
        pack_documents(make_docs_with_lengths(spark, lengths), words, how)
        .orderBy("offset")
        .collect()
    )
    sequences = defaultdict(list)
    for segment in segments:
        sequences[segment.sequence_id].append(
            (segment.doc_id, segment.start, segment.length)
        )
    assert sorted(sequences.values()) == sorted(
        reference_best_fit_packing(lengths, how)
    )


def test_padding_is_bounded_when_no_two_documents_fit_in_one_window(spark, words):
    config = PackingConfig(
        capacity=64, open_windows=4, max_padding=2, merge_partitions=2
    )
    docs = make_docs_with_lengths(spark, [33] * 600).repartition(4)
    lengths = sequence_lengths(
        pack_documents(docs, words, config).toArrow().to_pylist()
    )
    assert sum(lengths) == 33 * 600 and max(lengths) == 64
    assert len(lengths) <= sum(lengths) / 62 + 2


def test_sample_is_packed_losslessly_with_little_padding(
    spark, odd_sample_folder, tokenizers
):
    docs = pq.read_table(f"{odd_sample_folder}/documents.parquet").to_pydict()
    remaining = dict(
        zip(docs["doc_id"], reference_token_bytes(tokenizers / WORDS, docs["text"], 1))
    )
    segments = (
        queries.packing(spark, odd_sample_folder).toArrow().sort_by("start").to_pylist()
    )
    for segment in segments:
        ids = remaining[segment["doc_id"]]
        num_bytes = 4 * segment["length"]
        assert len(ids) == 4 * (segment["doc_tokens"] - segment["start"])
        assert zlib.crc32(ids[:num_bytes]) == segment["ids_crc32"]
        remaining[segment["doc_id"]] = ids[num_bytes:]
    assert not any(remaining.values())
    lengths = sequence_lengths(segments)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048


def test_packing_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, words, tokenizers
):
    segments = pack_documents(odd_docs, words)
    expected = reference_token_bytes(
        tokenizers / WORDS, [row[1] for row in EDGE_CASE_ROWS], 1
    )
    packed = [
        row.ids[: 4 * row.length] for row in assemble_sequences(segments).collect()
    ]
    assert sorted(b"".join(packed)) == sorted(b"".join(expected))
    long_doc_segments = segments.filter("doc_id = -7").orderBy("start").collect()
    assert b"".join(segment.ids for segment in long_doc_segments) == expected[-1]
    assert segments.filter("doc_id IS NULL AND start = 0").count() == 2
    assert pack_documents(no_docs, words).isEmpty()


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_files_round_trip_edge_cases(
    spark, odd_docs, tokenizers, tmp_path, end_id
):
    output_dir = str(tmp_path / "token files")
    vocabulary = Vocabulary.load(spark, tokenizers / BYTES, end_id)
    write_token_files(odd_docs, output_dir, vocabulary, parts=4)
    # Simulate a partial file left behind by a lost executor.
    Path(output_dir, "part-00000001-lost.tokens").write_bytes(b"half")
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = reference_token_bytes(
        tokenizers / BYTES, [row[1] for row in EDGE_CASE_ROWS], end_id
    )
    assert sort_rows((row.doc_id, row.ids) for row in rows) == sort_rows(
        (row[0], ids) for row, ids in zip(EDGE_CASE_ROWS, expected)
    )
    assert [row.doc_id for row in rows] == [None, None, -7, 1, 2, 3, 4, 4, 5, 5]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output_dir, vocabulary)


def test_token_files_can_be_memory_mapped_with_numpy(
    spark, sample_folder, tokenizers, tmp_path
):
    digests = queries.token_files(spark, sample_folder, str(tmp_path))
    docs = (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected = reference_token_bytes(tokenizers / BYTES, docs["text"], 0)
    memmap_digests = []
    (manifest,) = tmp_path.glob("manifest/*.json")
    for part in map(json.loads, manifest.read_text().splitlines()):
        tokens, offsets, doc_ids = (
            np.memmap(tmp_path / f"{part['part']}.{extension}", dtype, "r")
            for extension, dtype in {
                "tokens": "<u2",
                "offsets": "<u8",
                "doc_ids": "<i8",
            }.items()
        )
        for doc_id, start, stop in zip(
            doc_ids.tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            ids = tokens[start:stop].astype("<u4").tobytes()
            assert ids == expected[docs["doc_id"].index(doc_id)]
            memmap_digests.append(
                (doc_id, part["tokens_before"] + start, stop - start, zlib.crc32(ids))
            )
    assert len(memmap_digests) == len(expected)
    assert_rows(digests, memmap_digests)


def test_empty_input_writes_empty_manifest(spark, no_docs, words, tmp_path):
    write_token_files(no_docs, str(tmp_path), words)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_parts_are_sized_by_text_bytes_even_for_identical_rows(
    spark, words, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfwatch.llm.token_files._TEXT_BYTES_PER_PART", 400)
    docs = spark.range(0, 1200, 1, 24).selectExpr("1 AS doc_id", "'word' AS text")
    write_token_files(docs, str(tmp_path), words)
    docs_per_part = [path.stat().st_size // 8 for path in tmp_path.glob("*.doc_ids")]
    assert len(docs_per_part) == 12 and max(docs_per_part) <= 150
    stored = read_token_files(spark, str(tmp_path)).select(
        "doc_id", "start", "n_tokens"
    )
    assert_rows(stored, [(1, start, 2) for start in range(0, 2400, 2)])
