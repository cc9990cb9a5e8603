"""Test BPE against the `tokenizers` library, and segment tree merging against brute force."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwatch.llm.bpe import (
    BatchEncoder,
    BytePairCode,
    decode_documents,
    encode_documents,
)
from shelfwatch.llm.merge_trees import Merges, merge_pieces
from shelfwatch.llm.words import lengths_to_bounds
from tests.compare import assert_rows
from tests.llm.documents import EDGE_CASE_ROWS, assert_columns_preserved, generate_text

EDGE_CASE_FRAGMENTS = [
    *"' 's 't 're 've 'm 'll 'd 'S 'r 'l s e the 1 ٣ ½ ! é 🔥 <|endoftext|> <|endof text|>".split(),
    *" \n\t\r\x0b\x1c\x85\xa0 　᠎​́\0",
]


@pytest.fixture(scope="module")
def code(tokenizers):
    return BytePairCode.load(tokenizers / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(code):
    return BatchEncoder(code)


@pytest.fixture(scope="module")
def library(tokenizers):
    return Tokenizer.from_file(str(tokenizers / "byte_bpe_50k.json"))


def reference_token_ids(tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def apply_merges(symbols: list[int], merges: dict) -> list[int]:
    ranked_pairs = list(merges)
    while candidates := [
        (ranked_pairs.index(pair), pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], merges[ranked_pairs[rank]], *symbols[pos + 2 :]]
    return symbols


@pytest.mark.parametrize("count", [5, 1000])
def test_merges_leftmost_lowest_rank_pair_first(count):
    rng = random.Random(count)
    pairs = rng.sample([(left, right) for left in range(6) for right in range(6)], 20)
    merges = {pair: rng.randrange(6) for pair in [(0, 0), *pairs]}
    pieces = [rng.choices([0, 0, 1, 2], k=rng.randrange(70)) for _ in range(count)]
    symbols = np.array([symbol for piece in pieces for symbol in piece], np.int32)
    merged_symbols, bounds = merge_pieces(
        symbols, lengths_to_bounds(list(map(len, pieces))), Merges(merges)
    )
    actual = [part.tolist() for part in np.split(merged_symbols, bounds[1:-1])]
    assert actual == [apply_merges(piece, merges) for piece in pieces]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=6,
    )
)
def test_encode_matches_reference_and_round_trips(code, encoder, library, texts):
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert code.decode(ids).to_pylist() == texts


def test_encode_matches_reference_for_all_unicode_planes_and_long_words(
    encoder, library
):
    chars = (
        chr(code_point)
        for code_point in range(0, 0x110000, 37)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [f"a{char}1{char} {char}'s" for char in chars]
    texts += [
        "a" * 200_000,
        " " * 70_000 + "x",
        generate_text(1, 30_000).replace(" ", ""),
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_for_arbitrary_ids(code, library, ids):
    id_lists = pa.array([None, ids, [None, -1]], pa.list_(pa.int32()))
    expected = library.decode(ids, skip_special_tokens=False)
    assert code.decode(id_lists).to_pylist() == ["", expected, ""]


def test_load_rejects_unsupported_tokenizer_features(tokenizers):
    with pytest.raises(
        ValueError, match="normalizer, pre_tokenizer, end_of_word_suffix"
    ):
        BytePairCode.load(tokenizers / "word_bpe_49k.json")


def test_handles_edge_case_rows_and_empty_input(code, library, odd_docs, no_docs):
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    result_df = decode_documents(encode_documents(odd_docs, code), code)
    expected = zip(
        (row[0] for row in EDGE_CASE_ROWS), reference_token_ids(library, texts), texts
    )
    assert_rows(result_df.select("doc_id", "ids", "decoded"), expected)
    assert_columns_preserved(result_df.selectExpr("* EXCEPT (ids)", "'ids' AS ids"))
    assert decode_documents(encode_documents(no_docs, code), code).isEmpty()
