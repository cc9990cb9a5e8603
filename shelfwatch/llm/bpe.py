"""Byte-level BPE encoding and decoding of documents, with ids matching the `tokenizers` library.

Each batch of texts is pre-tokenized into pieces, and pieces missing from the task's cache are
merged using a segment tree. Encoding and decoding each take a single scan with no shuffle.
"""

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import add_struct_fields, text_of
from shelfwatch.llm.merge_trees import Merges, merge_pieces
from shelfwatch.llm.pretokens import find_piece_bounds
from shelfwatch.llm.words import as_bytes, lengths_to_bounds, split_bytes, flatten_bytes
from shelfwatch.llm.workers import batch_udf

# Vocabulary files store these bytes as their Latin-1 characters and map the rest to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code_point): byte
    for code_point, byte in enumerate(
        sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100
    )
}
_REMEMBERED_PIECES, _REMEMBERED_BYTES = 2**18, 32


def _find_unsupported_settings(config: Mapping) -> list[str]:
    """Return the names of tokenizer settings that deviate from plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_default_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    checks = {
        "model": model.get("type") != "BPE"
        or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys(),
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": not uses_default_split
        or pre_tokenizer.get("add_prefix_space"),
    }
    for option in (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ):
        checks[option] = model.get(option)
    for option in ("single_word", "lstrip", "rstrip"):
        checks[option] = any(token[option] for token in config.get("added_tokens", []))
    return [name for name, is_unsupported in checks.items() if is_unsupported]


@dataclass(frozen=True)
class BytePairCode:
    """A BPE tokenizer: byte ids, merge rules, `added` tokens (never split) and each id's bytes.

    Memory use scales with the vocabulary, not the corpus.
    """

    byte_ids: np.ndarray
    merges: Merges
    added: Mapping[bytes, int]
    spellings: pa.Array

    @classmethod
    def load(cls, path: str | Path) -> "BytePairCode":
        """Load a `tokenizers` JSON file, ignoring its truncation, padding and template settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _find_unsupported_settings(config):
            raise ValueError(
                f"{path} is not plain byte-level BPE: see {', '.join(unsupported)}"
            )
        vocab, pairs = config["model"]["vocab"], config["model"]["merges"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in pairs)
        added_tokens = {
            entry["content"].encode(): entry["id"]
            for entry in config.get("added_tokens", [])
        }
        id_to_bytes = {token_id: content for content, token_id in added_tokens.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(_CHAR_TO_BYTE.__getitem__, token))
        return cls(
            np.array(
                [vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)],
                np.int32,
            ),
            Merges(
                {
                    (vocab[left], vocab[right]): vocab[left + right]
                    for left, right in pairs
                }
            ),
            added_tokens,
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ]
            ),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self.spellings))
        data, token_bounds = flatten_bytes(
            self.spellings.take(pa.array(ids, mask=is_unknown))
        )
        bounds = token_bounds[
            lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = as_bytes(split_bytes(data, bounds))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def added_spans(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the (start, stop) byte offsets of each added token in the concatenated texts."""
        longest_first = sorted(self.added, key=len, reverse=True)
        find_matches = re.compile(b"|".join(map(re.escape, longest_first))).finditer
        text_spans = zip(text_bounds, text_bounds[1:]) if self.added else ()
        spans = [
            match.span()
            for start, stop in text_spans
            for match in find_matches(data, start, stop)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as a binary value of packed int32 token ids."""
        data, bounds = flatten_bytes(pieces)
        merged_ids = split_bytes(
            *merge_pieces(self.byte_ids[data], bounds, self.merges)
        )
        added_ids = pa.array(
            [np.int32(token_id).tobytes() for token_id in self.added.values()],
            pa.binary(),
        )
        added_indices = pc.index_in(pieces, pa.array(list(self.added), pa.binary()))
        return pc.coalesce(added_ids.take(added_indices), merged_ids)


class BatchEncoder:
    """Encodes batches of texts, caching the first short pieces seen, which tend to be frequent."""

    def __init__(self, tokenizer: BytePairCode):
        self._code = tokenizer
        self._pieces = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Texts must not be null."""
        data, text_bounds = flatten_bytes(texts)
        bounds = find_piece_bounds(
            data, text_bounds, self._code.added_spans(data, text_bounds)
        )
        pieces = split_bytes(data, bounds).dictionary_encode()
        ids, id_bounds = flatten_bytes(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        ids = ids.view(np.int32)
        offsets = id_bounds[bounds.searchsorted(text_bounds)] // ids.itemsize
        return pa.ListArray.from_arrays(offsets, ids)

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        batch_indices = pc.index_in(self._pieces, pieces)
        lookup_indices = np.full(len(pieces), -1)
        lookup_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        new_pieces = pieces.filter(lookup_indices < 0)
        new_ids = self._code.packed_ids(new_pieces)
        lookup_indices[lookup_indices < 0] = len(self._ids) + np.arange(len(new_pieces))
        piece_ids = pa.concat_arrays([self._ids, new_ids]).take(lookup_indices)
        if len(self._pieces) < _REMEMBERED_PIECES:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_pieces), _REMEMBERED_BYTES
            )
            self._pieces = pa.concat_arrays(
                [self._pieces, new_pieces.filter(is_cacheable)]
            )
            self._ids = pa.concat_arrays([self._ids, new_ids.filter(is_cacheable)])
        return piece_ids


def encode_documents(docs: DataFrame, tokenizer: BytePairCode) -> DataFrame:
    """Tokenize `text` into an `ids` column. Added tokens found in the text map to their own ids.

    Ties in merge rank go to the leftmost pair. Null and empty texts produce an empty array, and
    long texts and words are never truncated. All rows are preserved, including duplicates. An
    existing `ids` column is replaced, and empty input produces empty output.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(BatchEncoder(broadcast_tokenizer.value).encode, batches)

    ids = batch_udf(docs.sparkSession, encode, "array<int>", per_task=True)(text_of())
    return add_struct_fields(docs, F.struct(ids.alias("ids")))


def decode_documents(encoded: DataFrame, tokenizer: BytePairCode) -> DataFrame:
    """Decode `ids` into a `decoded` column, including the text of added tokens.

    Null and empty arrays decode to an empty string, null and unknown ids are skipped, and invalid
    UTF-8 becomes U+FFFD. All rows are preserved, an existing `decoded` column is replaced, and
    empty input produces empty output.
    """
    broadcast_tokenizer = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    decode_udf = batch_udf(
        encoded.sparkSession,
        lambda ids: broadcast_tokenizer.value.decode(ids),
        "string",
    )
    return add_struct_fields(encoded, F.struct(decode_udf("ids").alias("decoded")))
