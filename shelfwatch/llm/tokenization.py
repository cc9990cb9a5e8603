"""Tokenization from a `tokenizers` file, with a per-worker cache of encoded words.

Most tokenizers never merge across a word boundary, so texts can be split at these boundaries and
the token ids of each piece cached. This is several times faster than encoding full texts and gives
the same result. Other tokenizers fall back to encoding full texts.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfwatch.llm.words import lengths_to_bounds, split_bytes, flatten_bytes
from shelfwatch.llm.workers import prepare_workers

ID_TYPE = np.dtype("<u4")
_REMEMBERED_PIECES, _REMEMBERED_BYTES = 2**20, 32
_TEXTS_PER_CALL, _WORDS_PER_TEXT = 256, 64
_MARK = " ."

# Pre-tokenizer used by published vocabularies. Drops whitespace and splits words from punctuation.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def _supports_splitting(definition: dict) -> bool:
    """Return whether the tokenizer is known to split at every `_token_boundary_mask` boundary."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        step = definition.get(stage)
        return step.get(steps_key, [step]) if step else []

    *splits, last_step = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and splits == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
        and all(
            splits and step in _WORD_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in definition.get("added_tokens", [])
        )
    )


def _token_boundary_mask(
    data: np.ndarray, bounds: np.ndarray, is_word_start: np.ndarray
) -> np.ndarray:
    """Return a mask of the byte offsets that are guaranteed token boundaries.

    These are the `bounds` between texts, a space or newline followed by an `is_word_start` byte in
    the same text, the byte after such a newline, and a period or comma after a letter `a`-`z`.
    """
    byte, next_byte = data[:-1], data[1:]
    mask = np.zeros(len(data) + 1, bool)
    mask[bounds] = True
    before_word = is_word_start.take(next_byte) & ~mask[1:-1]
    newline_before_word = (byte == ord("\n")) & before_word
    before_punct = (next_byte == ord(".")) | (next_byte == ord(","))
    mask[:-2] |= newline_before_word | (byte == ord(" ")) & before_word
    mask[1:-1] |= newline_before_word | before_punct & (byte >= ord("a")) & (
        byte <= ord("z")
    )
    return mask


class Encoder:
    """Encodes batches of texts without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _supports_splitting(json.loads(definition))
        self._known_pieces = self._known_ids = pa.array([], pa.binary())
        # Bytes that may begin UTF-8 whitespace or a special token do not count as word starts.
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[
            [
                0xC2,
                0xE1,
                0xE2,
                0xE3,
                *(str(token).encode()[0] for token in special_tokens),
            ]
        ] = 0

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and text offsets."""
        ids, bounds = (
            self._by_pieces(texts)
            if self._cuts_words
            else self._whole(texts.to_pylist())
        )
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in encode(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_bounds(
            list(map(len, id_lists))
        )

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain space-prefixed words like `_whole`, joined with a separator for speed."""
        starts = range(0, len(words), _WORDS_PER_TEXT)
        texts = [
            _MARK.join([*words[start : start + _WORDS_PER_TEXT], ""])
            for start in starts
        ]
        (ids, _), (separator_ids, _) = self._whole(texts), self._whole([_MARK])
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return self._whole(words)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_bytes(texts)
        starts = np.flatnonzero(_token_boundary_mask(data, bounds, self._opens_word))
        encoded = split_bytes(data, starts).dictionary_encode()
        ids, id_bounds = flatten_bytes(
            self._look_up(encoded.dictionary).take(encoded.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_bounds[np.searchsorted(starts, bounds)] // ID_TYPE.itemsize,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        match_indices = pc.index_in(self._known_pieces, pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        texts = pieces.take(miss_indices).cast(pa.string())
        is_word = pc.match_substring_regex(texts, r"^ [A-Za-zÀ-ɏ]+$").to_numpy(False)
        words, non_words = (
            list(texts.filter(mask).to_numpy(False)) for mask in (is_word, ~is_word)
        )
        miss_indices = np.append(miss_indices[is_word], miss_indices[~is_word])
        encodings = self._joined(words), self._whole(non_words)
        new_ids = pa.concat_arrays([split_bytes(*encoding) for encoding in encodings])
        all_ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        self._remember(pieces.take(miss_indices), new_ids)
        return all_ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Cache short pieces. When full, evict the newest entries, which tend to be the rarest."""
        num_retained = (
            _REMEMBERED_PIECES * 3 // 4
            if len(self._known_ids) > _REMEMBERED_PIECES
            else None
        )
        is_short = pc.less_equal(pc.binary_length(pieces), _REMEMBERED_BYTES)
        self._known_pieces = pa.concat_arrays(
            [self._known_pieces[:num_retained], pieces.filter(is_short)]
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids[:num_retained], ids.filter(is_short)]
        )
        # Workers are reused across tasks, and Arrow would otherwise retain the old arrays' memory.
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    largest_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path, end_id: int) -> "Vocabulary":
        """Load a `tokenizers` JSON file, which only needs to exist on the driver."""
        prepare_workers(spark)
        definition = Path(path).read_text(encoding="utf-8")
        largest_id = max([end_id, *Tokenizer.from_str(definition).get_vocab().values()])
        return cls(spark.sparkContext.broadcast(definition), end_id, largest_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts on an executor, returning the concatenated token ids and text offsets."""
        return _get_encoder(self.definition.value).encode(texts, self.end_id)
