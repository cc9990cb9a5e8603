"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark items use the same normalization: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters becomes one space. The automaton scans each document once. Matches
are expanded to full n-gram windows, verified exactly, and mapped back to the original text.
"""

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfwatch.llm.frames import (
    add_struct_fields,
    left_join_lookup,
    row_key,
    unique_column_name,
    text_of,
)
from shelfwatch.llm.words import as_bytes
from shelfwatch.llm.workers import batch_udf
from shelfwatch.operators.batches import union_batches
from shelfwatch.sources.storage import materialize_to_parquet

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPANS_SCHEMA = "array<struct<first_word: long, words: long, start: long, end: long>>"
_MATCHES_SCHEMA = f"struct<n_words: long, n_hit: long, hit_spans: {_SPANS_SCHEMA}, hit_items: array<string>>"


@dataclass(frozen=True)
class Benchmark:
    """Evaluation `items` with an `item_id` and text columns `fields`, such as question and answer.

    Every n-gram of `window` words in a field is searched for; a shorter field with at least one
    word is a single n-gram. Each automaton covers about `automaton_bytes` of items and uses 50
    times that in memory. Item size is measured before broadcasting, and larger benchmarks are
    sharded across multiple scans with the same result.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window: int = 10
    automaton_bytes: int = 2**23

    def portions(self) -> list[DataFrame]:
        """Hash-partition the distinct (item id, text) pairs into one shard per automaton."""
        texts = F.explode(F.array(*map(text_of, self.fields))).alias("text")
        pairs_df = self.items.select(
            F.col("item_id").cast("string").alias("id"), texts
        ).distinct()
        total_bytes = (
            pairs_df.agg(F.sum(F.octet_length(F.concat_ws(" ", "id", "text")))).first()[
                0
            ]
            or 1
        )
        n_shards = math.ceil(total_bytes / self.automaton_bytes)
        shard_id = F.pmod(F.xxhash64("id", "text"), F.lit(n_shards))
        return [pairs_df.filter(shard_id == i) for i in range(n_shards)]


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_words(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, using one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class _Matcher:
    """An automaton and n-gram index for a set of benchmark items.

    Adding overlapping n-grams to the automaton would store each word `window` times. It stores
    anchors instead: half-window sequences, spaced so that every n-gram contains one. An item
    shorter than the window is its own anchor.
    """

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int):
        self._window = window
        self._anchor = (window + 1) // 2
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._first_holder: dict[str, str | None] = {}
        self._other_holders: dict[str, set[str | None]] = defaultdict(set)
        for item_id, text in items:
            if words := _split_words(text.encode()):
                self._add(item_id, words)
        self._automaton.make_automaton()

    def _add(self, item_id: str | None, words: list[bytes]) -> None:
        ngram_len = min(self._window, len(words))
        anchor_len = self._anchor if ngram_len == self._window else ngram_len
        for start in range(
            ngram_len - anchor_len,
            len(words) - anchor_len + 1,
            ngram_len - anchor_len + 1,
        ):
            self._automaton.add_word(
                _join_words(words[start : start + anchor_len]), anchor_len
            )
        for start in range(len(words) - ngram_len + 1):
            ngram = _join_words(words[start : start + ngram_len])
            if self._first_holder.setdefault(ngram, item_id) != item_id:
                self._other_holders[ngram].add(item_id)

    def _around(self, start: int, stop: int, n_words: int) -> Iterator[tuple[int, int]]:
        """Yield the word ranges of candidate n-grams for the anchor from `start` to `stop`."""
        yield start, stop
        if stop - start == self._anchor:
            for ngram_start in range(
                max(stop - self._window, 0), min(start, n_words - self._window) + 1
            ):
                yield ngram_start, ngram_start + self._window

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the ranges of `words` that match benchmark n-grams, and the matched item ids."""
        normalized = _join_words(words)
        matches = list(self._automaton.iter(normalized)) if self._first_holder else []
        if not matches:
            return [], set()
        space_offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
        ranges, ngrams = [], set()
        for end_offset, anchor_len in matches:
            anchor_stop = bisect_left(space_offsets, end_offset)
            for start, stop in self._around(
                anchor_stop - anchor_len, anchor_stop, len(words)
            ):
                if (
                    ngram := normalized[space_offsets[start] : space_offsets[stop] + 1]
                ) in self._first_holder:
                    ranges.append((start, stop))
                    ngrams.add(ngram)
        other_ids = (self._other_holders.get(ngram, ()) for ngram in ngrams)
        return ranges, {self._first_holder[ngram] for ngram in ngrams}.union(
            *other_ids
        ) - {None}


@dataclass(frozen=True)
class _BroadcastItems:
    """Broadcast benchmark items. Workers cache the items and their automaton across tasks."""

    items: list[tuple[str | None, str]]
    window: int

    @cached_property
    def matcher(self) -> _Matcher:
        return _Matcher(self.items, self.window)


def _scan_text(
    matcher: _Matcher, text: bytes, prior_matches: list[dict] | None
) -> dict:
    """Find matches in `text` and merge them with `prior_matches` from other shards."""
    words = _split_words(text)
    ranges, item_ids = matcher.find(words)
    if not ranges and not prior_matches:
        return {"n_words": len(words), "n_hit": 0, "hit_spans": [], "hit_items": []}

    hit_mask = np.zeros(len(words), bool)
    for start, stop in ranges:
        hit_mask[start:stop] = True
    for shard_matches in prior_matches or []:
        item_ids.update(shard_matches["hit_items"])
        for span in shard_matches["hit_spans"]:
            hit_mask[span["first_word"] : span["first_word"] + span["words"]] = True

    offsets = [word.span() for word in _WORD.finditer(text.decode())]
    runs = (
        np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    return {
        "n_words": len(words),
        "n_hit": int(hit_mask.sum()),
        "hit_spans": [
            (start, stop - start, offsets[start][0], offsets[stop - 1][1])
            for start, stop in runs
        ],
        "hit_items": sorted(item_ids),
    }


def _build_matches_column(
    shard_df: DataFrame, window: int, prior_matches: Column
) -> Column:
    spark = shard_df.sparkSession
    broadcast_items = spark.sparkContext.broadcast(
        _BroadcastItems([*map(tuple, shard_df.collect())], window)
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = broadcast_items.value.matcher
        for texts, prior_batch in batches:
            rows = zip(as_bytes(texts), prior_batch.to_pylist())
            yield pa.array([_scan_text(matcher, *row) for row in rows], arrow_type)

    return batch_udf(spark, scan, _MATCHES_SCHEMA, per_task=True)(
        text_of(), prior_matches
    )


def _scan_documents(
    docs: DataFrame, benchmark: Benchmark, prior_col: str
) -> tuple[DataFrame, Column]:
    """Return `docs` with earlier shards' matches in `prior_col`, and the final scan expression."""
    *prior_shards, last_shard = benchmark.portions()
    null_matches = F.lit(None).cast(f"array<{_MATCHES_SCHEMA}>")

    def scan_shard(shard_df: DataFrame) -> DataFrame:
        keyed_df = docs.select(row_key().alias("key"), "text")
        matches_df = add_struct_fields(
            keyed_df, _build_matches_column(shard_df, benchmark.window, null_matches)
        )
        return materialize_to_parquet(
            matches_df.filter("n_hit > 0").drop("text"), "hits"
        )

    if not prior_shards:
        return docs, _build_matches_column(last_shard, benchmark.window, null_matches)
    matches_agg = F.collect_set(F.struct("n_words", "n_hit", "hit_spans", "hit_items"))
    prior_df = (
        union_batches(*map(scan_shard, prior_shards)).groupBy("key").agg(matches_agg)
    )
    return left_join_lookup(
        docs, row_key(), prior_df, prior_col
    ), _build_matches_column(last_shard, benchmark.window, F.col(prior_col))


def find_benchmark_passages(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Add `n_words`, `n_hit` (words covered by a benchmark n-gram), `hit_spans` and `hit_items`.

    A span is a maximal run of matched words, with code point offsets `start` and `end` (exclusive)
    into the original text. `hit_items` holds the matched item ids as sorted strings. Documents are
    not shuffled if the benchmark fits in one automaton.

    Null document or item text has no words, and long texts are scanned in full. Items with a null
    id can match but are not listed, and duplicate ids are listed once. All rows are preserved,
    including duplicates, and an empty benchmark matches nothing. Existing columns with the output
    names are overwritten. Empty input produces empty output.
    """
    prior_col = unique_column_name(docs, "earlier_findings")
    return add_struct_fields(*_scan_documents(docs, benchmark, prior_col)).drop(
        prior_col
    )


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return the rows in which `find_benchmark_passages` finds no match, unchanged."""
    prior_col = unique_column_name(docs, "earlier_findings")
    df, matches = _scan_documents(docs, benchmark, prior_col)
    return df.filter(matches["n_hit"] == 0).drop(prior_col)
