"""Exact counts of all phrases (n-grams) of up to three words, in one scan and one shuffle.

Each task accumulates counts in a HAT-trie with one subtree per language. When the trie is full, its
largest subtree is spilled in full: sorted lexicographically and split into one sorted run per
partition. Phrases are partitioned by their first two words. Spark shuffles the runs by partition,
and merging them gives the final counts, so rare phrases are never materialized as rows.

Word ids are valid only until the next spill, and runs store the words themselves. Tasks therefore
need no shared vocabulary, and hash collisions cannot affect the counts.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import text_of
from shelfwatch.llm.hat_trie import DEPTH, WORD_BITS, HatTrie, pack_phrases, word_at
from shelfwatch.llm.words import (
    split_bytes,
    flatten_bytes,
    hash_strings,
    mix64,
    split_words,
)
from shelfwatch.llm.workers import prepare_workers
from shelfwatch.operators.skew import repartition_for_parallelism

# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(_PHRASE_DELIMITERS, b"\n" * len(_PHRASE_DELIMITERS)).lower(),
    np.uint8,
)

_WORD_COLUMNS = ("first", "second", "third")
_RUNS_SCHEMA = "lang string, partition long, first binary, second binary, third binary, counts binary"
_COUNTS_SCHEMA = (
    "lang string, first string, second string, third string, occurrences long"
)
# Maximum number of words inserted into the trie per chunk, regardless of text length.
_WORDS_AT_ONCE = 2**18


@dataclass(frozen=True)
class CountingConfig:
    """Performance settings for phrase counting. None of them affects the counts.

    A task spills when it holds more than `trie_phrases` phrases. There is one partition per
    `partition_bytes` of text. Phrases with the same two-word prefix are salted by their third word
    across `fan_out` adjacent partitions, so very common prefixes do not cause skew.
    """

    trie_phrases: int = 2_000_000
    burst_size: int = 2**15
    partition_bytes: int = 4 * 2**20
    fan_out: int = 64


def _ranks(words: pa.Array) -> np.ndarray:
    """Return the rank of each word in byte order. `words` must be distinct."""
    ranks = np.empty(len(words), np.int64)
    ranks[pc.array_sort_indices(words).to_numpy()] = np.arange(len(words))
    return ranks


def _iter_word_windows(texts: pa.Array) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Yield the vocabulary and the three-word sliding windows of each chunk of `texts`.

    Windows are stored as one array per position. Values are indices into the chunk's vocabulary,
    or -1 past the end of a delimited segment.
    """
    data, bounds = flatten_bytes(texts)
    normalized = split_bytes(_NORMALIZATION_TABLE[data], bounds).cast(pa.string())
    words = split_words(pc.split_pattern(normalized, "\n").flatten())
    segment_ids = np.append(words.owners, [-1] * DEPTH)
    for start in range(0, len(words.codes), _WORDS_AT_ONCE):
        stop = min(start + _WORDS_AT_ONCE, len(words.codes))
        encoded = pa.array(words.codes[start : stop + DEPTH]).dictionary_encode()
        codes, chunk_segments = (
            np.append(encoded.indices.to_numpy(), [-1] * DEPTH),
            segment_ids[start:stop],
        )
        columns = [
            np.where(
                segment_ids[start + offset : stop + offset] == chunk_segments,
                codes[offset:][: len(chunk_segments)],
                -1,
            )
            for offset in range(DEPTH)
        ]
        yield words.vocabulary.take(encoded.dictionary).cast(pa.binary()), columns


class _Subtree:
    """Phrase counts for one language since its last spill. Id 0 is reserved for the empty word."""

    def __init__(self, config: CountingConfig):
        self.trie = HatTrie(config.burst_size)
        self.words = pa.array([b""])

    @property
    def is_short_of_ids(self) -> bool:
        """Whether the next chunk could overflow the word id space."""
        return len(self.words) + _WORDS_AT_ONCE + DEPTH > 2**WORD_BITS

    def add(self, words: pa.Array, columns: list[np.ndarray]) -> None:
        """Count a chunk from `_iter_word_windows`. The empty phrase holds the total word count."""
        ids = self._ids(words)
        columns = [ids[codes] for codes in columns]
        phrases = [
            pack_phrases(columns[: depth + 1])[columns[depth] > 0]
            for depth in range(DEPTH)
        ]
        phrases, counts = np.unique(np.concatenate(phrases), return_counts=True)
        self.trie.add(np.append(0, phrases), np.append(len(columns[0]), counts))

    def _ids(self, words: pa.Array) -> np.ndarray:
        """Look up or assign ids for the distinct `words`, with a trailing 0 for a missing word."""
        positions = pc.index_in(self.words, words)
        ids = np.zeros(len(words) + 1, np.int64)
        ids[positions.drop_null().to_numpy()] = np.flatnonzero(positions.is_valid())
        new_indices = np.flatnonzero(ids[:-1] == 0)
        ids[new_indices] = len(self.words) + np.arange(len(new_indices))
        self.words = pa.concat_arrays([self.words, words.take(new_indices)])
        return ids

    def runs(
        self, lang: str, partitions: int, fan_out: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield all phrases as sorted runs with `_RUNS_SCHEMA`.

        Each run holds the space-separated words at each phrase position, and the phrase counts.
        """
        phrases, counts = map(np.concatenate, zip(*self.trie.containers()))
        ranks = _ranks(self.words)
        order = np.argsort(
            pack_phrases([ranks[word_at(phrases, depth)] for depth in range(DEPTH)])
        )
        partition_ids = self._partitions(phrases, partitions, fan_out)
        order = order[np.argsort(partition_ids[order], kind="stable")]
        for chunk_indices in np.split(
            order, range(_WORDS_AT_ONCE, len(order), _WORDS_AT_ONCE)
        ):
            run_partitions, starts = np.unique(
                partition_ids[chunk_indices], return_index=True
            )
            bounds = np.append(starts, len(chunk_indices))
            chunk_phrases = phrases[chunk_indices]
            run = {
                "lang": pa.repeat(lang, len(run_partitions)),
                "partition": run_partitions.astype(np.int64),
            }
            for depth, column_name in enumerate(_WORD_COLUMNS):
                word_lists = pa.ListArray.from_arrays(
                    bounds, self.words.take(word_at(chunk_phrases, depth))
                )
                run[column_name] = pc.binary_join(word_lists, b" ")
            yield pa.record_batch(
                run | {"counts": split_bytes(counts[chunk_indices], bounds)}
            )

    def _partitions(
        self, phrases: np.ndarray, partitions: int, fan_out: int
    ) -> np.ndarray:
        hashes = hash_strings(self.words)
        prefix_hashes = mix64(
            mix64(hashes)[word_at(phrases, 0)] + hashes[word_at(phrases, 1)]
        )
        partition_ids = (
            prefix_hashes + (hashes % fan_out)[word_at(phrases, 2)]
        ) % partitions
        return partition_ids.astype(np.min_scalar_type(partitions))


def _spill_runs(
    batches: Iterable[pa.RecordBatch], config: CountingConfig, partitions: int
) -> Iterator[pa.RecordBatch]:
    """Count the phrases in a task's `lang` and `text` rows, and yield the counts as sorted runs."""
    subtrees: dict[str, _Subtree] = defaultdict(lambda: _Subtree(config))
    sizes: dict[str, int] = {}

    def spill(lang: str) -> Iterator[pa.RecordBatch]:
        del sizes[lang]
        return subtrees.pop(lang).runs(lang, partitions, config.fan_out)

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for chunk in _iter_word_windows(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                subtrees[lang].add(*chunk)
                sizes[lang] = subtrees[lang].trie.size
                if subtrees[lang].is_short_of_ids:
                    yield from spill(lang)
                while sum(sizes.values()) > config.trie_phrases:
                    yield from spill(max(sizes, key=sizes.get))
    for lang in list(sizes):
        yield from spill(lang)


class _Phrases(NamedTuple):
    """Concatenated sorted runs: one word array per phrase position, and the phrase counts."""

    places: list[pa.Array]
    counts: np.ndarray

    @classmethod
    def read(cls, runs: pa.RecordBatch) -> "_Phrases":
        """Deserialize the phrases from a batch with `_RUNS_SCHEMA`."""
        word_columns = [
            pc.split_pattern(runs[column_name], " ").flatten()
            for column_name in _WORD_COLUMNS
        ]
        return cls(word_columns, flatten_bytes(runs["counts"])[0].view(np.int64))


def _merge_sorted_runs(parts: list[_Phrases]) -> _Phrases:
    """Merge sorted runs into one, summing the counts of identical phrases.

    Words are encoded by sort rank, so each run is still sorted as integer keys. NumPy's stable sort
    detects these presorted runs and merges them.
    """
    word_columns = [
        pa.concat_arrays(words) for words in zip(*(part.places for part in parts))
    ]
    counts = np.concatenate([part.counts for part in parts])
    keys = np.zeros(len(counts), np.int64)
    for words in map(pc.dictionary_encode, word_columns):
        if (int(keys.max()) + 1) * len(words.dictionary) >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = (
            keys * len(words.dictionary)
            + _ranks(words.dictionary)[words.indices.to_numpy()]
        )
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    totals = np.add.reduceat(counts[order], starts)
    return _Phrases([words.take(order[starts]) for words in word_columns], totals)


def _merge_partition(
    runs: Iterable[pa.RecordBatch], config: CountingConfig
) -> _Phrases:
    """Merge runs incrementally, so memory use scales with the partition's distinct phrases."""
    parts, num_pending = [], 0
    for batch in runs:
        parts.append(_Phrases.read(batch))
        num_pending += len(parts[-1].counts)
        if num_pending > max(config.trie_phrases // 2, len(parts[0].counts)):
            parts = [_merge_sorted_runs(parts)]
            num_pending = 0
    return _merge_sorted_runs(parts)


def count_phrases(
    docs: DataFrame, min_count: int, config: CountingConfig = CountingConfig()
) -> DataFrame:
    """Return each `phrase` of up to three words with at least `min_count` `occurrences` per `lang`.

    A-Z are lower-cased, words are split on spaces and tabs, and no phrase spans a line break or any
    of `.,;:!?`. Overlapping occurrences are counted. The empty phrase holds the total word count. A
    null `lang` becomes `und`, and a null text has no words.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    lang = F.coalesce(F.make_valid_utf8(F.col("lang").cast("string")), F.lit("und"))
    texts = docs.select(lang.alias("lang"), text_of().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(
        total_bytes // config.partition_bytes, spark.sparkContext.defaultParallelism
    )

    def merge_and_filter(
        key: tuple[pa.Scalar, ...], runs: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        word_columns, counts = _merge_partition(runs, config)
        frequent_indices = np.flatnonzero(counts >= min_count)
        words = {
            name: column.take(frequent_indices).cast(pa.string())
            for name, column in zip(_WORD_COLUMNS, word_columns)
        }
        language = pa.repeat(key[0].as_py(), len(frequent_indices))
        yield pa.record_batch(
            {"lang": language, **words, "occurrences": counts[frequent_indices]}
        )

    runs = texts.mapInArrow(
        lambda batches: _spill_runs(batches, config, partitions), _RUNS_SCHEMA
    )
    by_partition = repartition_for_parallelism(runs, "lang", "partition").groupBy(
        "lang", "partition"
    )
    phrase = F.rtrim(F.concat_ws(" ", *_WORD_COLUMNS)).alias("phrase")
    return by_partition.applyInArrow(merge_and_filter, _COUNTS_SCHEMA).select(
        "lang", phrase, "occurrences"
    )
