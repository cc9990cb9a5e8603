"""Batched counting of word-id phrases with a HAT-trie (Askitis and Sinha, 2007).

Leaves are hash tables small enough to fit in the CPU cache. Each covers a range of the word ids
that can follow its node's prefix. A leaf that exceeds the size limit bursts: its range is split,
and any word that fills a table by itself gets its own node, which branches on the next word.

A phrase is packed into one integer: `DEPTH` word ids, first word in the highest bits, 0 as padding.
"""

from collections.abc import Iterator

import numpy as np

DEPTH, WORD_BITS = 3, 21
_EMPTY = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Counts = tuple[np.ndarray, np.ndarray]


def pack_phrases(word_ids: list[np.ndarray]) -> np.ndarray:
    """Pack arrays of word ids, one array per word position, into integer phrases."""
    shifts = range(WORD_BITS * (DEPTH - 1), -1, -WORD_BITS)
    return sum(ids.astype(np.int64) << shift for ids, shift in zip(word_ids, shifts))


def word_at(phrases: np.ndarray, depth: int) -> np.ndarray:
    """Extract the word id at zero-based position `depth` from each phrase."""
    return phrases >> WORD_BITS * (DEPTH - 1 - depth) & 2**WORD_BITS - 1


class _Container:
    """A hash table with linear probing and a maximum load factor of 0.5."""

    def __init__(self):
        self.size = 0
        self._keys = np.full(2, _EMPTY)
        self._counts = np.zeros(2, np.int64)

    def items(self) -> Counts:
        """Return the phrases and their counts in arbitrary order."""
        occupied = np.flatnonzero(self._keys != _EMPTY)
        return self._keys[occupied], self._counts[occupied]

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add counts for `phrases`, which must be distinct."""
        min_capacity = 2 * (self.size + len(phrases))
        if min_capacity > len(self._keys):
            entries = self.items()
            capacity = 1 << (min_capacity - 1).bit_length()
            self._keys, self._counts = np.full(capacity, _EMPTY), np.zeros(
                capacity, np.int64
            )
            self._probe(*entries)
        self._probe(phrases, counts)
        self.size = int(np.count_nonzero(self._counts))

    def _probe(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Upsert by vectorized probing: one phrase claims each free slot, the rest try the next."""
        slot_mask = len(self._keys) - 1
        slots = (
            phrases.view(np.uint64) * _HASH_MULTIPLIER >> 64 - slot_mask.bit_length()
        ).view(np.int64)
        while len(phrases):
            existing_keys = self._keys[slots]
            self._keys[slots] = np.where(
                existing_keys == _EMPTY, phrases, existing_keys
            )
            is_match = self._keys[slots] == phrases
            matched = np.flatnonzero(is_match)
            collided = np.flatnonzero(~is_match)
            self._counts[slots[matched]] += counts[matched]
            phrases = phrases[collided]
            counts = counts[collided]
            slots = slots[collided] + 1 & slot_mask


class HatTrie:
    """A trie node that branches on the word at `depth`. Containers burst above `burst_size` phrases.

    Child `i` covers the word ids from `_starts[i]` up to the next child's start (exclusive).
    """

    def __init__(self, burst_size: int = 2**15, depth: int = 0):
        self._burst_size, self._depth = burst_size, depth
        self._starts: list[int] = [0]
        self._children: list[HatTrie | _Container] = [_Container()]

    @property
    def size(self) -> int:
        """The number of distinct phrases."""
        return sum(child.size for child in self._children)

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add counts for `phrases`, which must be distinct and sorted in ascending order."""
        bounds = [
            *word_at(phrases, self._depth).searchsorted(self._starts),
            len(phrases),
        ]
        for child_idx in np.flatnonzero(np.diff(bounds))[::-1]:
            child = self._children[child_idx]
            child_slice = slice(bounds[child_idx], bounds[child_idx + 1])
            child.add(phrases[child_slice], counts[child_slice])
            if isinstance(child, _Container) and child.size > self._burst_size:
                self._burst(child_idx)

    def containers(self) -> Iterator[Counts]:
        """Yield the phrases and counts of each container in this subtree."""
        for child in self._children:
            yield from (
                child.containers() if isinstance(child, HatTrie) else [child.items()]
            )

    def _burst(self, child_idx: int) -> None:
        """Split a container into roughly half-full ranges, giving each hot word its own node."""
        phrases, counts = self._children[child_idx].items()
        order = np.argsort(phrases)
        phrases, counts = phrases[order], counts[order]
        word_ids = word_at(phrases, self._depth)
        target_size = max(self._burst_size // 2, 1)
        splits = np.unique(word_ids[::target_size])
        hot_words = splits[
            word_ids.searchsorted(splits, "right") - word_ids.searchsorted(splits)
            > target_size
        ]
        starts = {
            self._starts[child_idx],
            *np.concatenate([splits[1:], hot_words, hot_words + 1]).tolist(),
        }
        starts = sorted(starts - set(self._starts[child_idx + 1 : child_idx + 2]))
        self._starts[child_idx : child_idx + 1] = starts
        self._children[child_idx : child_idx + 1] = [
            (
                HatTrie(self._burst_size, self._depth + 1)
                if start in hot_words
                else _Container()
            )
            for start in starts
        ]
        self.add(phrases, counts)
