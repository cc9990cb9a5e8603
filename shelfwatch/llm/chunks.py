"""Locate the n-th line of a text using summaries of its content-defined chunks.

A rolling hash determines chunk boundaries (Xia et al., "FastCDC", 2016), so a passage is split into
the same chunks regardless of its offset. Each distinct chunk is summarised once. Prefix sums over
the summaries then give a text's number of units (such as lines) and the end offset of each.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest as fingerprint

from shelfwatch.llm.words import (
    as_bytes,
    lengths_to_bounds,
    split_bytes,
    flatten_bytes,
    mix64,
    indices_within_runs,
)

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_LEAST_BYTES = 32
_USUAL_BYTES = 256
_MOST_BYTES = 4096
# Python memory overhead per cache entry (excluding its content) and per unit end offset.
_ENTRY_BYTES, _END_BYTES = 300, 40


def _find_forced_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return fixed-interval split points for oversized spans where the hash found no boundary.

    Such spans usually repeat one short pattern, so their chunks also repeat and share summaries.
    """
    split_counts = (np.diff(bounds) - 1) // _MOST_BYTES
    split_points = (
        bounds[:-1].repeat(split_counts)
        + (indices_within_runs(split_counts) + 1) * _MOST_BYTES
    )
    while (is_continuation_byte := data[split_points] & 0xC0 == 0x80).any():
        split_points -= is_continuation_byte
    return split_points


def find_chunk_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Find chunk boundaries in concatenated UTF-8 texts without splitting any code point."""
    hashes = _GEAR_TABLE[data]
    # Doubling the window four times gives each position the hash of its last 16 bytes.
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    ends = np.flatnonzero(hashes[:-1] < 2**16 // _USUAL_BYTES) + 1
    ends = ends[data[ends] & 0xC0 != 0x80]
    bounds = np.union1d(ends[np.diff(ends, prepend=0) >= _LEAST_BYTES], text_bounds)
    return np.union1d(bounds, _find_forced_boundaries(data, bounds))


class ChunkSummary(NamedTuple):
    """A chunk's length and unit end offsets, both in code points."""

    chars: int
    ends: list[int]


class SummaryCache:
    """Cache of recently used chunk summaries, limited to about `capacity` bytes.

    Entries are keyed by fingerprint, and their content is compared to guard against collisions.
    """

    def __init__(self, terminators: str, capacity: int = 32 * 2**20):
        self._terminator = re.compile(f"[{re.escape(terminators)}]")
        self._capacity, self._used = capacity, 0
        self._recent: dict[int, tuple[bytes, ChunkSummary]] = {}
        self._older: dict[int, tuple[bytes, ChunkSummary]] = {}
        self.summarised_bytes = 0

    def summary(self, chunk: bytes) -> ChunkSummary:
        """Return the chunk's summary, computing it only on a cache miss."""
        key = fingerprint(chunk)
        cached_chunk, summary = self._recent.get(key, (None, None))
        if cached_chunk == chunk:
            return summary
        cached_chunk, summary = self._older.get(key, (None, None))
        if cached_chunk != chunk:
            text = chunk.decode()
            summary = ChunkSummary(
                len(text), [match.end() for match in self._terminator.finditer(text)]
            )
            self.summarised_bytes += len(chunk)
        self._keep(key, chunk, summary)
        return summary

    def _keep(self, key: int, chunk: bytes, summary: ChunkSummary) -> None:
        """Add to the recent generation; past half capacity, rotate and evict the older one."""
        self._recent[key] = chunk, summary
        self._used += _ENTRY_BYTES + len(chunk) + _END_BYTES * len(summary.ends)
        if 2 * self._used > self._capacity:
            self._recent, self._older, self._used = {}, self._recent, 0


class UnitIndex:
    """Unit offsets for a batch of texts. A unit ends after a terminator or at the end of a text."""

    def __init__(self, texts: pa.Array, cache: SummaryCache):
        data, text_bounds = flatten_bytes(texts)
        bounds = find_chunk_bounds(data, text_bounds)
        self._summaries = list(map(cache.summary, as_bytes(split_bytes(data, bounds))))
        self._first_chunks = np.searchsorted(bounds, text_bounds)
        self._chars_before = lengths_to_bounds([chars for chars, _ in self._summaries])
        self._ends_before = lengths_to_bounds(
            [len(ends) for _, ends in self._summaries]
        )

    def count(self, text: int) -> int:
        """Return the number of units in the text at index `text`."""
        start, stop = self._first_chunks[text : text + 2]
        if start == stop:
            return 0
        chars, ends = self._summaries[stop - 1]
        return int(self._ends_before[stop] - self._ends_before[start]) + (
            ends[-1:] != [chars]
        )

    def chars(self, text: int, units: int) -> int:
        """Count the code points in the first `units` units of the text at index `text`."""
        if units == 0:
            return 0
        start, stop = self._first_chunks[text : text + 2]
        target_unit = self._ends_before[start] + units
        if target_unit > self._ends_before[stop]:
            return int(self._chars_before[stop] - self._chars_before[start])
        chunk_index = self._ends_before.searchsorted(target_unit) - 1
        offset_in_chunk = self._summaries[chunk_index].ends[
            target_unit - self._ends_before[chunk_index] - 1
        ]
        return (
            int(self._chars_before[chunk_index] - self._chars_before[start])
            + offset_in_chunk
        )
