"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf `i` stores `rank * width + i` for the pair starting at symbol `i`, and each internal node
stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank.
A merge updates three leaves and their ancestors, so any piece of n bytes takes O(n log n) steps.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np

from shelfwatch.llm.words import lengths_to_bounds, indices_within_runs

_NO_SYMBOL = -1
# Below this many trees, a vectorized step is slower than updating each tree individually.
_VECTORIZE_THRESHOLD = 24
# Leaves per batch of trees, sized to fit in the CPU cache.
_FOREST_LEAVES = 2**17


class Merges:
    """A vocabulary's BPE merge rules: `{(left id, right id): merged id}`, in priority order."""

    def __init__(self, merges: Mapping[tuple[int, int], int]):
        keys = [left << 32 | right for left, right in merges]
        self.never = len(merges)
        self.results = np.array(list(merges.values()), np.int32)
        self._ranks = np.argsort([*keys, 2**63 - 1])
        self._keys = np.sort([*keys, 2**63 - 1])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or the `never` sentinel if it has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], self.never)

    def rank(self, left: int, right: int) -> int:
        """Return the rank of a single pair (the scalar version of `ranks`)."""
        return self._by_key.get(left << 32 | right, self.never)

    @cached_property
    def _by_key(self) -> dict[int, int]:
        return dict(zip(self._keys.tolist(), self._ranks.tolist()))


class _Forest:
    """A batch of segment trees, one per row of `symbols`.

    The width must be a power of two, and every row must end in padding. The remaining symbols form
    a circular doubly linked list that wraps around through the padding.
    """

    def __init__(self, symbols: np.ndarray, merges: Merges):
        num_rows, width = symbols.shape
        positions = np.arange(width, dtype=np.int32)
        self.symbols = symbols
        self.merges = merges
        self.width = width
        self.following = np.tile(np.roll(positions, -1), (num_rows, 1))
        self.preceding = np.tile(np.roll(positions, 1), (num_rows, 1))
        self.nodes = np.empty((num_rows, 2 * width), np.int64)
        self.nodes[:, width:] = (
            merges.ranks(symbols, np.roll(symbols, -1, 1)) * width + positions
        )
        while width := width // 2:
            children = self.nodes[:, 2 * width : 4 * width]
            self.nodes[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

    def merge_all(self) -> np.ndarray:
        """Apply merges until no mergeable pairs remain, then return the symbols."""
        rows = np.arange(len(self.symbols))
        while len(rows := self._unfinished(rows)) >= _VECTORIZE_THRESHOLD:
            self._merge_roots(rows)
        for row in rows:
            self._finish(row)
        return self.symbols

    def _unfinished(self, rows: np.ndarray) -> np.ndarray:
        return rows[self.nodes[rows, 1] < self.merges.never * self.width]

    def _merge_roots(self, rows: np.ndarray) -> None:
        """Apply one merge to each of the given trees in a single vectorized step."""
        symbols, next_pos, prev_pos, nodes = (
            array.reshape(-1)
            for array in (self.symbols, self.following, self.preceding, self.nodes)
        )
        width, start = self.width, rows * self.width
        rank, left = np.divmod(nodes[2 * start + 1], width)
        right = next_pos[start + left]
        before = prev_pos[start + left]
        after = next_pos[start + right]
        merged = self.merges.results[rank]
        symbols[start + left], symbols[start + right] = merged, _NO_SYMBOL
        next_pos[start + left], prev_pos[start + after] = after, left

        new_ranks = (
            self.merges.ranks(symbols[start + before], merged),
            self.merges.ranks(merged, symbols[start + after]),
            self.merges.never,
        )
        tree_offset = 2 * start
        for leaf, rank in zip((before, left, right), new_ranks):
            node = leaf + np.int64(width)
            min_value = np.int64(width) * rank + leaf
            for _ in range(width.bit_length() - 1):
                flat_idx = tree_offset + node
                nodes[flat_idx] = min_value
                node = node >> 1
                min_value = np.minimum(min_value, nodes[flat_idx ^ 1])
            nodes[tree_offset + 1] = min_value

    def _finish(self, row: int) -> None:
        """Apply all remaining merges to a single tree."""
        arrays = self.symbols, self.following, self.preceding, self.nodes
        symbols, next_pos, prev_pos, nodes = (
            memoryview(array[row]) for array in arrays
        )
        width = self.width
        merges = self.merges
        merged_ids = memoryview(self.merges.results)

        def update_leaf(leaf: int, rank: int) -> None:
            node = leaf + width
            min_value = rank * width + leaf
            while node and nodes[node] != min_value:
                nodes[node] = min_value
                node, min_value = node >> 1, min(min_value, nodes[node ^ 1])

        while nodes[1] < merges.never * width:
            rank, left = divmod(nodes[1], width)
            right, before = next_pos[left], prev_pos[left]
            after, merged = next_pos[right], merged_ids[rank]
            symbols[left], symbols[right] = merged, _NO_SYMBOL
            next_pos[left], prev_pos[after] = after, left
            update_leaf(before, merges.rank(symbols[before], merged))
            update_leaf(right, merges.never)
            update_leaf(left, merges.rank(merged, symbols[after]))


def merge_pieces(
    symbols: np.ndarray, bounds: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to concatenated pieces and return the new symbols and piece boundaries."""
    lengths, merged = np.diff(bounds), symbols.copy()
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        piece_indices = np.flatnonzero(heights == height)
        batch_size = max(_FOREST_LEAVES >> height, 1)
        for batch in np.split(
            piece_indices, range(batch_size, len(piece_indices), batch_size)
        ):
            rows = np.repeat(np.arange(len(batch)), lengths[batch])
            columns = indices_within_runs(lengths[batch])
            positions = bounds[batch][rows] + columns
            padded = np.full((len(batch), 2**height), _NO_SYMBOL, np.int32)
            padded[rows, columns] = symbols[positions]
            merged[positions] = _Forest(padded, merges).merge_all()[rows, columns]
    has_symbol = merged != _NO_SYMBOL
    return merged[has_symbol], lengths_to_bounds(has_symbol)[bounds]
