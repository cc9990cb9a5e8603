"""Shingle sets, MinHash signatures, and a sequential test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012). Signatures store one byte per minimum (b-bit MinHash; Li and Koenig,
2010).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from shelfwatch.llm.words import (
    count_by_text,
    hash_strings,
    mix64,
    indices_within_runs,
    split_words,
)

# Shingles hashed per batch, sized to keep the working set in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class ShingleSets:
    """Dictionary-encoded shingle sets, one per text.

    Each set holds indices into `shingles`, whose rows hold indices into `vocabulary`. Two shingles
    share an index only if all their words are equal, so hash collisions cannot occur.
    """

    sets: list[np.ndarray]
    shingles: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across batches."""
        word_hashes = np.append(hash_strings(self.vocabulary), np.uint64(0))
        hashes = np.zeros(len(self.shingles), np.uint64)
        for word_ids in self.shingles.T:
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[word_ids]
        return mix64(hashes)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of `width`-word shingles after ASCII lowercasing.

    A text with at least one but fewer than `width` words produces a single shorter shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    padded_codes = np.full(len(words.codes) + width * (len(texts) + 1), -1, np.int32)
    padded_codes[np.arange(len(words.codes)) + width * words.owners] = words.codes
    starts = (
        words.bounds[text_indices] + width * text_indices + indices_within_runs(counts)
    )
    shingles = np.lib.stride_tricks.sliding_window_view(padded_codes, width)[starts]
    packed = pa.Array.from_buffers(
        pa.binary(4 * width), len(shingles), [None, pa.py_buffer(shingles)]
    )
    encoded = packed.dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    row_by_id = np.empty(len(encoded.dictionary), np.int64)
    row_by_id[shingle_ids] = np.arange(len(shingles))
    distinct_ids, _, bounds = count_by_text(text_indices, shingle_ids, len(texts))
    return ShingleSets(
        np.split(distinct_ids, bounds[1:])[:-1], shingles[row_by_id], words.vocabulary
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. LSH banding and pruning each have a false negative rate of
    about `miss_probability` at the threshold, and a much lower rate for more similar pairs. The
    parameters of both stages are derived from these fields.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_hashes: int = 7
    batch_hashes: int = 32

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if not 1 <= self.band_hashes <= 8:
            raise ValueError("a band holds 1 to 8 hashes")

    @cached_property
    def bands(self) -> int:
        """The minimum number of LSH bands to meet `miss_probability` at the threshold."""
        log_band_miss_prob = math.log1p(-(self.threshold**self.band_hashes))
        return math.ceil(math.log(self.miss_probability) / log_band_miss_prob)

    @cached_property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.band_hashes

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches for a pair to remain a candidate, keyed by number of hashes compared.

        Below this minimum, the posterior probability (under a uniform prior) that the similarity
        reaches the threshold is less than `miss_probability` divided by the number of batches. This
        beta distribution tail is computed as the equivalent binomial sum.
        """
        batch_ends = [
            *range(self.batch_hashes, self.hashes, self.batch_hashes),
            self.hashes,
        ]
        p_match = self.threshold + (1 - self.threshold) / 256
        min_matches = {}
        for num_hashes in batch_ends:
            matches = np.arange(num_hashes)
            log_ratios = np.log(
                (num_hashes + 1 - matches) / (matches + 1) * p_match / (1 - p_match)
            )
            log_terms = (num_hashes + 1) * math.log1p(-p_match) + np.append(
                0, np.cumsum(log_ratios)
            )
            posterior = np.cumsum(np.exp(log_terms))
            min_matches[num_hashes] = int(
                np.searchsorted(posterior, self.miss_probability / len(batch_ends))
            )
        return min_matches

    def reached(
        self, intersection_size: int | Column, union_size: int | Column
    ) -> bool | Column:
        """Return whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        numerator, denominator = self._ratio
        return denominator * intersection_size >= numerator * union_size

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def hashed_sets(self, texts: pa.Array) -> pa.Array:
        """Return a list of shingle hashes for each text."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        hashes = shingle_sets.hashes().astype(np.int64)
        return pa.array(
            [hashes[ids] for ids in shingle_sets.sets], pa.list_(pa.int64())
        )

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute `n_shingles` and the MinHash `signature` for each text."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        hashes = shingle_sets.hashes().astype(np.uint32)
        seeds = mix64(np.arange(1, self.hashes + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        minima = np.full((len(texts), self.hashes), 2**32 - 1, np.uint32)
        for text_minima, ids in zip(minima, shingle_sets.sets):
            for start in range(0, len(ids), _SHINGLE_BATCH_SIZE):
                batch = hashes[ids[start : start + _SHINGLE_BATCH_SIZE]]
                np.minimum(
                    text_minima,
                    np.multiply.outer(batch, multipliers).min(axis=0),
                    out=text_minima,
                )
        sizes = pa.array(map(len, shingle_sets.sets), pa.int64())
        # Mix before truncating: a product's low byte depends only on its factors' low bytes.
        signatures = pa.array(
            map(bytes, mix64(minima + seeds).astype(np.uint8)), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [sizes, signatures], ["n_shingles", "signature"]
        )

    def survivors(
        self, signatures: np.ndarray, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidate pairs that share an LSH band and pass every pruning batch."""
        band_keys = np.zeros((len(signatures), self.bands, 8), np.uint8)
        band_keys[:, :, : self.band_hashes] = signatures.reshape(
            -1, self.bands, self.band_hashes
        )
        band_keys = band_keys.view(np.uint64)[:, :, 0]
        left, right = np.nonzero(
            candidate_mask & (band_keys[:, None] == band_keys).any(axis=2)
        )
        matches, start = np.zeros(len(left), np.int64), 0
        for stop, min_matches in self.least_matches.items():
            batch = signatures[:, start:stop]
            matches += (batch[left] == batch[right]).sum(axis=1)
            passed = matches >= min_matches
            left = left[passed]
            right = right[passed]
            matches = matches[passed]
            start = stop
        result_mask = np.zeros_like(candidate_mask)
        result_mask[left, right] = True
        return result_mask
