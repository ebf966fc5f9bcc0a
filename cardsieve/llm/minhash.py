"""b-bit MinHash sketches of word-shingle sets, and exact Jaccard verification of candidates.

The estimator is that of Li and König, "b-Bit Minwise Hashing" (2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.corpus import Columns
from cardsieve.llm.words import (
    GOLDEN_GAMMA,
    WordSpans,
    counts_to_offsets,
    hash_windows,
    lists,
    counts_to_group_ids,
    mix64,
    sum_by_group,
)

SKETCH_SCHEMA = (
    "n_words long, n_shingles long, digest long, checksum long,"
    " signature array<long>, bands array<long>"
)

# Maximum number of shared shingles per matrix multiplication.
SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configured by a similarity threshold and a maximum false negative rate.

    A text's shingle set holds the 64-bit hashes of its distinct windows of ``shingle_words`` words,
    split on ASCII whitespace with A-Z lowercased. A shorter text is one shingle, and a text without
    words has none. Texts are similar if the Jaccard index of their sets is at least ``threshold``.

    A sketch computes ``hashes`` MinHash values, and its signature keeps the low ``bits`` of each.
    The LSH bands and the estimate cutoff are tuned so that a pair exactly at the threshold is
    missed with probability at most ``miss_rate``, which falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 320
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingles need a word; threshold and miss_rate lie between 0 and 1"
            )
        if self.hashes not in range(64, 1025, 64) or not 1 <= self.bits <= 16:
            raise ValueError(
                "hashes must be a multiple of 64 up to 1024, and bits 1 to 16"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` with the most rows per band that meet the recall target."""
        for rows in range(self.hashes, 0, -1):
            for bands in range(1, self.hashes // rows + 1):
                if (1 - self.threshold**rows) ** bands <= self.miss_rate / 2:
                    return bands, rows
        raise ValueError(
            f"{self.hashes} hashes are too few for this threshold and miss_rate"
        )

    def least_estimate(self) -> float:
        """Return the minimum Jaccard estimate for a candidate pair.

        A pair at the threshold falls below it with probability at most ``miss_rate / 2``.
        """
        p_collision = 2.0**-self.bits
        p_match = self.threshold + (1 - self.threshold) * p_collision
        n_hashes = self.hashes
        cdf = accumulate(
            math.comb(n_hashes, k) * p_match**k * (1 - p_match) ** (n_hashes - k)
            for k in range(n_hashes)
        )
        min_matches = sum(tail <= self.miss_rate / 2 for tail in cdf)
        return ((min_matches - 0.5) / n_hashes - p_collision) / (1 - p_collision)

    def estimate(self, left: str, right: str) -> str:
        """Build SQL for the Jaccard estimate of two signatures, corrected for random collisions.

        A signature holds one bit plane of 64-bit words per retained bit. XORing the matching planes
        and ORing the results sets one bit for each MinHash value that differs.
        """
        words_per_plane = self.hashes // 64

        def build_mismatch_count_sql(word_index: int) -> str:
            indices = range(word_index, words_per_plane * self.bits, words_per_plane)
            return f"bit_count({' | '.join(f'({left}[{i}] ^ {right}[{i}])' for i in indices)})"

        mismatches = " + ".join(map(build_mismatch_count_sql, range(words_per_plane)))
        return f"(1 - ({mismatches}) / {self.hashes * (1 - 2.0**-self.bits)}D)"

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the :data:`SKETCH_SCHEMA` columns for each text.

        ``digest`` and ``checksum`` fingerprint the full shingle set.
        """
        words = WordSpans.of(pc.ascii_lower(texts))
        shingles, offsets = self._shingle_sets(words)
        min_hashes = self._minima(shingles, offsets)
        bit_planes = [
            (min_hashes >> bit & 1).astype(np.uint8) for bit in range(self.bits)
        ]
        signatures = np.packbits(np.hstack(bit_planes), axis=1).view(np.int64)
        bands, rows = self.banding()
        band_keys = (
            min_hashes[:, : bands * rows].reshape(len(texts), bands, rows).sum(axis=2)
        )
        row_offsets = np.arange(len(texts) + 1)
        return {
            "n_words": words.counts,
            "n_shingles": np.diff(offsets),
            "digest": sum_by_group(shingles, offsets, np.uint64).view(np.int64),
            "checksum": sum_by_group(mix64(shingles), offsets, np.uint64).view(
                np.int64
            ),
            "signature": lists(signatures.ravel(), row_offsets * signatures.shape[1]),
            "bands": lists(band_keys.ravel().view(np.int64), row_offsets * bands),
        }

    def similar(
        self, texts: pa.Array, group_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield a boolean matrix of similar pairs for each small group, by exact Jaccard index."""
        shingles, offsets = self._shingle_sets(WordSpans.of(pc.ascii_lower(texts)))
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        for start, end in pairwise(group_offsets.tolist()):
            sizes = np.diff(offsets[start : end + 1])
            intersection = _intersection_sizes(
                shingles[offsets[start] : offsets[end]], sizes
            )
            union = sizes[:, None] + sizes - intersection
            yield (intersection > 0) & (
                intersection * threshold.denominator >= union * threshold.numerator
            )

    def _shingle_sets(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        window_hashes, is_shingle = hash_windows(
            words.hashes(), words.bounds, self.shingle_words
        )
        has_words = words.counts > 0
        is_shingle[words.bounds[:-1][has_words]] = True
        shingles = window_hashes[is_shingle]
        offsets = counts_to_offsets(sum_by_group(is_shingle, words.bounds))
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_distinct = shingles != np.roll(shingles, 1)
        is_distinct[offsets[:-1][has_words]] = True
        return shingles[is_distinct], counts_to_offsets(
            sum_by_group(is_distinct, offsets)
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each permutation, mixed so that all bits are unbiased."""
        seeds = mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        nonempty_minima = np.empty((self.hashes, len(starts)), np.uint32)
        for multiplier, row in zip(seeds.astype(np.uint32) | 1, nonempty_minima):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        min_hashes = np.zeros((len(is_nonempty), self.hashes), np.uint64)
        min_hashes[is_nonempty] = nonempty_minima.T
        return mix64(min_hashes + seeds)


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of the shared shingles."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[1:] = sorted_shingles[1:] == sorted_shingles[:-1]
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = counts_to_group_ids(sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    n_shared = columns.max(initial=-1) + 1
    for start in range(0, n_shared, SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + SHINGLES_PER_PRODUCT]))
        incidence = np.zeros(
            (len(sizes), min(SHINGLES_PER_PRODUCT, n_shared - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
