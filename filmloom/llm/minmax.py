"""Shingle sets, min-max hash LSH bands (Ji et al., ICDM 2013) and exact Jaccard verification."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from filmloom.llm.words import (
    Words,
    sizes_to_bounds,
    combine_hashes,
    mix64,
    segment_positions,
    segment_sum,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle size and LSH parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    band_values: int = 6
    miss_rate: float = 1e-6

    @property
    def band_pairs(self) -> int:
        """Number of band pairs that keeps false negatives at the threshold within `miss_rate`."""
        band_miss_prob = 1 - self.threshold**self.band_values
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob) / 2)
            if band_miss_prob
            else 1
        )

    def links(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given |A & B| and |A| + |B|."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return ratio.denominator * intersection_sizes >= ratio.numerator * (
            size_sums - intersection_sizes
        )


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes for a batch of texts, with per-text offsets in `bounds`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Shingle `texts`. A text under `width` words has one shingle, or none if it has no words."""
        words = Words.lower_cased(texts)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
        shingles = padded
        for offset in range(1, width):
            shingles = combine_hashes(shingles, np.roll(padded, -offset))
        starts = words.bounds[:-1] + width * np.arange(len(texts))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        spans = zip(starts.tolist(), counts.tolist(), strict=True)
        sorted_shingles = np.concatenate(
            [np.sort(shingles[start : start + n]) for start, n in spans]
        )
        is_first = (sorted_shingles != np.roll(sorted_shingles, 1)) | (
            segment_positions(counts) == 0
        )
        return cls(
            sorted_shingles[is_first],
            sizes_to_bounds(is_first)[sizes_to_bounds(counts)],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.bounds)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's 128-bit digest as two 64-bit halves."""
        halves = (self.hashes, mix64(self.hashes))
        return tuple(segment_sum(half, self.bounds).view(np.int64) for half in halves)

    def band_keys(self, similarity: SimilarityConfig) -> np.ndarray:
        """Return one row of LSH band keys per non-empty set.

        Each permutation is evaluated once and yields two values: its minimum and maximum over the
        set. Each value collides between two sets with probability equal to their Jaccard similarity.
        The two collisions are negatively correlated, which reduces variance. Minima and maxima go in
        separate bands, so the correlation makes it less likely that both bands miss.
        """
        values = self.hashes.astype(np.uint32)
        starts = self.bounds[:-1][self.sizes > 0]
        num_pairs = similarity.band_pairs
        band_size = similarity.band_values
        odd_multipliers = (
            mix64(np.arange(1, num_pairs * band_size + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        signatures = np.empty((len(odd_multipliers), 2, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, (minima, maxima) in zip(
            odd_multipliers, signatures, strict=True
        ):
            np.multiply(values, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        keys = np.arange(2 * num_pairs, dtype=np.uint64)[:, None]
        for band_row in signatures.reshape(band_size, 2 * num_pairs, len(starts)):
            keys = combine_hashes(keys, band_row)
        return np.ascontiguousarray(keys.T).view(np.int64)


def merge_similar(
    sets: ShingleSets, labels: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Replace each label with the minimum in its connected component. Sets must be non-empty.

    Sets that share a band key are compared exactly, unless they are already connected. A cluster
    of near-identical texts therefore needs about one comparison per member.
    """
    labels = labels.copy()
    sizes = sets.sizes
    keys = sets.band_keys(similarity)
    codes = pd.factorize(sets.hashes)[0]
    # A shingle that occurs in only one set cannot contribute to an intersection.
    is_shared = np.bincount(codes)[codes] > 1
    codes, bounds = codes[is_shared], sizes_to_bounds(is_shared)[sets.bounds]
    shared_counts = np.diff(bounds)
    in_current_set = np.zeros(len(is_shared), bool)
    for i, (start, end) in enumerate(pairwise(bounds)):
        remaining = slice(i + 1, None)
        max_overlap = np.minimum(shared_counts[remaining], shared_counts[i])
        can_match = similarity.links(max_overlap, sizes[remaining] + sizes[i])
        candidates = (
            i + 1 + np.flatnonzero(can_match & (labels[remaining] != labels[i]))
        )
        candidates = candidates[(keys[candidates] == keys[i]).any(axis=1)]
        if len(candidates):
            in_current_set[codes[start:end]] = True
            candidate_codes = np.concatenate(
                [codes[bounds[j] : bounds[j + 1]] for j in candidates]
            )
            overlap = segment_sum(
                in_current_set[candidate_codes],
                sizes_to_bounds(shared_counts[candidates]),
            )
            in_current_set[codes[start:end]] = False
            matched_labels = labels[
                [
                    i,
                    *candidates[
                        similarity.links(overlap, sizes[candidates] + sizes[i])
                    ],
                ]
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
