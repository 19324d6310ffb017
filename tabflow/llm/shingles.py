"""Word shingle sets, with min-max hash signatures and exact Jaccard similarity. All of this runs on executors."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabflow import segments
from tabflow.llm import arrays

_MAX_MATRIX_CELLS = 2**22


class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words, after ASCII lowercasing.

    A text with fewer words has a single shingle containing all of them. A text without words has no shingles.
    """

    def __init__(self, texts: pa.Array, shingle_size: int):
        words = arrays.WordTokens(pc.ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        padded_bounds = segments.bounds_from_counts(
            np.maximum(word_counts, shingle_size)
        )
        padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
        padded_hashes[segments.concat_ranges(padded_bounds[:-1], word_counts)] = (
            words.hashes
        )
        shingle_counts = np.where(
            word_counts > 0, np.diff(padded_bounds) - shingle_size + 1, 0
        )
        hashes = arrays.window_hashes(padded_hashes, shingle_size)[
            segments.concat_ranges(padded_bounds[:-1], shingle_counts)
        ]

        for start, end in pairwise(
            segments.bounds_from_counts(shingle_counts).tolist()
        ):
            hashes[start:end].sort()
        rows = np.repeat(np.arange(len(texts)), shingle_counts)
        distinct_mask = segments.run_start_mask(rows, hashes)
        self.hashes = hashes[distinct_mask]
        self.rows = rows[distinct_mask]
        self.sizes = np.bincount(self.rows, minlength=len(texts))
        self.bounds = segments.bounds_from_counts(self.sizes)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]

    def min_max_signatures(self, num_permutations: int, seed: int) -> np.ndarray:
        """Return one row per set: its minimum under each permutation, then its maximum under each, or zeros if empty.

        Two sets have the same minimum (or maximum) with a probability equal to their Jaccard similarity, so each
        permutation yields two unbiased samples. One element cannot be both extremes, so the samples are negatively
        correlated and their mean has lower variance than that of two permutations (Ji et al., 2013).
        """
        is_nonempty = self.sizes > 0
        starts = self.bounds[:-1][is_nonempty]
        values = self.hashes.astype(np.uint32)
        random_bits = segments.mix64(
            np.arange(1, num_permutations + 1, dtype=np.uint64) + np.uint64(seed << 32)
        )
        extremes = np.empty((2, num_permutations, len(starts)), np.uint32)
        for index, (multiplier, offset) in enumerate(
            zip(
                random_bits.astype(np.uint32) | 1, (random_bits >> 32).astype(np.uint32)
            )
        ):
            permuted = values * multiplier
            permuted += offset
            extremes[:, index] = np.minimum.reduceat(
                permuted, starts
            ), np.maximum.reduceat(permuted, starts)
        signatures = np.zeros((len(self.sizes), 2 * num_permutations), np.uint32)
        signatures[is_nonempty] = np.concatenate(extremes).T
        return signatures

    def similar(self, threshold: Fraction) -> np.ndarray:
        """Return a pairwise mask of Jaccard similarity >= ``threshold``. The number of sets must be bounded."""
        num_sets = len(self.sizes)
        order = np.argsort(self.hashes)
        is_run_start = segments.run_start_mask(self.hashes[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        rows = self.rows[order[is_shared]]
        columns = np.cumsum(is_run_start[is_shared]) - 1

        intersection = np.zeros((num_sets, num_sets), np.int64)
        for chunk in segments.portions(
            is_run_start[is_shared], max(1, _MAX_MATRIX_CELLS // num_sets)
        ):
            chunk_columns = columns[chunk] - columns[chunk][0]
            incidence = np.zeros((num_sets, chunk_columns[-1] + 1), np.float32)
            incidence[rows[chunk], chunk_columns] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersection, self.sizes)
        union = np.add.outer(self.sizes, self.sizes) - intersection
        return (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )


def bands_needed(
    threshold: float, rows_per_band: int, false_negative_rate: float
) -> int:
    """Return an even number of LSH bands that meets ``false_negative_rate`` for pairs at the similarity threshold."""
    collision_prob = threshold**rows_per_band
    return (
        2
        if collision_prob == 1
        else 2
        * math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob) / 2)
    )


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one LSH bucket key per set and band, from the band index and its ``rows_per_band`` signature values."""
    keys = arrays.window_hashes_at(
        signatures.ravel(), np.arange(0, signatures.size, rows_per_band), rows_per_band
    )
    keys = keys.view(np.int64).reshape(len(signatures), -1)
    return keys + np.arange(keys.shape[1])
