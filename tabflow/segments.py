"""NumPy helpers for code inside tasks that handles many groups at once, laid end to end in one array.

``bounds`` always means the positions at which the groups start in such an array, followed by its length.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The two multipliers of the SplitMix64 generator.
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def bounds_from_counts(counts: np.ndarray) -> np.ndarray:
    """The bounds of consecutive groups of the given sizes."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=bounds[1:])
    return bounds


def find_segment_ids(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the group that each position lies in."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` up to its count, for one start after another."""
    bounds = bounds_from_counts(counts)
    positions = np.repeat(starts - bounds[:-1], counts)
    positions += np.arange(bounds[-1])
    return positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and each row that differs from the one before it."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def segment_argmax(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The position of the first largest value in each of consecutive groups of the given sizes, none of them 0."""
    starts = bounds_from_counts(counts)[:-1]
    maxima = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, starts), counts)
    )
    return maxima if len(maxima) == len(starts) else maxima[maxima.searchsorted(starts)]


def dense_rank(*columns: np.ndarray) -> np.ndarray:
    """Numbers the rows in sorted order, from 0. Equal rows get the same number."""
    order = np.lexsort(columns[::-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_start_mask(*(column[order] for column in columns))) - 1
    return ranks


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into slices whose sizes, without that of the first row, add up to less than ``limit``."""
    firsts = np.flatnonzero(run_start_mask(np.cumsum(sizes, dtype=np.int64) // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*firsts.tolist(), len(sizes)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, after which every bit depends on all others."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def premix64(values: np.ndarray) -> np.ndarray:
    """The first step of ``mix``. It can be taken for two values apart, ahead of their exclusive or."""
    return values ^ (values >> 30)


def mix64_top_bits(values: np.ndarray, bits: int, is_begun: bool = False) -> np.ndarray:
    """Overwrites the values with the highest bits, at most 31, of their ``mix``, whose last step leaves those alone."""
    if not is_begun:
        values[:] = premix64(values)
    values *= np.uint64(_MIX_1)
    values ^= values >> 27
    values *= np.uint64(_MIX_2)
    values >>= 64 - bits
    return values.view(np.int64)
