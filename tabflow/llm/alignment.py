"""Smith-Waterman local alignment of two integer-encoded word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and the corresponding span of the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray, min_score: float) -> Alignment | None:
    """Return the best local alignment, or None if none reaches ``min_score``. Memory is linear in passage length."""
    score, query_end, end = _best_cell(query, passage)
    if score < max(min_score, MATCH):
        return None
    _, _, length = _best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the scoring matrix's maximum and the query and passage end offsets of its first occurrence."""
    best = (0, 0, 0)
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(row))
    for query_end, word in enumerate(query.tolist(), start=1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # With a linear gap penalty, the horizontal recurrence reduces to a cumulative maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), query_end, passage_end)
    return best
