"""Exact word-level substring deduplication against earlier documents, using difference-cover anchors.

A difference cover is a set of residues modulo a period whose differences give every residue. For any offset between
two texts, each period therefore has a position where both are at a residue of the cover. Anchors are hashed only at
those residues, 6 of every 31 words by default, and are short enough for every window to contain that position's anchor.

Occurrences of an anchor are then extended, word by word, to the left and to the right. Sorting them by the context on
each side makes those with the longest common prefix adjacent, which avoids generating pairs. Two occurrences share a
window wherever their left and right matches together span one.
"""

from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabflow import segments
from tabflow.llm import arrays, repeats
from tabflow.llm.arrays import WordTokens
from tabflow.llm.corpus import arrow_text_udf, with_findings
from tabflow.llm.repeats import (
    HOT_ANCHOR_THRESHOLD,
    SPANS_TYPE,
    Sites,
    WindowGroups,
    WindowMatcher,
)

WINDOW_WORDS = 50
# Periods of the form q * q + q + 1, up to 31. Their minimal covers give each difference once, so no anchor is redundant.
COVER_PERIODS = (1, 3, 7, 13, 21, 31)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Adds ``kept_text``, which preserves the
    whitespace outside removed passages; ``removed_spans``, those passages as byte offsets with exclusive ends;
    ``n_words`` and ``n_removed``. ``crowd`` is the hot-anchor threshold and only affects how the work is partitioned.

    All rows and other columns are preserved; existing columns with the names above are overwritten. A null text is
    treated as empty. A text shorter than a window is unchanged, and long texts are searched in full. A row with a
    null id is unchanged and causes no removals. Rows with the same id, identical or not, are not deduplicated against
    each other. Empty input gives an empty result.
    """
    remove_spans_udf = arrow_text_udf(
        _cut,
        f"kept_text string, removed_spans {SPANS_TYPE}, n_words long, n_removed long",
    )

    def build_output_columns(findings: Column) -> dict[str, Column]:
        result = remove_spans_udf("text", repeats.spans_or_empty(findings))
        return {
            name: result[name]
            for name in ("kept_text", "removed_spans", "n_words", "n_removed")
        }

    return with_findings(
        docs,
        repeats.find_repeated_spans(docs, AnchorExtender(window), crowd),
        build_output_columns,
    )


def difference_cover(period: int) -> list[int]:
    """Return a smallest set of residues, including 0, whose differences give every residue modulo ``period``."""
    # Some two residues differ by 1, and a shifted cover is still a cover, so 0 and 1 can always be included.
    fixed_residues = sorted({0, 1 % period})
    candidates = (
        [*fixed_residues, *others]
        for size in count()
        for others in combinations(range(2, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


class AnchorExtender(WindowMatcher):
    """Groups identical word windows by extending the anchors they contain."""

    tokens = WordTokens
    repeats_within_document = False

    def __init__(self, window: int):
        if window < 2:
            raise ValueError("A window has at least two words")
        self.window = window
        # An anchor spans at least a third of a window, which keeps chance matches rare.
        self.period = self.site_windows = max(
            period for period in COVER_PERIODS if 3 * period <= 2 * window
        )
        self.anchor_words = window - self.period + 1
        self.cover = difference_cover(self.period)

    def may_repeat(self) -> Column:
        """Flag anchors shared across documents. Aligned texts match at every cover residue, so they only need residue 0."""
        residue = col("position") % self.period
        needs_extension = (F.min(residue) == 0) | (F.min(residue) != F.max(residue))
        return needs_extension & (F.min("doc_id") != F.max("doc_id"))

    def sites(self, tokens: WordTokens) -> Sites:
        """Return the anchors at the cover's residues, each with the range of windows that contain it."""
        word_counts = np.diff(tokens.bounds)
        period_counts = np.where(
            word_counts >= self.window,
            (word_counts - self.anchor_words) // self.period + 1,
            0,
        )
        rows = np.repeat(np.arange(len(word_counts)), period_counts * len(self.cover))
        text_starts = tokens.bounds[rows]
        text_ends = tokens.bounds[rows + 1]
        anchors = (
            text_starts
            + np.add.outer(
                segments.concat_ranges(0, period_counts) * self.period, self.cover
            ).ravel()
        )
        first_windows = np.maximum(anchors - self.period + 1, text_starts)
        window_counts = np.minimum(anchors, text_ends - self.window) - first_windows + 1
        has_windows = window_counts > 0
        keys = arrays.window_hashes_at(
            tokens.hashes, anchors[has_windows], self.anchor_words
        ).view(np.int64)
        return Sites(
            keys,
            anchors[has_windows],
            first_windows[has_windows],
            window_counts[has_windows],
        )

    def equal_windows(self, tokens: WordTokens, sites: Sites) -> WindowGroups:
        left = _extend(tokens, sites.anchor - 1, -np.arange(self.period))
        right = _extend(tokens, sites.anchor, np.arange(self.window))
        groups = []
        for anchor_offset in range(self.period):
            starts = sites.anchor - anchor_offset
            site_indices = np.flatnonzero(
                (starts >= sites.first) & (starts < sites.first + sites.count)
            )
            group_keys = (
                left.classes(anchor_offset) * len(starts)
                + right.classes(self.window - anchor_offset)
            )[site_indices]
            order = np.argsort(group_keys)
            groups.append(
                (
                    site_indices[order],
                    starts[site_indices[order]],
                    segments.run_start_mask(group_keys[order]),
                )
            )
        return WindowGroups(*map(np.concatenate, zip(*groups)))


class _Extension(NamedTuple):
    """Sites sorted by their context on one side, and the longest common prefix (LCP) of adjacent sites, in words."""

    order: np.ndarray
    agreement: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return an equivalence class id per site, shared by sites whose first ``prefix_length`` words match."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = segments.bounds_from_counts(
            self.agreement < prefix_length
        )
        return class_ids


def _extend(tokens: WordTokens, origins: np.ndarray, offsets: np.ndarray) -> _Extension:
    """Sort and compare the contexts at each origin. Words read beyond a text are outside all of that site's windows."""
    contexts = tokens.codes.take(np.add.outer(origins, offsets), mode="clip")
    order = np.argsort(contexts.view(f"V{contexts.itemsize * len(offsets)}").ravel())
    mismatches = contexts[order[1:]] != contexts[order[:-1]]
    return _Extension(
        order, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), len(offsets))
    )


def _cut(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    kept_bytes, removed_spans = repeats.remove_spans(texts, spans)
    counts_before, counts_after = (
        np.diff(WordTokens(text_array).bounds) for text_array in (texts, kept_bytes)
    )
    kept_text = kept_bytes.view(pa.string())
    return arrays.struct_array(
        kept_text=kept_text,
        removed_spans=removed_spans,
        n_words=counts_before,
        n_removed=counts_before - counts_after,
    )
