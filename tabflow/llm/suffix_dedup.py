"""Exact byte-level substring deduplication, using a depth-limited suffix sort.

Only the first ``window`` bytes of a suffix determine whether it starts with a repeated window, so sorting stops there.
The sort is a most-significant-digit (MSD) radix sort: each pass splits the groups that are still tied by their next
digit and drops singleton groups. The groups still tied after the last pass are exactly the repeated windows.

The leading digit partitions suffixes across tasks. It is the window's minimizer (the short substring with the smallest
hash) rather than its first bytes. Adjacent suffixes usually share a minimizer, so they are shuffled as one passage
instead of each needing a copy of its window. All further digits are the window's own bytes, eight at a time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from tabflow import segments
from tabflow.llm import arrays, repeats
from tabflow.llm.arrays import ByteTokens
from tabflow.llm.corpus import arrow_text_udf, with_findings
from tabflow.llm.repeats import (
    HOT_ANCHOR_THRESHOLD,
    SPANS_TYPE,
    Sites,
    WindowGroups,
    WindowMatcher,
)

WINDOW_BYTES = 100
DIGIT_BYTES = 8
# Minimizers are computed for this many suffixes at a time, which keeps the arrays in the CPU cache.
_BLOCK_SIZE = 2**15


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that also occurs at an earlier position in the corpus.

    Earlier means in a smaller ``doc_id``, or at a smaller offset of the same text; occurrences may overlap but never
    span texts. Adds ``kept_bytes``, binary because a removal may split a character, and ``removed_spans``, the
    maximal removed ranges as byte offsets with exclusive ends. ``crowd`` is the hot-anchor threshold and only affects
    how the work is partitioned.

    All rows and other columns are preserved; existing columns with the names above are overwritten. A null text is
    treated as empty. A text shorter than a window is unchanged, and long texts are searched in full. A row with a
    null id is unchanged and causes no removals. Duplicate rows count as one document and get the same result.
    Different texts with the same id are ordered by hash. Empty input gives an empty result.
    """
    remove_spans_udf = arrow_text_udf(
        _cut, f"kept_bytes binary, removed_spans {SPANS_TYPE}"
    )

    def build_output_columns(findings: Column) -> dict[str, Column]:
        result = remove_spans_udf("text", repeats.spans_or_empty(findings))
        return {name: result[name] for name in ("kept_bytes", "removed_spans")}

    return with_findings(
        docs,
        repeats.find_repeated_spans(docs, SuffixSorter(window), crowd),
        build_output_columns,
    )


class SuffixSorter(WindowMatcher):
    """Groups suffixes by their first ``window`` bytes."""

    tokens = ByteTokens
    repeats_within_document = True

    def __init__(self, window: int):
        if window < DIGIT_BYTES:
            raise ValueError(f"A window has at least {DIGIT_BYTES} bytes")
        self.window = window
        # A longer minimizer has fewer chance matches; a shorter one groups more adjacent suffixes together.
        self.minimizer_bytes = window // 3
        self.site_windows = window - self.minimizer_bytes + 1

    def may_repeat(self) -> Column:
        return count("*") > 1

    def sites(self, tokens: ByteTokens) -> Sites:
        """Return the runs of adjacent suffixes that share a minimizer."""
        offsets = range(0, max(1, len(tokens.data) - self.window + 1), _BLOCK_SIZE)
        runs = Sites(
            *map(
                np.concatenate,
                zip(*(self._runs(tokens.data, offset) for offset in offsets)),
            )
        )
        rows = segments.find_segment_ids(tokens.bounds, runs.anchor)
        first_windows = np.maximum(runs.first, tokens.bounds[rows])
        window_counts = (
            np.minimum(
                runs.first + runs.count, tokens.bounds[rows + 1] - self.window + 1
            )
            - first_windows
        )
        return Sites(runs.key, runs.anchor, first_windows, window_counts).select(
            window_counts > 0
        )

    def equal_windows(self, tokens: ByteTokens, sites: Sites) -> WindowGroups:
        site_indices = np.repeat(np.arange(len(sites.key)), sites.count)
        starts = segments.concat_ranges(sites.first, sites.count)
        leading_digit = (segments.dense_rank(sites.key) * self.window + sites.anchor)[
            site_indices
        ] - starts
        order = np.argsort(leading_digit, kind="stable")
        groups = WindowGroups(
            site_indices[order],
            starts[order],
            segments.run_start_mask(leading_digit[order]),
        )

        digits = np.ndarray(
            len(tokens.data) - DIGIT_BYTES + 1, ">u8", tokens.data, strides=1
        )
        last_depth = self.window - DIGIT_BYTES
        for depth in [*range(0, last_depth, DIGIT_BYTES), last_depth]:
            groups = _drop_singletons(groups)
            _split_groups(groups, digits[depth:][groups.start].astype(np.uint64))
        return groups

    def _runs(self, data: np.ndarray, offset: int) -> Sites:
        """Return the minimizer runs for one block of suffixes, ignoring text boundaries."""
        hashes = arrays.window_hashes(
            data[offset : offset + _BLOCK_SIZE + self.window - 1], self.minimizer_bytes
        )
        # Pack the position into the low 32 bits, so the minimum also gives the argmin and ties go to the leftmost.
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered_width = 1
        while covered_width < self.site_windows:
            step = min(covered_width, self.site_windows - covered_width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered_width += step
        run_starts = np.flatnonzero(segments.run_start_mask(minimizers))
        anchors = minimizers[run_starts].astype(np.uint32).astype(np.int64)
        return Sites(
            hashes[anchors].view(np.int64),
            anchors + offset,
            run_starts + offset,
            np.diff(run_starts, append=len(minimizers)),
        )


def _drop_singletons(groups: WindowGroups) -> WindowGroups:
    is_tied = ~(groups.opens & np.roll(groups.opens, -1))
    return WindowGroups(*(column[is_tied] for column in groups))


def _split_groups(groups: WindowGroups, digits: np.ndarray) -> None:
    """Run one radix pass in place: sort each group by its members' digits and split it where they differ."""
    group_bounds = np.append(np.flatnonzero(groups.opens), len(digits))
    groups_to_split = segments.find_segment_ids(
        group_bounds, np.flatnonzero(segments.run_start_mask(digits) & ~groups.opens)
    )
    groups_to_split = groups_to_split[segments.run_start_mask(groups_to_split)]
    group_sizes = group_bounds[groups_to_split + 1] - group_bounds[groups_to_split]
    indices = segments.concat_ranges(group_bounds[groups_to_split], group_sizes)
    order = indices[
        np.lexsort((digits[indices], np.repeat(groups_to_split, group_sizes)))
    ]
    groups.site[indices], groups.start[indices] = (
        groups.site[order],
        groups.start[order],
    )
    groups.opens[indices] |= segments.run_start_mask(digits[order])


def _cut(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    kept_bytes, removed_spans = repeats.remove_spans(texts, spans)
    return arrays.struct_array(kept_bytes=kept_bytes, removed_spans=removed_spans)
