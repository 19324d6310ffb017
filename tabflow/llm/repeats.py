"""Spark job for finding duplicate token windows, shared by both matching strategies.

A ``WindowMatcher`` selects anchors (short token sequences) such that identical windows always contain the same anchor
at the same offset. The job has four steps:

1. Count anchor hashes across the corpus. Most occur only once, so their surrounding text is filtered out.
2. Extract the passage around each remaining anchor, and partition the passages by anchor hash.
3. Use the matcher to group identical windows by comparing their tokens. Hashes are only used for partitioning.
4. Map every window except the first in each group back to a byte span in its document.

Hot anchors (more than ``hot_threshold`` occurrences) would cause data skew, so their windows are deduplicated in three
stages. A map-side comparison resolves the most common text. The rest are shuffled in runs, keyed by a hash of the whole
run, which resolves copied passages. Only the remaining windows are shuffled individually, keyed by window hash.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, explode, when
from pyspark.sql.pandas.types import from_arrow_schema

from tabflow import segments
from tabflow.llm import arrays
from tabflow.llm.arrays import ByteTokens, WordTokens
from tabflow.llm.corpus import (
    DOCUMENT_KEY,
    select_texts_with_id,
    materialize,
    staged_briefly,
)
from tabflow.operators.relational import split_by_null

HOT_ANCHOR_THRESHOLD = 4096
SPANS_TYPE = "array<struct<start: long, end: long>>"

_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
# ``lead`` is the anchor's token offset. A ``final`` passage is co-located with every possible match of its windows.
# ``echoes`` are other spans of the document. They are duplicates if the whole passage is, or if ``passage`` is null.
_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys([*DOCUMENT_KEY, "key", "start", "lead"], pa.int64())
    | {"final": pa.bool_(), "passage": pa.binary(), "echoes": _SPANS_ARROW_TYPE}
)

Tokens = ByteTokens | WordTokens


class Sites(NamedTuple):
    """Anchor occurrences by hash and position, each representing ``count`` windows starting at ``first``."""

    key: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def select(self, rows: np.ndarray | slice) -> "Sites":
        return Sites(*(column[rows] for column in self))


class WindowGroups(NamedTuple):
    """Windows by site and start, ordered so identical windows are adjacent. ``opens`` flags the first in each group."""

    site: np.ndarray
    start: np.ndarray
    opens: np.ndarray


class WindowMatcher(ABC):
    """Strategy for finding identical windows of ``window`` tokens, with at most ``site_windows`` windows per site."""

    window: int
    site_windows: int
    tokens: type[Tokens]
    repeats_within_document: bool

    @abstractmethod
    def sites(self, tokens: Tokens) -> Sites:
        """Return the anchor sites in the tokenized texts."""

    @abstractmethod
    def may_repeat(self) -> Column:
        """Return an aggregate over an anchor's ``doc_id`` and ``position`` values that flags candidate duplicates."""

    @abstractmethod
    def equal_windows(self, tokens: Tokens, sites: Sites) -> WindowGroups:
        """Group identical windows across the sites. Unique windows may be omitted."""


def find_repeated_spans(
    docs: DataFrame, matcher: WindowMatcher, hot_threshold: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return the byte ``spans`` of duplicate windows for each ``DOCUMENT_KEY`` that has any. Spans may overlap."""
    texts_df = select_texts_with_id(docs)
    candidates_df = texts_df.join(
        _find_shared_anchors(texts_df, matcher, hot_threshold), "doc_id"
    )

    def compare_by_key(passages_df: DataFrame) -> DataFrame:
        partitioned_df = passages_df.repartition("key").sortWithinPartitions("key")
        return partitioned_df.mapInArrow(
            partial(_compare_passages, matcher), from_arrow_schema(_PASSAGE_SCHEMA)
        )

    first_pass_df = materialize(
        compare_by_key(
            candidates_df.mapInArrow(
                partial(_extract_passages, matcher), from_arrow_schema(_PASSAGE_SCHEMA)
            )
        )
    )
    unresolved_df, resolved_df = split_by_null(first_pass_df, "passage")
    spans_df = resolved_df.unionByName(compare_by_key(unresolved_df)).select(
        *DOCUMENT_KEY, explode("echoes").alias("span")
    )
    return materialize(
        spans_df.groupBy(*DOCUMENT_KEY).agg(collect_set("span").alias("spans"))
    )


def spans_or_empty(result: Column) -> Column:
    """Return a document's spans from ``find_repeated_spans``, or an empty array if it has none."""
    return coalesce(result.spans, array().cast(SPANS_TYPE))


def remove_spans(texts: pa.Array, spans: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """Remove the spans from each text, and return the remaining bytes and the merged spans."""
    data, bounds = arrays.flatten_bytes(texts)
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    row_ids, starts, ends = arrays.merge_spans(
        spans.value_parent_indices().to_numpy(), starts, ends
    )

    span_bounds = np.column_stack([starts, ends]) + bounds[row_ids, None]
    segment_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_counts = np.bincount(row_ids, ends - starts, len(texts)).astype(np.int64)
    kept_bytes = arrays.binary_array(
        data[keep_mask], bounds - segments.bounds_from_counts(removed_counts)
    )
    return kept_bytes, arrays.list_array(
        arrays.struct_array(start=starts, end=ends), row_ids, len(texts)
    )


def _find_shared_anchors(
    texts_df: DataFrame, matcher: WindowMatcher, hot_threshold: int
) -> DataFrame:
    """Return the candidate anchor hashes for each ``doc_id``, split into ``ordinary`` and ``crowded`` (hot) keys."""
    schema = "doc_id long, key long, position long"
    with staged_briefly(
        texts_df.drop("text_hash").mapInArrow(partial(_list_anchors, matcher), schema)
    ) as anchors_df:
        counts_df = anchors_df.groupBy("key").agg(
            matcher.may_repeat().alias("shared"), F.count("*").alias("occurrences")
        )
        shared_df = anchors_df.join(materialize(counts_df.where("shared")), "key")
        is_hot = col("occurrences") > hot_threshold
        return materialize(
            shared_df.groupBy("doc_id").agg(
                collect_set(when(~is_hot, col("key"))).alias("ordinary"),
                collect_set(when(is_hot, col("key"))).alias("crowded"),
            )
        )


def _list_anchors(
    matcher: WindowMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        tokens = matcher.tokens(chunk["text"])
        sites = matcher.sites(tokens)
        row_ids = segments.find_segment_ids(tokens.bounds, sites.anchor)
        position = sites.anchor - tokens.bounds[row_ids]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_ids),
                "key": sites.key,
                "position": position,
            }
        )


class _Excerpts:
    """A batch of tokenized texts or passages, each with its document key and starting byte offset."""

    def __init__(
        self,
        matcher: WindowMatcher,
        rows: pa.RecordBatch,
        texts: pa.Array,
        start_offsets: np.ndarray | int = 0,
    ):
        self.matcher = matcher
        self.tokens = matcher.tokens(texts)
        self._doc_id, self._text_hash = (rows[name].to_numpy() for name in DOCUMENT_KEY)
        self._to_document = start_offsets - self.tokens.byte_bounds[:-1]

    def repeats(self, sites: Sites) -> np.ndarray:
        """Return the sorted start positions of windows that duplicate an earlier window among these sites."""
        row_ids = segments.find_segment_ids(self.tokens.bounds, sites.anchor)
        sort_keys = [self._doc_id[row_ids]]
        if self.matcher.repeats_within_document:
            sort_keys += [
                self._text_hash[row_ids],
                self.tokens.byte_spans(sites.anchor, 1)[0] + self._to_document[row_ids],
            ]
        groups = self.matcher.equal_windows(self.tokens, sites)
        rank = segments.dense_rank(*sort_keys)[groups.site]
        group_starts = np.flatnonzero(groups.opens)
        min_rank = np.repeat(
            np.minimum.reduceat(rank, group_starts),
            np.diff(group_starts, append=len(rank)),
        )
        return np.sort(groups.start[rank > min_rank])

    def spans(
        self, window_starts: np.ndarray, list_ids: np.ndarray, num_lists: int
    ) -> pa.ListArray:
        """Convert windows to document-relative byte spans, grouped into ``num_lists`` lists by ``list_ids``."""
        run_starts = np.flatnonzero(
            segments.run_start_mask(
                list_ids, window_starts - np.arange(len(window_starts))
            )
        )
        token_starts = window_starts[run_starts]
        token_counts = (
            np.diff(run_starts, append=len(window_starts)) + self.matcher.window - 1
        )
        doc_offsets = self._to_document[
            segments.find_segment_ids(self.tokens.bounds, token_starts)
        ]
        starts, ends = self.tokens.byte_spans(token_starts, token_counts)
        list_ids, starts, ends = arrays.merge_spans(
            list_ids[run_starts], starts + doc_offsets, ends + doc_offsets
        )
        return arrays.list_array(
            arrays.struct_array(start=starts, end=ends), list_ids, num_lists
        )

    def settled(self, window_starts: np.ndarray) -> pa.RecordBatch:
        """Build rows with a null ``passage`` for confirmed duplicates. ``window_starts`` must be in ascending order."""
        spans = self.spans(
            window_starts,
            segments.find_segment_ids(self.tokens.bounds, window_starts),
            len(self._doc_id),
        )
        row_ids = np.flatnonzero(spans.value_lengths())
        zeros = np.zeros_like(row_ids)
        nulls = pa.nulls(len(row_ids), pa.binary())
        placeholders = {
            "start": zeros,
            "lead": zeros,
            "final": zeros == 0,
            "passage": nulls,
        }
        return self._rows(
            row_ids,
            key=self._doc_id[row_ids],
            **placeholders,
            echoes=spans.take(row_ids),
        )

    def unsettled(
        self, sites: Sites, duplicate_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted start positions and the hashes of the sites' windows, excluding ``duplicate_starts``."""
        is_unresolved = np.zeros(self.tokens.bounds[-1] - self.matcher.window + 1, bool)
        is_unresolved[segments.concat_ranges(sites.first, sites.count)] = True
        is_unresolved[duplicate_starts] = False
        starts = np.flatnonzero(is_unresolved)
        return starts, arrays.window_hashes_at(
            self.tokens.hashes, starts, self.matcher.window
        ).view(np.int64)

    def passages(
        self, sites: Sites, final: bool, echoes: pa.ListArray | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per site, containing the text that covers all of its windows."""
        if echoes is None:
            # Use empty lists instead of nulls: Spark takes quadratic time to convert consecutive null lists to Arrow.
            echoes = pa.array([[]], _SPANS_ARROW_TYPE).take(np.zeros_like(sites.first))
        starts, ends = self.tokens.byte_spans(
            sites.first, sites.count + self.matcher.window - 1
        )
        for batch_slice in segments.portions(ends - starts, arrays.CHUNK_BYTES):
            batch_sites = sites.select(batch_slice)
            sizes = ends[batch_slice] - starts[batch_slice]
            row_ids = segments.find_segment_ids(self.tokens.bounds, batch_sites.anchor)
            data = self.tokens.data[segments.concat_ranges(starts[batch_slice], sizes)]
            yield self._rows(
                row_ids,
                key=batch_sites.key,
                start=starts[batch_slice] + self._to_document[row_ids],
                lead=batch_sites.anchor - batch_sites.first,
                final=np.full(len(row_ids), final),
                passage=arrays.binary_array(data, segments.bounds_from_counts(sizes)),
                echoes=echoes[batch_slice],
            )

    def in_runs(
        self, starts: np.ndarray, hashes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Group windows into passages with content-defined chunking, so copies of a text get the same boundaries."""
        max_windows = self.matcher.site_windows
        run_starts = np.flatnonzero(
            segments.run_start_mask(starts - np.arange(len(starts)))
            | (hashes % (2 * max_windows) == 0)
        )
        run_starts = np.flatnonzero(
            segments.concat_ranges(0, np.diff(run_starts, append=len(starts)))
            % max_windows
            == 0
        )
        keys = np.add.reduceat(hashes, run_starts)
        run_lengths = np.diff(run_starts, append=len(starts))
        # Salt repeated keys: any identical runs left here are from one document and need no comparison with each other.
        keys[np.argsort(keys, kind="stable")] += segments.concat_ranges(
            0, np.unique_counts(keys).counts
        )
        return self.passages(
            Sites(
                keys,
                starts[run_starts] + run_lengths - 1,
                starts[run_starts],
                run_lengths,
            ),
            final=False,
        )

    def one_by_one(
        self, starts: np.ndarray, hashes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Emit one passage per distinct window in each document, recording its other occurrences in ``echoes``."""
        row_ids = segments.find_segment_ids(self.tokens.bounds, starts)
        group_ids = segments.dense_rank(
            hashes, self._doc_id[row_ids], self._text_hash[row_ids]
        )
        order = np.argsort(group_ids, kind="stable")
        starts = starts[order]
        emit_mask = segments.run_start_mask(group_ids[order])
        hash_matches = np.flatnonzero(~emit_mask)
        codes = self.tokens.codes
        for offset in range(self.matcher.window):
            emit_mask[hash_matches] |= (
                codes[starts[hash_matches] + offset]
                != codes[starts[hash_matches - 1] + offset]
            )
        duplicate_spans = self.spans(
            starts[~emit_mask], np.cumsum(emit_mask)[~emit_mask] - 1, emit_mask.sum()
        )
        sites = Sites(hashes[order], starts, starts, np.ones_like(starts))
        return self.passages(
            sites.select(emit_mask), final=True, echoes=duplicate_spans
        )

    def _rows(
        self, row_ids: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": self._doc_id[row_ids],
                "text_hash": self._text_hash[row_ids],
                **columns,
            }
        )


def _extract_passages(
    matcher: WindowMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        texts = _Excerpts(matcher, chunk, chunk["text"])
        sites = matcher.sites(texts.tokens)
        is_ordinary, is_hot = (
            np.isin(sites.key, chunk[name].flatten().to_numpy())
            for name in ("ordinary", "crowded")
        )
        yield from texts.passages(sites.select(is_ordinary), final=True)
        hot_sites = sites.select(is_hot)
        for batch_sites in map(
            hot_sites.select, segments.portions(hot_sites.count, arrays.CHUNK_BYTES)
        ):
            duplicate_starts = texts.repeats(batch_sites)
            yield texts.settled(duplicate_starts)
            yield from texts.in_runs(*texts.unsettled(batch_sites, duplicate_starts))


def _compare_passages(
    matcher: WindowMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare passages sorted by key, yielding confirmed duplicate spans and windows that need another pass.

    A chunk's last key may continue in the next chunk, so its passages are carried over. Fully duplicated passages are
    not: they are already resolved, and anything that matches them also matches an earlier passage.
    """
    carryover = []
    for chunk in arrays.iter_chunks(
        (batch.cast(_PASSAGE_SCHEMA) for batch in batches), "passage"
    ):
        yield chunk.filter(chunk["passage"].is_null())
        rows = pa.concat_batches(
            [*carryover, chunk.filter(chunk["passage"].is_valid())]
        )
        if not rows.num_rows:
            continue
        passages = _Excerpts(matcher, rows, rows["passage"], rows["start"].to_numpy())
        passage_starts = passages.tokens.bounds[:-1]
        window_counts = np.diff(passages.tokens.bounds) - matcher.window + 1
        sites = Sites(
            rows["key"].to_numpy(),
            passage_starts + rows["lead"].to_numpy(),
            passage_starts,
            window_counts,
        )
        duplicate_starts = passages.repeats(sites)
        yield passages.settled(duplicate_starts)

        is_full_duplicate = (
            np.diff(np.searchsorted(duplicate_starts, passages.tokens.bounds))
            == window_counts
        )
        resolved_rows = rows.filter(
            is_full_duplicate & (np.asarray(rows["echoes"].value_lengths()) > 0)
        )
        yield resolved_rows.set_column(
            rows.column_names.index("passage"),
            "passage",
            pa.nulls(len(resolved_rows), pa.binary()),
        )
        if (is_unresolved := ~is_full_duplicate & ~np.asarray(rows["final"])).any():
            yield from passages.one_by_one(
                *passages.unsettled(sites.select(is_unresolved), duplicate_starts)
            )
        carryover = [rows.filter((sites.key == sites.key[-1]) & ~is_full_duplicate)]
