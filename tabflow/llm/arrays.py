"""Vectorized text processing on executors, using flat arrays with offsets (``bounds``) as in ``tabflow.segments``."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabflow.segments import bounds_from_counts, mix64, portions

# Bytes of text a task processes at a time. Intermediate arrays use tens of times as much memory.
CHUNK_BYTES = 2**21

# 2**64 divided by the golden ratio: a hash multiplier that distributes small values well.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. Return their groups, starts and ends in sorted order."""
    # Offset each group past the end of the previous one so a single cumulative maximum covers all groups.
    shift = groups.astype(np.int64) * (int(ends.max(initial=0)) + 1)
    order = np.argsort(starts + shift)
    groups = groups[order]
    starts = starts[order]
    shift = shift[order]
    max_ends = np.maximum.accumulate(ends[order] + shift)
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (starts + shift)[1:] > max_ends[:-1]
    return (
        groups[is_new_span],
        starts[is_new_span],
        (max_ends - shift)[np.roll(is_new_span, -1)],
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``CHUNK_BYTES`` each, without splitting any text.

    Releases unused Arrow memory after the last slice so idle workers do not retain it.
    """
    yield from portions(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)
    pa.default_memory_pool().release_unused()


def iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``CHUNK_BYTES`` of data in ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[column])
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(
    values: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values by repeatedly doubling the window size."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_GOLDEN_RATIO_64, current_width, 2**64))
            + hashes[step:]
        )
        current_width += step
    return mix64(hashes)


def window_hashes_at(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute 64-bit hashes of only the windows of ``width`` values that begin at ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = hashes * np.uint64(_GOLDEN_RATIO_64) + values[offset:][starts]
    return mix64(hashes)


class ByteTokens:
    """A batch of texts tokenized into bytes."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_bytes(texts)
        self.bounds = self.byte_bounds
        self.codes = self.hashes = self.data

    def byte_spans(
        self, first_token: np.ndarray, count: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``data`` of the ``count`` tokens beginning at ``first_token``."""
        return first_token, first_token + count


class WordTokens:
    """A batch of texts tokenized into words on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_bytes(texts)
        self._in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        is_continuation = np.zeros(len(self.data) + 1, bool)
        is_continuation[1:-1] = self._in_word[1:] & self._in_word[:-1]
        is_continuation[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(self._in_word & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def byte_spans(
        self, first_token: np.ndarray, count: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``data`` of the ``count`` tokens beginning at ``first_token``."""
        return self.starts[first_token], self.ends[first_token + count - 1]

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word. Unlike ``codes``, hashes are consistent across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )[self.codes]

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return binary_array(
            self.data[self._in_word], bounds_from_counts(self.ends - self.starts)
        ).dictionary_encode()
