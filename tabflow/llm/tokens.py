"""Tokenizes documents and splits the token ids into pieces that each fit one training sequence."""

import os
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tabflow import segments
from tabflow.llm import arrays

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 2048


@dataclass(frozen=True)
class Encoder:
    """Encodes documents with a ``tokenizers`` file in ``folder`` (default ``$TOKENIZER_DIR``) and appends ``end_id``.

    The file is read on the driver and broadcast to the executors. Set ``by_word`` for a tokenizer that drops
    whitespace, never merges across it, and passes words made of the letters a-z to its model unchanged. Words are
    then encoded individually and cached, which gives the same ids about three times as fast.
    """

    file: str
    end_id: int
    by_word: bool = False
    folder: str | None = None

    def pieces(
        self, docs: DataFrame, max_tokens: int, checksums: bool = False
    ) -> DataFrame:
        """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start`` token offset, ``length`` and ``ids``.

        Only documents longer than ``max_tokens`` are split. A null or empty text yields only ``end_id``. With
        ``checksums``, ``ids`` is replaced by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers.
        """
        tokenizer_json = Path(
            self.folder or os.environ["TOKENIZER_DIR"], self.file
        ).read_text(encoding="utf-8")
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            {"definition": tokenizer_json}
        )
        texts_df = docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            make_valid_utf8("text").alias("text"),
        )
        ids_field = "ids_crc32 long" if checksums else "ids array<int>"
        schema = f"doc_id long, piece int, start long, length long, {ids_field}"
        return texts_df.mapInArrow(
            partial(self._cut, broadcast_state, max_tokens, checksums), schema
        )

    def _encoding(
        self, broadcast_state: Broadcast
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return the encode function, stored in the broadcast value so a worker's tasks reuse the tokenizer and cache."""
        if "encode" not in broadcast_state.value:
            tokenizer = Tokenizer.from_str(broadcast_state.value["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            broadcast_state.value["encode"] = (
                _WordCache(tokenizer).encode
                if self.by_word
                else partial(_encode_full_texts, tokenizer)
            )
        return broadcast_state.value["encode"]

    def _cut(
        self,
        broadcast_state: Broadcast,
        max_tokens: int,
        checksums: bool,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            ids, bounds = self._encoding(broadcast_state)(chunk["text"])
            ids = np.insert(ids, bounds[1:], self.end_id)
            doc_lengths = np.diff(bounds) + 1
            piece_counts = -(-doc_lengths // max_tokens)
            rows = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = segments.concat_ranges(0, piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[rows] - piece_indices * max_tokens, max_tokens
            )
            columns = {
                "doc_id": chunk["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_tokens,
                "length": piece_lengths,
            }
            bounds = segments.bounds_from_counts(piece_lengths)
            if checksums:
                little_endian_ids = ids.astype("<i4", copy=False)
                columns["ids_crc32"] = [
                    zlib.crc32(little_endian_ids[start:end])
                    for start, end in pairwise(bounds.tolist())
                ]
            else:
                columns["ids"] = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
            yield pa.record_batch(columns)


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
    encodings = tokenizer.encode_batch_fast(
        texts.fill_null("").to_pylist(), add_special_tokens=False
    )
    ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
    return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)


class _WordCache:
    """Encodes texts word by word, caching the token ids of a bounded number of words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        words = arrays.WordTokens(texts)
        # Evict the newest entries, since the earliest ones include all the frequent words.
        self._words, self._ids = (
            self._words[:_MAX_CACHED_WORDS],
            self._ids[:_MAX_CACHED_WORDS],
        )
        vocab_indices = (
            pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_ascii_lower = np.asarray(
            pc.match_substring_regex(words.vocabulary.take(cache_misses), "^[a-z]+$")
        )
        for new_indices, encode in (
            (cache_misses[is_ascii_lower], self._by_model),
            (cache_misses[~is_ascii_lower], self._by_pipeline),
        ):
            cache_indices[new_indices] = len(self._words) + np.arange(len(new_indices))
            self._learn(words.vocabulary.take(new_indices), encode)

        ids = self._ids.take(cache_indices[words.codes])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def _learn(
        self, words: pa.Array, encode: Callable[[Sequence[str]], pa.ListArray]
    ) -> None:
        encoded_batches = map(
            encode, batched(np.asarray(words.cast(pa.string())), _WORDS_PER_CALL)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, *encoded_batches])

    def _by_model(self, words: Sequence[str]) -> pa.ListArray:
        tokens = list(map(self._tokenizer.model.tokenize, words))
        ids = pa.array(
            [token.id for word_tokens in tokens for token in word_tokens], pa.int32()
        )
        return pa.ListArray.from_arrays(
            segments.bounds_from_counts(list(map(len, tokens))).astype(np.int32), ids
        )

    def _by_pipeline(self, words: Sequence[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return arrays.list_array(
            pa.array(encoding.ids, pa.int32()), encoding.word_ids, len(words)
        )
