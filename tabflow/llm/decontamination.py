"""Detect exact and fuzzy benchmark contamination in training text using rare n-gram seeds and sequence alignment.

An n-gram's rarity is estimated from the corpus-wide unigram frequencies of its words. Its observed count would be
misleading, since every n-gram of an item that has leaked into many documents is frequent.

The benchmark is processed in blocks of bounded size. Each block's seed index is broadcast and matched locally against
document n-grams, which avoids shuffling n-grams and prevents skew from heavily duplicated items.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tabflow import segments
from tabflow.llm import arrays
from tabflow.llm.alignment import MATCH, align
from tabflow.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    materialize,
    arrow_text_udf,
    temp_column_name,
    with_findings,
)
from tabflow.operators.relational import union_all

_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_LEAKS_TYPE = "array<struct<item_id: long, similarity: double, start: long, end: long>>"


@dataclass(frozen=True)
class Decontaminator:
    """Detects benchmark items in documents, ignoring case and punctuation.

    An item's seeds are the rarer half of its ``seed_words``-grams, plus any others with probability at most
    ``seed_chance``. A passage is a leak if its alignment score reaches ``min_similarity`` times that of an exact copy,
    or the score of ``sure_words`` exact word matches. Short items must reach the score of ``min_words`` matches, or
    match in full if they have fewer words. The benchmark is searched in blocks of about ``block_bytes``; the block
    size does not affect the result.
    """

    seed_words: int = 3
    seed_chance: float = 1e-7
    min_similarity: float = 0.5
    sure_words: int = 13
    min_words: int = 7
    block_bytes: int = 2**22

    def label(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add a ``contaminated`` flag and a ``leaks`` array of item id, similarity (0 to 1) and byte span in the text.

        ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Duplicate benchmark rows count once, and
        distinct items with the same text are all reported. Items that are null or shorter than a seed never match.

        Each row of ``docs`` is evaluated independently on its full text, regardless of id or duplicates. Existing
        output columns are overwritten and all others are preserved. Null or empty text is never contaminated. An
        empty corpus returns an empty DataFrame, and an empty benchmark flags no rows.
        """
        return self._with_leaks(docs, benchmark, "leaks").withColumn(
            "contaminated", size("leaks") > 0
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Filter out the rows that ``label`` flags as contaminated, preserving the input columns."""
        leaks_col = temp_column_name()
        return (
            self._with_leaks(docs, benchmark, leaks_col)
            .filter(size(leaks_col) == 0)
            .drop(leaks_col)
        )

    def _with_leaks(
        self, docs: DataFrame, benchmark: DataFrame, output_col: str
    ) -> DataFrame:
        """Add the leaks column. All but the last block's results are materialized so executors hold one block at a time."""
        text = make_valid_utf8("text").alias("text")
        items = (
            benchmark.select(col("item_id").cast("long"), text)
            .filter("text IS NOT NULL")
            .distinct()
        )
        num_blocks = math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / self.block_bytes
        )
        leaks = empty_leaks = array().cast(_LEAKS_TYPE)
        block_results = []
        for block_id in range(num_blocks):
            block = items.filter(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
            ).toArrow()
            broadcast_index = docs.sparkSession.sparkContext.broadcast(
                self._index(block, docs.select(text))
            )
            leaks = arrow_text_udf(partial(self._search, broadcast_index), _LEAKS_TYPE)(
                text
            )
            if block_id < num_blocks - 1:
                block_results.append(
                    materialize(
                        select_keyed_texts(docs).select(
                            *DOCUMENT_KEY, explode(leaks).alias("leak")
                        )
                    )
                )
                broadcast_index.destroy()
        if not block_results:
            return docs.withColumn(output_col, sort_array(leaks))
        previous_leaks = (
            union_all(block_results)
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_set("leak").alias("leaks"))
        )
        joined = with_findings(
            docs,
            previous_leaks,
            lambda finding: {output_col: coalesce(finding.leaks, empty_leaks)},
        )
        return joined.withColumn(output_col, sort_array(concat(output_col, leaks)))

    def _index(self, items: pa.Table, texts: DataFrame) -> dict:
        """Build an index of the dictionary-encoded items and their seeds, with the seeds sorted by hash."""
        words = _NormalizedWords(items["text"].combine_chunks())
        vocabulary = words.vocabulary.unique()
        codes = words.codes_in(vocabulary)
        word_log_probs = np.log(_word_frequencies(texts, vocabulary))[codes]

        ngram_counts = np.maximum(np.diff(words.bounds) - self.seed_words + 1, 0)
        starts = segments.concat_ranges(words.bounds[:-1], ngram_counts)
        item_indices = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        ngram_log_probs = sum(
            word_log_probs[starts + offset] for offset in range(self.seed_words)
        )
        rarity_order = np.lexsort((ngram_log_probs, item_indices))
        in_rarer_half = (
            2 * segments.concat_ranges(0, ngram_counts) < ngram_counts[item_indices]
        )
        seed_starts = starts[
            rarity_order[
                in_rarer_half
                | (ngram_log_probs[rarity_order] <= math.log(self.seed_chance))
            ]
        ]

        hashes = arrays.window_hashes_at(codes, seed_starts, self.seed_words)
        hash_order = np.argsort(hashes)
        return {
            "item_ids": items["item_id"].to_pylist(),
            "vocabulary": vocabulary,
            "codes": codes,
            "bounds": words.bounds,
            "seed_hashes": hashes[hash_order],
            "seed_starts": seed_starts[hash_order],
        }

    def _search(self, broadcast_index: Broadcast, texts: pa.Array) -> pa.ListArray:
        index = broadcast_index.value
        words = _NormalizedWords(texts)
        codes = words.codes_in(index["vocabulary"])
        leaks = [[] for _ in range(len(texts))]
        for row_idx, item_idx, start, end in self._seeded_passages(
            index, codes, words.bounds
        ):
            item_codes = index["codes"][
                index["bounds"][item_idx] : index["bounds"][item_idx + 1]
            ]
            if alignment := align(
                item_codes,
                codes[start:end],
                MATCH * self._words_needed(len(item_codes)),
            ):
                span = (
                    words.starts[start + alignment.start],
                    words.ends[start + alignment.end - 1],
                )
                similarity = alignment.score / (MATCH * len(item_codes))
                leaks[row_idx].append(
                    (
                        index["item_ids"][item_idx],
                        similarity,
                        *(span - words.byte_bounds[row_idx]),
                    )
                )
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _seeded_passages(
        self, index: dict, codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple]:
        """Return (row, item, start, end) windows around seed hits, wide enough for any positive-scoring alignment."""
        in_vocabulary = codes < len(index["vocabulary"])
        starts = np.flatnonzero(
            in_vocabulary[: max(0, len(codes) - self.seed_words + 1)]
        )
        for offset in range(1, self.seed_words):
            starts = starts[in_vocabulary[starts + offset]]
        hashes = arrays.window_hashes_at(codes, starts, self.seed_words)
        is_seed = pc.is_in(hashes, pa.array(index["seed_hashes"])).to_numpy(
            zero_copy_only=False
        )
        low, high = (
            np.searchsorted(index["seed_hashes"], hashes[is_seed], side)
            for side in ("left", "right")
        )
        starts = np.repeat(starts[is_seed], high - low)
        seed_starts = index["seed_starts"][segments.concat_ranges(low, high - low)]

        row_indices = segments.find_segment_ids(bounds, starts)
        item_indices = segments.find_segment_ids(index["bounds"], seed_starts)
        # The score of one matched word offsets the penalty of at most ``MATCH`` insertions.
        prefix_lengths = seed_starts - index["bounds"][item_indices]
        suffix_lengths = index["bounds"][item_indices + 1] - seed_starts
        span_starts = np.maximum(
            starts - (MATCH + 1) * prefix_lengths, bounds[row_indices]
        )
        span_ends = np.minimum(
            starts + (MATCH + 1) * suffix_lengths, bounds[row_indices + 1]
        )
        in_bounds = starts + self.seed_words <= bounds[row_indices + 1]
        pair_keys = row_indices * len(index["bounds"]) + item_indices
        pair_keys, span_starts, span_ends = arrays.merge_spans(
            pair_keys[in_bounds], span_starts[in_bounds], span_ends[in_bounds]
        )
        return zip(*np.divmod(pair_keys, len(index["bounds"])), span_starts, span_ends)

    def _words_needed(self, item_length: int) -> float:
        return min(
            max(self.min_similarity * item_length, self.min_words),
            self.sure_words,
            item_length,
        )


class _NormalizedWords:
    """Lowercased word tokens with non-alphanumeric characters removed. Tokens that become empty are dropped."""

    def __init__(self, texts: pa.Array):
        words = arrays.WordTokens(texts)
        lowercased = pc.utf8_lower(words.vocabulary.view(pa.string()))
        self.vocabulary = pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", "")
        is_nonempty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[words.codes]
        self._codes = words.codes[is_nonempty]
        self.starts = words.starts[is_nonempty]
        self.ends = words.ends[is_nonempty]
        self.byte_bounds = words.byte_bounds
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def codes_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` for out-of-vocabulary words."""
        indices = pc.index_in(self.vocabulary, vocabulary).fill_null(len(vocabulary))
        return indices.to_numpy().astype(np.uint32)[self._codes]


def _word_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return each vocabulary word's relative frequency in ``texts``. Unseen words get a pseudocount of 0.5."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in arrays.iter_chunks(batches):
            counts += np.bincount(
                _NormalizedWords(chunk["text"]).codes_in(vocabulary),
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"code": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_words, "code long, count long")
        .groupBy("code")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.maximum(counts[:-1], 0.5) / max(counts.sum(), 1)
