"""Incremental, reversible line-level deduplication across documents.

An exact inverted index stores the documents containing each line, along with their count. Sharded cuckoo filters of
the duplicated lines act as a prefilter, letting other lines skip the lookup. Unlike Bloom filters, cuckoo filters
support deletion: when deleting documents drops a line's reference count below two, the line is also removed from its
filter, and the index behaves as if those documents had never been inserted.
"""

from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
)

from tabflow.llm.corpus import (
    DOCUMENT_KEY,
    select_texts_with_id,
    let,
    materialize,
    arrow_text_udf,
    with_findings,
)
from tabflow.llm.line_filters import ShardedFilters
from tabflow.workspace import create_local_dataframe

MIN_KEY_CHARS = 10

_IS_SHARED_CONDITION = "holders > 1"


def dedup_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Build a line index for ``docs`` and deduplicate them with ``LineIndex.dedup``."""
    line_keys = _explode_line_keys(docs, min_chars)
    return LineIndex.of_lines(line_keys, min_chars).dedup(docs, line_keys)


@dataclass(frozen=True)
class LineIndex:
    """Immutable inverted index of the lines in a corpus. Updates return a new index and leave this one valid.

    A line's key is its 128-bit hash after trimming ASCII whitespace and lowercasing A-Z. Lines shorter than
    ``min_chars`` after normalization have no key. ``postings`` has one row per (``key``, ``doc_id``) pair. ``counts``
    has each key's document count (``holders``) and the smallest id among those documents (``owner``).

    Updates write only the affected rows. ``save`` compacts the accumulated changes into plain tables.
    """

    postings: DataFrame
    counts: DataFrame
    filters: ShardedFilters
    min_chars: int

    @classmethod
    def of(cls, docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> "LineIndex":
        return cls.of_lines(_explode_line_keys(docs, min_chars), min_chars)

    @classmethod
    def of_lines(cls, line_keys: DataFrame, min_chars: int) -> "LineIndex":
        postings = materialize(line_keys.select("key", "doc_id").distinct())
        counts = materialize(_count(postings))
        return cls(
            postings,
            counts,
            ShardedFilters.of(counts.filter(_IS_SHARED_CONDITION)),
            min_chars,
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents to the index. Existing postings are skipped, so inserting a batch is idempotent."""
        incoming_postings = (
            _explode_line_keys(docs, self.min_chars).select("key", "doc_id").distinct()
        )
        new_postings = materialize(
            incoming_postings.join(self.postings, ["key", "doc_id"], "left_anti")
        )
        return self._with_postings(
            self.postings.unionByName(new_postings), new_postings
        )

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove documents by ``doc_id``. Each line they owned is reassigned to the smallest remaining id containing it."""
        doc_ids = materialize(doc_ids.select("doc_id").distinct())
        removed_postings = self.postings.join(doc_ids, "doc_id", "left_semi")
        return self._with_postings(
            self.postings.join(doc_ids, "doc_id", "left_anti"), removed_postings
        )

    def dedup(self, docs: DataFrame, line_keys: DataFrame | None = None) -> DataFrame:
        """Remove lines found in two or more indexed documents. A line's owner keeps all of its occurrences.

        Splits text on line feeds and adds ``kept_text``, ``n_lines`` (before removal) and ``n_dropped``. Pass
        ``line_keys`` to reuse precomputed line keys for ``docs``.

        All rows are returned. Existing output columns are overwritten and all others are preserved. Null or empty
        text counts as one empty line, and lines and texts are never truncated for comparison. Rows with a null id are
        neither deduplicated nor indexed. Rows with the same id count as one document, even if their texts differ.
        Empty input returns an empty DataFrame.
        """
        line_keys = (
            _explode_line_keys(docs, self.min_chars) if line_keys is None else line_keys
        )
        shared_keys = materialize(
            self.filters.candidates(line_keys).join(
                self.counts.filter(_IS_SHARED_CONDITION), "key"
            )
        )
        duplicates_by_doc = (
            line_keys.join(shared_keys, "key")
            .filter("doc_id != owner")
            .groupBy(*DOCUMENT_KEY)
        )
        return with_findings(
            docs,
            materialize(
                duplicates_by_doc.agg(collect_set("line_no").alias("line_nos"))
            ),
            _line_removal_columns,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last so that a partial write cannot be loaded."""
        row = (self.filters.shards, self.min_chars)
        settings = create_local_dataframe(
            self.counts.sparkSession, [row], "shards int, min_chars int"
        )
        tables = {
            "postings": self.postings,
            "counts": self.counts,
            "filters": self.filters.table,
            "settings": settings,
        }
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        table_names = ("settings", "postings", "counts", "filters")
        settings, postings, counts, filters = (
            spark.read.parquet(f"{path}/{name}") for name in table_names
        )
        num_shards, min_chars = settings.first()
        return cls(postings, counts, ShardedFilters(filters, num_shards), min_chars)

    def _with_postings(
        self, postings: DataFrame, changed_postings: DataFrame
    ) -> "LineIndex":
        """Recount the keys in ``changed_postings`` and update the filters for keys that start or stop being shared."""
        affected_keys = materialize(changed_postings.select("key").distinct())
        updated_counts = materialize(
            _count(postings.join(affected_keys, "key", "left_semi"))
        )
        counts = self.counts.join(affected_keys, "key", "left_anti").unionByName(
            updated_counts
        )

        shared_before = (
            self.counts.filter(_IS_SHARED_CONDITION)
            .join(affected_keys, "key", "left_semi")
            .select("key", lit(-1).alias("step"))
        )
        shared_after = updated_counts.filter(_IS_SHARED_CONDITION).select(
            "key", lit(1).alias("step")
        )
        deltas = (
            shared_before.unionByName(shared_after)
            .groupBy("key")
            .agg(F.sum("step").alias("step"))
            .filter("step != 0")
        )
        changes = deltas.select("key", (col("step") > 0).alias("added"))
        filters = self.filters.changed(changes, counts.filter(_IS_SHARED_CONDITION))
        return replace(self, postings=postings, counts=counts, filters=filters)


def _explode_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row of ``DOCUMENT_KEY``, ``line_no`` and ``key`` for each line that has a key."""
    line_keys_udf = arrow_text_udf(
        partial(_compute_line_keys, min_chars), "array<binary>"
    )
    line_keys = select_texts_with_id(docs).select(
        *DOCUMENT_KEY, posexplode_outer(line_keys_udf("text")).alias("line_no", "key")
    )
    return materialize(line_keys.filter("key IS NOT NULL"))


def _compute_line_keys(min_chars: int, texts: pa.Array) -> pa.ListArray:
    def hash_line(line: bytes) -> bytes | None:
        normalized = line.strip().lower()
        return (
            xxhash.xxh3_128_digest(normalized)
            if len(normalized.decode(errors="replace")) >= min_chars
            else None
        )

    lines_by_doc = (
        text.split(b"\n")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    )
    return pa.array(
        [list(map(hash_line, lines)) for lines in lines_by_doc], pa.list_(pa.binary())
    )


def _count(postings: DataFrame) -> DataFrame:
    return postings.groupBy("key").agg(
        count("*").alias("holders"), F.min("doc_id").alias("owner")
    )


def _line_removal_columns(found: Column) -> dict[str, Column]:
    text = coalesce(col("text"), lit(""))

    def join_retained_lines(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), found.line_nos
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return {
        "kept_text": when(found.isNull(), text).otherwise(
            let(split(text, "\n"), join_retained_lines)
        ),
        "n_lines": size(split(text, "\n")).cast("long"),
        "n_dropped": coalesce(array_size(found.line_nos), lit(0)).cast("long"),
    }
