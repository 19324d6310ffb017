"""Tests for cuckoo filters, line deduplication and incremental updates to the line index."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabflow.llm.cuckoo import CuckooFilter, FilterFullError
from tabflow.llm.line_dedup import LineIndex, dedup_lines
from tabflow.llm.line_filters import ShardedFilters
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, create_corpus_df, generate_sentence

COLUMNS = ("kept_text", "n_lines", "n_dropped")


def generate_documents_with_shared_lines(seed: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    lines = [generate_sentence(rng, 4) for _ in range(400)] + [
        "",
        "short",
        "ñññññññññ",
        "ññññññññññ",
        "ÑÑÑÑÑÑÑÑÑÑ",
    ] * 8
    formatters = [str, str, str.title, " {}\r".format, " {}".format]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=12))
        for _ in range(90)
    ]
    return list(zip(rng.sample(range(1000), 92), [*texts, "", None]))


def test_cuckoo_filter_contains_inserted_keys_until_deleted():
    initial_keys, added_keys, absent_keys = np.split(
        np.random.default_rng(0).integers(-(2**63), 2**63, 150_000), 3
    )
    cuckoo = CuckooFilter.of(initial_keys)
    cuckoo.insert(added_keys)
    cuckoo = CuckooFilter.from_bytes(cuckoo.to_bytes())
    assert (
        cuckoo.contains(initial_keys).all()
        and cuckoo.contains(absent_keys).mean() < 0.001
    )
    cuckoo.delete(initial_keys)
    assert (
        cuckoo.contains(added_keys).all()
        and cuckoo.contains(initial_keys).mean() < 0.001
    )
    cuckoo.delete(added_keys)
    assert not any(cuckoo.to_bytes())


def test_cuckoo_filter_counts_duplicate_fingerprints_and_raises_when_full():
    cuckoo = CuckooFilter.of(np.array([7, 7, 7]))
    cuckoo.delete(np.array([7, 7]))
    assert cuckoo.contains(np.array([7])).all()
    with pytest.raises(KeyError):
        cuckoo.delete(np.array([7, 7]))
    with pytest.raises(FilterFullError):
        cuckoo.insert(np.arange(100))


def test_filters_reshard_on_growth_and_are_probed_in_batches(spark):
    def create_keys_df(*bounds):
        return spark.range(*bounds).select(
            col("id").cast("string").cast("binary").alias("key")
        )

    initial_filters = ShardedFilters.of(create_keys_df(10), shard_keys=10)
    updated_filters = initial_filters.changed(
        create_keys_df(10, 400).withColumn("added", lit(True)),
        create_keys_df(400),
        shard_keys=10,
    )
    assert updated_filters.shards > initial_filters.shards
    candidates = {
        int(key)
        for (key,) in updated_filters.candidates(
            create_keys_df(2000), shard_keys=10
        ).collect()
    }
    assert candidates >= set(range(400)) and len(candidates) < 405


def test_dedup_lines_matches_brute_force(spark):
    rows = generate_documents_with_shared_lines(0)
    assert collect_by_doc_id(
        dedup_lines(create_corpus_df(spark, rows)), *COLUMNS
    ) == brute_force.remove_shared_lines(rows)


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    def assert_matches_brute_force(index, rows):
        assert collect_by_doc_id(
            index.dedup(create_corpus_df(spark, rows)), *COLUMNS
        ) == brute_force.remove_shared_lines(rows)

    rows = generate_documents_with_shared_lines(1)
    index_after_insert = LineIndex.of(create_corpus_df(spark, rows[:25])).insert(
        create_corpus_df(spark, rows[15:])
    )
    assert_matches_brute_force(index_after_insert, rows)
    index_after_insert.save(str(tmp_path))
    index_after_delete = LineIndex.load(spark, str(tmp_path)).delete(
        create_corpus_df(spark, rows[:40])
    )
    assert_matches_brute_force(index_after_delete, rows[40:])

    empty_index = index_after_delete.delete(create_corpus_df(spark, rows))
    assert empty_index.counts.isEmpty() and empty_index.postings.isEmpty()
    assert not any(any(row.buckets) for row in empty_index.filters.table.collect())
