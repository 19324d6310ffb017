"""Tests that compare byte-level and word-level substring deduplication with brute-force references."""

import random

import pytest

from tabflow.llm.repeats import HOT_ANCHOR_THRESHOLD
from tabflow.llm.substring_dedup import (
    COVER_PERIODS,
    difference_cover,
    remove_repeated_passages,
)
from tabflow.llm.suffix_dedup import remove_repeated_bytes
from tabflow.session import session_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    create_corpus_df,
    generate_overlapping_documents,
    generate_sentence,
    words,
)


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that the passages of one anchor span several batches."""
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}
    ):
        yield


def check_repeated_bytes(
    spark, rows, window=100, hot_anchor_threshold=HOT_ANCHOR_THRESHOLD
):
    actual = collect_by_doc_id(
        remove_repeated_bytes(
            create_corpus_df(spark, rows), window, hot_anchor_threshold
        ),
        "kept_bytes",
        "removed_spans",
    )
    assert actual == brute_force.remove_duplicate_byte_spans(rows, window)
    return actual


def check_repeated_words(
    spark, rows, window=50, hot_anchor_threshold=HOT_ANCHOR_THRESHOLD
):
    actual = collect_by_doc_id(
        remove_repeated_passages(
            create_corpus_df(spark, rows), window, hot_anchor_threshold
        ),
        "kept_text",
        "n_words",
        "n_removed",
    )
    expected = brute_force.remove_duplicate_word_spans(rows, window)
    assert {
        doc_id: brute_force.split_words(row[0]) for doc_id, row in actual.items()
    } == expected
    for doc_id, text in rows:
        word_count = len(brute_force.split_words(text))
        assert actual[doc_id][1:] == (word_count, word_count - len(expected[doc_id]))
    return actual


@pytest.mark.parametrize(
    "window, crowd",
    [(100, HOT_ANCHOR_THRESHOLD), (100, 4), (100, 0), (37, 10), (8, 50)],
)
def test_repeated_bytes_match_brute_force(spark, tiny_batches, window, crowd):
    check_repeated_bytes(
        spark, generate_overlapping_documents(window + crowd), window, crowd
    )


@pytest.mark.parametrize(
    "window, crowd", [(50, HOT_ANCHOR_THRESHOLD), (50, 3), (50, 0), (20, 10), (2, 50)]
)
def test_repeated_passages_match_brute_force(spark, tiny_batches, window, crowd):
    check_repeated_words(
        spark, generate_overlapping_documents(window + crowd), window, crowd
    )


def test_byte_window_must_match_fully_without_crossing_documents(spark):
    text = random.Random(0).randbytes(50).hex()
    rows = [
        (1, text),
        (2, text[:99] + "!"),
        (3, text[:60]),
        (4, text[60:]),
        (5, f"<{text}>"),
        (6, "z" * 101),
    ]
    actual = check_repeated_bytes(spark, rows)
    assert [actual[doc_id][1] for doc_id in range(1, 7)] == [
        [],
        [],
        [],
        [],
        [(1, 101)],
        [(1, 101)],
    ]


def test_detects_duplicate_window_at_every_offset_pair(spark):
    rng = random.Random(1)
    rows = []
    for first_offset in range(31):
        for second_offset in range(31):
            passage = words(rng, 50)
            for offset, padding in ((first_offset, "a"), (second_offset, "b")):
                rows.append((len(rows), " ".join([padding] * offset + passage)))
    actual = check_repeated_words(spark, rows)
    assert [actual[doc_id][2] for doc_id, _ in rows] == [0, 50] * 31**2


@pytest.mark.parametrize("partitions", [1, 4])
def test_frequent_phrase_is_kept_only_in_first_document(spark, partitions):
    rows = [
        (doc_id, f"{'to be ' * 300}end{doc_id} {'to be ' * 30}") for doc_id in range(4)
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(create_corpus_df(spark, rows, partitions), crowd=10),
        "n_removed",
    )
    assert actual == {0: (0,), 1: (660,), 2: (660,), 3: (660,)}


def test_detects_duplicates_at_end_of_multi_chunk_document(spark):
    rng = random.Random(2)
    passage = generate_sentence(rng, 80)
    long_text = " ".join(str(rng.getrandbits(60)) for _ in range(150_000))
    docs_df = create_corpus_df(spark, [(1, passage), (2, f"{long_text} {passage}")])
    assert collect_by_doc_id(remove_repeated_bytes(docs_df), "kept_bytes")[2] == (
        f"{long_text} ".encode(),
    )
    assert collect_by_doc_id(remove_repeated_passages(docs_df), "kept_text")[2] == (
        f"{long_text} ",
    )


@pytest.mark.parametrize("period", COVER_PERIODS)
def test_covers_are_perfect_difference_sets(period):
    cover = difference_cover(period)
    assert sorted((a - b) % period for a in cover for b in cover if a != b) == list(
        range(1, period)
    )
