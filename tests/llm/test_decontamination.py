"""Tests for benchmark contamination detection and the underlying local alignment."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabflow.llm.alignment import align
from tabflow.llm.decontamination import Decontaminator
from tabflow.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    create_corpus_df,
    replace_random_words,
    generate_sentence,
)

codes = st.lists(st.integers(0, 3), min_size=1, max_size=25)


def create_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


@given(codes, codes)
def test_alignment_matches_brute_force(item, passage):
    alignment = align(np.array(item), np.array(passage), 0)
    expected = brute_force.alignment_score(item, passage)
    assert (alignment.score if alignment else 0) == expected
    assert (
        alignment is None
        or brute_force.alignment_score(item, passage[alignment.start : alignment.end])
        == expected
    )


@pytest.mark.parametrize("block_bytes", [2**22, 1500])
def test_flags_exact_and_fuzzy_matches_but_not_clean_documents(spark, block_bytes):
    rng = random.Random(0)
    items = [generate_sentence(rng, 40) for _ in range(12)]
    item_words = items[3].split()
    leaked_texts = [
        items[0],
        items[1].upper().replace(" ", ",\n"),
        replace_random_words(rng, items[2], 9),
        " ".join(
            item_words[:10]
            + item_words[13:20]
            + ["one", "more", "thing"]
            + item_words[20:]
        ),
        " ".join(items[4].split()[5:20]),
    ]
    rows = [
        (doc_id, f"{generate_sentence(rng, 200)} {text} {generate_sentence(rng, 50)}")
        for doc_id, text in enumerate(leaked_texts)
    ]
    rows += [
        (10, " ".join(items[5].split()[:5])),
        (11, " ".join(sorted(items[6].split()))),
    ]
    rows += [(doc_id, generate_sentence(rng, 300)) for doc_id in range(20, 60)]

    labelled_df = Decontaminator(block_bytes=block_bytes).label(
        create_corpus_df(spark, rows), create_benchmark_df(spark, enumerate(items))
    )
    leaks = {
        doc_id: doc_leaks
        for doc_id, (doc_leaks,) in collect_by_doc_id(
            labelled_df.filter("contaminated"), "leaks"
        ).items()
    }
    assert {
        doc_id: [leak.item_id for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
    } == {n: [n] for n in range(5)}
    assert [leaks[doc_id][0].similarity == 1 for doc_id in range(5)] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert rows[0][1].encode()[leaks[0][0].start : leaks[0][0].end].decode() == items[0]


def test_detects_item_repeated_throughout_corpus(spark):
    item = generate_sentence(random.Random(1), 20)
    docs = create_corpus_df(spark, [(doc_id, item) for doc_id in range(300)])
    assert (
        Decontaminator()
        .keep_clean(docs, create_benchmark_df(spark, [(1, item)]))
        .isEmpty()
    )


def test_does_not_match_across_document_boundaries(spark):
    docs = create_local_dataframe(
        spark, [(1, "a b c d"), (2, "e f g h")], "doc_id long, text string"
    ).coalesce(1)
    assert (
        Decontaminator()
        .keep_clean(docs, create_benchmark_df(spark, [(1, "a b c d e f g h")]))
        .count()
        == 2
    )


@pytest.mark.parametrize(
    "items, expected",
    [
        ([], []),
        ([(1, None), (2, ""), (3, "?!")], []),
        (
            [
                (4, "one two"),
                (5, "one two three"),
                (5, "one two three"),
                (None, "One, two, three"),
            ],
            [None, 5],
        ),
    ],
)
def test_benchmark_edge_cases(spark, items, expected):
    labelled_df = Decontaminator().label(
        create_corpus_df(spark, [(1, "say one two three")]),
        create_benchmark_df(spark, items),
    )
    assert [leak.item_id for leak in labelled_df.first().leaks] == expected
