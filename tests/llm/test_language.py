"""Tests for cross parsing (checked against brute force) and language identification."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabflow.llm.cross_parsing import (
    LANE_BYTES,
    count_phrases,
    normalize_letters,
    phrase_table,
)
from tabflow.llm.language import LanguageIdentifier
from tabflow.workspace import TooManyRowsError, create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    create_corpus_df,
    generate_sentence,
)


def create_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "lang string, text string")


@settings(deadline=None)
@given(
    st.text("ab é", min_size=1, max_size=60),
    st.lists(st.text("abc é", max_size=40), min_size=1, max_size=4),
)
def test_count_phrases_matches_brute_force(sample, texts):
    data, offsets = normalize_letters(pa.array([*texts, texts[0] * 40]))
    counts = count_phrases(data, offsets, [phrase_table(sample.encode())])
    for (count,), start, end in zip(counts, offsets, offsets[1:]):
        lanes = [
            data[pos : min(pos + LANE_BYTES, end)].tobytes()
            for pos in range(start, end, LANE_BYTES)
        ]
        assert count == sum(
            brute_force.phrases(lane, sample.encode()) for lane in lanes
        )


def test_normalize_letters():
    data, offsets = normalize_letters(pa.array(["Él, 12\x00GO!", None, "", "a"]))
    normalized_texts = [
        data[start:end].tobytes().decode() for start, end in zip(offsets, offsets[1:])
    ]
    assert normalized_texts == [" él go ", " ", " ", " a "]


def test_identifies_unseen_texts_with_imbalanced_training_data(spark):
    rng = random.Random(0)
    doc_counts = {"north": 300, "south": 2, "east": 20}
    rows = [
        (lang, generate_sentence(rng, 100, lang))
        for lang, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [
        ("tiny", "kar"),
        (None, "unlabelled"),
        ("digits", "123"),
        ("nothing", None),
    ]
    identifier = LanguageIdentifier.fit(
        create_labelled_df(spark, rows), sample_bytes=20_000
    )
    assert (
        set(identifier.samples) == {*doc_counts, "tiny"}
        and len(identifier.samples["north"]) == 20_000
    )

    mostly_south = f"{generate_sentence(rng, 2000, 'north')} {generate_sentence(rng, 20_000, 'south')}"
    texts = [
        *(generate_sentence(rng, 12, lang) for lang in SYLLABLES),
        mostly_south,
        "12 + 3",
        "日本語のテキストです" * 5,
    ]
    docs = create_corpus_df(spark, list(enumerate(texts)))
    predictions = collect_by_doc_id(identifier.label(docs), "lang_pred", "score")
    assert [predictions[doc_id][0] for doc_id in range(5)] == [
        *SYLLABLES,
        "south",
        "und",
    ]
    assert all(0 <= score <= 1 for _, score in predictions.values())
    assert set(collect_by_doc_id(identifier.keep_identified(docs))) == {0, 1, 2, 3}


def test_breaks_ties_alphabetically_and_predicts_undetermined_without_labels(spark):
    docs = create_corpus_df(spark, [(1, "same text")])
    identical_samples_df = create_labelled_df(
        spark, [("b", "same text"), ("a", "same text")]
    )
    assert (
        LanguageIdentifier.fit(identical_samples_df).label(docs).first().lang_pred
        == "a"
    )
    empty_identifier = LanguageIdentifier.fit(create_labelled_df(spark, []))
    assert collect_by_doc_id(empty_identifier.label(docs), "lang_pred", "score") == {
        1: ("und", 0)
    }
    assert empty_identifier.keep_identified(docs).count() == 1
    with pytest.raises(TooManyRowsError):
        LanguageIdentifier.fit(identical_samples_df, max_languages=1)
