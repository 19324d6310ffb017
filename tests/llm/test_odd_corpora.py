"""Test every document operator with nulls, duplicate rows, column name conflicts, very long texts and empty input."""

import pytest
from pyspark.sql.functions import expr, lit

from tabflow.llm.decontamination import Decontaminator
from tabflow.llm.language import LanguageIdentifier
from tabflow.llm.line_dedup import dedup_lines
from tabflow.llm.near_dedup import MinHashDeduplicator
from tabflow.llm.packing import pack_documents
from tabflow.llm.quality import QualityRules
from tabflow.llm.queries import ENCODER
from tabflow.llm.secret_scan import find_secrets
from tabflow.llm.substring_dedup import remove_repeated_passages
from tabflow.llm.suffix_dedup import remove_repeated_bytes
from tabflow.workspace import create_local_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    SHARED_TEXT,
    create_edge_case_corpus,
)


def decontaminate(docs):
    return Decontaminator().label(
        docs,
        create_local_dataframe(
            docs.sparkSession, [(1, SHARED_TEXT)], "item_id long, text string"
        ),
    )


LATER_DUPLICATE_SOURCES = {"copy", "copy again"}
ALL_DUPLICATE_SOURCES = {"first", "first again", "no id", *LATER_DUPLICATE_SOURCES}
EMPTY_TEXT_SOURCES = {"null", "empty", "blank", "nothing"}
# Each entry is (operator, predicate on its output, sources of the edge-case rows expected to match).
OPERATORS = {
    "bytes": (
        remove_repeated_bytes,
        "size(removed_spans) > 0",
        LATER_DUPLICATE_SOURCES,
    ),
    "passages": (remove_repeated_passages, "n_removed > 0", LATER_DUPLICATE_SOURCES),
    "near copies": (MinHashDeduplicator().label, "NOT kept", LATER_DUPLICATE_SOURCES),
    "lines": (dedup_lines, "n_dropped > 0", LATER_DUPLICATE_SOURCES),
    "leaks": (decontaminate, "contaminated", ALL_DUPLICATE_SOURCES),
    "secrets": (find_secrets, "size(secret_spans) = 1", ALL_DUPLICATE_SOURCES),
    "quality": (QualityRules().clean, "NOT kept", EMPTY_TEXT_SOURCES),
    "language": (
        lambda docs: LanguageIdentifier.fit(docs).label(docs),
        "score = 0",
        EMPTY_TEXT_SOURCES,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_labels_every_row_and_preserves_other_columns(spark, as_if_large, name):
    operator, condition, expected_sources = OPERATORS[name]
    docs = create_edge_case_corpus(spark)
    result_df = operator(
        docs.withColumns({"kept": lit("replaced"), "n_words": lit("replaced")})
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.select(
        "source", expr(condition), *CONFLICTING_COLUMN_NAMES
    ).collect()
    assert len(rows) == docs.count() and all(
        row[1] is not None and set(row[2:]) == {"clash"} for row in rows
    )
    assert {row.source for row in rows if row[1]} == expected_sources


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    assert (
        OPERATORS[name][0](
            create_edge_case_corpus(spark).filter("source = 'absent'")
        ).collect()
        == []
    )


def test_every_row_is_packed(spark):
    docs = create_edge_case_corpus(spark)
    packed_df = pack_documents(docs, ENCODER)
    assert packed_df.filter("piece = 0").count() == docs.count()
    assert (
        packed_df.select("sequence_id", "offset").distinct().count()
        == packed_df.count()
    )
    assert pack_documents(docs.filter("source = 'absent'"), ENCODER).collect() == []
