"""End-to-end and per-stage tests for the five-stage corpus pipeline."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tabflow.workspace import create_local_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_doc_id,
    replace_random_words,
    create_edge_case_corpus,
    generate_sentence,
)

BENCHMARK_TEXT = generate_sentence(random.Random(7), 30)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a corpus where documents 0 to 19 are clean and each from 100 on is dropped or modified by one stage."""
    rng = random.Random(8)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_rows = [
        (doc_id, generate_sentence(rng, 200, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 10)
    ]
    dirty_rows = [
        (100, "12345 !!!", None),
        (101, clean_rows[0][1], "north"),
        (102, f"{clean_rows[2][1]}\n{generate_sentence(rng, 50)}", "north"),
        (103, replace_random_words(rng, clean_rows[4][1], 2), "north"),
        (104, f"{generate_sentence(rng, 80)} {BENCHMARK_TEXT}", "north"),
    ]
    docs_df = create_local_dataframe(
        spark, clean_rows + dirty_rows, "doc_id long, text string, lang string"
    )
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_local_dataframe(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, data_dir).cache()
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.filter("n_chars != length(text)").isEmpty()
        )
        docs_df, removed_ids = filtered_df, [
            *removed_ids,
            collect_by_doc_id(docs_df).keys() - collect_by_doc_id(filtered_df).keys(),
        ]
    assert removed_ids == [{100}, {101}, {103}, {104}]
    assert "\n" not in collect_by_doc_id(docs_df, "text")[102][0]


def test_full_pipeline_packs_retained_documents(spark, data_dir):
    assert set(collect_by_doc_id(corpus_pipeline.run(spark, data_dir))) == {
        *range(20),
        102,
    }


@pytest.mark.parametrize(("number", "rows"), [(0, 7), (1, 5), (2, 8), (3, 11)])
def test_filter_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, data_dir, number, rows
):
    conflicting_columns = [
        *CONFLICTING_COLUMN_NAMES,
        "kept",
        "kept_text",
        "score",
        "leaks",
    ]
    docs_df = create_edge_case_corpus(spark).withColumns(
        dict.fromkeys(conflicting_columns, lit("clash"))
    )
    result_df = corpus_pipeline.STAGES[number][1](spark, docs_df, data_dir)
    assert (
        result_df.dtypes == docs_df.dtypes
        and result_df.select(conflicting_columns).collect()
        == [("clash",) * len(conflicting_columns)] * rows
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, data_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, create_edge_case_corpus(spark).filter("doc_id = 99"), data_dir
        ).collect()
        == []
    )
