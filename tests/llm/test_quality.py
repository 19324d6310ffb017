"""Tests for line-level quality rules, document filtering and text statistics."""

import random

from pyspark.sql.functions import avg, col

from tabflow.llm.quality import QualityRules, text_statistics
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    create_corpus_df,
    generate_overlapping_documents,
    generate_sentence,
)
from tests.support import evaluate_expression, physical_plan

# All lines, including the spam, are synthetic test data.
LINE_CASES = {
    "A plain sentence.": None,
    'She said "stop!" and left': None,
    "これは文です。次": None,
    "  \t": None,
    "It costs $5 & takes 20% less time than the other one does.": None,
    "A heading without an end": "punctuation",
    "www.example.com": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "free### money$$$ here***.": "punctuation",
    "Home | News | About us.": "navigation",
    "Shop » Shoes » Boots": "navigation",
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "The court read the privacy policy closely. " * 10: None,
}


def test_line_fault_returns_violated_rule(spark):
    assert evaluate_expression(
        spark, QualityRules().line_fault(col("line")), list(LINE_CASES), "line string"
    ) == list(LINE_CASES.values())


def test_removes_failing_lines_and_rejects_heavily_filtered_documents(spark):
    body = generate_sentence(random.Random(0), 60)
    menu = "Home | News | Contact"
    rows = [
        (1, f"{menu}\n{body}\n\nAll rights reserved."),
        (2, "\n".join([body, *(f"{menu}{i} | {i}" for i in range(40))])),
        (3, "Too short."),
        (4, "again and " * 40 + "again."),
    ]
    cleaned_df = QualityRules(max_repeat_percent=90).clean(
        create_corpus_df(spark, rows)
    )
    assert collect_by_doc_id(
        cleaned_df,
        "clean_text",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "base_failed",
        "kept",
    ) == {
        1: (f"{body}\n", 1, 1, False, True),
        2: (body, 40, 0, False, False),
        3: (rows[2][1], 0, 0, True, False),
        4: (rows[3][1], 0, 0, True, False),
    }


def test_statistics_match_brute_force(spark):
    texts = [text for _, text in generate_overlapping_documents(0) if text is not None]
    texts += ["a a a", "a a a a", "x\n x\nx\n\n\n \n ", "<😀> #\x0b|", "a b " * 100_000]
    actual = evaluate_expression(
        spark, text_statistics(col("text")), texts, "text string"
    )
    assert actual == list(map(brute_force.text_statistics, texts))


def test_filter_agrees_with_quality_labels_without_shuffle_or_python_udfs(
    spark, medium_dir
):
    cleaned_df = QualityRules().clean(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
    )
    assert not any(
        node in physical_plan(cleaned_df) for node in ("Exchange", "Python", "Arrow")
    )
    labelled_df = cleaned_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    ).filter("n_words >= 50")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
