"""Tests that compare query results on a realistic corpus with brute-force references or corpus labels."""

import os
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tabflow.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import collect_by_doc_id


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def docs(medium_dir):
    return read_parquet_rows(medium_dir, "documents", "doc_id", "text")


def test_suffix_array_dedup(spark, medium_dir, docs):
    byte_counts = {doc_id: len(text.encode()) for doc_id, text in docs}
    assert collect_by_doc_id(queries.suffix_array_dedup(spark, medium_dir)) == {
        doc_id: (
            byte_counts[doc_id],
            byte_counts[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, (kept_bytes, spans) in brute_force.remove_duplicate_byte_spans(
            docs, 100
        ).items()
    }


def test_substring_dedup(spark, medium_dir, docs):
    word_counts = {doc_id: len(brute_force.split_words(text)) for doc_id, text in docs}
    assert collect_by_doc_id(queries.substring_dedup(spark, medium_dir)) == {
        doc_id: (
            word_counts[doc_id],
            word_counts[doc_id] - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for doc_id, kept_words in brute_force.remove_duplicate_word_spans(
            docs, 50
        ).items()
    }


def test_minhash_near_dedup(spark, medium_dir, docs):
    assert collect_by_doc_id(
        queries.minhash_near_dedup(spark, medium_dir)
    ) == brute_force.near_duplicate_groups(docs, 3, 85)


def test_line_dedup(spark, medium_dir, docs):
    assert collect_by_doc_id(queries.line_dedup(spark, medium_dir)) == {
        doc_id: (num_lines, num_dropped, sha256(kept_text))
        for doc_id, (
            kept_text,
            num_lines,
            num_dropped,
        ) in brute_force.remove_shared_lines(docs).items()
    }


def test_quality_rules(spark, medium_dir, docs):
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    actual = collect_by_doc_id(queries.quality_rules(spark, medium_dir), *columns)
    for doc_id, text in docs:
        stats = brute_force.text_statistics(text)
        base_failed = stats[0] < 50 or 2 * stats[4] > stats[0]
        assert actual[doc_id][:6] == (*stats, base_failed) and not (
            base_failed and actual[doc_id][6]
        )


def test_secret_scan(spark, medium_dir, docs):
    actual = collect_by_doc_id(queries.secret_scan(spark, medium_dir))
    for doc_id, text in docs:
        spans = brute_force.strong_secrets(text)
        counts = Counter(span[0] for span in spans)
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert actual[doc_id][:4] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(",".join(formatted_spans)),
        )
        assert set(formatted_spans) <= set(actual[doc_id][4].split(","))


def test_benchmark_decontamination(spark, medium_dir, docs):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_doc_ids(n):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(text, n)
                for (text,) in read_parquet_rows(medium_dir, "benchmark", "text")
            )
        )
        return {
            doc_id
            for doc_id, text in docs
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    flagged_ids = set(
        collect_by_doc_id(
            queries.benchmark_decontamination(spark, medium_dir).filter("contaminated")
        )
    )
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= flagged_ids
        <= find_overlapping_doc_ids(6)
    )


def test_best_fit_packing(spark, medium_dir, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.ENCODER.file)
    )
    expected = set()
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            expected.add(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(b"".join(n.to_bytes(4, "little") for n in piece_tokens)),
                )
            )
    rows = queries.best_fit_packing(spark, medium_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    baseline_sequence_count = brute_force.best_fit_decreasing(
        [row.length for row in rows], 4096
    )
    assert len({row.sequence_id for row in rows}) <= baseline_sequence_count + 1


def test_language_id(spark, medium_dir):
    actual = collect_by_doc_id(queries.language_id(spark, medium_dir))
    labels = dict(read_parquet_rows(medium_dir, "documents", "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {doc_id for doc_id, row in actual.items() if row[0]} == held_out_ids
    assert sum(
        actual[doc_id][1] == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.97 * len(held_out_ids)
