"""Queries that run each operator on the tables in a data directory. Texts and token ids are reported as hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    to_json,
    transform,
    trim,
)

from tabflow.llm.corpus import SPACE, read_table
from tabflow.llm.decontamination import Decontaminator
from tabflow.llm.language import LanguageIdentifier
from tabflow.llm.line_dedup import dedup_lines
from tabflow.llm.near_dedup import MinHashDeduplicator
from tabflow.llm.packing import SEQUENCE_TOKENS, pack_pieces
from tabflow.llm.quality import QualityRules
from tabflow.llm.secret_scan import DETECTORS, find_secrets
from tabflow.llm.substring_dedup import remove_repeated_passages
from tabflow.llm.suffix_dedup import remove_repeated_bytes
from tabflow.llm.tokens import Encoder
from tabflow.workspace import ensure_min_partitions

ENCODER = Encoder("word_bpe_49k.json", end_id=1, by_word=True)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 100+ bytes seen earlier, and return per-document counts and a hash of the remaining bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using three-word shingles and a 0.85 similarity threshold."""
    return (
        MinHashDeduplicator(shingle_words=3, threshold=0.85)
        .label(_read_texts(spark, data_dir))
        .drop("text")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and return the highest similarity and all match locations."""
    labelled_df = Decontaminator().label(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    similarity = coalesce(array_max("leaks.similarity"), lit(0.0))
    return labelled_df.select(
        "doc_id",
        "contaminated",
        similarity.alias("similarity"),
        to_json("leaks").alias("leaks"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ words seen in an earlier document, and return counts and a hash of the remaining words."""
    # Skip single spaces: they are by far the most common separator and are already normalized.
    normalized_text = trim(
        regexp_replace("kept_text", rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")
    )
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, failed line counts, ``kept`` flag and a hash of its cleaned text."""
    cleaned_df = QualityRules().clean(_read_texts(spark, data_dir))
    return cleaned_df.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "text", "clean_text"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences, and return each piece's position and token id checksum."""
    return pack_pieces(
        ENCODER.pieces(_read_texts(spark, data_dir), SEQUENCE_TOKENS, checksums=True)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, and return per-document counts and a hash of the remaining lines."""
    deduped_df = dedup_lines(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's high-confidence matches, plus all spans as ``kind:start:end``."""
    strong_kinds = [detector.kind for detector in DETECTORS if not detector.weak]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secret_spans")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split of the documents."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", coalesce(is_held_out, lit(False))
    )
    model = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return model.label(docs).select("doc_id", "held_out", "lang_pred", "score")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
