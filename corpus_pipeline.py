"""Pipeline that converts a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is materialized as
Parquet, so losing an executor only requires recomputing the current stage.

Every stage except the last preserves its input columns. Nulls in other columns and arbitrarily named extra columns
pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tabflow.llm.corpus import WORD, read_table, materialize, temp_column_name
from tabflow.llm.decontamination import Decontaminator
from tabflow.llm.language import LanguageIdentifier
from tabflow.llm.line_dedup import dedup_lines
from tabflow.llm.near_dedup import MinHashDeduplicator
from tabflow.llm.packing import pack_documents
from tabflow.llm.queries import ENCODER


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus labels and drop texts that are null, unidentified or have no letters."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep shared lines only in their first document, recompute ``n_chars``, and drop documents with no words left."""
    row_col = temp_column_name()
    # Pack the other columns into a struct so the operator's output columns cannot overwrite them.
    deduplicated = dedup_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias(row_col)
        )
    )
    text = col("kept_text")
    updated_row = col(row_col).withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return (
        deduplicated.filter(text.rlike(WORD))
        .select(updated_row.alias(row_col))
        .select(f"{row_col}.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return MinHashDeduplicator().keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the benchmark table."""
    return Decontaminator().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return chunks of token ids, each with its position in a 4,096-token sequence."""
    return pack_documents(docs, ENCODER)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
