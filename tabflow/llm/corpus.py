"""Shared helpers for corpus operators: document keys, result joins and materialization of intermediate tables.

Operator results (findings) are keyed by ``DOCUMENT_KEY``, a composite of the id and a hash of the text. Duplicate rows
therefore get the same findings, while different texts that share an id each get their own.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    row_number,
    struct,
    transform,
    xxhash64,
)

from tabflow.llm.arrays import iter_text_slices
from tabflow.session import session_settings
from tabflow.sources.files import FileSystem
from tabflow.workspace import new_temp_path, store

DOCUMENT_KEY = ["doc_id", "text_hash"]

# Words are delimited by ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_STAGING_CONF = {
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Joins against per-key aggregates rely on these AQE settings to split skewed keys across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``DOCUMENT_KEY`` and the text to avoid name collisions with an operator's columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        "text",
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_keyed_texts`` and drop rows with a null id or text, which cannot be ordered or compared."""
    return select_keyed_texts(docs).dropna()


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_cols: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the columns returned by ``build_cols``.

    ``build_cols`` receives each row's findings as a struct, which is null for unmatched rows. ``findings`` must have
    at most one row per ``DOCUMENT_KEY``. Existing columns with the same names as the added ones are replaced.
    """
    hash_col = temp_column_name()
    result_col = temp_column_name()
    # Hash before the join so the text is not shuffled unless it is needed downstream.
    hashed = docs.withColumn(hash_col, xxhash64("text"))
    join_cond = col("doc_id").eqNullSafe(col(result_col).doc_id) & (
        col(hash_col) == col(result_col).text_hash
    )
    joined = hashed.join(
        findings.select(struct("*").alias(result_col)), join_cond, "left"
    )
    return joined.withColumns(build_cols(col(result_col))).drop(hash_col, result_col)


def filter_by_findings(
    docs: DataFrame, findings: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the rows of ``docs`` whose findings satisfy ``predicate``, unchanged. See ``with_findings``."""
    keep_col = temp_column_name()
    return (
        with_findings(docs, findings, lambda x: {keep_col: predicate(x)})
        .filter(col(keep_col))
        .drop(keep_col)
    )


def deduplicate_by_key(table: DataFrame, *key: Column | str) -> DataFrame:
    """Keep one arbitrary row per ``key``. Each task deduplicates locally before the shuffle."""
    row_num_col = temp_column_name()
    numbered = table.withColumn(
        row_num_col, row_number().over(Window.partitionBy(*key).orderBy(*key))
    )
    return numbered.filter(col(row_num_col) == 1).drop(row_num_col)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Write ``table`` to shared storage and read it back, truncating its lineage.

    Losing an executor then only requires recomputing the current step. Also, Spark can only apply skew join
    optimization when neither side comes directly from an aggregation, so per-key aggregates are materialized before
    they are joined back to their rows.
    """
    with session_settings(table.sparkSession, _STAGING_CONF):
        return store(table)


@contextmanager
def staged_briefly(table: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits. Intended for large tables."""
    spark = table.sparkSession
    temp_path = new_temp_path(spark, "step")
    with FileSystem(spark, temp_path).staging_folder(beside=temp_path) as staging_dir:
        with session_settings(spark, _STAGING_CONF):
            table.write.parquet(f"{staging_dir}/table")
        yield spark.read.schema(table.schema).parquet(f"{staging_dir}/table")


def arrow_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that processes its input in chunks, sized by the text in the first column."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it for each array element."""
    return transform(array(value), body)[0]
