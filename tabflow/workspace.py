"""Helpers for storing intermediate results and safely moving small datasets to and from the driver.

Operations that truncate lineage write to the shared directory set by ``spark.checkpoint.dir``, so losing an executor
never causes unrecoverable data loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabflow.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


class TooManyRowsError(ValueError):
    """Raised when a table that must be small, such as a list of category levels, exceeds its row limit."""


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tabflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use when the caller specifies no output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly compute ``table`` and return a DataFrame backed by a reliable checkpoint."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def store(table: DataFrame) -> DataFrame:
    """Like ``materialize``, but writes Parquet so that later passes over a wide table can prune columns."""
    spark = table.sparkSession
    shared_dir = get_shared_folder(spark)
    path = f"{FileSystem(spark, shared_dir).scratch_folder(inside=shared_dir)}/table"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def ensure_min_partitions(table: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row work, shuffling only if there are too few.

    Counting partitions runs the table's shuffles, so pass a plain scan, or ``materialize`` the result to reuse them.
    """
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return (
        table
        if table.rdd.getNumPartitions() >= parallelism
        else table.repartition(parallelism)
    )


@contextmanager
def working_copy(table: DataFrame) -> Iterator[DataFrame]:
    """Yield a checkpointed, cached copy of ``table`` for iterative fitting, and unpersist it on exit."""
    cached_df = materialize(ensure_min_partitions(table)).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def collect_at_most(table: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small table as Arrow. Raise ``TooManyRowsError`` instead of truncating if it exceeds ``max_rows``."""
    arrow_table = table.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise TooManyRowsError(f"Expected at most {max_rows} {description}")
    return arrow_table


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, overlapping their Spark jobs to reduce executor idle time."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
