"""Data access helpers for training: distributed sums over Arrow batches, and bounded groups partitioned by ID."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import explode, expr, lit, sequence

from tabflow.functions.numeric import quoted

# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 64
GROUPS_PER_TASK = 8


def known_number(name: str) -> str:
    """Return SQL that casts a column to double and raises on null or NaN, which would silently corrupt a fit."""
    error_sql = "raise_error('A model input is null or NaN; fill it first')"
    return f"coalesce(nanvl(CAST({quoted(name)} AS double), NULL), {error_sql})"


def non_null_numeric_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles, validating each with ``known_number``."""
    return expr(f"array({', '.join(map(known_number, names))})")


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def as_arrays(rows: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    """Convert Arrow data to NumPy arrays keyed by column name. List columns become matrices."""
    columns = zip(rows.column_names, rows.columns)
    return {
        name: as_matrix(column) if pa.types.is_list(column.type) else column.to_numpy()
        for name, column in columns
    }


def coalesce_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch], target_rows: int, target_bytes: int
) -> Iterator[list[Batch]]:
    """Yield lists of consecutive non-empty batches, flushing once ``target_rows`` or ``target_bytes`` is reached."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in filter(len, batches):
        buffer.append(batch)
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= target_rows or num_bytes >= target_bytes:
            yield buffer
            buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield buffer


def num_tasks_for_groups(spark: SparkSession, groups: int) -> int:
    """Return the task count. Groups vary in cost, so each gets its own task until there are several tasks per core."""
    return max(
        1,
        min(groups, 4 * spark.sparkContext.defaultParallelism),
        groups // GROUPS_PER_TASK,
    )


def by_number(df: DataFrame, group_id_col: str, groups: int) -> GroupedData:
    """Group by consecutive integer IDs, assigned to partitions round-robin because hashing would leave tasks idle."""
    return df.repartitionById(
        num_tasks_for_groups(df.sparkSession, groups), group_id_col
    ).groupBy(group_id_col)


def replicate_to_groups(df: DataFrame, num_copies: int) -> GroupedData:
    """Replicate ``df`` into ``num_copies`` groups, one per task. The caller must check that ``df`` is small."""
    replicated_df = df.withColumn(
        "copy", explode(sequence(lit(0), lit(num_copies - 1)))
    )
    return replicated_df.repartitionById(num_copies, "copy").groupBy("copy")


def sum_over_batches(
    df: DataFrame, stats_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply ``stats_fn`` to every batch and return the flattened sum. It must return a fixed-size array."""
    num_partitions = df.rdd.getNumPartitions()
    sums_df = _sum_per_partition(df, stats_fn)
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        sums_df = _sum_per_partition(
            sums_df.repartition(num_partitions),
            lambda batch: as_matrix(batch["total"]).sum(axis=0),
        )
    totals = sums_df.toArrow()["total"]
    if len(totals) == 0:
        raise ValueError("There are no rows to learn from")
    return as_matrix(totals).sum(axis=0)


def _sum_per_partition(
    df: DataFrame, stats_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(stats_fn(batch).ravel() for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"total": pa.ListArray.from_arrays([0, total.size], total)}
            )

    return df.mapInArrow(sum_partition, "total array<double>")
