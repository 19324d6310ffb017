"""Row numbering, ranking and previews that avoid sorting a large DataFrame in a single partition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tabflow.functions.numeric import quoted
from tabflow.workspace import collect_at_most, create_local_dataframe, materialize

MAX_RUNS = 2_000_000

_PARTITION = "_partition"
_SLOT = "_slot"
_OFFSET = "_shift"
_LENGTH = "_length"


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, which should have no ties.

    With ``within``, numbering restarts for each group; groups can be any size but should be few. The data is
    range-partitioned and sorted. Only the offset and length of each run (one group's rows in one partition) are
    collected to the driver. A row's number is its index in the run plus the lengths of the group's preceding runs.
    """
    position_cols = {
        _PARTITION: spark_partition_id(),
        _SLOT: monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*within, *order_by).withColumns(position_cols))
    run_key = [_PARTITION, *within]
    runs_df = sorted_df.groupBy(*run_key).agg(
        F.min(_SLOT).alias(_OFFSET), count("*").alias(_LENGTH)
    )

    cumulative_counts = Counter()
    offsets = []
    for run in (
        collect_at_most(runs_df, MAX_RUNS, "partitions and groups")
        .sort_by(_OFFSET)
        .to_pylist()
    ):
        group = tuple(run[name] for name in within)
        offsets.append(
            (run[_PARTITION], *group, start + cumulative_counts[group] - run[_OFFSET])
        )
        cumulative_counts[group] += run[_LENGTH]

    offsets_df = broadcast(
        create_local_dataframe(df.sparkSession, offsets, runs_df.drop(_LENGTH).schema)
    )
    join_condition = [sorted_df[name].eqNullSafe(offsets_df[name]) for name in run_key]
    columns = [sorted_df[quoted(name)] for name in df.columns]
    return sorted_df.join(offsets_df, join_condition, "left").select(
        *columns, (col(_SLOT) + col(_OFFSET)).alias(output_col)
    )


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1. Each partition emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` for quick inspection."""
    return df.orderBy(order_by).limit(n)


def split_at(
    df: DataFrame, position: int, row_number_col: str = "row_no"
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame with zero-based row numbers into its first ``position`` rows and the rest."""
    return df.filter(col(row_number_col) < position), df.filter(
        col(row_number_col) >= position
    )
