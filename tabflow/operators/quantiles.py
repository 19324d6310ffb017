"""Exact quantiles without a global sort, and approximate quantiles in a single pass.

Spark's ``percentile`` gathers every distinct value in one task. This module uses iterative histogram refinement
instead: each pass finds the bucket containing the target rank, and the next pass subdivides only that bucket. Millions
of rows take two passes and a trillion about five; only bucket counts are shuffled.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    isnan,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    signum,
)

from tabflow.functions.numeric import numeric_array
from tabflow.workspace import collect_at_most, create_local_dataframe, materialize

MAX_BUCKETS = 2_000_000
BUCKETS_PER_PASS = 32_768
MIN_SLICES = 16
# Buckets per natural-log unit in the first pass. Log-scale bucketing avoids needing the value range up front.
LOG_STEPS = 128


@dataclass
class OrderStatistics:
    """A group's value count and its values at the requested zero-based positions in ascending order."""

    count: int = 0
    values: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        """Interpolate linearly at position ``probability * (count - 1)``. Return None for an empty group."""
        if self.count == 0:
            return None
        position = probability * (self.count - 1)
        lower = self.values[math.floor(position)]
        upper = self.values[math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))


@dataclass
class _Bucket:
    """A bucket of ``count`` values in ``[low, high]`` that starts at position ``offset`` and contains ``positions``."""

    group: Hashable
    step: int
    low: float
    high: float
    count: int
    offset: int
    positions: list[int]


def compute_order_statistics(
    df: DataFrame,
    value: Column,
    positions_fn: Callable[[int], Iterable[int]],
    group: Column | None = None,
) -> dict[Hashable, OrderStatistics]:
    """Find the non-null values at ``positions_fn(count)`` per low-cardinality ``group``. The default group key is 0."""
    values_df = df.select(
        (lit(0) if group is None else group).alias("group"), value.alias("value")
    )
    return _compute_weighted_order_statistics(
        values_df.withColumn("rows", lit(1)), positions_fn
    )


def _compute_weighted_order_statistics(
    df: DataFrame, positions_fn: Callable[[int], Iterable[int]]
) -> dict[Hashable, OrderStatistics]:
    """Compute order statistics of ``value`` per ``group``, using the ``rows`` column as a frequency weight."""
    double_value = col("value").cast("double")
    df = df.filter(col("value").isNotNull() & ~isnan(double_value))
    df = df.withColumn(
        "step", floor(signum(double_value) * log1p(F.abs(double_value)) * LOG_STEPS)
    )
    results = defaultdict(OrderStatistics)
    pending = []
    for key, histogram in _histograms(df, "group").items():
        count = results[key].count = sum(bucket["count"] for bucket in histogram)
        pending += _locate(results[key], key, histogram, 0, set(positions_fn(count)))
    while pending:
        histograms = _histograms(_slice_buckets(df, pending), "bucket", "slice")
        pending = [
            child
            for index, parent in enumerate(pending)
            for child in _locate(
                results[parent.group],
                parent.group,
                histograms[index],
                parent.offset,
                parent.positions,
            )
        ]
    return results


def compute_column_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    positions_fn: Callable[[int], Iterable[int]],
    merge_equal: bool = False,
) -> dict[str, OrderStatistics]:
    """Like ``compute_order_statistics``, but for multiple numeric columns in shared passes.

    Use ``merge_equal`` for data with many duplicates: the input is scanned once, and the passes read its value counts.
    """
    unpivoted_df = df.select(
        posexplode(numeric_array(columns)).alias("group", "value"), lit(1).alias("rows")
    )
    if merge_equal:
        unpivoted_df = materialize(
            unpivoted_df.groupBy("group", "value").agg(F.count("*").alias("rows"))
        )
    stats = _compute_weighted_order_statistics(unpivoted_df, positions_fn)
    return {name: stats[index] for index, name in enumerate(columns)}


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute the linearly interpolated quantiles of each column's non-null values."""

    def get_interpolation_positions(count: int) -> list[int]:
        return [
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    stats = compute_column_order_statistics(df, columns, get_interpolation_positions)
    return {name: [stats[name].quantile(p) for p in probabilities] for name in columns}


def approximate_quantiles(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate expression for quantiles whose ranks are accurate to ``rank_error`` times the row count."""
    return percentile_approx(
        value.cast("double"), list(probabilities), math.ceil(2 / rank_error)
    )


def _histograms(
    df: DataFrame, key: str, *sub_bucket_cols: str
) -> dict[Hashable, list[dict]]:
    """Collect the non-empty buckets for each key in ascending order, with their count, min and max."""
    buckets_df = df.groupBy(key, "step", *sub_bucket_cols).agg(
        F.sum("rows").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    histograms = defaultdict(list)
    for bucket in (
        collect_at_most(buckets_df, MAX_BUCKETS, "histogram buckets")
        .sort_by("low")
        .to_pylist()
    ):
        histograms[bucket[key]].append(bucket)
    return histograms


def _locate(
    result: OrderStatistics,
    group: Hashable,
    histogram: list[dict],
    offset: int,
    positions: Iterable[int],
) -> list[_Bucket]:
    """Record the positions this histogram resolves in ``result``, and return the buckets that need another pass."""
    starts = list(accumulate((bucket["count"] for bucket in histogram), initial=offset))
    unresolved = {}
    for position in positions:
        index = bisect_right(starts, position) - 1
        step, low, high, count = (
            histogram[index][name] for name in ("step", "low", "high", "count")
        )
        if position == starts[index] or low == high:
            result.values[position] = low
        elif position == starts[index + 1] - 1:
            result.values[position] = high
        else:
            bucket = unresolved.setdefault(
                index, _Bucket(group, step, low, high, count, starts[index], [])
            )
            bucket.positions.append(position)
    return list(unresolved.values())


def _slice_buckets(df: DataFrame, buckets: list[_Bucket]) -> DataFrame:
    """Filter to values in ``buckets`` and assign equal-width slices. Small buckets get one slice per distinct value."""
    num_slices = max(MIN_SLICES, BUCKETS_PER_PASS // len(buckets))
    dtypes = dict(df.dtypes)
    ranges_df = create_local_dataframe(
        df.sparkSession,
        [
            (index, b.group, b.step, b.low, b.high, b.count <= num_slices)
            for index, b in enumerate(buckets)
        ],
        f"bucket int, in_group {dtypes['group']}, in_step bigint, "
        f"first {dtypes['value']}, last {dtypes['value']}, is_small boolean",
    )
    join_condition = expr(
        "`group` <=> in_group AND step = in_step AND value BETWEEN `first` AND `last`"
    )
    slice_key = expr(
        f"IF(is_small, value, floor((value - `first`) / (`last` - `first`) * {num_slices}))"
    )
    return df.join(broadcast(ranges_df), join_condition).withColumn("slice", slice_key)
