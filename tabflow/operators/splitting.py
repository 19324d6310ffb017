"""Holdout sets and cross-validation folds of exact sizes.

Only the boundary values between splits are computed. Rows are then assigned by comparison with those boundaries,
so the DataFrame is neither sorted nor shuffled.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tabflow.functions.categories import case_when
from tabflow.functions.draws import random_sort_key
from tabflow.operators.quantiles import OrderStatistics, compute_order_statistics

FOLD = "fold"
HELD_OUT = "held_out"


def with_holdout(
    df: DataFrame, id_col: str, fraction: float = 0.3, seed: int = 0
) -> DataFrame:
    """Flag ``ceil(fraction * n)`` rows as ``held_out``. The selection depends only on the seed and row IDs."""
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The held-out share must be above 0 and at most 1, not {fraction}"
        )
    sort_key = random_sort_key(seed, id_col)
    stats = compute_order_statistics(
        df, sort_key, lambda count: [math.ceil(Fraction(str(fraction)) * count) - 1]
    )[0]
    return df.withColumn(HELD_OUT, sort_key <= max(stats.values.values(), default=0))


def bounded_sample(
    df: DataFrame, id_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_rows`` rows based only on the seed and row IDs, independently of any holdout split."""
    sort_key = random_sort_key(seed, lit("sample"), id_col)
    stats = compute_order_statistics(
        df, sort_key, lambda count: [max_rows] if count > max_rows else []
    )[0]
    return df.filter(sort_key < stats.values[max_rows]) if stats.values else df


def with_folds(
    df: DataFrame, order_by: str, num_folds: int, stratify_by: str | None = None
) -> DataFrame:
    """Add a zero-based ``fold`` from contiguous ranges of ``order_by``, which must be numeric and unique.

    If the rows do not divide evenly, the first folds get one extra row. With a low-cardinality ``stratify_by`` column,
    each stratum is split separately, so all folds have the same distribution.
    """
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}")

    def assign_fold(stratum_stats: OrderStatistics) -> Column:
        bounds = sorted(stratum_stats.values.values())
        return case_when(
            ((col(order_by) < bound, fold) for fold, bound in enumerate(bounds)),
            len(bounds),
        )

    stratum = lit(0) if stratify_by is None else col(stratify_by)
    stats = compute_order_statistics(
        df, col(order_by), lambda count: _get_fold_boundaries(count, num_folds), stratum
    )
    fold = case_when(
        (stratum.eqNullSafe(value), assign_fold(stratum_stats))
        for value, stratum_stats in stats.items()
    )
    return df.withColumn(FOLD, fold.cast("int"))


def _get_fold_boundaries(count: int, num_folds: int) -> list[int]:
    """Return the start position of every non-empty fold after fold 0."""
    fold_size, remainder = divmod(count, num_folds)
    return [
        start
        for fold in range(1, num_folds)
        if (start := fold * fold_size + min(fold, remainder)) < count
    ]
