"""Quantile binning, used to aggregate rows into *cells* (distinct combinations of binned features) before boosting.

Boosting scans its data thousands of times but distinguishes rows only by their bins. The number of cells is bounded
by the bins regardless of the row count, so on a large table only the first pass is expensive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabflow.functions.numeric import quoted
from tabflow.models.passes import known_number
from tabflow.operators.quantiles import compute_column_order_statistics


def quantile_cuts(
    df: DataFrame, features: Sequence[str], num_bins: int
) -> list[list[float]]:
    """Return up to ``num_bins - 1`` sorted equal-frequency cut points per feature, taken from its observed values."""
    if num_bins < 2:
        raise ValueError(f"A feature needs at least two bins, not {num_bins}")
    num_cuts = num_bins - 1
    order_stats = compute_column_order_statistics(
        df,
        features,
        lambda row_count: [row_count * i // num_cuts for i in range(num_cuts)],
        merge_equal=True,
    )
    if not all(order_stats[name].count for name in features):
        raise ValueError("There are no rows to learn from, or a feature has no values")
    return [sorted(set(order_stats[name].values.values())) for name in features]


def bin_indices(features: Sequence[str], cuts: list[list[float]]) -> Column:
    """Return an array column with each feature's bin index: the number of cut points below its value."""

    def build_bisect_sql(
        name: str,
        feature_cuts: list[float],
        offset: int = 0,
        null_checked: bool = False,
    ) -> str:
        if not feature_cuts:
            return str(offset)
        mid = len(feature_cuts) // 2
        value_sql = f"double({quoted(name)})" if null_checked else known_number(name)
        lower_sql = build_bisect_sql(
            name, feature_cuts[:mid], offset, null_checked=True
        )
        upper_sql = build_bisect_sql(
            name, feature_cuts[mid + 1 :], offset + mid + 1, null_checked=True
        )
        return f"if({value_sql} <= double('{feature_cuts[mid]!r}'), {lower_sql}, {upper_sql})"

    return expr(f"array({', '.join(map(build_bisect_sql, features, cuts))})")
