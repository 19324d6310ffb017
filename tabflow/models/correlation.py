"""Pairwise Pearson correlations, computed in two passes regardless of the number of columns."""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, transform

from tabflow.functions.numeric import TOLERANCE, numeric_array
from tabflow.models.passes import as_matrix, sum_over_batches
from tabflow.workspace import collect_at_most, create_local_dataframe

MAX_NULL_PATTERNS = 100_000


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair, with the ``correlation`` over the ``used_rows`` where both are non-null.

    The correlation is null unless both columns vary on those rows. Values within rounding error of 0 are set to 0.
    """
    numeric_df = df.select(numeric_array(columns).alias("x"))
    num_cols = len(columns)
    counts = np.zeros((num_cols, num_cols))
    coefficients = np.full((num_cols, num_cols), np.nan)
    if patterns := _null_patterns(numeric_df, num_cols):
        non_null, mins, maxs, means = (
            np.array([pattern[name] for pattern in patterns], float)
            for name in patterns[0]
        )
        # Use min and max, which have no rounding error, to check whether each column varies where the other is non-null.
        varies = np.array(
            [_is_non_constant(mins[mask > 0], maxs[mask > 0]) for mask in non_null.T]
        )
        centres = np.nan_to_num(means[non_null.argmax(axis=0), np.arange(num_cols)])
        filled_df = numeric_df.select(
            transform("x", lambda value: coalesce(value, lit(np.nan))).alias("x")
        )
        counts, sums, squares, products = sum_over_batches(
            filled_df, partial(_pairwise_moments, centres)
        ).reshape(4, num_cols, num_cols)
        scaled_std = np.sqrt(np.maximum(counts * squares - sums**2, 0))
        scale = scaled_std * scaled_std.T
        np.divide(
            counts * products - sums * sums.T,
            scale,
            out=coefficients,
            where=varies & varies.T & (scale > 0),
        )
    coefficients = np.where(
        np.abs(coefficients) < TOLERANCE, 0.0, coefficients.clip(-1, 1).round(14)
    )
    pair_stats = zip(
        product(columns, repeat=2),
        counts.astype(int).ravel().tolist(),
        coefficients.ravel().tolist(),
    )
    result = [
        (*pair, count, None if np.isnan(coefficient) else coefficient)
        for pair, count, coefficient in pair_stats
    ]
    schema = "feature_a string, feature_b string, used_rows bigint, correlation double"
    return create_local_dataframe(df.sparkSession, result, schema)


def _null_patterns(numeric_df: DataFrame, num_cols: int) -> list[dict]:
    """Collect the per-column min, max and mean for each null pattern, most frequent pattern first."""
    agg_exprs = (
        expr(f"array({', '.join(f'{agg}(x[{i}])' for i in range(num_cols))})")
        for agg in ("min", "max", "avg")
    )
    patterns_df = numeric_df.groupBy(transform("x", isnotnull).alias("known")).agg(
        *agg_exprs, F.count("*").alias("rows")
    )
    patterns = collect_at_most(
        patterns_df, MAX_NULL_PATTERNS, "combinations of missing columns"
    )
    return patterns.sort_by([("rows", "descending")]).drop_columns("rows").to_pylist()


def _is_non_constant(mins: np.ndarray, maxs: np.ndarray) -> np.ndarray:
    return np.fmin.reduce(mins, initial=np.inf) < np.fmax.reduce(maxs, initial=-np.inf)


def _pairwise_moments(centres: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return the count, first column's sum and sum of squares, and cross-product sum over each pair's complete rows."""
    x = as_matrix(batch["x"]) - centres
    non_null, x = 1.0 - np.isnan(x), np.nan_to_num(x)
    return np.array(
        [non_null.T @ non_null, x.T @ non_null, np.square(x).T @ non_null, x.T @ x]
    )
