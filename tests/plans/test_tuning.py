"""Tests for tuning boosting rounds and vote thresholds, and for candidate feature correlations."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col
from tabflow.models.correlation import correlations
from tabflow.workspace import create_local_dataframe


def test_correlation_is_null_when_column_is_constant_over_pairwise_complete_rows(spark):
    df = create_local_dataframe(
        spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1), (None, 0.7)], "a double, b double"
    )
    df = df.withColumn("c", col("a") + 1e12)
    actual = {row[:2]: row[2:] for row in correlations(df, ["a", "b", "c"]).collect()}
    assert (actual["a", "b"], actual["b", "b"], actual["a", "c"]) == (
        (3, None),
        (4, 1),
        (3, 1),
    )
    assert correlations(df.filter("b < 0"), ["a"]).collect() == [("a", "a", 0, None)]
