import statistics

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from tabflow.operators import custom
from tabflow.operators.custom import Reduction
from tabflow.session import session_settings
from tests.support import evaluate_expression, collect_sorted_rows


def test_value_udf_receives_nulls_and_exact_integers(spark):
    repr_expr = custom.apply_to_values(
        "x", lambda value: [repr(value)], "array<string>"
    )
    assert evaluate_expression(spark, repr_expr, [2**62 + 1, None], "x bigint") == [
        [str(2**62 + 1)],
        ["None"],
    ]


def test_row_udf_receives_extra_args_and_can_return_struct(spark):
    def scale_row(row, factor):
        return (
            None
            if row["x"] is None
            else {"label": row["name"], "value": row["x"] * factor}
        )

    scaled_expr = custom.apply_to_rows(
        ["name", "x"], scale_row, "label string, value double", args=[1.5]
    )
    assert evaluate_expression(
        spark, scaled_expr, [("a", 2), ("b", None)], "name string, x int"
    ) == [("a", 3.0), None]


def test_hot_key_is_reduced_in_batches(spark):
    df = spark.range(9000, numPartitions=3).withColumn(
        "key", least(col("id") % 10, lit(1))
    )
    max_batch_size_and_count = Reduction(
        summarize=lambda values: (len(values), len(values)),
        merge=lambda left, right: (max(left[0], right[0]), left[1] + right[1]),
        finish=list,
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        reduced_df = custom.reduce_groups(
            df, "key", "id", max_batch_size_and_count, "array<int>", "result"
        )
        assert collect_sorted_rows(reduced_df) == [(0, [10, 900]), (1, [90, 8100])]


def test_reduction_computes_exact_median_from_value_counts(spark, monkeypatch):
    monkeypatch.setattr(custom, "STATES_PER_TASK", 2)
    key = when(col("id") % 5 > 0, col("id") % 5)
    df = spark.range(600, numPartitions=4).select(
        key.alias("key"), (col("id") ** 2 % 31).alias("x")
    )
    median = Reduction.of_counts(lambda counts: statistics.median(counts.elements()))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted_rows(
            custom.reduce_groups(df, "key", "x", median, "double", "median")
        )
    assert actual == collect_sorted_rows(df.dropna().groupBy("key").agg(F.median("x")))


def test_reduction_raises_when_group_exceeds_distinct_value_limit(spark):
    df = spark.range(400, numPartitions=8).withColumn("key", lit("hot"))
    assert custom.reduce_groups(
        df, "key", "id", Reduction.of_counts(len, 400), "int", "n"
    ).first() == ("hot", 400)
    with pytest.raises(PythonException, match="over 399 distinct values"):
        custom.reduce_groups(
            df, "key", "id", Reduction.of_counts(len, 399), "int", "n"
        ).collect()
