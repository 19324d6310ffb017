import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tabflow.operators import quantiles
from tabflow.workspace import create_local_dataframe

PROBABILITIES = [0.0, 0.2, 0.25, 0.5, 0.999, 1.0]
rng = np.random.default_rng(1)
DISTRIBUTIONS = {
    "both signs": rng.normal(size=4000),
    "long tail": rng.lognormal(0, 30, 4000),
    "narrow and far out": 1e12 + rng.random(4000),
    "tiny": 1e-200 * rng.random(4000),
    "one hot value": np.where(
        rng.random(4000) < 0.4, 5.0, 5 + rng.normal(0, 1e-3, 4000)
    ),
    "one value": np.array([3.5]),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_multi_pass_exact_quantiles_match_numpy(spark, monkeypatch, shape):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_PASS", 1)
    df = create_local_dataframe(
        spark, [(value,) for value in [*DISTRIBUTIONS[shape], None, np.nan]], "x double"
    ).repartition(3)
    actual = quantiles.exact_quantiles(df, ["x"], PROBABILITIES)["x"]
    assert actual == pytest.approx(
        np.quantile(DISTRIBUTIONS[shape], PROBABILITIES), rel=1e-14, abs=0
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=1, max_size=40))
def test_order_statistics_match_sorted_values(spark, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "x double")
    assert quantiles.compute_order_statistics(df, col("x"), range)[0].values == dict(
        enumerate(sorted(values))
    )


def test_order_statistics_preserve_bigint_precision(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_PASS", 1)
    df = spark.range(2**63 - 1001, 2**63 - 1)
    stats = quantiles.compute_order_statistics(
        df, col("id"), lambda count: [count // 3], group=col("id") % 2
    )
    assert stats[1].values == {166: 2**63 - 1001 + 332}
    assert stats[0].values == {166: 2**63 - 1000 + 332}


def test_all_null_column_has_null_quantiles(spark):
    df = create_local_dataframe(spark, [(None, 1)], "x double, y int")
    assert quantiles.exact_quantiles(df, ["x", "y"], [0.5]) == {"x": [None], "y": [1.0]}


def test_merge_equal_computes_order_statistics_in_single_scan(spark):
    values = DISTRIBUTIONS["one hot value"].round(5)
    rows_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize([*values.tolist(), None, np.nan], 2).map(
        lambda x: rows_read.add(1) or (x,)
    )
    positions = range(0, len(values), 97)
    stats = quantiles.compute_column_order_statistics(
        rdd.toDF("x double"), ["x"], lambda _: positions, merge_equal=True
    )["x"]
    assert stats.values == dict(zip(positions, np.sort(values)[positions]))
    assert (stats.count, rows_read.value) == (len(values), len(values) + 2)
