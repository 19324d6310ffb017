import math

import pytest
from pyspark.sql.functions import col, lit

from tabflow.functions import numeric
from tests.support import evaluate_expression


def test_row_modes_keep_all_ties_and_skip_nulls(spark):
    rows = [(28, 30, 30), (31, 28, 30), (5, None, None), (None, None, None)]
    modes = evaluate_expression(
        spark, numeric.row_modes(*map(col, "abc")), rows, "a int, b int, c int"
    )
    assert modes == [[30], [28, 30, 31], [5], []]


def test_exceeds_tolerates_floating_point_error(spark):
    assert evaluate_expression(
        spark, numeric.exceeds(col("x"), 0.3), [0.1 + 0.2, 0.3001], "x double"
    ) == [False, True]


def test_neg_log10_handles_underflow(spark):
    values = [0.001, 1.0, 1e-310, 0.0, None]
    assert evaluate_expression(
        spark, numeric.neg_log10(col("p"), 300), values, "p double"
    ) == [3, 0, 300, 300, None]
    assert evaluate_expression(
        spark, numeric.neg_log10(col("p")), [0.0], "p double"
    ) == [math.inf]


def test_rounds_to_significant_digits(spark):
    rounded = evaluate_expression(
        spark,
        numeric.round_to_significant_digits(col("x"), 3),
        [123456.0, 0.0012349, None],
        "x double",
    )
    assert rounded == [123000, 0.00123, None]


@pytest.mark.parametrize(
    ("f_stat", "freedom"),
    [(0.0, 5), (3.0, 4), (40.0, 1000), (600.0, 10**6), (5.0, 10**9)],
)
def test_f_upper_tail_matches_closed_form_for_two_degrees_of_freedom(
    spark, f_stat, freedom
):
    p_value = numeric.f_upper_tail(col("f"), lit(2), col("n"))
    expected = math.exp(-freedom / 2 * math.log1p(2 * f_stat / freedom))
    assert evaluate_expression(
        spark, p_value, [(f_stat, freedom)], "f double, n bigint"
    ) == [pytest.approx(expected, 1e-6, 0)]


def test_numeric_array_handles_special_characters_in_column_names(spark):
    array_col = numeric.numeric_array(["a.b", "c_-1"])
    assert evaluate_expression(
        spark, array_col, [(1, 2)], "`a.b` int, `c_-1` bigint"
    ) == [[1.0, 2.0]]
