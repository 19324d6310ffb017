import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tabflow.functions import categories
from tests.support import evaluate_expression


def test_is_distinct_from_is_null_safe(spark):
    assert evaluate_expression(
        spark, categories.is_distinct_from(col("x"), "S"), ["S", "s", None], "x string"
    ) == [False, True, True]


def test_presence_label_can_treat_placeholder_as_missing(spark):
    values = ["C1", "U0", "", None]
    assert evaluate_expression(
        spark, categories.presence_label(col("x"), placeholder="U0"), values, "x string"
    ) == [1, 0, 1, 0]
    assert evaluate_expression(
        spark, categories.presence_label(col("x"), "y", "n"), values, "x string"
    ) == ["y", "y", "y", "n"]


def test_case_when_uses_first_matching_condition(spark):
    label = categories.case_when(
        [(col("x") < 2, "tiny"), (col("x") < 5, "small")], "other"
    )
    assert evaluate_expression(spark, label, [1, 2, 5, None], "x int") == [
        "tiny",
        "small",
        "other",
        "other",
    ]


def test_maps_values_to_groups(spark):
    group = categories.map_to_groups(col("x"), {1: ["a", "b"], 2: ["c"]})
    assert evaluate_expression(spark, group, ["b", "c", "C", None], "x string") == [
        1,
        2,
        None,
        None,
    ]


def test_ordinal_code_uses_sorted_order_and_rejects_unknown_labels(spark):
    labels = ["Single", "Small_Family", "Large_Family"]
    code = categories.ordinal_code(col("x"), labels)
    assert evaluate_expression(spark, code, [*labels, None], "x string") == [
        1,
        2,
        0,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="Undeclared label: Couple"):
        evaluate_expression(spark, code, ["Couple"], "x string")


def test_threshold_label_upper_bounds_are_inclusive(spark):
    label = categories.threshold_label(col("x"), {4: "few", 1: "one"}, "many")
    assert evaluate_expression(spark, label, [1, 2, 4, 5, None], "x int") == [
        "one",
        "few",
        "few",
        "many",
        None,
    ]


@pytest.mark.parametrize(("top", "last_bin"), [(20, None), (math.inf, 2)])
def test_fixed_bins_are_right_closed(spark, top, last_bin):
    bins = evaluate_expression(
        spark,
        categories.fixed_bin(col("x"), (0, 1, 4, top)),
        [0, 1, 2, 4, 5, 20, 21],
        "x int",
    )
    assert bins == [None, 0, 1, 1, 2, 2, last_bin]
