"""Features computed by user-defined Python functions. Each query defaults to an example rule defined below."""

import re
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from tabflow.functions.numeric import TOLERANCE
from tabflow.operators.custom import (
    Reduction,
    apply_to_rows,
    apply_to_values,
    with_group_reduction,
)
from tabflow.passengers.tables import CLASSES, ROW_KEY, read_combined


def cabin_side(cabin: str | None) -> str:
    """Return '1' for an odd cabin number, '2' for an even one, or '0' if there is no number."""
    last_digits = re.findall(r"[0-9](?![0-9])", cabin or "")
    return str(2 - int(last_digits[0]) % 2) if last_digits else "0"


def fare_against_class(passenger: dict, *class_means: float) -> str | None:
    """Return a label with the class and whether the fare exceeds the class mean, such as 'Pclass1_High'."""
    mean_fare = dict(zip(CLASSES, class_means)).get(passenger["pclass"])
    if mean_fare is None or passenger["fare"] is None:
        return None
    return f"Pclass{passenger['pclass']}_{'High' if passenger['fare'] - mean_fare > TOLERANCE else 'Low'}"


def _sum_and_count(values: list[float | None]) -> tuple[float, int]:
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values), len(non_null_values)


NON_NULL_MEAN = Reduction(
    summarize=_sum_and_count,
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    finish=lambda state: state[0] / state[1] if state[1] else None,
)


def custom_value_rule(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[Any], Any] = cabin_side,
    result_type: str = "string",
) -> DataFrame:
    """Apply a rule to every cabin value, including nulls."""
    cabin_type = apply_to_values("cabin", rule, result_type)
    return read_combined(spark, data_dir).select(
        *ROW_KEY, "cabin", cabin_type.alias("cabin_type")
    )


def custom_row_rule(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[..., Any] = fare_against_class,
    result_type: str = "string",
) -> DataFrame:
    """Apply a rule to every passenger's class and fare, with the mean fares of the three classes as arguments."""
    passengers = read_combined(spark, data_dir)
    means = passengers.agg(
        *(avg(when(col("pclass") == pclass, col("fare"))) for pclass in CLASSES)
    ).first()
    category = apply_to_rows(["pclass", "fare"], rule, result_type, args=tuple(means))
    return passengers.select(*ROW_KEY, category.alias("fare_category"))


def custom_group_reduction(
    spark: SparkSession,
    data_dir: str,
    reduction: Reduction = NON_NULL_MEAN,
    result_type: str = "double",
) -> DataFrame:
    """Aggregate ages by ticket with ``reduction`` and add the result to every row in the group."""
    reduced = with_group_reduction(
        read_combined(spark, data_dir),
        "ticket",
        "age",
        reduction,
        result_type,
        "group_age",
    )
    return reduced.select(*ROW_KEY, "ticket", "group_age")
