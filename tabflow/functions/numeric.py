"""Row-wise numeric expressions."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    array_sort,
    expr,
    format_string,
    least,
    lit,
    log10,
    reflect,
    size,
    transform,
    when,
)

# Floating-point sums vary slightly with row order, so a value within this tolerance of a fitted mean or bin edge
# is treated as equal to it.
TOLERANCE = 1e-9


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def numeric_array(names: Iterable[str], element_type: str = "double") -> Column:
    """Combine the named columns into a numeric array, in the given order."""
    return expr(
        "array("
        + ", ".join(f"CAST({quoted(name)} AS {element_type})" for name in names)
        + ")"
    )


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Check whether the value exceeds the threshold by more than the floating-point tolerance."""
    return value - threshold > TOLERANCE


def row_sum(*values: Column) -> Column:
    """Return the row-wise sum, or null if any value is null."""
    return reduce(operator.add, values)


def row_mean(*values: Column) -> Column:
    """Return the row-wise mean, or null if any value is null."""
    return row_sum(*values) / len(values)


def row_modes(*values: Column) -> Column:
    """Return the row's most frequent non-null values, including ties, in ascending order."""
    non_null = array_compact(array(*values))

    def count_value(value: Column) -> Column:
        return size(non_null) - size(array_remove(non_null, value))

    max_count = array_max(transform(non_null, count_value))
    return array_sort(
        F.filter(
            array_distinct(non_null), lambda value: count_value(value) == max_count
        )
    )


def round_to_significant_digits(value: Column, digits: int) -> Column:
    """Round the value to the given number of significant digits."""
    return format_string(f"%.{digits - 1}e", value).try_cast("double")


def neg_log10(probability: Column, max_value: float = math.inf) -> Column:
    """Return ``-log10(probability)``, capped at ``max_value``. A probability of 0 returns ``max_value``."""
    return when(
        probability.isNotNull(), least(0 - log10(probability), lit(float(max_value)))
    )


def f_upper_tail(f_stat: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return the upper-tail probability (p-value) of ``f_stat`` under the F-distribution.

    Uses the regularized incomplete beta function from the Commons Math library bundled with Spark.
    """
    p_value = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        dof_within / (dof_within + dof_between * f_stat),
        dof_within / 2,
        dof_between / 2,
    )
    return when(f_stat.isNotNull(), p_value.cast("double"))
