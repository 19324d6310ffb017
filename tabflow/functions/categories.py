"""Encode values as labels, ordinal codes, bins and flags using predefined rules."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_from_arrays,
    raise_error,
    try_element_at,
    when,
)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_distinct_from(value: Column, other: Any) -> Column:
    """Test for null-safe inequality, treating null as distinct from every non-null value."""
    return ~value.eqNullSafe(other)


def presence_label(
    value: Column, present: Any = 1, absent: Any = 0, placeholder: Any = None
) -> Column:
    """Return ``absent`` if the value is null or equals ``placeholder``, otherwise ``present``."""
    return when(value.isNull() | value.eqNullSafe(placeholder), absent).otherwise(
        present
    )


def case_when(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the result of the first matching ``(condition, result)`` rule, or ``default`` if none matches."""
    expr = None
    for condition, result in rules:
        expr = when(condition, result) if expr is None else expr.when(condition, result)
    return lit(default) if expr is None else expr.otherwise(default)


def map_values(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up the value in a small mapping. Null and unmapped values return null."""
    lookup = map_from_arrays(lit(list(mapping.keys())), lit(list(mapping.values())))
    return try_element_at(lookup, value)


def map_to_groups(value: Column, groups: Mapping[Any, Iterable[Any]]) -> Column:
    """Return the key of the group containing the value, or null if there is none."""
    return map_values(
        value,
        {member: group for group, members in groups.items() for member in members},
    )


def ordinal_code(value: Column, labels: Iterable[str]) -> Column:
    """Return the value's zero-based index in the sorted ``labels``. Nulls stay null; unknown labels fail the job."""
    code = map_values(
        value, {label: index for index, label in enumerate(sorted(labels))}
    )
    unknown_label_error = raise_error(concat(lit("Undeclared label: "), value))
    return when(value.isNotNull(), coalesce(code, unknown_label_error))


def threshold_label(
    value: Column, thresholds: Mapping[float, Any], default: Any
) -> Column:
    """Return the label of the lowest threshold at or above the value, otherwise ``default``. Nulls stay null."""
    rules = [
        (value <= threshold, label) for threshold, label in sorted(thresholds.items())
    ]
    return case_when([*rules, (value.isNotNull(), default)])


def fixed_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the value's zero-based index among the right-closed bins defined by ``edges``, or null if out of range."""
    return case_when(
        ((value > low) & (value <= high), index)
        for index, (low, high) in enumerate(pairwise(edges))
    )
