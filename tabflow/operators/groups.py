"""Row-level features derived from group aggregates.

A window partitioned by the key would send an entire group to one task. These operators use ``groupBy`` instead,
which benefits from partial aggregation, and join the result back with ``lookup_join``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    struct,
    try_divide,
    when,
)

from tabflow.functions.categories import flag
from tabflow.operators.encoding import UNKNOWN_CODE
from tabflow.operators.lookup import lookup_join
from tabflow.operators.ordering import add_row_numbers
from tabflow.operators.profiling import aggregate_by_keys
from tabflow.operators.relational import update_where


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add aggregates over each row's group, including the row itself. Rows with a null key get nulls."""
    return lookup_join(df, aggregate_by_keys(df, [key], *aggregates), key)


def with_member_share(
    df: DataFrame, key: str, amount_col: str, count_col: str, share_col: str
) -> DataFrame:
    """Divide a group-level amount, repeated on each row, by ``count_col``, the group's count of non-null amounts."""
    counts_df = aggregate_by_keys(df, [key], count(amount_col).alias(count_col))
    # Most groups have a count of 1. Filtering them out makes the lookup table several times smaller.
    joined_df = lookup_join(df, counts_df.filter(col(count_col) != 1), key)
    joined_df = update_where(
        joined_df, col(count_col).isNull() & col(key).isNotNull(), {count_col: 1}
    )
    return joined_df.withColumn(share_col, try_divide(amount_col, count_col))


def aggregate_event_flags(
    df: DataFrame, key: str, events: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key with a ``members`` count and a 0/1 flag per event, set if any row has that event."""
    flags = (F.max(flag(event)).alias(name) for name, event in events.items())
    return aggregate_by_keys(df, [key], count("*").alias("members"), *flags)


def with_group_code(
    groups_df: DataFrame, key: str, output_col: str, min_members: int
) -> DataFrame:
    """Encode each key as its index in sorted order, or -1 if below ``min_members``. Other codes are not renumbered."""
    return update_where(
        add_row_numbers(groups_df, [key], output_col),
        col("members") < min_members,
        {output_col: UNKNOWN_CODE},
    )


def event_sources(
    df: DataFrame, key: str, events: Mapping[str, Column], unit: Column
) -> DataFrame:
    """Return the min and max ``unit`` (e.g. row ID or fold) of each event, for every key with at least one event.

    These two values are enough for ``occurs_in_other_unit`` to check whether the event occurs outside a given unit.
    """
    unit_bounds = (
        struct(
            F.min(when(event, unit)).alias("lowest"),
            F.max(when(event, unit)).alias("highest"),
        ).alias(name)
        for name, event in events.items()
    )
    events_df = df.filter(array_contains(array(*events.values()), True))
    return aggregate_by_keys(events_df, [key], *unit_bounds)


def occurs_in_other_unit(unit_bounds: Column, unit: Column) -> Column:
    """Return 1 if the bounds from ``event_sources`` show the event in a unit other than ``unit``, otherwise 0."""
    only_in_current_unit = unit_bounds["lowest"].eqNullSafe(unit) & unit_bounds[
        "highest"
    ].eqNullSafe(unit)
    return flag(unit_bounds["lowest"].isNotNull() & ~only_in_current_unit)
