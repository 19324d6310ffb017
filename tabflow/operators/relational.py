"""Reshape, union and update DataFrames. Column names are validated because Spark silently ignores unknown ones."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

from tabflow.functions.numeric import numeric_array, quoted

_FEATURE_NAMES = "feature_names"


class RowCountError(ValueError):
    """Raised when a table does not have the expected row count."""


def require_columns(table: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the named columns is missing."""
    missing = [name for name in names if name not in table.columns]
    if missing:
        raise ValueError(f"No such columns: {missing}; the table has {table.columns}")


def keep_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(table, names)
    return table.select(*map(quoted, names))


def drop_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns."""
    require_columns(table, names)
    return table.drop(*names)


def rename_columns(
    table: DataFrame, names: Mapping[str, str] | Callable[[str], str]
) -> DataFrame:
    """Rename specific columns with a mapping, or all columns with a function."""
    renames = (
        {name: names(name) for name in table.columns}
        if callable(names)
        else dict(names)
    )
    require_columns(table, renames)
    return table.withColumnsRenamed(renames)


def cast_columns(table: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given data types. Casting a fractional value to an integer truncates toward zero."""
    return table.withColumns(
        {name: col(quoted(name)).cast(data_type) for name, data_type in dtypes.items()}
    )


def filter_column_names(
    table: DataFrame,
    pattern: str | None = None,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
) -> list[str]:
    """Return column names, in schema order, that contain a match for ``pattern``, are in ``keep`` and not in ``drop``."""
    require_columns(table, [*(keep or ()), *drop])
    return [
        name
        for name in table.columns
        if (pattern is None or re.search(pattern, name))
        and (keep is None or name in keep)
        and name not in drop
    ]


def assemble_features(
    table: DataFrame, names: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble columns into an array of doubles, storing their names in its metadata; see ``feature_names``."""
    return table.select(
        "*",
        numeric_array(names).alias(output_col, metadata={_FEATURE_NAMES: list(names)}),
    )


def feature_names(table: DataFrame, features_col: str = "features") -> list[str]:
    """Read the feature names from the metadata of a column created by ``assemble_features``."""
    return table.schema[features_col].metadata[_FEATURE_NAMES]


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Set columns to the given values in rows that match ``condition``."""
    return table.withColumns(
        {
            name: when(condition, value).otherwise(col(quoted(name)))
            for name, value in values.items()
        }
    )


def split_by_null(table: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split the table into rows where ``column`` is non-null and rows where it is null."""
    return table.filter(col(column).isNotNull()), table.filter(col(column).isNull())


def expect_row_count(
    table: DataFrame, expected: int, description: str = "table"
) -> None:
    """Raise ``RowCountError`` unless the table has exactly ``expected`` rows."""
    actual = table.count()
    if actual != expected:
        raise RowCountError(
            f"Expected {expected} rows in the {description}, found {actual}"
        )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_tag(tables: Mapping[Any, DataFrame], tag_col: str) -> DataFrame:
    """Like ``union_all``, but prepend a ``tag_col`` column containing the key of each row's source table."""
    return union_all(
        table.select(lit(key).alias(tag_col), "*") for key, table in tables.items()
    )


def last_per_key(
    table: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``.

    Uses an aggregation instead of a window, so each task shuffles one row per key regardless of skew.
    """
    return _deduplicate_by_key(table, keys, order_by, max_by)


def first_per_key(
    table: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return _deduplicate_by_key(table, keys, order_by, min_by)


def _deduplicate_by_key(
    table: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn: Callable
) -> DataFrame:
    non_key_struct = struct(*(name for name in table.columns if name not in keys))
    deduplicated_df = table.groupBy(*keys).agg(
        agg_fn(non_key_struct, struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*table.columns)


def join_column_blocks(
    table: DataFrame, blocks: Iterable[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Left join the table to each DataFrame in ``blocks`` on ``join_keys``, which must uniquely identify a row."""
    return reduce(
        lambda acc, block: acc.join(block, list(join_keys), "left"), blocks, table
    )


def fill_nulls_from_lookup(
    table: DataFrame, lookup_df: DataFrame, id_col: str, column: str, source: str
) -> DataFrame:
    """Fill nulls in ``column`` from ``lookup_df``, which must contain that column and at most one row per ID.

    The added ``source`` column records whether each value is 'known', 'patched' or still 'missing'.
    """
    value, fill_value = col(column), col("_patch")
    joined_df = join_column_blocks(
        table, [lookup_df.select(id_col, value.alias("_patch"))], [id_col]
    )
    origin = (
        when(value.isNotNull(), "known")
        .when(fill_value.isNotNull(), "patched")
        .otherwise("missing")
    )
    return joined_df.withColumns(
        {column: coalesce(value, fill_value), source: origin}
    ).select(*table.columns, source)
