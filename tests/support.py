"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tabflow.passengers.tables import SCHEMAS, table_path
from tabflow.sources.stored import VersionedFolder
from tabflow.workspace import create_local_dataframe


@contextmanager
def stopping_at_write(number: int, after_commit: bool = False) -> Iterator[None]:
    """Fail the ``number``-th versioned write after its files are written, just before or just after the commit."""
    original_writing = VersionedFolder.writing
    counter = count(1)

    @contextmanager
    def write_with_failure(folder: VersionedFolder, label: str) -> Iterator[str]:
        should_fail = next(counter) == number
        with original_writing(folder, label) as path:
            yield path
            if should_fail and not after_commit:
                raise InterruptedError("Stopped before the commit")
        if should_fail:
            raise InterruptedError("Stopped after the commit")

    with patch.object(VersionedFolder, "writing", write_with_failure):
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def evaluate_expression(
    spark: SparkSession, expression: Column, rows: list, schema: str
) -> list:
    """Evaluate the expression for each row, in input order. Single-column rows may be passed as scalars."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        result
        for (result,) in create_local_dataframe(spark, tuples, schema)
        .select(expression)
        .collect()
    ]


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    non_double_indices = [
        i
        for i, field in enumerate(arrow_table.schema)
        if "double" not in str(field.type)
    ]
    return sorted(
        rows,
        key=lambda row: (
            [(row[i] is None, row[i]) for i in non_double_indices],
            repr(row),
        ),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def to_indexed_pandas(table: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by ``index_cols``, which must form a unique key."""
    return (
        table.toArrow()
        .to_pandas()
        .set_index(list(index_cols), verify_integrity=True)
        .sort_index()
    )


def to_pandas_by_passenger(table: DataFrame) -> pd.DataFrame:
    """Convert a table with one row per passenger to a pandas DataFrame indexed by ``passenger_id``."""
    return to_indexed_pandas(table, "passenger_id")


def majority_class_accuracy(labels: pd.Series) -> float:
    """Return the baseline accuracy of always predicting the majority class."""
    return labels.value_counts(normalize=True).max()


def physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _is_close(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(first, (list, tuple)) and isinstance(second, (list, tuple)):
        return len(first) == len(second) and all(map(_is_close, first, second))
    return first == second
