"""Column expressions for strict validation and parsing of CSV records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    when,
)

# A cell either contains no quotes or is fully quoted, with embedded quotes escaped by doubling.
CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def is_well_quoted(record: Column) -> Column:
    return record.rlike(rf"\A{CELL_PATTERN}(?:,{CELL_PATTERN})*+\z")


def cells(record: Column) -> Column:
    """Split a correctly quoted record into an array of cells, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({CELL_PATTERN}),"), 1)


def content(cell: Column) -> Column:
    """Unquote and unescape a cell, returning null if it is empty."""
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )
