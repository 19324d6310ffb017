"""Validate and parse CSV text from a DataFrame with one line per row.

Spark's ``from_csv`` silently repairs invalid quoting and trims numbers. Input must be either accepted unchanged or
rejected with a reason, so this module enforces a strict line format with regular expressions.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode_outer,
    size,
    when,
)

from tabflow.functions.categories import case_when
from tabflow.sources.csv_cells import CELL_PATTERN, cells, content, is_well_quoted
from tabflow.sources.layout import Field, Layout

_NOT_EMPTY = r'(?!(?:"")?(?:,|\z))'
# Ordered from narrowest to widest. Inference picks the narrowest type whose pattern matches all values in a column.
_TYPE_PATTERNS = {"bigint": "-?[0-9]{1,18}", "double": r"-?[0-9]++(?:\.[0-9]++)?"}
_TYPES = [*_TYPE_PATTERNS, "string"]

_CELLS = "_cells"


def parse_lines(
    lines: DataFrame, text_col: str, layouts: Sequence[tuple[Column, Layout]]
) -> DataFrame:
    """Add typed field columns (null for invalid lines) and a rejection ``reason`` (null for valid lines).

    Each line is parsed with the first entry in ``layouts`` whose condition matches. In order of precedence, the
    reasons are 'malformed' (invalid quoting or field count), 'missing_value' and 'bad_value'.
    """
    line = col(text_col)
    validated_df = lines.withColumn(
        "reason",
        case_when(
            (condition, _rejection_reason(line, layout))
            for condition, layout in layouts
        ),
    )
    cells_df = validated_df.withColumn(
        _CELLS, when(col("reason").isNull(), cells(line))
    )

    def get_cell(name: str) -> Column:
        indices = (
            (condition, layout.names.index(name) if name in layout.names else None)
            for condition, layout in layouts
        )
        return get(_CELLS, case_when(indices))

    column_types = {
        field.name: field.data_type for _, layout in layouts for field in layout.fields
    }
    raw_df = cells_df.withColumns({name: get_cell(name) for name in column_types}).drop(
        _CELLS
    )
    return raw_df.withColumns(
        {
            name: content(col(name)).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def infer_types(
    headers: DataFrame,
    records: DataFrame,
    file_col: str,
    text_col: str,
    declared: Mapping[str, str],
) -> DataFrame:
    """Return the ``inferred_type`` and ``read_type`` of each header field in each file.

    Types in ``declared`` override the inferred type in ``read_type``. Only records with valid quoting and the same
    field count as their header are considered. They are aggregated by field count before the join to the headers,
    so even a single very large file is reduced map-side.
    """
    cell = col("cell")
    type_checks = [
        (cell.rlike(_line_pattern([_optionally_quoted_pattern(pattern)])), rank)
        for rank, pattern in enumerate(_TYPE_PATTERNS.values())
    ]
    column_stats = (
        _explode_cells(records, file_col, text_col)
        .filter(~cell.isin("", '""'))
        .groupBy(file_col, "width", "place")
        .agg(
            count("*").alias("filled"),
            F.max(case_when(type_checks, len(type_checks))).alias("widest"),
        )
    )
    field_name = coalesce(content(cell), lit(""))
    inferred_type = coalesce(get(lit(_TYPES), col("widest")), lit("string"))
    read_type = case_when(
        ((field_name == header, data_type) for header, data_type in declared.items()),
        inferred_type,
    )
    fields_df = _explode_cells(headers, file_col, text_col).join(
        column_stats, [file_col, "width", "place"], "left"
    )
    return fields_df.select(
        file_col,
        (col("place") + 1).alias("field_no"),
        field_name.alias("field_name"),
        coalesce("filled", lit(0)).alias("filled"),
        inferred_type.alias("inferred_type"),
        read_type.alias("read_type"),
    )


def _rejection_reason(line: Column, layout: Layout) -> Column:
    """Return the rejection reason, or null if the line is valid. Valid lines need only one regex match."""
    syntax_patterns = [CELL_PATTERN] * len(layout.fields)
    required_patterns = [
        _NOT_EMPTY + CELL_PATTERN if field.required else CELL_PATTERN
        for field in layout.fields
    ]
    return (
        when(line.rlike(_line_pattern(map(_valid_cell_pattern, layout.fields))), None)
        .when(~line.rlike(_line_pattern(syntax_patterns)), "malformed")
        .when(~line.rlike(_line_pattern(required_patterns)), "missing_value")
        .otherwise("bad_value")
    )


def _valid_cell_pattern(field: Field) -> str:
    value_pattern = (
        "|".join(re.escape(str(level)) for level in field.levels) or field.pattern
    )
    cell_pattern = (
        _optionally_quoted_pattern(f"{value_pattern}|")
        if value_pattern
        else CELL_PATTERN
    )
    return _NOT_EMPTY + cell_pattern if field.required else cell_pattern


def _optionally_quoted_pattern(pattern: str) -> str:
    return f'(?:{pattern}|"(?:{pattern})")'


def _line_pattern(cell_patterns: Iterable[str]) -> str:
    return r"\A" + ",".join(cell_patterns) + r"\z"


def _explode_cells(lines: DataFrame, file_col: str, text_col: str) -> DataFrame:
    """Explode non-empty, validly quoted lines into cells with their index (``place``) and field count (``width``)."""
    valid_df = lines.filter((col(text_col) != "") & is_well_quoted(col(text_col)))
    cells_df = valid_df.select(file_col, cells(col(text_col)).alias(_CELLS))
    # posexplode_outer prevents Spark from inferring a filter that would split every line a second time.
    return cells_df.select(
        file_col,
        size(_CELLS).alias("width"),
        posexplode_outer(_CELLS).alias("place", "cell"),
    )
