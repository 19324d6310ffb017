"""Read and write UTF-8 CSV files with a header (RFC 4180): quotes are escaped by doubling and empty fields are null."""

import csv
import io
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    sort_array,
    struct,
    transform,
    when,
)

from tabflow.functions.categories import is_distinct_from, case_when
from tabflow.functions.numeric import quoted
from tabflow.operators.lookup import lookup_join
from tabflow.operators.ordering import add_row_numbers
from tabflow.operators.relational import split_by_null
from tabflow.sources.csv_cells import CELL_PATTERN, cells, content
from tabflow.sources.files import FileSystem
from tabflow.workspace import materialize, store

BYTES_PER_TASK = 16 * 2**20

_DIALECT = {
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which would then be escaped inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_IS_FIRST_BLOCK = "block.file_block_start = 0"
# Ordered from narrowest to widest.
_INFERRED_TYPES = ["int", "bigint", "double", "string"]
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)\z"
)


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file or a directory of files with the same header. Large files are split across tasks.

    Supports LF and CRLF line endings and multiline quoted fields. Lines that are empty or contain only spaces are
    skipped. Columns missing from ``column_types`` are inferred as the narrowest of int, bigint, double and string that
    fits all their values, which requires an extra pass. A malformed record fails the job.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        "value",
    )
    # Persist the lines so that their generated IDs stay stable across later passes.
    lines = store(_coalesce_by_size(lines, path)).withColumn(
        "turn", regexp_count("value", lit('"')) % 2
    )
    first_line = F.min(struct("place", "value")).alias("top")
    block_stats = materialize(
        lines.groupBy("block").agg(F.sum("turn").alias("turns"), first_line)
    )
    column_names = _parse_header(
        block_stats.filter(_IS_FIRST_BLOCK).select(_strip_trailing_cr(col("top.value")))
    )
    raw_df = _fields(_assemble_records(lines, block_stats), column_names)

    resolved_types = dict(column_types or {})
    if untyped_columns := [name for name in column_names if name not in resolved_types]:
        type_indices = raw_df.agg(
            *(F.max(_infer_type_index(name)) for name in untyped_columns)
        ).first()
        resolved_types |= {
            name: _INFERRED_TYPES[-1 if i is None else i]
            for name, i in zip(untyped_columns, type_indices)
        }
    return raw_df.select(
        *(
            _cast_or_raise(col(quoted(name)), resolved_types[name]).alias(name)
            for name in column_names
        )
    )


def write_csv(df: DataFrame, output_dir: str, header: bool = True) -> None:
    """Write one CSV file per partition to a new directory."""
    df.write.options(**_DIALECT, header=header, emptyValue="", lineSep="\n").csv(
        output_dir
    )


def write_single_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a single sorted CSV file, replacing any existing file only after the write completes.

    Tasks sort and write their range partitions in parallel, and the part files are then concatenated.
    """
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    fs = FileSystem(df.sparkSession, path)
    with fs.staging_folder(beside=path) as staging_dir:
        parts_dir = f"{staging_dir}/parts"
        write_csv(df.orderBy(*order_by), parts_dir, header=False)
        part_files = sorted(
            (name for name in fs.names(parts_dir) if name.startswith("part-")),
            key=_part_file_sort_key,
        )
        fs.write_text(f"{parts_dir}/header", header.getvalue())
        fs.concatenate(
            [f"{parts_dir}/{name}" for name in ["header", *part_files]],
            f"{parts_dir}/whole",
        )
        fs.replace_file(f"{parts_dir}/whole", path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single text file as ``line_no`` (1-based) and ``line_text``. Large files are read in parallel."""
    lines = spark.read.text(path).select(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    return add_row_numbers(lines, ["block", "place"], "line_no", start=1).select(
        "line_no", "line_text"
    )


def _coalesce_by_size(lines: DataFrame, path: str) -> DataFrame:
    """Coalesce by actual input size, since Spark's per-file open cost creates too many partitions for small files."""
    spark = lines.sparkSession
    fs = FileSystem(spark, path)
    # The path may be a glob pattern, whose size cannot be queried.
    if not fs.exists(path):
        return lines
    return lines.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(fs.size(path) / BYTES_PER_TASK),
        )
    )


def _parse_header(header_lines: DataFrame) -> list[str]:
    """Return the column names. All files must have the same header, ignoring differences in quoting."""
    names_df = header_lines.toDF("line").select(
        transform(cells(col("line")), content).alias("names")
    )
    headers = [row.names for row in names_df.distinct().take(2)]
    if len(headers) != 1:
        raise ValueError(
            f"Expected CSV files with one and the same header, found {headers}"
        )
    return [name or f"_c{i}" for i, name in enumerate(headers[0])]


def _assemble_records(lines: DataFrame, block_stats: DataFrame) -> DataFrame:
    """Assemble non-header lines into a ``record`` column. Lines are shuffled only if there are multiline records.

    A line with an odd number of quotes (``turn`` = 1) opens or closes a multiline record. The count of such lines in
    a file's preceding blocks therefore determines whether a block starts in the middle of a record.
    """
    file_window = Window.partitionBy("block.file_path").orderBy(
        "block.file_block_start"
    )
    block_context = block_stats.select(
        "block",
        (F.sum("turns").over(file_window) - col("turns")).alias("turns_before"),
        when(expr(_IS_FIRST_BLOCK), col("top.place")).alias("header_place"),
    )
    lines = lookup_join(lines, block_context, "block").filter(
        is_distinct_from(col("place"), col("header_place"))
    )
    if block_stats.filter("turns > 0").isEmpty():
        return lines.select(col("value").alias("record"))

    quote_toggles = (
        col("turns_before")
        + F.sum("turn").over(Window.partitionBy("block").orderBy("place"))
        - col("turn")
    )
    lines = lines.withColumn(
        "run",
        when((quote_toggles % 2 == 1) | (col("turn") == 1), floor(quote_toggles / 2)),
    )
    fragments_df, single_line_df = split_by_null(lines, "run")
    sorted_lines = sort_array(
        collect_list(struct("block.file_block_start", "place", "value"))
    )
    multiline_df = fragments_df.groupBy("block.file_path", "run").agg(
        array_join(sorted_lines.value, "\n").alias("record")
    )
    return multiline_df.select("record").union(single_line_df.select("value"))


def _fields(records: DataFrame, column_names: list[str]) -> DataFrame:
    """Split non-blank records into the given string columns, failing on malformed records."""
    record = _strip_trailing_cr(col("record"))
    is_valid = record.rlike(
        rf"\A{CELL_PATTERN}(?:,{CELL_PATTERN}){{{len(column_names) - 1}}}+\z"
    )
    validated_cells = (
        when(record.rlike(r"\A *+\z"), None)
        .when(is_valid, array(cells(record)))
        .otherwise(_raise_malformed_record(record))
    )
    # Using explode runs the validation once per record, even if no column is read downstream.
    cells_df = records.select(explode(validated_cells).alias("cells"))
    return cells_df.select(
        *(content(col("cells")[i]).alias(name) for i, name in enumerate(column_names))
    )


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _cast_or_raise(text: Column, data_type: str) -> Column:
    return when(
        text.isNotNull(),
        coalesce(
            text.try_cast(data_type),
            _raise_malformed_record(text, f"is not {data_type}"),
        ),
    )


def _raise_malformed_record(
    text: Column, reason: str = "has wrong quotes or a wrong number of fields"
) -> Column:
    return raise_error(
        concat(lit("MALFORMED_RECORD: "), left(text, lit(200)), lit(f" {reason}"))
    )


def _infer_type_index(name: str) -> Column:
    """Return the index of the narrowest type in ``_INFERRED_TYPES`` that fits each value, or null for null input."""
    text = col(quoted(name))
    as_long = when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
    type_checks = [
        as_long.between(-(2**31), 2**31 - 1),
        as_long.isNotNull(),
        text.rlike(_NUMBER_PATTERN),
        text.isNotNull(),
    ]
    return case_when((condition, i) for i, condition in enumerate(type_checks))


def _part_file_sort_key(name: str) -> list[tuple[int, str]]:
    """Return a key that sorts part files numerically, so ``part-99999-...`` precedes ``part-100000-...``."""
    return [(len(segment), segment) for segment in name.split("-")]
