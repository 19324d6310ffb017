"""Record layouts (schemas with constraints) for loading and validating DataFrames."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, nanvl
from pyspark.sql.types import IntegralType, NumericType, StringType

from tabflow.sources.csv_files import read_csv
from tabflow.sources.files import FileSystem
from tabflow.workspace import store

PARQUET, CSV = FORMATS = ("parquet", "csv")
_PARQUET_MAGIC = b"PAR1"

# Source types that may be cast to each declared type.
_COMPATIBLE_TYPES = {
    "string": StringType,
    "int": IntegralType,
    "bigint": IntegralType,
    "double": NumericType,
}


@dataclass(frozen=True)
class Input:
    """An input path and its file format, which must be one of ``FORMATS``."""

    path: str
    format: str

    def __post_init__(self):
        if self.format not in FORMATS:
            raise ValueError(
                f"The format must be one of {FORMATS}, not {self.format!r}"
            )


# A DataFrame, or the location of a Parquet table or CSV files with a header.
Source = DataFrame | Input | str


class LayoutError(ValueError):
    """Raised when a DataFrame does not conform to its declared layout."""


@dataclass(frozen=True)
class Field:
    """A column definition with its CSV ``header`` and constraints.

    When set, ``levels`` lists the allowed values, ``minimum`` is an inclusive lower bound and ``pattern`` is a regex
    that the CSV text must match. A ``unique`` field must not contain duplicates.
    """

    name: str
    data_type: str
    header: str
    required: bool = True
    levels: tuple = ()
    minimum: float | None = None
    pattern: str | None = None
    unique: bool = False


@dataclass(frozen=True)
class Layout:
    """A record schema, defined as an ordered sequence of fields."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def only(self, *names: str) -> "Layout":
        return Layout(tuple(field for field in self.fields if field.name in names))

    def without(self, name: str) -> "Layout":
        return Layout(tuple(field for field in self.fields if field.name != name))

    def with_headers(self, df: DataFrame) -> DataFrame:
        """Rename columns to their CSV header names."""
        return df.withColumnsRenamed(
            {field.name: field.header for field in self.fields}
        )

    def load(self, spark: SparkSession, source: Source) -> DataFrame:
        """Load a source and conform it to this layout's columns and types.

        For a string path, the format is detected from magic bytes rather than the file extension. Jobs scan their
        input several times, so CSV is parsed once and persisted.
        """
        if isinstance(source, DataFrame):
            return self.conform(source)
        if isinstance(source, str):
            magic_bytes = FileSystem(spark, source).first_bytes(
                source, len(_PARQUET_MAGIC)
            )
            source = Input(source, PARQUET if magic_bytes == _PARQUET_MAGIC else CSV)
        if source.format == PARQUET:
            return self.conform(spark.read.parquet(source.path))
        return store(self.read_csv(spark, source.path))

    def read_csv(self, spark: SparkSession, path: str) -> DataFrame:
        """Read CSV files with a header, using the declared column types."""
        column_types = {
            name: field.data_type
            for field in self.fields
            for name in (field.name, field.header)
        }
        return self.conform(read_csv(spark, path, column_types))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select fields by name or CSV header, cast them to their declared types and replace NaN with null.

        Raises ``LayoutError`` if a column is missing or has an incompatible type.
        """
        renamed_df = df.withColumnsRenamed(
            {field.header: field.name for field in self.fields}
        )
        actual_types = {column.name: column.dataType for column in renamed_df.schema}
        errors = [
            f"{field.name} should be {field.data_type} but is "
            + (
                actual_types[field.name].simpleString()
                if field.name in actual_types
                else "absent"
            )
            for field in self.fields
            if not isinstance(
                actual_types.get(field.name), _COMPATIBLE_TYPES[field.data_type]
            )
        ]
        if errors:
            raise LayoutError("; ".join(errors))
        typed_df = renamed_df.select(
            *(col(field.name).cast(field.data_type) for field in self.fields)
        )
        double_columns = (
            field.name for field in self.fields if field.data_type == "double"
        )
        return typed_df.withColumns(
            {name: nanvl(name, lit(None)) for name in double_columns}
        )

    def check(self, df: DataFrame) -> int:
        """Validate the not-null, allowed-value, minimum and uniqueness constraints, and return the row count.

        Raises ``LayoutError`` if any constraint is violated.
        """
        violations = {}
        for field in self.fields:
            column = col(field.name)
            if field.required:
                violations[f"{field.name} is missing"] = count_if(column.isNull())
            if field.levels:
                violations[f"{field.name} is not one of {field.levels}"] = count_if(
                    ~column.isin(*field.levels)
                )
            if field.minimum is not None:
                violations[f"{field.name} is below {field.minimum}"] = count_if(
                    column < field.minimum
                )
            if field.unique:
                violations[f"{field.name} is repeated"] = F.count(
                    column
                ) - count_distinct(column)
        row_count, *counts = df.agg(F.count("*"), *violations.values()).first()
        if any(counts):
            raise LayoutError(
                "; ".join(
                    f"{message} in {count} rows"
                    for message, count in zip(violations, counts)
                    if count
                )
            )
        return row_count
