"""Ordinal and one-hot encoding of categorical columns, with levels learned from a DataFrame."""

from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit
from pyspark.sql.types import IntegralType, StringType

from tabflow.functions.categories import flag
from tabflow.operators.lookup import lookup_join, estimate_row_bytes
from tabflow.operators.ordering import add_row_numbers
from tabflow.operators.profiling import aggregate_by_level
from tabflow.stages import Stage
from tabflow.workspace import collect_at_most

UNKNOWN_CODE = -1
MAX_INLINE_VOCABULARY = 32


@dataclass(eq=False)
class OrdinalEncoderModel(Stage, Model):
    """Adds the ordinal code of each value. Null and unseen values are encoded as -1.

    The vocabulary remains a DataFrame because high-cardinality columns, such as ticket numbers, have about as many
    values as rows. Low-cardinality string and integer columns also have their values stored in ``short_lists``, in
    code order, so they can be encoded without a join.
    """

    columns: dict[str, str]
    vocabulary: DataFrame
    vocabulary_bytes: dict[str, int]
    short_lists: dict[str, list[str | int]]

    def _transform(self, df: DataFrame) -> DataFrame:
        encoded = df
        for source, output in self.columns.items():
            if source in self.short_lists:
                encoded = encoded.withColumn(
                    output,
                    array_position(lit(self.short_lists[source]), col(source)) - 1,
                )
                continue
            entries = self.vocabulary.filter(col("column_name") == source)
            codes = entries.select(source, col("_code").alias(output))
            encoded = lookup_join(
                encoded,
                codes,
                source,
                self.vocabulary_bytes.get(source, 0),
                keys_from=df,
            )
        return encoded.fillna(UNKNOWN_CODE, list(self.columns.values()))


@dataclass(eq=False)
class OrdinalEncoder(Stage, Estimator):
    """Assigns zero-based codes to each column's distinct values. ``columns`` maps input to output column names.

    Codes are assigned in sorted value order, or in order of first appearance when ``first_seen_by`` names a column
    that orders the rows.
    """

    columns: dict[str, str]
    first_seen_by: str | None = None

    def _fit(self, df: DataFrame) -> OrdinalEncoderModel:
        sources = list(self.columns)
        first_seen = F.min(self.first_seen_by or lit(0)).alias("_first_seen")
        levels = aggregate_by_level(df, sources, first_seen)
        vocabulary = add_row_numbers(
            levels, ["_first_seen", *sources], "_code", within=["column_name"]
        ).drop("_first_seen")
        sizes = vocabulary.groupBy("column_name").agg(
            F.count("*"), F.sum(estimate_row_bytes(vocabulary.drop("column_name")))
        )
        sizes = sizes.take(len(sources))

        eligible_cols = [
            name
            for name in sources
            if isinstance(df.schema[name].dataType, (StringType, IntegralType))
        ]
        inline_cols = [
            name
            for name, count, _ in sizes
            if name in eligible_cols and count <= MAX_INLINE_VOCABULARY
        ]
        inline_entries = vocabulary.filter(col("column_name").isin(inline_cols))
        inline_entries = collect_at_most(
            inline_entries,
            MAX_INLINE_VOCABULARY * len(inline_cols),
            "short list entries",
        ).sort_by("_code")
        inline_levels = {
            name: inline_entries[name].drop_null().to_pylist() for name in inline_cols
        }
        return OrdinalEncoderModel(
            self.columns,
            vocabulary,
            {name: size for name, _, size in sizes},
            inline_levels,
        )


@dataclass(eq=False)
class OneHotModel(Stage, Model):
    """Adds a 0/1 column named ``<column>_<level>`` per level. Null and unseen values are encoded as all zeros."""

    levels: dict[str, list[Any]]

    def indicators(self, column: str, prefix: str | None = None) -> dict[str, Column]:
        """Return a column's indicator expressions, keyed by output name and in level order."""
        named_levels = zip(self._names(column, prefix or column), self.levels[column])
        return {name: flag(col(column) == level) for name, level in named_levels}

    def indicator_list(self, column: str) -> Column:
        """Return a column's indicators as an array column."""
        return array(*self.indicators(column).values()).cast("array<int>")

    @property
    def outputs(self) -> list[str]:
        """The names of all indicator columns, in the order ``transform`` adds them."""
        return [name for column in self.levels for name in self._names(column, column)]

    def _names(self, column: str, prefix: str) -> list[str]:
        """Build indicator names, appending underscores on collision as Spark column names are case-insensitive."""
        names = {}
        for level in self.levels[column]:
            name = f"{prefix}_{level}"
            while name.lower() in names:
                name += "_"
            names[name.lower()] = name
        return list(names.values())

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: indicator
                for column in self.levels
                for name, indicator in self.indicators(column).items()
            }
        )


@dataclass(eq=False)
class OneHotEncoder(Stage, Estimator):
    """Learns each column's distinct non-null values, in ascending order.

    Each level becomes a column, so more than ``max_levels`` in total raises an error. Use ``OrdinalEncoder`` for
    high-cardinality columns.
    """

    columns: list[str]
    max_levels: int = 10_000

    def _fit(self, df: DataFrame) -> OneHotModel:
        levels = collect_at_most(
            aggregate_by_level(df, self.columns, F.count("*")),
            self.max_levels,
            "levels to encode",
        )
        return OneHotModel(
            {
                name: sorted(levels[name].drop_null().to_pylist())
                for name in self.columns
            }
        )
