"""Completeness, summary statistics and value counts. Each operator profiles all given columns in the same scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
)

from tabflow.functions.categories import case_when
from tabflow.functions.numeric import quoted
from tabflow.operators.ordering import add_row_numbers
from tabflow.operators.quantiles import approximate_quantiles, exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, data type, row count, non-null count and null rate."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(quoted(name)).alias("non_null"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    null_rate = try_divide(col("row_count") - col("non_null"), col("row_count"))
    return _aggregate_per_column(df, column_stats).withColumn("null_share", null_rate)


def summarize(
    df: DataFrame, columns: Sequence[str], rank_error: float | None = None
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per numeric column, ignoring nulls.

    Quartiles are exact by default. With ``rank_error`` they are approximate, and the summary takes a single pass.
    """
    probabilities = list(QUARTILES.values())
    exact_quartiles = (
        exact_quantiles(df, columns, probabilities) if rank_error is None else None
    )

    def build_column_stats(name: str) -> Column:
        value = col(quoted(name)).cast("double")
        if exact_quartiles is None:
            quartiles = approximate_quantiles(value, probabilities, rank_error)
        else:
            quartiles = lit(exact_quartiles[name]).cast("array<double>")
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("non_null"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            *(
                quartiles[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ),
            F.max(value).alias("max_value"),
        )

    return _aggregate_per_column(df, [build_column_stats(name) for name in columns])


def aggregate_by_level(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by each column separately, returning one row per column and level (distinct non-null value).

    ``column_name`` identifies the grouping column. The value stays in that column to preserve its data type and
    sort order, and the other grouping columns are null.
    """
    grouped_df = df.groupingSets([[name] for name in columns], *columns).agg(
        *aggregates
    )
    column_name = case_when((col(name).isNotNull(), name) for name in columns)
    return grouped_df.select(column_name.alias("column_name"), "*").filter(
        col("column_name").isNotNull()
    )


def level_as_string(columns: Sequence[str]) -> Column:
    """Return the level of an ``aggregate_by_level`` row as a string."""
    return coalesce(*(col(name).cast("string") for name in columns))


def rank_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values and rank them by descending frequency, breaking ties by string value."""
    counts_df = aggregate_by_level(df, columns, count("*").alias("frequency"))
    items_df = counts_df.select(
        "column_name", level_as_string(columns).alias("item"), "frequency"
    )
    return add_row_numbers(
        items_df,
        [desc("frequency"), "item"],
        "rank_no",
        within=["column_name"],
        start=1,
    )


def get_most_frequent_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``aggregate_by_level`` row for each column's mode, breaking ties by smallest value."""
    counts_df = aggregate_by_level(df, columns, count("*").alias("frequency"))
    mode_expr = F.min(
        struct((-col("frequency")).alias("_rarity"), *columns, "frequency")
    )
    return (
        counts_df.groupBy("column_name")
        .agg(mode_expr.alias("_best"))
        .select("column_name", "_best.*")
        .drop("_rarity")
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mode as a string. An all-null column has a null mode and frequency 0."""
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return column_names_df.join(
        get_most_frequent_levels(df, columns), "column_name", "left"
    ).select(
        "column_name",
        level_as_string(columns).alias("mode_value"),
        coalesce("frequency", lit(0)).alias("frequency"),
    )


def compute_label_rates(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the positive (1) and negative (0) label counts and the positive rate per column and non-null value."""
    counts_df = aggregate_by_level(
        df,
        columns,
        count_if(col(label_col) == 1).alias("ones"),
        count_if(col(label_col) == 0).alias("zeros"),
    )
    rate = try_divide(col("ones"), col("ones") + col("zeros"))
    return counts_df.select(
        "column_name",
        level_as_string(columns).alias("item"),
        "ones",
        "zeros",
        rate.alias("rate"),
    )


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, dropping rows where any key is null."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*aggregates)


def compute_joint_distribution(
    df: DataFrame, category_col: str, value_col: str, bin_width: float = 1.0
) -> DataFrame:
    """Count rows per category and bin for a scatter plot. The bin index ``cell`` is ``floor(value / bin_width)``."""
    binned_df = df.withColumn("cell", floor(col(value_col) / bin_width))
    return aggregate_by_keys(
        binned_df, [category_col, "cell"], count("*").alias("frequency")
    )


def approx_frequent_values(
    df: DataFrame, expressions: Mapping[str, Column], min_support: float
) -> DataFrame:
    """Find values that occur in at least a ``min_support`` fraction of rows, in one pass with a fixed-size sketch.

    There are no false negatives. The count error is less than ``min_support / 4`` of the row count, so values with
    support below ``min_support / 2`` are never returned.
    """
    top_k = int(4 / min_support)
    max_items_tracked = int(32 / min_support)
    strings_df = df.select(
        *(expr.cast("string").alias(name) for name, expr in expressions.items())
    )
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            F.expr(f"approx_top_k({quoted(name)}, {top_k}, {max_items_tracked})").alias(
                "candidates"
            ),
        )
        for name in expressions
    ]
    return (
        _aggregate_per_column(strings_df, sketches)
        .select(
            "column_name", "row_count", inline("candidates").alias("item", "frequency")
        )
        .filter(
            col("item").isNotNull()
            & (col("frequency") >= 0.75 * min_support * col("row_count"))
        )
        .drop("row_count")
    )


def _aggregate_per_column(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates over the whole DataFrame and return one row per struct."""
    return df.agg(array(*aggregates).alias("_columns")).select(inline("_columns"))
