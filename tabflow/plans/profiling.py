"""Exploratory profiling of the passenger tables: missing values, value frequencies and survival breakdowns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tabflow.operators import profiling
from tabflow.operators.density import kernel_density
from tabflow.operators.groups import with_group_aggregates
from tabflow.operators.ordering import get_top_n_rows
from tabflow.operators.relational import split_by_null, union_with_tag, union_all
from tabflow.passengers import row_features as row
from tabflow.passengers.fares import materialize_fare_shares, with_class_band
from tabflow.passengers.group_features import GROUP_KEYS, with_group_columns
from tabflow.passengers.tables import (
    LABEL,
    LABELLED,
    ROW_KEY,
    SPLIT,
    TEST,
    TRAIN,
    passenger_paths,
    read_combined,
    read_labelled,
    get_training_rows,
)
from tabflow.plans.output import job_output
from tabflow.sources.layout import Source

MEASURES = ["age", "sibsp", "parch", "fare"]
# Densities below this threshold are reported as 0.
NEGLIGIBLE_DENSITY = 1e-30


def survival_by_class_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate survival of labelled passengers by class and fare band, to compare fare levels within each class."""
    banded_df = with_class_band(
        materialize_fare_shares(read_combined(spark, data_dir), SPLIT, LABEL, "pclass")
    )
    return profiling.aggregate_by_keys(
        get_training_rows(banded_df),
        ["class_band"],
        count("*").alias("passengers"),
        count_if(col(LABEL) == 1).alias("survivors"),
        avg(LABEL).alias("survival_rate"),
        avg("fare_share").alias("mean_share"),
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored data type and completeness of every column in both passenger tables."""
    split_paths = zip((TRAIN, TEST), passenger_paths(data_dir))
    return union_with_tag(
        {
            split: profiling.profile_completeness(spark.read.parquet(path))
            for split, path in split_paths
        },
        SPLIT,
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric column over all passengers."""
    return profiling.summarize(
        read_combined(spark, data_dir), [LABEL, "pclass", *MEASURES]
    )


def approx_numeric_summary(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute exact count, min and max with approximate quartiles in a single pass."""
    return profiling.summarize(
        read_combined(spark, data_dir), MEASURES, rank_error
    ).drop("mean", "std")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts for label, class, port and ticket among labelled passengers."""
    return profiling.rank_value_counts(
        read_labelled(spark, data_dir), [LABEL, "pclass", "embarked", "ticket"]
    )


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each categorical and count column over all passengers."""
    columns = ["pclass", "sex", "sibsp", "parch", "ticket", "cabin", "embarked"]
    return profiling.compute_modes(read_combined(spark, data_dir), columns)


def survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survivors, deaths and survival rate per level of seven categorical columns, for feature selection."""
    derived_cols = row.build_feature_columns(
        row.title_group, row.family_label, row.person_type, row.deck
    )
    features_df = read_labelled(spark, data_dir).select(
        LABEL, "sex", "pclass", "embarked", *derived_cols
    )
    rates = profiling.compute_label_rates(
        features_df, features_df.drop(LABEL).columns, LABEL
    )
    return rates.toDF("feature", "item", "survivors", "deaths", "survival_rate")


def survival_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rate and mean age grouped by sex, class and port, to expose feature interactions."""
    return profiling.aggregate_by_keys(
        read_labelled(spark, data_dir),
        ["sex", "pclass", "embarked"],
        count("*").alias("passengers"),
        avg(LABEL).alias("survival_rate"),
        count("age").alias("known_ages"),
        avg("age").alias("mean_age"),
    )


def scatter_points(
    spark: SparkSession, data_dir: str, column: str = "fare", width: float = 5.0
) -> DataFrame:
    """Count rows by label and fixed-width bin of ``column``, for a scatter plot that scales to any row count."""
    histogram = profiling.compute_joint_distribution(
        read_labelled(spark, data_dir), LABEL, column, width
    )
    return histogram.select(
        LABEL, (col("cell") * width).alias("cell_start"), "frequency"
    )


def missing_age_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summary statistics for rows with and without an age, to check whether age is missing at random."""
    subsets = zip(
        ("known", "missing"), split_by_null(read_combined(spark, data_dir), "age")
    )
    columns = [LABEL, "pclass", "sibsp", "parch", "fare"]
    return union_with_tag(
        {name: profiling.summarize(df, columns) for name, df in subsets}, "age"
    )


def class_means_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger with the means and non-null age count of their class."""
    mean_exprs = (avg(name).alias(f"mean_{name}") for name in MEASURES)
    passengers = read_combined(spark, data_dir).select(*ROW_KEY, "pclass", *MEASURES)
    return with_group_aggregates(
        passengers, "pclass", *mean_exprs, count("age").alias("known_ages")
    ).drop(*MEASURES)


def largest_groups(spark: SparkSession, data_dir: str, top: int = 30) -> DataFrame:
    """Rank the largest ticket and surname groups, with the survival rate of their labelled members."""
    passengers = with_group_columns(read_combined(spark, data_dir))

    def get_top_groups(key: str) -> DataFrame:
        groups = passengers.groupBy(col(key).alias("group_key")).agg(
            count("*").alias("members"),
            count(LABEL).alias("labelled"),
            avg(LABEL).alias("survival_rate"),
        )
        return get_top_n_rows(groups, [desc("members"), "group_key"], top).select(
            "rank_no", *groups.columns
        )

    return union_with_tag(
        {key: get_top_groups(key) for key in GROUP_KEYS}, "group_kind"
    )


def approx_frequent_groups(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among tickets and surnames without counting every distinct value."""
    key_exprs = {"ticket": col("ticket"), "surname": row.surname()}
    heavy_hitters = profiling.approx_frequent_values(
        read_combined(spark, data_dir), key_exprs, min_share
    )
    return heavy_hitters.toDF("group_kind", "group_key", "members")


def age_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of age per class for labelled passengers, on a 1,000-point grid."""
    return _age_density(read_labelled(spark, data_dir))


def approx_fare_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the kernel density of fare per class. Fare has high cardinality, so values are binned first."""
    return kernel_density(
        read_labelled(spark, data_dir), "fare", "pclass", approximate=True
    )


def passenger_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``run_profile_report`` on the labelled passengers in ``data_dir``."""
    return run_profile_report(spark, read_labelled(spark, data_dir))


def run_profile_report(
    spark: SparkSession, train: Source, output: str | None = None
) -> DataFrame:
    """Profile labelled passengers into a long-format table of ``section``, ``item``, ``detail`` and ``figure``.

    The table holds the data for standard exploratory charts: completeness, value counts, survival by sex and age, and
    age density per class. It is written as ``profile``, alongside a ``column_types`` report.
    """
    passengers = LABELLED.load(spark, train)
    completeness = profiling.profile_completeness(passengers)
    categorical_cols = [LABEL, "pclass", "embarked"]
    level_counts = profiling.aggregate_by_level(
        passengers, categorical_cols, count("*").alias("rows")
    )
    counts_by_sex = profiling.aggregate_by_keys(
        passengers, ["sex", LABEL], count("*").alias("rows")
    )
    rates_by_sex = profiling.aggregate_by_keys(
        passengers, ["sex"], avg(LABEL).alias("rate")
    )
    counts_by_age = profiling.compute_joint_distribution(passengers, LABEL, "age")
    density = _age_density(passengers)
    sections = [
        _to_report_rows(
            completeness.filter(col("column_no") == 1),
            lit("all"),
            lit(""),
            rows="row_count",
        ),
        _to_report_rows(completeness, col("column_name"), lit(""), non_null="non_null"),
        _to_report_rows(
            level_counts,
            col("column_name"),
            profiling.level_as_string(categorical_cols),
            counts="rows",
        ),
        _to_report_rows(counts_by_sex, col("sex"), col(LABEL), sex_outcome="rows"),
        _to_report_rows(rates_by_sex, col("sex"), lit(""), sex_rate="rate"),
        _to_report_rows(
            counts_by_age, col(LABEL), col("cell"), age_outcome="frequency"
        ),
        _to_report_rows(
            density,
            col("pclass"),
            col("point_no"),
            age_grid="age",
            age_density="density",
        ),
    ]
    with job_output(spark, output) as writer:
        writer.report("column_types", dict(passengers.dtypes))
        return writer.table("profile", union_all(sections))


def _age_density(passengers: DataFrame) -> DataFrame:
    density = when(col("density") >= NEGLIGIBLE_DENSITY, col("density")).otherwise(0.0)
    return kernel_density(passengers, "age", "pclass").withColumn("density", density)


def _to_report_rows(
    df: DataFrame, item: Column, detail: Column, **sections: str
) -> DataFrame:
    """Unpivot each row into one report row per section. ``sections`` maps section names to value columns."""
    structs = (
        struct(
            lit(section).alias("section"),
            item.cast("string").alias("item"),
            detail.cast("string").alias("detail"),
            col(value_col).cast("double").alias("figure"),
        )
        for section, value_col in sections.items()
    )
    return df.select(inline(array(*structs)))
