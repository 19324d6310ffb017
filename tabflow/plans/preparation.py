"""Standalone preprocessing steps over all passengers: imputation, per-person fares, binning, encoding and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabflow.functions.categories import flag
from tabflow.functions.numeric import row_sum
from tabflow.operators.encoding import OrdinalEncoder, OneHotEncoder
from tabflow.operators.imputation import ConstantImputer, ModeImputer
from tabflow.operators.scaling import QuantileBinner, StandardScaler
from tabflow.passengers import row_features as row
from tabflow.passengers.fares import (
    DEFAULT_FARE,
    materialize_fare_shares,
    with_class_band,
    with_fare_share,
    with_imputed_fare,
)
from tabflow.passengers.tables import (
    ROW_KEY,
    combined_sort_key,
    read_combined,
    get_training_rows,
)
from tabflow.plans.output import job_output


def impute_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null fares with the default fare and null cabins with a placeholder, counting imputed values per row."""
    fill_values = {"fare": DEFAULT_FARE, "cabin": row.UNKNOWN}
    null_count = row_sum(*(flag(col(name).isNull()) for name in fill_values))
    passengers = read_combined(spark, data_dir).select(
        *ROW_KEY, *fill_values, null_count.alias("filled_values")
    )
    return ConstantImputer(fill_values).transform(passengers)


def impute_port_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ports of embarkation with the mode."""
    passengers = _with_missing_flag(read_combined(spark, data_dir), "embarked")
    return (
        ModeImputer(["embarked"])
        .fit(passengers)
        .transform(passengers)
        .select(*ROW_KEY, "embarked", "was_missing")
    )


def impute_fare_class_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with the mean fare of the passenger class."""
    passengers = _with_missing_flag(read_combined(spark, data_dir), "fare")
    return with_imputed_fare(passengers).select(*ROW_KEY, "fare", "was_missing")


def fare_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each ticket's fare by the number of passengers on that ticket."""
    return with_fare_share(read_combined(spark, data_dir)).select(
        *ROW_KEY, "holders", "fare_share"
    )


def class_fare_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a fare band label and code based on whether the per-person fare exceeds the class mean."""
    return with_class_band(
        materialize_fare_shares(read_combined(spark, data_dir), *ROW_KEY, "pclass")
    ).drop("pclass")


def fare_quantile_bins(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Bin per-person fares into exact quintiles. If ``strict`` is set, fail on duplicate bin edges."""
    return _with_fare_bins(
        read_combined(spark, data_dir),
        QuantileBinner("fare_share", "fare_bin", strict=strict),
    )


def approx_fare_bins(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Bin per-person fares into approximate quintiles using a single-pass quantile sketch."""
    return _with_fare_bins(
        read_combined(spark, data_dir),
        QuantileBinner("fare_share", "fare_bin", rank_error=rank_error),
    )


def encode_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode port, sex, cabin and ticket by first appearance, ordering labelled rows first and then by id."""
    passengers = read_combined(spark, data_dir).withColumn(
        "position", combined_sort_key()
    )
    return _codes(
        passengers, ["embarked", "sex", "cabin", "ticket"], first_seen_by="position"
    )


def encode_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode port, cabin and ticket in sorted order."""
    return _codes(read_combined(spark, data_dir), ["embarked", "cabin", "ticket"])


def one_hot_fitted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a one-hot encoder on the training rows, save it as ``levels`` and apply it to all passengers."""
    passengers = read_combined(spark, data_dir)
    encoder = OneHotEncoder(["embarked", "pclass", "sex"]).fit(
        get_training_rows(passengers)
    )
    with job_output(spark, output) as writer:
        writer.model("levels", encoder)
    return passengers.select(
        *ROW_KEY,
        *(encoder.indicator_list(name).alias(f"{name}_hot") for name in encoder.levels),
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardise age, fare and name length using training set statistics, and save the model as ``scaler``."""
    passengers = read_combined(spark, data_dir).select(
        "*", *row.build_feature_columns(row.name_length)
    )
    output_cols = {name: f"{name}_scaled" for name in ("age", "fare", "name_length")}
    scaler = StandardScaler(output_cols).fit(get_training_rows(passengers))
    with job_output(spark, output) as writer:
        writer.model("scaler", scaler)
    return scaler.transform(passengers).select(*ROW_KEY, *output_cols.values())


def _with_missing_flag(passengers: DataFrame, column: str) -> DataFrame:
    return passengers.withColumn("was_missing", col(column).isNull())


def _with_fare_bins(passengers: DataFrame, binner: QuantileBinner) -> DataFrame:
    fare_shares = materialize_fare_shares(passengers, *ROW_KEY)
    model = binner.fit(fare_shares)
    return model.transform(fare_shares).withColumns(
        dict(zip(("bin_low", "bin_high"), model.bounds()))
    )


def _codes(
    passengers: DataFrame, columns: list[str], first_seen_by: str | None = None
) -> DataFrame:
    output_cols = {name: f"{name}_code" for name in columns}
    return (
        OrdinalEncoder(output_cols, first_seen_by)
        .fit(passengers)
        .transform(passengers)
        .select(*ROW_KEY, *output_cols.values())
    )
