"""The 14 basic features. The pipeline is fitted on labelled passengers only and can then transform a single record."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabflow.functions.categories import flag
from tabflow.operators.imputation import ConstantImputer
from tabflow.operators.scaling import StandardScaler
from tabflow.passengers.row_features import cabin_known
from tabflow.passengers.tables import CLASSES, ID, LABEL, SEXES
from tabflow.stages import Stage

# Category levels are declared up front, so the same 14 features are produced regardless of the input data.
LEVELS = {
    "cabin": ("No", "Yes"),
    "embarked": ("C", "Q", "S"),
    "pclass": CLASSES,
    "sex": SEXES,
}
INDICATORS = {
    f"{column}_{level}".lower(): (column, level)
    for column, levels in LEVELS.items()
    for level in levels
}
BASIC_FEATURES = ["sibsp", "parch", *INDICATORS, "age_scaled", "fare_scaled"]


@dataclass(eq=False)
class BasicIndicators(Stage, Transformer):
    """Adds the one-hot encoded columns defined in ``INDICATORS``."""

    def _transform(self, passengers_df: DataFrame) -> DataFrame:
        values = {column: col(column) for column in LEVELS} | {"cabin": cabin_known()}
        indicators = {
            name: flag(values[column] == level)
            for name, (column, level) in INDICATORS.items()
        }
        return passengers_df.withColumns(indicators)


def build_zero_fare_imputer() -> ConstantImputer:
    """Build an imputer that fills missing fares with 0."""
    return ConstantImputer({"fare": 0.0})


def build_basic_pipeline(age_col: str = "age") -> Pipeline:
    """Build a pipeline that adds ``BASIC_FEATURES``, scaling ``age_col``. Missing ages are treated as the mean."""
    scaler = StandardScaler({age_col: "age_scaled", "fare": "fare_scaled"}, missing=0.0)
    return Pipeline(stages=[build_zero_fare_imputer(), BasicIndicators(), scaler])


def build_basic_training_table(
    labelled_df: DataFrame, age_col: str = "age"
) -> DataFrame:
    """Fit the basic pipeline on labelled passengers and return their ID, label and basic features."""
    return (
        build_basic_pipeline(age_col)
        .fit(labelled_df)
        .transform(labelled_df)
        .select(ID, LABEL, *BASIC_FEATURES)
    )
