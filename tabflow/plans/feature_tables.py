"""Basic, joint and group feature tables, with one row per passenger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from tabflow.models.correlation import correlations
from tabflow.operators.encoding import OneHotEncoder
from tabflow.operators.relational import assemble_features, filter_column_names
from tabflow.passengers.basic_features import BASIC_FEATURES, build_basic_pipeline
from tabflow.passengers.group_features import GROUP_FEATURES, group_features
from tabflow.passengers.joint_features import ONE_HOT, PLAIN_INPUTS, joint_features
from tabflow.passengers.learners import DEFAULT_HYPERPARAMS, ModelHyperparams
from tabflow.passengers.tables import LABEL, ROW_KEY, read_combined, get_training_rows
from tabflow.plans.ages import blended_model_inputs
from tabflow.plans.output import job_output
from tabflow.workspace import materialize

# Matches the basic feature columns, but not the key or label columns.
BASIC_FEATURE_PATTERN = "age_|sibsp|parch|fare_|cabin_|embarked_|sex_|pclass_"
CORRELATION_COLUMNS = [
    LABEL,
    "age",
    "fare_share",
    "name_length",
    "has_cabin",
    "class_code",
    "family_size",
    "sibsp",
    "parch",
]


def basic_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 basic features for all passengers, fitting the pipeline on the training rows only."""
    passengers = read_combined(spark, data_dir)
    features = (
        build_basic_pipeline().fit(get_training_rows(passengers)).transform(passengers)
    )
    return features.select(*ROW_KEY, LABEL, *BASIC_FEATURES)


def feature_matrix_by_pattern(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = BASIC_FEATURE_PATTERN,
    keep: list[str] | None = None,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Return the label and an array of the selected basic features. ``feature_names`` gives the element names."""
    features = basic_feature_table(spark, data_dir)
    feature_cols = filter_column_names(
        features, pattern, keep, [*ROW_KEY, LABEL, *drop]
    )
    return assemble_features(features, feature_cols).select(
        *ROW_KEY, col(LABEL).alias("label"), "features"
    )


def joint_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded joint features, before age imputation and scaling."""
    return joint_features(read_combined(spark, data_dir))


def joint_model_inputs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: ModelHyperparams = DEFAULT_HYPERPARAMS,
) -> DataFrame:
    """Build imputed numeric model inputs from the joint features. ``active`` lists the indicator columns set to 1.

    Writes the ``training`` and ``scoring`` tables, with one column per input.
    """
    inputs = blended_model_inputs(read_combined(spark, data_dir), sizes)
    with job_output(spark, output) as writer:
        writer.table("training", inputs.training_table())
        writer.table("scoring", inputs.scoring_table())
    active = concat_ws(",", *(when(col(name) == 1, name) for name in inputs.indicators))
    input_count = lit(len(inputs.names)).alias("input_count")
    return inputs.table.select(
        *ROW_KEY, LABEL, *PLAIN_INPUTS, active.alias("active"), input_count
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the label, the main job's inputs, ``sibsp`` and ``parch`` on the training rows.

    Helps identify redundant features that could be dropped. Missing ages are not imputed.
    """
    features = materialize(
        joint_features(read_combined(spark, data_dir), keep=("sibsp", "parch"))
    )
    encoder = OneHotEncoder(ONE_HOT).fit(features)
    return correlations(
        encoder.transform(get_training_rows(features)),
        [*CORRELATION_COLUMNS, *encoder.outputs],
    )


def group_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 row and group features of the weighted forest, before ages are filled."""
    return group_features(read_combined(spark, data_dir)).select(
        *ROW_KEY, LABEL, *GROUP_FEATURES
    )
