"""Passenger schemas and readers for the five Parquet tables in a data directory."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabflow.operators.relational import union_with_tag
from tabflow.sources.layout import Field, Layout, Source

ID = "passenger_id"
LABEL = "survived"
SPLIT = "split"
TRAIN, TEST = "train", "test"
ROW_KEY = [SPLIT, ID]
CLASSES = (1, 2, 3)
SEXES = ("female", "male")

_DECIMAL_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
LABELLED = Layout(
    (
        Field(ID, "bigint", "PassengerId", pattern="[0-9]{1,18}", unique=True),
        Field(LABEL, "int", "Survived", levels=(0, 1)),
        Field("pclass", "int", "Pclass", levels=CLASSES),
        Field("full_name", "string", "Name"),
        Field("sex", "string", "Sex", levels=SEXES),
        Field(
            "age", "double", "Age", required=False, minimum=0, pattern=_DECIMAL_PATTERN
        ),
        Field("sibsp", "int", "SibSp", minimum=0, pattern="[0-9]{1,9}"),
        Field("parch", "int", "Parch", minimum=0, pattern="[0-9]{1,9}"),
        Field("ticket", "string", "Ticket"),
        Field(
            "fare",
            "double",
            "Fare",
            required=False,
            minimum=0,
            pattern=_DECIMAL_PATTERN,
        ),
        Field("cabin", "string", "Cabin", required=False),
        Field("embarked", "string", "Embarked", required=False),
    )
)
UNLABELLED = LABELLED.without(LABEL)

VERSION_SCHEMA = "record_id bigint, recorded_at timestamp_ntz"
SCHEMAS = {
    "train_passengers": LABELLED.ddl,
    "test_passengers": UNLABELLED.ddl,
    "passenger_feed": f"{VERSION_SCHEMA}, {LABELLED.ddl}",
    "manifest_files": "file_id bigint, file_name string, kind string, declared_rows bigint, received_at timestamp_ntz",
    "manifest_lines": "file_id bigint, line_no bigint, line_text string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def passenger_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the labelled and unlabelled passenger tables."""
    return table_path(data_dir, "train_passengers"), table_path(
        data_dir, "test_passengers"
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``. The explicit schema avoids a Spark job to infer it from Parquet footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled passengers used for training."""
    return read_table(spark, data_dir, "train_passengers")


def read_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled passengers to be scored."""
    return read_table(spark, data_dir, "test_passengers")


def read_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all passengers into one DataFrame. See ``union_train_test``."""
    return union_train_test(
        read_labelled(spark, data_dir), read_unlabelled(spark, data_dir)
    )


def read_manifest_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw manifest lines and the table of registered files."""
    return read_table(spark, data_dir, "manifest_lines"), read_table(
        spark, data_dir, "manifest_files"
    )


def load_validated_passengers(
    spark: SparkSession, train: Source, test: Source
) -> DataFrame:
    """Load and union the train and test inputs. Raise if either fails validation against the passenger schema."""
    labelled = LABELLED.load(spark, train)
    unlabelled = UNLABELLED.load(spark, test)
    LABELLED.check(labelled)
    UNLABELLED.check(unlabelled)
    return union_train_test(labelled, unlabelled)


def union_train_test(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Union both tables, recording each row's source in ``split``. Unlabelled passengers have a null label."""
    return union_with_tag({TRAIN: labelled, TEST: unlabelled}, SPLIT)


def get_training_rows(combined: DataFrame) -> DataFrame:
    return combined.filter(col(SPLIT) == TRAIN)


def get_scoring_rows(combined: DataFrame) -> DataFrame:
    return combined.filter(col(SPLIT) == TEST)


def combined_sort_key() -> Column:
    """Return a numeric sort key: training rows first, then by id. Unlike a struct, it supports hash aggregation."""
    return when(col(SPLIT) == TRAIN, Decimal(0)).otherwise(Decimal(2**64)) + col(ID)


def format_predictions(scored: DataFrame, prediction_col: str) -> DataFrame:
    """Select the id and the integer prediction as ``PassengerId`` and ``Survived``."""
    return LABELLED.with_headers(
        scored.select(ID, col(prediction_col).cast("int").alias(LABEL))
    )
