"""Row-level passenger features. Each query is a single projection over the scan, with no shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tabflow.functions.categories import is_distinct_from
from tabflow.operators.ordering import preview
from tabflow.operators.relational import cast_columns, keep_columns, rename_columns
from tabflow.passengers import row_features as row
from tabflow.passengers.tables import ID, LABEL, ROW_KEY, read_combined, read_labelled


def name_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the surname, full title, single-word title and length of each name."""
    return _select_passenger_features(
        spark,
        data_dir,
        *row.build_feature_columns(
            row.surname, row.title, row.title_word, row.name_length
        )
    )


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title to one of six social groups and an integer code; both are null for unmapped titles."""
    return _select_passenger_features(
        spark, data_dir, *row.build_feature_columns(row.title_group, row.title_code)
    )


def ticket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each ticket's issuer prefix and, for purely numeric tickets, the ticket number."""
    return _select_passenger_features(
        spark,
        data_dir,
        *row.build_feature_columns(row.ticket_prefix, row.ticket_number)
    )


def cabin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the deck, number parity (side of the ship) and presence flags from the mostly null cabin column."""
    return _select_passenger_features(
        spark,
        data_dir,
        *row.build_feature_columns(
            row.deck, row.cabin_parity, row.has_cabin, row.cabin_known
        )
    )


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's family size, along with its label, code and band."""
    features = row.build_feature_columns(
        row.family_size, row.family_label, row.family_code, row.family_band
    )
    return _select_passenger_features(spark, data_dir, *features)


def person_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each passenger as a child, adult woman or adult man, and flag those travelling with family."""
    features = [
        *row.build_feature_columns(row.person_type),
        *row.person_indicators(),
        *row.build_feature_columns(row.with_family),
    ]
    return _select_passenger_features(spark, data_dir, *features)


def filter_passengers(
    spark: SparkSession, data_dir: str, first: int | None = None
) -> DataFrame:
    """Return labelled women and children travelling with family whose port of embarkation is null or not S.

    If ``first`` is set, return a preview limited to that many rows, ordered by id.
    """
    is_woman_or_child = (col("age") < row.ADULT_AGE) | (col("sex") == "female")
    condition = (
        is_woman_or_child & row.has_family() & is_distinct_from(col("embarked"), "S")
    )
    filtered_df = keep_columns(
        read_labelled(spark, data_dir).filter(condition),
        [ID, LABEL, "sex", "embarked", "age"],
    )
    result = rename_columns(
        cast_columns(filtered_df, {"age": "bigint"}),
        {"embarked": "port", "age": "whole_age"},
    )
    return result if first is None else preview(result, ID, first)


def _select_passenger_features(
    spark: SparkSession, data_dir: str, *features: Column
) -> DataFrame:
    return read_combined(spark, data_dir).select(*ROW_KEY, *features)
