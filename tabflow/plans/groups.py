"""Ticket and surname group aggregates, with in-sample, leave-one-out and out-of-fold outcome flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabflow.operators.splitting import FOLD, with_folds
from tabflow.passengers.group_features import (
    OUTCOME_FLAGS,
    flags_without,
    group_table,
    with_flag_sources,
    with_group_columns,
)
from tabflow.passengers.tables import (
    ID,
    ROW_KEY,
    SPLIT,
    TRAIN,
    read_combined,
    read_labelled,
)


def ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket group's size, size bin, code and outcome flags (a woman died, a man survived)."""
    return group_table(with_group_columns(read_combined(spark, data_dir)), "ticket")


def surname_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same aggregates as ``ticket_groups``, grouped by surname."""
    return group_table(with_group_columns(read_combined(spark, data_dir)), "surname")


def group_flags_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group outcome flags for each passenger, excluding their own label to avoid target leakage."""
    train_id = when(col(SPLIT) == TRAIN, col(ID))
    passengers = with_flag_sources(
        with_group_columns(read_combined(spark, data_dir)), train_id
    )
    return passengers.withColumns(flags_without(train_id)).select(
        *ROW_KEY, *OUTCOME_FLAGS
    )


def group_flags_out_of_fold(
    spark: SparkSession, data_dir: str, num_folds: int = 3
) -> DataFrame:
    """Compute out-of-fold outcome flags for each labelled passenger to avoid target leakage in cross-validation."""
    passengers = with_group_columns(
        with_folds(read_labelled(spark, data_dir), ID, num_folds)
    )
    flagged = with_flag_sources(passengers, col(FOLD)).withColumns(
        flags_without(col(FOLD))
    )
    return flagged.select(ID, FOLD, *OUTCOME_FLAGS)
