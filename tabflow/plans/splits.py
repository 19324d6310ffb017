"""Deterministic train/validation splits of the labelled passengers."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.functions.draws import bootstrap_counts
from tabflow.operators.splitting import with_folds, with_holdout
from tabflow.passengers.tables import ID, LABEL, read_labelled


def holdout_split(
    spark: SparkSession, data_dir: str, share: float = 0.3, seed: int = 0
) -> DataFrame:
    """Randomly assign an exact fraction (``share``) of the passengers to the holdout set."""
    return with_holdout(
        read_labelled(spark, data_dir).select(ID, LABEL), ID, share, seed
    )


def kfold_assign(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Assign contiguous cross-validation folds by ascending id."""
    return with_folds(read_labelled(spark, data_dir).select(ID), ID, folds)


def stratified_kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = 10
) -> DataFrame:
    """Assign folds stratified by label, so each fold preserves the overall survival rate."""
    return with_folds(
        read_labelled(spark, data_dir).select(ID, LABEL), ID, folds, stratify_by=LABEL
    )


def bootstrap_samples(
    spark: SparkSession,
    data_dir: str,
    samples: int = 20,
    fraction: float = 0.8,
    seed: int = 0,
) -> DataFrame:
    """Return each passenger's draw count in each bootstrap sample of the bagged logistic model."""
    return read_labelled(spark, data_dir).select(
        ID, bootstrap_counts(ID, samples, fraction, seed).alias("draws")
    )
