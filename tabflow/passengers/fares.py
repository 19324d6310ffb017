"""Derive per-passenger fares from the raw fare, which is the total price of the ticket."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, concat, lit, when

from tabflow.functions.categories import ordinal_code
from tabflow.functions.numeric import exceeds
from tabflow.operators.groups import with_group_aggregates, with_member_share
from tabflow.operators.imputation import GroupMeanImputer
from tabflow.passengers.tables import CLASSES
from tabflow.workspace import store

# Typical third-class fare for one passenger, used by jobs that impute missing fares with a constant.
DEFAULT_FARE = 8.05
CLASS_BANDS = [
    f"Pclass{pclass}_{band}" for pclass in CLASSES for band in ("Low", "High")
]


def with_imputed_fare(passengers_df: DataFrame) -> DataFrame:
    """Impute missing fares with the mean fare of the passenger's class."""
    return (
        GroupMeanImputer("fare", "pclass").fit(passengers_df).transform(passengers_df)
    )


def with_fare_share(passengers_df: DataFrame) -> DataFrame:
    """Impute fares, then add ``holders`` (passengers per ticket) and ``fare_share`` (fare per passenger)."""
    return with_member_share(
        with_imputed_fare(passengers_df), "ticket", "fare", "holders", "fare_share"
    )


def materialize_fare_shares(passengers_df: DataFrame, *columns: str) -> DataFrame:
    """Persist ``columns`` and ``fare_share`` so that downstream passes do not recompute the join on ticket."""
    return store(with_fare_share(passengers_df).select(*columns, "fare_share"))


def with_class_band(fare_shares_df: DataFrame) -> DataFrame:
    """Add the ``class_mean`` of ``fare_share``, and encode whether a row exceeds it in ``class_band`` and ``band_code``."""
    with_means_df = with_group_aggregates(
        fare_shares_df, "pclass", avg("fare_share").alias("class_mean")
    )
    suffix = when(exceeds(col("fare_share"), col("class_mean")), "_High").otherwise(
        "_Low"
    )
    has_band = col("fare_share").isNotNull() & col("pclass").isin(*CLASSES)
    banded_df = with_means_df.withColumn(
        "class_band", when(has_band, concat(lit("Pclass"), "pclass", suffix))
    )
    return banded_df.withColumn(
        "band_code", ordinal_code(col("class_band"), CLASS_BANDS)
    )
