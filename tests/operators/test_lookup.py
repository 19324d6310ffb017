import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from tabflow.operators.lookup import (
    BROADCAST_BYTES_CONF_KEY,
    lookup_join,
    estimate_table_bytes,
)
from tabflow.session import session_settings
from tests.support import assert_same_rows, physical_plan

NUM_ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one join key and a third have a null key."""
    key = when(col("id") % 3 == 0, "0").when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    return spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


@pytest.fixture
def side(spark):
    return spark.range(0, NUM_ROWS, 2).select(
        col("id").cast("string").alias("key"), (-col("id")).alias("found")
    )


def test_small_lookup_table_is_broadcast(rows, side):
    joined_df = lookup_join(rows, side, "key")
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert_same_rows(
        joined_df, rows.join(side, "key", "left").select("id", "key", "found")
    )


def test_large_lookup_join_matches_left_join_without_partition_skew(
    rows, side, as_if_large
):
    joined_df = lookup_join(rows, side, "key")
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(
        joined_df, rows.join(side, "key", "left").select("id", "key", "found")
    )
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < NUM_ROWS / 3


def test_broadcast_threshold_uses_bytes_not_row_count(spark, rows):
    wide_df = spark.range(10).select(
        col("id").cast("string").alias("key"), repeat(lit("é"), 50_000).alias("text")
    )
    assert estimate_table_bytes(wide_df) > 1_000_000
    with session_settings(spark, {BROADCAST_BYTES_CONF_KEY: "1000000"}):
        assert "Broadcast" not in physical_plan(lookup_join(rows, wide_df, "key"))
