"""Many-to-one lookup join, used by every operator that enriches rows with per-key values."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tabflow.functions.categories import map_values
from tabflow.functions.numeric import quoted, row_sum
from tabflow.workspace import materialize

BROADCAST_BYTES_CONF_KEY = "spark.tabflow.broadcastBytes"
BROADCAST_BYTES = 128 * 2**20
# Broadcast data is copied several times in transit, and multiple broadcasts may run concurrently.
HEAP_PER_BROADCAST_BYTE = 64
MAX_HOT_KEYS = 1000
# Salted keys hash to arbitrary tasks, so salt buckets are sized for this many to fill an average task.
SALTS_PER_TASK = 8
MIN_ROWS_PER_SALT = 50

_KEY_HASH_COLUMN = "_key_hash"
_SALT_COLUMN = "_salt"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row of ``df`` when stored in a hash table."""

    def estimate_field_bytes(field: StructField) -> Column:
        value = col(quoted(field.name))
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            return 16 + 4 * coalesce(octet_length(value.cast("string")), lit(0))
        if isinstance(field.dataType, (StringType, BinaryType)):
            return 16 + coalesce(octet_length(value), lit(0))
        return lit(8)

    return row_sum(lit(32).cast("bigint"), *map(estimate_field_bytes, df.schema.fields))


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of ``df`` when stored in a hash table."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast table or model. The default is lower on a small heap."""
    max_heap_bytes = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return int(
        spark.conf.get(
            BROADCAST_BYTES_CONF_KEY,
            str(min(BROADCAST_BYTES, max_heap_bytes // HEAP_PER_BROADCAST_BYTE)),
        )
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    lookup_bytes: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per join key. Unmatched rows get nulls.

    The lookup table is materialized and measured, unless the caller has persisted it and passes ``lookup_bytes``. It
    is broadcast if it fits within ``get_broadcast_threshold``. Otherwise both sides are shuffled, and hot keys are
    salted to mitigate skew. Detecting hot keys requires a scan of ``df``; when chaining lookups, pass the original
    DataFrame as ``keys_from`` so that this scan does not recompute the upstream joins.
    """
    if lookup_bytes is None:
        lookup_df = materialize(lookup_df)
        lookup_bytes = estimate_table_bytes(lookup_df)
    if lookup_bytes <= get_broadcast_threshold(df.sparkSession):
        joined_df = df.join(broadcast(lookup_df), key, "left")
    else:
        joined_df = _salted_join(
            df,
            lookup_df,
            key,
            _get_hot_key_salt_counts(df if keys_from is None else keys_from, key),
        )
    return joined_df.select(
        *map(quoted, df.columns),
        *(quoted(name) for name in lookup_df.columns if name != key),
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_counts: dict[int, int]
) -> DataFrame:
    """Join on the key and a salt. Hot keys are salted by partition ID, and their lookup rows replicated per salt.

    Partition IDs are stable across task retries, so this salt is deterministic, unlike a random one.
    """
    key_hash = xxhash64(key)
    num_salts = (
        when(key_hash.isin(*salt_counts), map_values(key_hash, salt_counts)).otherwise(
            1
        )
        if salt_counts
        else lit(1)
    )
    salted_df = df.withColumn(_SALT_COLUMN, spark_partition_id() % num_salts)
    # Force a sort-merge join, since Spark may underestimate the lookup table's size and broadcast it anyway.
    salted_lookup_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    ).hint("merge")
    return salted_df.join(salted_lookup_df, [key, _SALT_COLUMN], "left")


def _get_hot_key_salt_counts(df: DataFrame, key: str) -> dict[int, int]:
    """Map the hash of each hot key, including null, to its salt count. Frequencies come from a single-pass sketch."""
    top_k_expr = expr(
        f"approx_top_k({_KEY_HASH_COLUMN}, {MAX_HOT_KEYS}, {8 * MAX_HOT_KEYS})"
    )
    total_rows, key_counts = (
        df.select(xxhash64(key).alias(_KEY_HASH_COLUMN))
        .agg(F.count("*"), top_k_expr)
        .first()
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(total_rows / num_partitions / SALTS_PER_TASK, MIN_ROWS_PER_SALT)
    return {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in key_counts
        if count > rows_per_salt
    }
