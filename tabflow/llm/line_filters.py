"""Sharded cuckoo filters over binary keys. Keys are shuffled to their shard's filter to avoid broadcasting all filters."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from tabflow.llm.corpus import materialize
from tabflow.llm.cuckoo import CuckooFilter, FilterFullError

# Maximum number of keys that one task inserts, deletes or looks up at once.
KEYS_PER_SHARD = 1_000_000

_SCHEMA = "shard int, buckets binary"


@dataclass(frozen=True)
class ShardedFilters:
    """Cuckoo filters for keys hash-partitioned into ``shards``. ``table`` has one row per shard that has held a key."""

    table: DataFrame
    shards: int

    @classmethod
    def of(cls, keys: DataFrame, shard_keys: int = KEYS_PER_SHARD) -> "ShardedFilters":
        """Build filters from a DataFrame of distinct ``key`` values, with shards initially at most half full."""
        shuffle_partitions = int(
            keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_shards = max(
            4 * shuffle_partitions, math.ceil(2 * keys.count() / shard_keys)
        )
        return cls(
            materialize(
                _assign_shards(keys, num_shards)
                .groupBy("shard")
                .applyInArrow(_build_filter, _SCHEMA)
            ),
            num_shards,
        )

    def changed(
        self, changes: DataFrame, keys: DataFrame, shard_keys: int = KEYS_PER_SHARD
    ) -> "ShardedFilters":
        """Return updated filters, inserting each ``key`` in ``changes`` where ``added`` is true and deleting the rest.

        ``keys`` must be the full key set after the changes. It is used to rebuild any filter that overflows, or all
        filters when more shards are needed.
        """
        if keys.count() > self.shards * shard_keys:
            return self.of(keys, shard_keys)
        cogrouped = (
            _assign_shards(changes, self.shards, "added")
            .groupBy("shard")
            .cogroup(self.table.groupBy("shard"))
        )
        filters = materialize(cogrouped.applyInArrow(_update_filter, _SCHEMA))
        overflowed_shards = filters.filter("buckets IS NULL")
        if not overflowed_shards.isEmpty():
            rebuild_keys = _assign_shards(keys, self.shards).join(
                overflowed_shards, "shard", "left_semi"
            )
            filters = materialize(
                filters.dropna().unionByName(
                    rebuild_keys.groupBy("shard").applyInArrow(_build_filter, _SCHEMA)
                )
            )
        return ShardedFilters(filters, self.shards)

    def candidates(
        self, keys: DataFrame, shard_keys: int = KEYS_PER_SHARD
    ) -> DataFrame:
        """Return the distinct ``key`` values that pass the filters, with no false negatives and rare false positives."""
        num_salts = max(1, math.ceil(keys.count() / (self.shards * shard_keys)))
        salt = pmod(xxhash64("key"), lit(num_salts)).cast("int").alias("part")
        probes = _assign_shards(keys.select("key").distinct(), self.shards, "key", salt)
        filters = self.table.withColumn(
            "part", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        cogrouped = probes.groupBy("shard", "part").cogroup(
            filters.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(_probe_filter, "key binary")


def _assign_shards(
    keys: DataFrame, num_shards: int, *extra_cols: Column | str
) -> DataFrame:
    return keys.select(
        pmod(F.hash("key"), lit(num_shards)).alias("shard"),
        xxhash64("key").alias("hash"),
        *extra_cols,
    )


def _row(shard: pa.Scalar, buckets: bytes | None) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array([shard], pa.int32()),
            "buckets": pa.array([buckets], pa.binary()),
        }
    )


def _build_filter(group: tuple[pa.Scalar, ...], keys: pa.Table) -> pa.Table:
    return _row(group[0], CuckooFilter.of(keys["hash"].sort().to_numpy()).to_bytes())


def _update_filter(
    group: tuple[pa.Scalar, ...], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply ``changes`` to a shard's filter. Return null ``buckets`` if the filter is missing or overflows."""
    if not stored.num_rows:
        return _row(group[0], None)
    hashes = changes["hash"].to_numpy()
    is_insert = changes["added"].to_numpy()
    cuckoo_filter = CuckooFilter.from_bytes(stored["buckets"][0].as_py())
    cuckoo_filter.delete(hashes[~is_insert])
    try:
        cuckoo_filter.insert(hashes[is_insert])
    except FilterFullError:
        return _row(group[0], None)
    return _row(group[0], cuckoo_filter.to_bytes())


def _probe_filter(probes: pa.Table, stored: pa.Table) -> pa.Table:
    keys = probes.select(["key"])
    if not stored.num_rows:
        return keys.slice(0, 0)
    return keys.filter(
        CuckooFilter.from_bytes(stored["buckets"][0].as_py()).contains(
            probes["hash"].to_numpy()
        )
    )
