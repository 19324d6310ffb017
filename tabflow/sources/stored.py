"""Crash-safe versioned storage: each write goes to a new numbered subdirectory and is committed by a marker file.

Data is never modified in place or deleted, so readers always see a committed version and partial writes are never
visible. Assumes a single writer at a time.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabflow.sources.files import FileSystem
from tabflow.workspace import create_local_dataframe

COMMIT_MARKER = "_COMMITTED"
SNAPSHOT = "snapshot"
# Label prefix for a compacted delta, followed by the number of the oldest version it includes.
DELTA_PREFIX = "since-"
# Lookups of up to this many keys are pushed down to the scan, so it can skip files and pages that cannot match.
MAX_PUSHDOWN_KEYS = 1000
# Append-only versions of at least this size are already efficient to read and are not compacted further.
SETTLED_BYTES = 2**27

_VERSION_NAME = re.compile(r"v(\d{8})-(.+)")


class Version(NamedTuple):
    number: int
    label: str
    path: str

    @property
    def since(self) -> int:
        """The number of the oldest version whose changes are included in this one."""
        return (
            int(self.label.removeprefix(DELTA_PREFIX))
            if self.label.startswith(DELTA_PREFIX)
            else self.number
        )


class VersionedFolder:
    """A directory with one subdirectory per version, named like ``v00000007-label``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, path)

    @contextmanager
    def writing(self, label: str) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        next_number = (
            max((version.number for version in self._attempts()), default=0) + 1
        )
        version_dir = f"{self.path}/v{next_number:08d}-{label}"
        yield version_dir
        self.files.write_text(f"{version_dir}/{COMMIT_MARKER}", "")

    def versions(
        self, predicate: Callable[[Version], bool] | None = None
    ) -> Iterator[Version]:
        """Iterate over committed versions, newest first, applying ``predicate`` before checking commit markers."""
        candidates = filter(predicate, reversed(self._attempts()))
        return (
            version
            for version in candidates
            if self.files.exists(f"{version.path}/{COMMIT_MARKER}")
        )

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.versions():
            return version.path
        raise FileNotFoundError(f"{self.path} has no complete version")

    def _attempts(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME.fullmatch, self.files.names(self.path))
        )
        return [
            Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        ]


class AppendOnlyTable:
    """An append-only Parquet table with size-tiered compaction.

    After ``compact_every`` consecutive small versions, the latest are compacted with older versions that are not much
    larger. This makes the number of files read scale with the table size rather than the number of batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, compact_every: int = 16
    ):
        self.folder = VersionedFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.compact_every = compact_every

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, skipping the write if ``batch_id`` is already committed so that replays are idempotent."""
        if batch_id is None:
            self._write(rows, "changes")
        elif not any(
            self.folder.versions(lambda version: version.label == f"batch-{batch_id}")
        ):
            self._write(rows, f"batch-{batch_id}")
        self._merge_newest()

    def read(self) -> DataFrame:
        return self._scan([version.path for version in self._current()])

    def _merge_newest(self) -> None:
        recent_versions = list(islice(self._current(), self.compact_every))
        if len(recent_versions) < max(self.compact_every, 2):
            return
        sizes = [self.folder.files.size(version.path) for version in recent_versions]
        if max(sizes) < SETTLED_BYTES:
            tier = recent_versions[: _count_versions_to_compact(sizes)]
            tier_df = self._scan([version.path for version in tier])
            self._write(tier_df.hint("rebalance"), f"{DELTA_PREFIX}{tier[-1].since}")

    def _current(self) -> Iterator[Version]:
        """Yield the active versions, newest first, skipping those superseded by a compaction or snapshot."""
        oldest_covered = math.inf
        for version in self.folder.versions(
            lambda version: version.number < oldest_covered
        ):
            yield version
            if version.label == SNAPSHOT:
                return
            oldest_covered = version.since

    def _write(self, rows: DataFrame, label: str) -> None:
        with self.folder.writing(label) as path:
            rows.select(*self.schema.names).to(self.schema).write.parquet(path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], self.schema)
        )


class KeyedTable(AppendOnlyTable):
    """A merge-on-read Parquet table with one row per key, stored as a snapshot plus subsequent deltas.

    ``merge`` reduces rows to one per key (e.g. the latest row or a sum) and must give the same result however the
    rows are split into partial merges. An upsert therefore writes only its own batch. After ``compact_every`` deltas,
    the latest are compacted with older versions that are not much larger, so each row is rewritten O(log n) times.
    Files are sorted by key so that lookups can skip most of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema, compact_every)
        self.keys = list(keys)
        self.merge = merge

    def exists(self) -> bool:
        return any(self.folder.versions())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        self._write(rows, SNAPSHOT)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows into the table. As in ``append``, passing ``batch_id`` makes the write idempotent."""
        self.append(self.merge(rows.select(*self.schema.names)), batch_id)

    def compact(self) -> None:
        """Compact pending deltas into a new snapshot that can be read without merging."""
        if self._current_paths()[1]:
            self.replace(self.read().repartitionByRange(*self.keys))

    def read(self) -> DataFrame:
        """Return the current rows. Snapshot rows are merged only if their key appears in a delta."""
        snapshot_paths, delta_paths = self._current_paths()
        snapshot_df = self._scan(snapshot_paths)
        delta_df = self._scan(delta_paths)
        if not delta_paths:
            return snapshot_df
        changed_keys = delta_df.select(*self.keys)
        merged_df = self.merge(
            delta_df.unionByName(snapshot_df.join(changed_keys, self.keys, "left_semi"))
        )
        return (
            snapshot_df.join(changed_keys, self.keys, "left_anti")
            .unionByName(merged_df)
            .select(*self.schema.names)
        )

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df``."""
        stored_df = self._scan([version.path for version in self._current()])
        keys_df = lookup_df.select(*self.keys).distinct()
        pushdown_keys = keys_df.limit(MAX_PUSHDOWN_KEYS + 1).toArrow()
        for name in self.keys if pushdown_keys.num_rows <= MAX_PUSHDOWN_KEYS else ():
            stored_df = stored_df.filter(
                col(name).isin(pushdown_keys[name].unique().to_pylist())
            )
        return self.merge(stored_df.join(keys_df, self.keys, "left_semi")).select(
            *self.schema.names
        )

    def _write(self, rows: DataFrame, label: str) -> None:
        super()._write(rows.sortWithinPartitions(*self.keys), label)

    def _merge_newest(self) -> None:
        active_versions = list(self._current())
        if (
            sum(version.label != SNAPSHOT for version in active_versions)
            < self.compact_every
        ):
            return
        tier = active_versions[
            : _count_versions_to_compact(
                [self.folder.files.size(version.path) for version in active_versions]
            )
        ]
        if tier == active_versions:
            self.compact()
        else:
            merged_df = self.merge(self._scan([version.path for version in tier]))
            self._write(merged_df, f"{DELTA_PREFIX}{tier[-1].since}")

    def _current_paths(self) -> tuple[list[str], list[str]]:
        """Return the active snapshot paths (at most one) and delta paths."""
        active_versions = list(self._current())
        delta_paths = [
            version.path for version in active_versions if version.label != SNAPSHOT
        ]
        return [
            version.path for version in active_versions[len(delta_paths) :]
        ], delta_paths


def _count_versions_to_compact(sizes: Sequence[int]) -> int:
    """Return the number of versions to compact, given their sizes from newest to oldest.

    After the first two, stop before any version that is more than twice the combined size of all newer ones.
    """
    return next(
        (
            count
            for count in range(2, len(sizes))
            if sizes[count] > 2 * sum(sizes[:count])
        ),
        len(sizes),
    )
