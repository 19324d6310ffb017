from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5

from tabflow.sources import stored
from tabflow.sources.stored import AppendOnlyTable, KeyedTable, VersionedFolder
from tabflow.workspace import create_local_dataframe
from tests.support import physical_plan, collect_sorted_rows

SCHEMA = "key string, amount bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def batch(spark):
    return lambda *rows: create_local_dataframe(spark, rows, SCHEMA).coalesce(1)


def test_latest_ignores_uncommitted_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.latest()
    with folder.writing("run") as first_path:
        pass
    with pytest.raises(InterruptedError), folder.writing("run") as uncommitted_path:
        Path(uncommitted_path).mkdir()
        raise InterruptedError
    assert folder.latest() == first_path
    with folder.writing("run") as second_path:
        assert folder.latest() == first_path
    assert folder.latest() == second_path != uncommitted_path


def test_append_is_idempotent_per_batch_id(spark, tmp_path, batch):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_id in (1, 1, 10):
        table.append(batch(("a", batch_id)), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 10)]


def test_append_compacts_small_batches_and_stays_idempotent(spark, tmp_path, batch):
    for batch_id in (*range(8), 0, 7):
        table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, compact_every=3)
        table.append(batch(("a", batch_id), ("a", batch_id)), batch_id)
    assert collect_sorted_rows(table.read()) == sorted(
        [("a", batch_id) for batch_id in range(8)] * 2
    )
    assert len(table.read().inputFiles()) < 3


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path, batch):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, compact_every=2)
    table.append(batch(("a", 0)), 0)
    with pytest.raises(InterruptedError), table.folder.writing(
        f"{stored.DELTA_PREFIX}1"
    ) as uncommitted_path:
        table.read().write.parquet(uncommitted_path)
        raise InterruptedError
    table.append(batch(("a", 1)), 1)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_large_appended_batches_are_never_rewritten(
    spark, tmp_path, batch, monkeypatch
):
    monkeypatch.setattr(stored, "SETTLED_BYTES", 100)
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, compact_every=2)
    for batch_id in range(3):
        table.append(batch(("a", batch_id)), batch_id)
    assert len(list(tmp_path.iterdir())) == len(table.read().inputFiles()) == 3


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_compaction_does_not_change_results(spark, tmp_path, batch, compact_every):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], add_up, compact_every)
    table.replace(batch(("a", 100), ("kept", 7)))
    for batch_id in (0, 1, 1, 2):
        table.upsert(batch(("a", 1), ("a", 1), (f"new {batch_id // 2}", 5)), batch_id)
    assert collect_sorted_rows(table.read()) == [
        ("a", 106),
        ("kept", 7),
        ("new 0", 10),
        ("new 1", 5),
    ]
    assert collect_sorted_rows(
        table.read_keys(batch(("a", 0), ("a", 0), ("absent", 0)))
    ) == [("a", 106)]


def test_compacted_table_is_read_without_shuffle(spark, tmp_path, batch):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], add_up)
    table.upsert(batch(("a", 1)))
    table.compact()
    assert "Exchange" not in physical_plan(table.read())


def test_small_batches_avoid_full_table_rewrite_and_scan(spark, tmp_path, batch):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], add_up, compact_every=3)
    table.replace(
        spark.range(50_000).select(
            md5(col("id").cast("string")).alias("key"), lit(0).alias("amount")
        )
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        table.upsert(batch(("a", 1)), batch_id)
    assert (
        len(list(tmp_path.glob("*-snapshot"))) == 1
        and len(list(tmp_path.glob("*-since-*"))) == 2
    )
    assert table.read().agg(count("*"), F.sum("amount")).first() == (50_001, 6)

    matched_df = table.read_keys(batch(("a", 0)))
    assert collect_sorted_rows(matched_df) == [
        ("a", 6)
    ] and "EqualTo(key,a)" in physical_plan(matched_df)
