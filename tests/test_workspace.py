from pathlib import Path
from unittest.mock import Mock

import pytest

from tabflow import workspace
from tests.support import physical_plan


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_checkpoints_and_temp_paths_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5
    assert Path(workspace.new_temp_path(spark, "x")).parent == checkpoint_dir
    assert workspace.new_temp_path(spark, "x") != workspace.new_temp_path(spark, "x")


def test_stored_table_is_read_from_checkpoint_dir_with_column_pruning(spark):
    stored_df = workspace.store(spark.range(5).selectExpr("id", "string(id) AS text"))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stored_df.inputFiles()
    )
    assert "ReadSchema: struct<id:bigint>" in physical_plan(stored_df.select("id"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session_without_shared_folder(master))


def test_local_session_defaults_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(workspace.tempfile, "tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    checkpoint_dir = workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_working_copy_is_unpersisted_on_error(spark):
    with pytest.raises(ZeroDivisionError), workspace.working_copy(
        spark.range(5, numPartitions=1)
    ) as df:
        assert df.is_cached
        assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
        raise ZeroDivisionError
    assert not df.is_cached


def test_map_concurrently_preserves_input_order(spark):
    assert workspace.map_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 2, 1]
    ) == [30, 2, 1]
