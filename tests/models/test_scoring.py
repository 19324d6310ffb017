"""Tests for scoring rows with tree ensembles."""

from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, repeat, sha2, timestamp_seconds, when

from tabflow.models.forest import Forest
from tabflow.models.trees import ensemble, ranked
from tabflow.models.trees.ranked import Ranked
from tabflow.models.trees.rules import LEAF, Tree
from tabflow.session import session_settings
from tests.models.brute_force import collect_predictions
from tests.support import physical_plan


@pytest.fixture(scope="module", params=[400, None], ids=["with trunks", "without"])
def forest(request, task, table):
    return Forest(trees=4, task_rows=request.param, **task).fit(table)


def generate_random_tree(rng: np.random.Generator, depth: int) -> Tree:
    levels = [np.array([0 if depth else LEAF])]
    for level in range(1, depth + 1):
        size = 2 * np.count_nonzero(levels[-1] != LEAF)
        is_split = (level < depth) & (
            (rng.random(size) < 0.55) | (np.arange(size) == 0)
        )
        levels.append(np.where(is_split, rng.integers(0, 12, size), LEAF))
    feature = np.concatenate(levels)
    return Tree(
        feature,
        np.where(
            feature == LEAF, rng.random(len(feature)), rng.integers(-5, 6, len(feature))
        ),
    )


@pytest.mark.parametrize("depth", [0, 1, 5, 14])
def test_rank_encoded_vectors_reach_same_leaves_as_raw_vectors(monkeypatch, depth):
    monkeypatch.setattr(ranked, "STRIDE", 700)
    rng = np.random.default_rng(depth)
    x = np.tile(rng.integers(-4, 5, (2000, 12)) * 1.0, (2, 1))
    tree = generate_random_tree(rng, depth)
    vectors, inverse_indices = Ranked.from_bytes(Ranked.of(x).to_bytes()).distinct()
    assert len(vectors) == 2000 and np.array_equal(
        vectors.through(tree)[inverse_indices], tree.values(x)
    )


def test_stored_forest_scores_rows_without_join(forest, table, request, monkeypatch):
    extra_cols = {
        "note": when(col("flag") == 1, "x"),
        "list": array("weak"),
        "at": timestamp_seconds("weak"),
    }
    df = table.union(table).withColumns(extra_cols)
    expected = sorted(forest.transform(df).collect())
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(ensemble, "BYTES_PER_PACK", 2000)
    scored_df = forest.transform(df)
    assert (
        "Join" not in physical_plan(scored_df)
        and sorted(scored_df.collect()) == expected
    )
    assert forest.transform(df.filter("id < 0")).collect() == []


def test_predictions_unchanged_when_trees_exceed_task_size_limit(
    forest, table, sample, request, monkeypatch
):
    expected = collect_predictions(forest, table, sample)
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(ensemble, "TREE_BYTES_PER_TASK", 1)
    monkeypatch.setattr(ensemble, "ROWS_PER_SLICE", 40)
    assert np.array_equal(collect_predictions(forest, table, sample), expected)


def test_multi_pack_forest_is_not_collected_to_driver(
    forest, table, sample, monkeypatch
):
    expected = collect_predictions(forest, table, sample)
    monkeypatch.setattr(ensemble, "BYTES_PER_PACK", 2000)
    monkeypatch.setattr(
        ensemble.Ensemble,
        "broadcast",
        lambda _: pytest.fail("The trees were collected"),
    )
    assert np.array_equal(collect_predictions(forest, table, sample), expected)


def test_large_trees_score_distinct_vectors_instead_of_row_slices(
    forest, table, request, monkeypatch
):
    df = table.union(table).union(table.withColumn("strong", -col("strong") / 3))
    expected = sorted(forest.transform(df).collect())
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(ensemble, "SMALL_TREE_NODES", 10)
    monkeypatch.setattr(ensemble, "VECTORS_PER_TASK", 700)
    monkeypatch.setattr(
        ensemble.Ensemble,
        "_with_sum_by_slices",
        lambda *_: pytest.fail("Trees were read per slice"),
    )
    assert sorted(forest.transform(df).collect()) == expected
    assert forest.transform(df.filter("id < 0")).collect() == []


def test_saving_large_trees_writes_bounded_row_groups(spark, tmp_path):
    # Use synthetic bytes in place of serialized tree nodes.
    nodes = (
        repeat(sha2(col("id").cast("string"), 256), 2**14).cast("binary").alias("nodes")
    )
    trees = ensemble.Ensemble(spark.range(0, 24, 1, 1).select(nodes), 24, 1, 1, 1)
    small_row_group_conf = {
        "parquet.block.size": str(2**22),
        "spark.sql.parquet.compression.codec": "none",
    }
    with session_settings(spark, small_row_group_conf):
        trees.save(str(tmp_path / "model"))
    (metadata,) = map(
        pq.read_metadata, (tmp_path / "model" / "parts").glob("*.parquet")
    )
    row_group_sizes = [
        metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)
    ]
    assert sum(row_group_sizes) == 24 and max(row_group_sizes) <= 8


def test_large_table_vectors_are_deduplicated_before_scoring(
    forest, table, monkeypatch
):
    df = table.union(table).union(table)
    expected = sorted(forest.transform(df).collect())
    for name, value in {
        "BYTES_PER_PACK": 2000,
        "FEW_ROWS": 2000,
        "FEW_LEVELS": 10,
    }.items():
        monkeypatch.setattr(ensemble, name, value)
    with patch.object(
        type(df), "crossJoin", autospec=True, side_effect=type(df).crossJoin
    ) as cross_join_spy:
        assert sorted(forest.transform(df).collect()) == expected
    num_scored = sum(
        len(Ranked.from_bytes(row.vectors))
        for row in cross_join_spy.call_args.args[1].collect()
    )
    assert num_scored == table.select(forest.features).distinct().count()
