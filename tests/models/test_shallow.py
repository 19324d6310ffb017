"""Tests for shallow forests whose trees are trained jointly on cells sorted by one feature."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import array, col, when

from tabflow.models.forest import Forest
from tabflow.models.trees import growth, shallow, sweeps
from tabflow.models.trees.ranked import Ranked
from tabflow.session import session_settings
from tests.models.brute_force import collect_predictions

SETTINGS = {
    "all features": {"label": "amount", "split_features": "all", "max_depth": 5},
    "weighted classes": {"class_weights": [0.7, 0.3], "max_depth": 6, "seed": -5},
    "large cells": {"features": ["weak", "flag"], "max_depth": 4},
    "one feature": {"features": ["strong"], "max_depth": 2},
}


def collect_trees(model) -> list:
    return sorted(
        model.ensemble.parts.filter("bundle IS NOT NULL")
        .select("tree", "nodes", "depth", "gains")
        .collect()
    )


@pytest.fixture
def together(spark, monkeypatch):
    """Force joint training even on small inputs, and fail if any tree is trained independently.

    Blocks are made small enough that a single feature value can span several of them.
    """
    monkeypatch.setattr(shallow, "MIN_CELLS", 0)
    monkeypatch.setattr(sweeps, "CELLS_PER_BLOCK", 40)
    monkeypatch.setattr(sweeps, "PARTS_PER_CORE", 1)
    monkeypatch.setattr(
        growth.TreeGrower,
        "grow",
        lambda *_: pytest.fail("Each tree went over the cells by itself"),
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        yield


@pytest.mark.parametrize("name", SETTINGS)
def test_joint_training_matches_independent_training(
    task, table, sample, request, name
):
    forest = Forest(trees=6, **task).with_settings(**SETTINGS[name])
    independent_models = forest.fit_folds(table, [0, -1])
    request.getfixturevalue("together")
    for model, expected in zip(forest.fit_folds(table, [0, -1]), independent_models):
        assert collect_trees(model) == collect_trees(expected)
    assert np.array_equal(
        collect_predictions(model, table, sample),
        collect_predictions(expected, table, sample),
    )


def test_joint_training_handles_tree_batches_empty_samples_and_infinite_values(
    spark, request, monkeypatch
):
    df = spark.createDataFrame(
        [(1, -np.inf, 0), (2, 5.0, 1)], "id long, value double, label int"
    )
    forest = Forest(
        features=["value"], label="label", row_id="id", trees=40, max_depth=1
    )
    expected = collect_trees(forest.fit(df))
    request.getfixturevalue("together")
    monkeypatch.setattr(
        shallow, "ENTRIES_PER_LEVEL", 25 * spark.sparkContext.defaultParallelism
    )
    assert len(expected) < 40 and collect_trees(forest.fit(df)) == expected


def test_histograms_are_built_for_one_child_per_split_and_skip_leaves(
    task, table, together
):
    patcher = patch.object(
        sweeps.SortedCells,
        "histograms",
        autospec=True,
        side_effect=sweeps.SortedCells.histograms,
    )
    with patcher as histograms_spy:
        Forest(trees=8, max_depth=3, split_features="all", **task).with_settings(
            label="amount"
        ).fit(table)
    assert [len(call.args[1].tree) for call in histograms_spy.call_args_list] == [
        8,
        8,
        16,
    ]


def test_frequent_value_does_not_skew_blocks_or_partitions(spark, together):
    value = when(col("id") % 4 > 0, 7.0).otherwise(col("id"))
    cells = sweeps.SortedCells(
        spark.range(4000).select("id", array(value).alias("x")), 4000, 0, {}, None
    )
    part_ids, sizes = zip(
        *(
            (block.part, len(Ranked.from_bytes(block.vectors)))
            for block in cells._blocks.collect()
        )
    )
    assert (
        sum(sizes) == 4000
        and max(sizes) <= 40
        and np.bincount(part_ids, sizes).max() < 2 * 4000 / cells.parts
    )
