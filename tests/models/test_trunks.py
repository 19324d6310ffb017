"""Tests for distributed tree training when the cells do not fit in a single task."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from tabflow.models.forest import Forest
from tabflow.models.trees import blocks, growth, trunk
from tabflow.models.trees.ranked import Ranked
from tests.models.brute_force import collect_predictions


def test_finds_best_split_of_long_tailed_feature_in_two_passes(spark, monkeypatch):
    monkeypatch.setattr(trunk, "MAX_PARTS", 16)
    df = spark.range(200).select(
        "id", F.pow(2, "id").alias("value"), (col("id") > 30).cast("int").alias("label")
    )
    stump = Forest(
        features=["value"],
        label="label",
        row_id="id",
        trees=1,
        max_depth=1,
        bootstrap=False,
        task_rows=1,
    )
    with patch.object(
        type(df), "toArrow", autospec=True, side_effect=type(df).toArrow
    ) as to_arrow_spy:
        model = stump.fit(df)
    # Two calls search for the split; the other two collect the leaf sums and the model size.
    assert (
        to_arrow_spy.call_count == 4
        and model.transform(df).filter("estimate != label").isEmpty()
    )


def test_block_size_is_bounded_when_values_are_skewed(spark, monkeypatch):
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 200)
    value = when(col("id") % 2 == 0, 7.0).otherwise(col("id"))
    blocks_df = blocks.BlockStore(
        spark.range(6000).select("id", array(value).alias("x")), 1, 16
    ).all()
    sizes = [len(Ranked.from_bytes(block.vectors)) for block in blocks_df.collect()]
    assert sum(sizes) == 6000 and max(sizes) <= 600


def test_shallow_forest_does_not_shuffle_cells_per_tree(
    task, table, sample, monkeypatch
):
    forest = Forest(trees=8, max_depth=3, split_features="all", **task).with_settings(
        label="amount"
    )
    single_task_models = forest.fit_folds(table, [0, -1])
    monkeypatch.setattr(trunk, "MAX_PARTS", 16)
    monkeypatch.setattr(trunk, "ENTRIES_PER_PASS", 1500)
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 250)
    monkeypatch.setattr(
        growth, "by_number", lambda *_: pytest.fail("Cells were shuffled for each tree")
    )
    for expected, model in zip(
        single_task_models,
        forest.with_settings(task_rows=500).fit_folds(table, [0, -1]),
    ):
        assert np.array_equal(
            collect_predictions(model, table, sample),
            collect_predictions(expected, table, sample),
        )
        assert model.importances() == pytest.approx(expected.importances())


@pytest.mark.parametrize(
    "settings",
    [{}, {"bootstrap": False, "random_thresholds": True}],
    ids=["forest", "extra"],
)
def test_cells_for_deep_trees_are_shuffled_in_batches(task, table, sample, settings):
    forest = Forest(trees=3, split_features="all", **settings, **task).with_settings(
        label="amount"
    )
    with patch.object(
        type(table),
        "repartitionById",
        autospec=True,
        side_effect=type(table).repartitionById,
    ) as spy:
        distributed_models = forest.with_settings(task_rows=350).fit_folds(
            table, [0, -1]
        )
    assert spy.call_args.args[0].columns == ["bundle", "parcel"]
    for model, expected in zip(distributed_models, forest.fit_folds(table, [0, -1])):
        assert np.array_equal(
            collect_predictions(model, table, sample),
            collect_predictions(expected, table, sample),
        )
