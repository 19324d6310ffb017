"""Trees over cells that one task holds."""

import math

import numpy as np
import pytest

from tabflow import segments
from tabflow.models import parcels
from tabflow.models.forest import Forest
from tabflow.models.trees import branches, cuts, growth, points
from tabflow.models.trees.ranked import Ranked
from tabflow.models.trees.rules import Root, SplitRules
from tests.models import brute_force
from tests.models.brute_force import collect_predictions


def grow_single_tree(
    x: np.ndarray, y: np.ndarray, depth: float, min_split: int
) -> branches.Branch:
    def weigh(cells, fold):
        ones = np.ones(len(cells["y"]))
        return lambda root: np.array(
            [ones * 2**20, cells["y"] * 2**20, ones * 2**20, ones]
        )

    held = points.InMemoryCells(Ranked.of(x), {"y": y}, weigh, -1)
    roots = Root.of_trees(0, -1, 1)
    rules = SplitRules(x.shape[1], x.shape[1], depth, min_split)
    return branches.grow_branches(held.vectors, roots, [held.points(roots[0])], rules)[
        0
    ]


@pytest.mark.parametrize(
    ("depth", "min_split"), [(math.inf, 2), (math.inf, 25), (7, 25)]
)
def test_a_tree_grown_in_small_portions_equals_the_greedy_tree(
    monkeypatch, depth, min_split
):
    for module, name in [
        (points, "POINTS_AT_ONCE"),
        (cuts, "POINTS_AT_ONCE"),
        (branches, "LINE_POINTS"),
    ]:
        monkeypatch.setattr(module, name, 50)
    chance = np.random.default_rng(1)
    kind = chance.integers(0, 3, 700)
    first = chance.integers(0, 200, 700)
    second = chance.integers(-40, 40, 700)
    x = np.column_stack([kind, first * (kind > 0) / 4, second * (kind < 2)])
    y = 3 * kind + chance.integers(0, 2**20, 700) / 2**20
    slow = brute_force.tree(x, y, np.ones(len(y)), depth, min_split)
    assert grow_single_tree(x, y, depth, min_split).tree().values(x) == pytest.approx(
        slow
    )


def test_points_stay_in_place_once_a_single_feature_varies(monkeypatch):
    moves, divide = [], branches._divided
    monkeypatch.setattr(
        branches, "_divided", lambda *args: moves.append(1) or divide(*args)
    )
    x = np.column_stack([np.arange(600) % 2, np.arange(600) / 8])
    y = 50 * x[:, 0] + np.random.default_rng(2).integers(0, 16, 600) / 16
    branch = grow_single_tree(x, y, math.inf, 2)
    assert (
        len(moves) == 1
        and branch.depth[-1] > 10
        and np.array_equal(branch.tree().values(x), y)
    )


def test_labels_and_folds_do_not_push_few_vectors_out_of_a_task(
    task, table, sample, monkeypatch
):
    forest = Forest(trees=3, **task).with_settings(
        features=["strong", "weak"], label="amount"
    )
    expected = forest.fit_folds(table, [0, -1])
    monkeypatch.setattr(
        growth,
        "grow_trunks",
        lambda *_: pytest.fail("Cells were shuffled for each tree"),
    )
    for model, same in zip(
        forest.with_settings(task_rows=405).fit_folds(table, [0, -1]), expected
    ):
        assert np.array_equal(
            collect_predictions(model, table, sample),
            collect_predictions(same, table, sample),
        )


def test_parcels_of_different_widths_lose_nothing():
    x = np.array([[1, 0.5], [255, 3], [256, 4], [-1, np.inf]])
    key = np.array([-(2**63), 1, 2, 2**63 - 1])
    packed = [
        parcels.pack(parcels.as_records({"x": x[half], "key": key[half]}))
        for half in (slice(2), slice(2, 4))
    ]
    columns = parcels.unpack(packed)
    assert np.array_equal(np.column_stack(columns["x"]), x) and np.array_equal(
        columns["key"], key
    )


def test_mixed_top_bits_are_those_of_the_whole_mix():
    keys = np.random.default_rng(3).integers(0, 2**64, 1000, np.uint64)
    assert np.array_equal(
        segments.mix64(keys) >> 33, segments.mix64_top_bits(keys.copy(), 31)
    )


def test_further_features_do_not_push_a_forest_out_of_its_task(
    task, table, monkeypatch
):
    monkeypatch.setattr("tabflow.models.learner.TASK_VALUES", 1000)
    monkeypatch.setattr("tabflow.models.forest.TASK_VECTORS", 1000)
    monkeypatch.setattr(
        growth,
        "grow_trunks",
        lambda *_: pytest.fail("Cells were shuffled for each tree"),
    )
    assert Forest(trees=3, **task).fit(table).ensemble.trees == 3
