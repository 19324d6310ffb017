"""Tests that the production hyperparameters are the defaults and are applied during training."""

import inspect
from dataclasses import replace

import pytest

from tabflow.passengers import learners
from tabflow.passengers.learners import ModelHyperparams
from tabflow.passengers.tables import read_labelled
from tabflow.plans import feature_tables

FEATURES = ["fare", "pclass", "sibsp"]
# Each case is (learner, expected tree count, expected depth); a depth of None means unlimited.
PRESET_CASES = {
    "forest": (learners.random_forest(FEATURES), 500, 20),
    "extra trees": (learners.extra_trees(FEATURES), 500, 20),
    "boosted": (learners.boosted_trees(FEATURES).with_settings(bins=256), 500, 20),
    "weighted forest": (learners.weighted_forest(), 3000, None),
    "age forest": (learners.age_forest(), 2000, None),
    "age extra trees": (learners.age_extra_trees(), 200, None),
    "age booster": (learners.age_blend()["boosted"], 2000, 4),
    "shallow age forest": (learners.age_blend()["forest"], 200, 5),
}


@pytest.mark.parametrize("module", [feature_tables])
def test_jobs_default_to_production_hyperparams(module):
    for _, function in inspect.getmembers(module, inspect.isfunction):
        sizes_param = inspect.signature(function).parameters.get("sizes")
        assert sizes_param is None or sizes_param.default in (
            sizes_param.empty,
            ModelHyperparams(),
        )


@pytest.mark.parametrize("name", PRESET_CASES)
def test_preset_fits_expected_tree_count_and_depth(spark, small_dir, name):
    learner, num_trees, depth = PRESET_CASES[name]
    train_df = read_labelled(spark, small_dir).dropna(subset=["age", "fare"])
    ensemble = learner.with_settings(features=FEATURES).fit(train_df).ensemble
    assert ensemble.trees == num_trees and (
        ensemble.depth == depth if depth else ensemble.depth > 20
    )


def test_adaboost_fits_expected_stump_count(spark, small_dir):
    train_df = read_labelled(spark, small_dir).dropna(subset=["fare"])
    assert sum(learners.adaboost(FEATURES).fit(train_df).stump_counts) == 500
