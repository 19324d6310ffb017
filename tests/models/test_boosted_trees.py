from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tabflow.models import boosting
from tabflow.models.boosting import GradientBoosting
from tabflow.models.trees.binned import BinnedVectors
from tabflow.models.trees.rules import SplitRules
from tabflow.operators.lookup import BROADCAST_BYTES_CONF_KEY
from tabflow.session import session_settings
from tests.models import brute_force
from tests.models.brute_force import collect_predictions

LABEL_COLUMN_BY_LOSS = {"squared": "amount", "logistic": "label"}


@pytest.fixture(params=LABEL_COLUMN_BY_LOSS)
def booster(request, task):
    """Return a gradient boosting learner with enough bins to make binning lossless."""
    learner = GradientBoosting(
        loss=request.param, rounds=8, learning_rate=0.3, max_depth=2, bins=400, **task
    )
    return learner.with_settings(label=LABEL_COLUMN_BY_LOSS[request.param])


def test_staged_predictions_and_losses_match_brute_force(booster, table, sample):
    model = booster.fit(table)
    y = sample[booster.label].to_numpy()
    is_logistic = booster.loss == "logistic"
    staged_predictions = brute_force.boosting(
        sample[booster.features].to_numpy(), y, 8, 0.3, 2, is_logistic
    )
    assert (model.ensemble.trees, model.ensemble.depth) == (8, 2)
    assert collect_predictions(model, table, sample) == pytest.approx(
        staged_predictions[8]
    )
    assert collect_predictions(model.after(3), table, sample) == pytest.approx(
        staged_predictions[3]
    )
    losses = [
        -np.log(np.where(y, y_pred, 1 - y_pred)) if is_logistic else (y - y_pred) ** 2
        for y_pred in staged_predictions
    ]
    assert model.losses(table, booster.label) == pytest.approx(np.mean(losses, axis=1))


def test_near_zero_learning_rate_predicts_label_mean(booster, table, sample):
    model = booster.with_settings(learning_rate=1e-9).fit(table)
    assert collect_predictions(model, table, sample) == pytest.approx(
        sample[booster.label].mean(), abs=1e-6
    )


def test_distributed_training_matches_single_task_training(
    booster, table, sample, request
):
    learner = booster.with_settings(rounds=2, split_features=3, bins=32)
    (single_task_model,) = learner.fit_folds(table, [1])
    expected = collect_predictions(single_task_model, table, sample)
    expected_losses = single_task_model.losses(table, booster.label)
    request.getfixturevalue("as_if_large")
    (distributed_model,) = learner.with_settings(task_rows=300).fit_folds(table, [1])
    assert np.array_equal(
        collect_predictions(distributed_model, table, sample), expected
    )
    assert distributed_model.losses(table, booster.label) == pytest.approx(
        expected_losses
    )


def test_learning_rate_grid_matches_separate_fits(booster, table, sample):
    grid_model = booster.fit_grid(
        table, [0, 1, 2], [{"learning_rate": 0.1}, {"learning_rate": 0.9}]
    )[1][2]
    (separate_model,) = booster.with_settings(learning_rate=0.9).fit_folds(table, [2])
    assert np.array_equal(
        collect_predictions(grid_model, table, sample),
        collect_predictions(separate_model, table, sample),
    )


def test_bin_count_limits_distinct_predictions(booster, table, sample):
    model = booster.with_settings(features=["strong"], bins=4).fit(table)
    assert 2 < len(set(collect_predictions(model, table, sample))) <= 4


@pytest.mark.parametrize(
    "broadcast_bytes", ["170", "-1"], ids=["two trees fit", "no tree fits"]
)
def test_losses_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, booster, table, broadcast_bytes
):
    model = booster.with_settings(rounds=3).fit(table)
    expected = model.losses(table, booster.label)
    with session_settings(spark, {BROADCAST_BYTES_CONF_KEY: broadcast_bytes}):
        assert model.ensemble.broadcast() is None
        assert model.losses(table, booster.label) == pytest.approx(expected, rel=1e-12)


def test_folds_do_not_count_toward_single_task_limit(
    booster, table, sample, monkeypatch
):
    learner = booster.with_settings(features=["weak", "flag"])
    expected_models = learner.fit_folds(table, [0, -1])
    monkeypatch.setattr(
        "tabflow.models.boosting._in_jobs",
        lambda *_: pytest.fail("Every round took its own jobs"),
    )
    for model, expected_model in zip(
        learner.with_settings(task_rows=10).fit_folds(table, [0, -1]), expected_models
    ):
        assert np.array_equal(
            collect_predictions(model, table, sample),
            collect_predictions(expected_model, table, sample),
        )


@pytest.mark.parametrize(
    "settings",
    [{"max_depth": 4, "split_features": 3}, {"max_depth": 5, "learning_rate": 1.0}],
)
def test_binned_fast_path_builds_same_trees_without_moving_vectors(
    booster, sample, settings, monkeypatch
):
    learner = booster.with_settings(**settings)
    binned_pdf = (
        (sample[learner.features].rank(pct=True) * 7)
        .round()
        .assign(rows=1, labels=sample[learner.label] * 2**30)
    )
    cells = binned_pdf.groupby(learner.features, as_index=False).sum().round()
    cells = pa.table(
        {
            "x": cells[learner.features].to_numpy().tolist(),
            "rows": cells.rows,
            "labels": cells.labels,
        }
    )
    rules = SplitRules(
        6,
        learner._feature_count(learner.split_features),
        learner.max_depth,
        rate=learner.learning_rate,
    )
    run = boosting._BoostingRun(
        0, -1, 0.0, boosting._Objective(learner.loss, 2.0**30, 1.0), rules, 0, 20
    )
    with patch.object(BinnedVectors, "suits", return_value=False):
        expected = run.in_task(cells)
    monkeypatch.setattr(
        boosting,
        "grow_branches",
        lambda *_: pytest.fail("The vectors were moved at every level"),
    )
    assert run.in_task(cells).equals(expected)
