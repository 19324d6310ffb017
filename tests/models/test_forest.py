import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, lit, sqrt, when

from tabflow.models.forest import Forest
from tabflow.models.trees import ensemble, growth, trunk
from tabflow.models.trees.rules import NODE_BYTES
from tabflow.operators.lookup import BROADCAST_BYTES_CONF_KEY
from tabflow.passengers.tables import read_labelled
from tabflow.session import session_settings
from tests.models import brute_force
from tests.models.brute_force import collect_predictions
from tests.support import to_pandas_by_passenger


@pytest.fixture
def one_tree(task):
    return Forest(trees=1, split_features="all", bootstrap=False, **task).with_settings(
        label="amount"
    )


@pytest.mark.parametrize(
    "task_rows", [1, 150, 10_000], ids=["all trunk", "mixed", "all branches"]
)
def test_tree_matches_brute_force_for_any_task_size(one_tree, table, sample, task_rows):
    model = one_tree.with_settings(max_depth=5, min_split=60, task_rows=task_rows).fit(
        table
    )
    x = sample[one_tree.features].to_numpy()
    y = sample.amount.to_numpy()
    expected = brute_force.tree(x, y, np.ones(len(y)), depth=5, min_split=60)
    assert collect_predictions(model, table, sample) == pytest.approx(expected)
    assert model.ensemble.node_count == 2 * len(set(expected)) - 1


@pytest.mark.parametrize(
    "settings",
    [
        {"label": "survived", "class_weights": [0.745, 0.255]},
        {"label": "age", "split_features": "all"},
        {"label": "survived", "random_thresholds": True, "bootstrap": False},
    ],
    ids=["weighted", "regression", "random thresholds"],
)
def test_task_size_does_not_affect_predictions_on_long_tailed_fares(
    spark, small_dir, monkeypatch, settings
):
    monkeypatch.setattr(trunk, "MAX_PARTS", 64)
    df = read_labelled(spark, small_dir).dropna(subset=["age", "fare"])
    df = df.withColumn(
        "fare", when(col("passenger_id") % 97 == 0, 1e12).otherwise(col("fare"))
    )
    features = ["fare", "pclass", "sibsp", "parch"]
    forest = Forest(
        features=features, row_id="passenger_id", trees=3, max_depth=6, **settings
    )
    models = (
        forest.with_settings(task_rows=task_rows).fit(df)
        for task_rows in (1, 500, None)
    )
    baseline, *other_predictions = (
        to_pandas_by_passenger(model.transform(df)).estimate for model in models
    )
    assert all(map(baseline.equals, other_predictions)) and baseline.nunique() > 20


@pytest.mark.parametrize("task_rows", [20, None])
def test_distinguishes_feature_values_beyond_float32_precision(
    spark, one_tree, task_rows
):
    df = spark.range(10**9, 10**9 + 64).withColumn("amount", col("id") - 10**9)
    scored_df = (
        one_tree.with_settings(features=["id"], task_rows=task_rows)
        .fit(df)
        .transform(df)
    )
    assert scored_df.where("estimate != amount").isEmpty()


def test_trunk_and_branch_feature_importances_match(one_tree, table):
    shallow_tree = one_tree.with_settings(max_depth=4)
    trunk_importances = (
        shallow_tree.with_settings(task_rows=1, features=["strong", "weak"])
        .fit(table)
        .importances()
    )
    assert trunk_importances == pytest.approx(
        shallow_tree.with_settings(features=["strong", "weak"]).fit(table).importances()
    )
    assert trunk_importances["weak"] > 0


def test_class_weights_apply_to_splits_and_leaf_values(one_tree, table, sample):
    model = one_tree.with_settings(
        label="label", max_depth=2, class_weights=[0.745, 0.255]
    ).fit(table)
    x = sample[one_tree.features].to_numpy()
    y = sample.label.to_numpy()
    assert collect_predictions(model, table, sample) == pytest.approx(
        brute_force.tree(x, y, np.where(y, 0.255, 0.745), 2)
    )


@pytest.mark.parametrize(("min_split", "leaves"), [(2, 4), (3, 3), (4, 2), (5, 1)])
def test_min_split_applies_to_parent_not_children(spark, one_tree, min_split, leaves):
    exponential_df = spark.range(4).select("id", F.pow(10, "id").alias("amount"))
    model = one_tree.with_settings(features=["id"], min_split=min_split).fit(
        exponential_df
    )
    assert model.ensemble.node_count == 2 * leaves - 1


@pytest.mark.parametrize("task_rows", [250, 450, None])
def test_min_split_grid_matches_separate_fits(one_tree, table, sample, task_rows):
    learner = one_tree.with_settings(features=["strong", "weak"], task_rows=task_rows)
    grid = [{"min_split": 400}, {"min_split": 20}]
    for settings, (grid_model,) in zip(grid, learner.fit_grid(table, [0], grid)):
        (separate_model,) = learner.with_settings(**settings).fit_folds(table, [0])
        assert collect_predictions(grid_model, table, sample) == pytest.approx(
            collect_predictions(separate_model, table, sample)
        )
        assert grid_model.importances() == pytest.approx(separate_model.importances())


@pytest.mark.parametrize("random_thresholds", [False, True])
def test_fully_grown_trees_separate_all_distinct_feature_vectors(
    one_tree, table, sample, random_thresholds
):
    learner = one_tree.with_settings(
        trees=3, split_features=1, random_thresholds=random_thresholds, task_rows=500
    )
    expected = sample.groupby(one_tree.features).amount.transform("mean").to_numpy()
    assert collect_predictions(learner.fit(table), table, sample) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("task_rows", [1, 10_000])
def test_uniform_random_thresholds_approximate_linear_interpolation(
    spark, one_tree, task_rows
):
    linear_df = spark.range(0, 201, 25).select("id", col("id").alias("amount"))
    learner = one_tree.with_settings(
        features=["id"], trees=600, random_thresholds=True, task_rows=task_rows
    )
    scored_df = learner.fit(linear_df.where("id % 100 = 0")).transform(linear_df)
    assert scored_df.agg(F.max(F.abs(col("estimate") - col("amount")))).first()[0] < 8


def test_bootstrap_leaves_about_a_third_of_rows_out_of_bag(spark, one_tree):
    sparse_labels_df = spark.range(900).withColumn(
        "amount", (col("id") % 30 == 15).cast("double")
    )
    scored_df = (
        one_tree.with_settings(features=["id"], trees=200, bootstrap=True)
        .fit(sparse_labels_df)
        .transform(sparse_labels_df)
    )
    positive_stats = (
        scored_df.where("amount = 1")
        .agg(avg("estimate"), count_distinct("estimate"))
        .first()
    )
    assert (
        positive_stats[0] == pytest.approx(1 - np.exp(-1), abs=0.02)
        and positive_stats[1] > 10
    )


@pytest.mark.parametrize("copies", [20, 2000])
def test_bootstrap_samples_duplicate_rows_independently(spark, one_tree, copies):
    balanced_df = spark.range(2 * copies).select(
        "id", lit(0).alias("same"), (col("id") % 2).alias("amount")
    )
    model = one_tree.with_settings(features=["same"], trees=400, bootstrap=True).fit(
        balanced_df
    )
    means = np.ravel(
        list(ensemble.predict_per_tree(model.ensemble.broadcast(), np.zeros((1, 1))))
    )
    assert means.std() == pytest.approx(0.5 / np.sqrt(2 * copies), rel=0.15)


def test_batched_tree_growth_preserves_predictions(task, table, sample, monkeypatch):
    forest = Forest(trees=10, min_split=30, **task)
    expected = collect_predictions(forest.fit(table), table, sample)
    monkeypatch.setattr(growth, "PLACED_CELLS_PER_CORE", 1)
    assert np.array_equal(
        collect_predictions(
            forest.with_settings(task_rows=500).fit(table), table, sample
        ),
        expected,
    )


def test_task_size_stays_bounded_with_skewed_feature(spark, one_tree, monkeypatch):
    captured_dfs = []
    original_repartition = type(spark.range(0)).repartitionById
    monkeypatch.setattr(
        type(spark.range(0)),
        "repartitionById",
        lambda *args: captured_dfs.append(args[0]) or original_repartition(*args),
    )
    skewed_value = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(3000).select(
        "id", skewed_value.alias("value"), sqrt("id").alias("amount")
    )
    one_tree.with_settings(features=["value"], task_rows=600).fit(df)
    assert captured_dfs[0].groupBy("bundle").count().agg(
        F.max("count") <= 600, F.sum("count")
    ).first() == (True, 2000)


@pytest.mark.parametrize("task_rows", [250, None])
def test_predictions_are_unchanged_when_forest_exceeds_broadcast_limit(
    task, table, sample, monkeypatch, request, task_rows
):
    learner = Forest(trees=4, task_rows=task_rows, **task)
    expected = collect_predictions(learner.fit(table), table, sample)
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(ensemble, "ROWS_PER_SLICE", 40)
    assert collect_predictions(learner.fit(table), table, sample) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "150"])
def test_excludes_trees_with_empty_bootstrap_sample(spark, one_tree, broadcast_bytes):
    single_row_df = spark.range(1).withColumn("amount", lit(7.0))
    model = one_tree.with_settings(features=["id"], trees=40, bootstrap=True).fit(
        single_row_df
    )
    assert 150 < model.ensemble.node_count * NODE_BYTES and model.ensemble.trees < 40
    with session_settings(spark, {BROADCAST_BYTES_CONF_KEY: broadcast_bytes}):
        assert model.transform(single_row_df).first().estimate == 7
