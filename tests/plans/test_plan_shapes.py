"""Tests for the physical plan properties that let queries scale to very large tables."""

from unittest.mock import patch

import pytest

from tabflow.operators.relational import feature_names
from tabflow.plans import (
    feature_tables,
    groups,
    ingestion,
    preparation,
    profiling,
    row_features,
    splits,
)
from tests.support import physical_plan


@pytest.mark.parametrize(
    "query",
    [
        row_features.name_features,
        row_features.title_features,
        row_features.ticket_features,
        row_features.cabin_features,
        row_features.family_features,
        row_features.person_types,
        preparation.impute_port_mode,
        preparation.one_hot_fitted,
        preparation.standard_scale,
        feature_tables.basic_feature_table,
        splits.holdout_split,
        splits.stratified_kfold_assign,
        splits.bootstrap_samples,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    plan = physical_plan(query(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        profiling.value_counts,
        profiling.class_means_per_row,
        preparation.fare_per_person,
        preparation.encode_first_seen,
        groups.ticket_groups,
        groups.group_flags_leave_one_out,
        feature_tables.group_feature_table,
        ingestion.combine_and_split,
        ingestion.passenger_upsert,
    ],
)
def test_no_table_or_group_is_shuffled_to_single_partition(
    spark, small_dir, as_if_large, query
):
    """Check the plan before each checkpoint as well as the final plan."""
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        dfs = [
            query(spark, small_dir),
            *(call.args[0] for call in checkpoint_spy.call_args_list),
        ]
    plan = "".join(map(physical_plan, dfs))
    assert not [
        keyword
        for keyword in ("SinglePartition", "Window", "Cartesian", "NestedLoop")
        if keyword in plan
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(row_features.filter_passengers(spark, small_dir))
    assert "PushedFilters: [Or(LessThan(age,18.0),EqualTo(sex,female))" in plan
    assert "full_name" not in plan


def test_preview_returns_rows_with_lowest_ids(spark, small_dir):
    all_rows = sorted(row_features.filter_passengers(spark, small_dir).collect())
    assert (
        row_features.filter_passengers(spark, small_dir, first=3).collect()
        == all_rows[:3]
    )


def test_feature_matrix_supports_custom_column_selection(spark, small_dir):
    features_df = feature_tables.feature_matrix_by_pattern(
        spark, small_dir, pattern="^s", drop=("sex_male",)
    )
    assert feature_names(features_df) == ["sibsp", "sex_female"]
