"""Tests for imputers, encoders and scalers: fitting, handling of unseen data, and persistence."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from tabflow.operators.encoding import OrdinalEncoder, OneHotEncoder
from tabflow.operators.imputation import ConstantImputer, GroupMeanImputer, ModeImputer
from tabflow.operators.scaling import QuantileBinner, StandardScaler
from tabflow.workspace import TooManyRowsError, create_local_dataframe
from tests.support import assert_same_rows, collect_sorted_rows


def column(spark, values, data_type):
    return create_local_dataframe(
        spark, enumerate(values), f"id int, x {data_type}"
    ).repartition(3)


def collect_last_column(df):
    return [row[-1] for row in collect_sorted_rows(df)]


def fit_transform(stage, df):
    return collect_last_column(stage.fit(df).transform(df))


def test_constant_imputer_fills_only_nulls(spark):
    assert collect_last_column(
        ConstantImputer({"x": "U0"}).transform(column(spark, ["", None], "string"))
    ) == ["", "U0"]


def test_mode_imputer_breaks_ties_by_smallest_value(spark):
    assert (
        fit_transform(
            ModeImputer(["x"]), column(spark, ["S", "C", "S", "C", None], "string")
        )[-1]
        == "C"
    )
    assert (
        fit_transform(ModeImputer(["x"]), column(spark, [10, 9, None], "int"))[-1] == 9
    )


def test_group_mean_imputer_fills_nulls_per_group(spark):
    rows = [
        (0, "a", 30.0),
        (1, "a", 6.0),
        (2, "a", None),
        (3, "b", None),
        (4, None, 1.0),
        (5, None, None),
    ]
    df = create_local_dataframe(spark, rows, "id int, key string, x double")
    assert fit_transform(GroupMeanImputer("x", "key"), df) == [30, 6, 18, None, 1, None]


def test_ordinal_encoder_orders_by_first_appearance_or_by_value(spark):
    df = column(spark, ["S", "C", None, "S", "Q"], "string")
    assert fit_transform(OrdinalEncoder({"x": "code"}, first_seen_by="id"), df) == [
        0,
        1,
        -1,
        0,
        2,
    ]
    assert fit_transform(OrdinalEncoder({"x": "code"}), df) == [2, 0, -1, 2, 1]


def test_ordinal_encoder_sorts_numerically_and_maps_unseen_values_to_sentinel(spark):
    model = OrdinalEncoder({"x": "code"}).fit(column(spark, [10, 9], "int"))
    assert collect_last_column(model.transform(column(spark, [9, 10, 11], "int"))) == [
        0,
        1,
        -1,
    ]


def test_one_hot_columns_are_named_by_category_and_zero_for_unseen_values(spark):
    model = OneHotEncoder(["x"]).fit(column(spark, ["W.V.", "C", None], "string"))
    encoded_df = model.transform(column(spark, ["W.V.", None, "Q"], "string"))
    assert encoded_df.columns[2:] == model.outputs == ["x_C", "x_W.V."]
    assert [row[2:] for row in collect_sorted_rows(encoded_df)] == [
        (0, 1),
        (0, 0),
        (0, 0),
    ]
    assert list(model.indicators("x", prefix="port")) == ["port_C", "port_W.V."]


def test_one_hot_encoder_is_case_sensitive(spark):
    df = column(spark, ["s", "S"], "string")
    model = OneHotEncoder(["x"]).fit(df)
    assert collect_sorted_rows(model.transform(df).select("id", *model.outputs)) == [
        (0, 0, 1),
        (1, 1, 0),
    ]


def test_one_hot_encoder_raises_when_max_levels_exceeded(spark):
    with pytest.raises(TooManyRowsError):
        OneHotEncoder(["x"], max_levels=2).fit(column(spark, [1, 2, 3], "int"))


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1.0, 3.0, None], [-1, 1, None]), ([0.1] * 7, [0] * 7), ([None], [None])],
)
def test_standard_scaler_uses_population_stddev(spark, values, expected):
    assert (
        fit_transform(StandardScaler({"x": "scaled"}), column(spark, values, "double"))
        == expected
    )


@pytest.mark.parametrize("rank_error", [None, 0.001])
def test_quantile_bins_are_right_inclusive(spark, rank_error):
    binner = QuantileBinner("x", "bin", rank_error=rank_error)
    assert fit_transform(binner, column(spark, [1, 2, 3, 4, 5, 6, None], "int")) == [
        0,
        0,
        1,
        2,
        3,
        4,
        None,
    ]


def test_duplicate_bin_edges_raise_only_in_strict_mode(spark):
    df = column(spark, [1, 1, 1, 1, 2], "int")
    assert fit_transform(QuantileBinner("x", "bin"), df) == [0, 0, 0, 0, 4]
    with pytest.raises(ValueError, match="repeat"):
        QuantileBinner("x", "bin", strict=True).fit(df)


def test_pipeline_save_load_round_trip(spark, tmp_path):
    rows = [
        (n, "abc"[n % 3] if n % 4 else None, n**2 if n % 5 else None) for n in range(20)
    ]
    df = create_local_dataframe(spark, rows, "id int, key string, x double")
    stages = [
        ModeImputer(["key"]),
        GroupMeanImputer("x", "key"),
        OrdinalEncoder({"key": "code"}, first_seen_by="id"),
        OneHotEncoder(["code"]),
        QuantileBinner("x", "bin"),
        StandardScaler({"x": "scaled"}),
    ]
    model = Pipeline(stages=stages).fit(df)
    model.save(str(tmp_path / "model"))
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(df), model.transform(df)
    )
