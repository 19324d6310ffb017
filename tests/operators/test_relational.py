import pytest
from pyspark.sql.functions import col

from tabflow.operators import relational
from tabflow.workspace import create_local_dataframe
from tests.support import collect_sorted_rows


@pytest.fixture
def table(spark):
    rows = [(1, 2.9, "a"), (2, None, "b"), (3, -2.9, "a")]
    return create_local_dataframe(
        spark, rows, "id int, age_raw double, sex_code string"
    )


def test_filter_column_names_preserves_schema_order(table):
    assert relational.filter_column_names(table, pattern="sex_|age_|_raw") == [
        "age_raw",
        "sex_code",
    ]
    assert relational.filter_column_names(table, pattern="SEX") == []
    assert relational.filter_column_names(table, keep=["sex_code", "id"]) == [
        "id",
        "sex_code",
    ]
    assert relational.filter_column_names(table, drop=["id"]) == ["age_raw", "sex_code"]


@pytest.mark.parametrize(
    "operation",
    [relational.keep_columns, relational.drop_columns, relational.rename_columns],
)
def test_unknown_columns_raise_error(table, operation):
    with pytest.raises(ValueError, match="agee"):
        operation(table, {"agee": "years"})


def test_keep_drop_and_rename(table):
    assert relational.keep_columns(table, ["sex_code", "id"]).columns == [
        "sex_code",
        "id",
    ]
    assert relational.drop_columns(table, ["id"]).columns == ["age_raw", "sex_code"]
    assert relational.rename_columns(table, "x_{}".format).columns == [
        "x_id",
        "x_age_raw",
        "x_sex_code",
    ]


def test_casts_truncate_toward_zero(table):
    assert [
        row[1]
        for row in collect_sorted_rows(
            relational.cast_columns(table, {"age_raw": "int"})
        )
    ] == [2, None, -2]


def test_parquet_round_trip_preserves_feature_names(spark, table, tmp_path):
    relational.assemble_features(table, ["age_raw", "id"]).write.parquet(
        str(tmp_path / "matrix")
    )
    loaded_df = spark.read.parquet(str(tmp_path / "matrix"))
    assert relational.feature_names(loaded_df) == ["age_raw", "id"]
    assert collect_sorted_rows(loaded_df)[0][-1] == [2.9, 1.0]


def test_update_where_skips_rows_with_null_condition(table):
    updated_df = relational.update_where(
        table, col("age_raw") < 0, {"age_raw": 0.0, "sex_code": None}
    )
    assert collect_sorted_rows(updated_df) == [
        (1, 2.9, "a"),
        (2, None, "b"),
        (3, 0.0, None),
    ]


def test_split_by_null(table):
    assert [df.count() for df in relational.split_by_null(table, "age_raw")] == [2, 1]


def test_row_count_error_reports_expected_and_actual_counts(table):
    relational.expect_row_count(table, 3)
    with pytest.raises(
        relational.RowCountError, match="Expected 891 rows in the table, found 3"
    ):
        relational.expect_row_count(table, 891)


def test_union_with_tag_aligns_columns_by_name_and_keeps_duplicates(spark):
    first_df = create_local_dataframe(
        spark, [(1, "a"), (1, "a")], "id int, text string"
    )
    second_df = create_local_dataframe(spark, [(0.5, 2)], "share double, id int")
    union_df = relational.union_with_tag({"x": first_df, "y": second_df}, "source")
    assert collect_sorted_rows(union_df) == [
        ("x", 1, "a", None),
        ("x", 1, "a", None),
        ("y", 2, None, 0.5),
    ]


def test_deduplication_keeps_entire_first_or_last_row_per_key(table):
    assert collect_sorted_rows(
        relational.first_per_key(table, ["sex_code"], ["id"])
    ) == [(1, 2.9, "a"), (2, None, "b")]
    assert collect_sorted_rows(
        relational.last_per_key(table, ["sex_code"], ["id"])
    ) == [(2, None, "b"), (3, -2.9, "a")]


def test_lookup_fills_only_nulls_and_adds_no_rows(spark, table):
    lookup_df = create_local_dataframe(
        spark, [(1, 50.0), (2, 60.0), (9, 70.0)], "id int, age_raw double"
    )
    filled_df = relational.fill_nulls_from_lookup(
        table.drop("sex_code"), lookup_df, "id", "age_raw", "origin"
    )
    assert collect_sorted_rows(filled_df) == [
        (1, 2.9, "known"),
        (2, 60.0, "patched"),
        (3, -2.9, "known"),
    ]
