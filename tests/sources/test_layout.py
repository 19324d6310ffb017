import math

import pytest

from tabflow.sources.layout import Field, Input, Layout, LayoutError
from tabflow.workspace import create_local_dataframe
from tests.support import collect_sorted_rows

LAYOUT = Layout(
    (
        Field("row_id", "bigint", "RowId", unique=True),
        Field("grade", "string", "Grade", levels=("1", "2")),
        Field("age", "double", "Age", required=False, minimum=0),
    )
)


def test_csv_parquet_and_dataframe_sources_load_identically(spark, tmp_path):
    rows = [(30.0, "x", "1", 7), (math.nan, "y", "2", 8)]
    df = create_local_dataframe(
        spark, rows, "age float, z string, grade string, RowId int"
    )
    df.write.parquet(str(tmp_path / "stored"))
    (tmp_path / "list").write_text("Age,Z,Grade,RowId\n30,x,1,7\n,y,2,8\n")
    parquet_path = str(tmp_path / "stored")
    csv_path = str(tmp_path / "list")
    for source in (
        df,
        parquet_path,
        csv_path,
        Input(parquet_path, "parquet"),
        Input(csv_path, "csv"),
    ):
        loaded_df = LAYOUT.load(spark, source)
        assert loaded_df.dtypes == [
            ("row_id", "bigint"),
            ("grade", "string"),
            ("age", "double"),
        ]
        assert collect_sorted_rows(loaded_df) == [(7, "1", 30), (8, "2", None)]
        assert LAYOUT.check(loaded_df) == 2


def test_conform_reports_missing_columns_and_type_mismatches(spark):
    with pytest.raises(
        LayoutError,
        match="row_id should be bigint but is double; age should be double but is absent",
    ):
        LAYOUT.conform(create_local_dataframe(spark, [], "row_id double, grade string"))


def test_check_rejects_duplicate_ids(spark):
    with pytest.raises(LayoutError, match="row_id is repeated in 2 rows"):
        LAYOUT.check(
            create_local_dataframe(
                spark, [(1, "1", 5.0)] * 3 + [(2, "1", 5.0)], LAYOUT.ddl
            )
        )


def test_check_counts_violations_per_constraint(spark):
    df = create_local_dataframe(
        spark, [(None, "3", -1.0), (None, "1", None)], LAYOUT.ddl
    )
    message = (
        "row_id is missing in 2 rows; grade is not one of .* in 1 rows; age is below 0"
    )
    with pytest.raises(LayoutError, match=message):
        LAYOUT.check(df)
