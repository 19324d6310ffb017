from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when, xxhash64

from tabflow.operators.ordering import (
    add_row_numbers,
    preview,
    split_at,
    get_top_n_rows,
)
from tests.support import assert_same_rows, physical_plan


def create_shuffled_df(spark, num_rows=5000):
    group = when(col("id") % 10 < 7, "large").when(col("id") % 10 < 9, "small")
    return spark.range(num_rows, numPartitions=5).select(
        "id", xxhash64("id").alias("lot"), group.alias("group")
    )


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    numbered_df = add_row_numbers(create_shuffled_df(spark), ["lot"], "place")
    assert numbered_df.rdd.getNumPartitions() == 8
    assert_same_rows(
        numbered_df,
        create_shuffled_df(spark).withColumn(
            "place", row_number().over(Window.orderBy("lot")) - 1
        ),
    )


def test_row_numbers_restart_per_group_including_null_group(spark, as_if_large):
    numbered_df = add_row_numbers(
        create_shuffled_df(spark), [desc("lot")], "place", within=["group"], start=1
    )
    expected = row_number().over(Window.partitionBy("group").orderBy(desc("lot")))
    assert_same_rows(
        numbered_df, create_shuffled_df(spark).withColumn("place", expected)
    )


def test_add_row_numbers_handles_empty_dataframe(spark):
    assert add_row_numbers(create_shuffled_df(spark, 0), ["lot"], "place").count() == 0


def test_top_n_rows_avoids_full_sort(spark):
    top_df = get_top_n_rows(create_shuffled_df(spark), [desc("id")], 3)
    assert [(row.id, row.rank_no) for row in top_df.collect()] == [
        (4999, 1),
        (4998, 2),
        (4997, 3),
    ]
    assert "TakeOrderedAndProject" in physical_plan(top_df)


def test_preview_and_split(spark):
    assert [
        row.id
        for row in preview(create_shuffled_df(spark).orderBy("lot"), "id", 2).collect()
    ] == [0, 1]
    head_df, tail_df = split_at(create_shuffled_df(spark), 891, "id")
    assert (head_df.count(), tail_df.count(), tail_df.agg(F.min("id")).first()[0]) == (
        891,
        4109,
        891,
    )
