import pytest
from pyspark.sql.functions import col, concat, lit

from tabflow.operators.splitting import with_folds, with_holdout
from tests.support import physical_plan, collect_sorted_rows


@pytest.mark.parametrize(("count", "held_out"), [(891, 268), (10, 3), (1, 1), (0, 0)])
def test_holdout_has_exact_row_count(spark, count, held_out):
    assert with_holdout(spark.range(count), "id").filter("held_out").count() == held_out


def test_holdout_depends_on_seed_not_partitioning(spark):
    df = spark.range(500).select(concat(lit("row "), "id").alias("id"))
    baseline = collect_sorted_rows(with_holdout(df, "id"))
    assert collect_sorted_rows(with_holdout(df.repartition(7), "id")) == baseline
    assert collect_sorted_rows(with_holdout(df, "id", seed=1)) != baseline


@pytest.mark.parametrize("folds", [[0, 0, 0, 1, 1, 2, 2], [0, 1], []])
def test_remainder_rows_are_assigned_to_first_folds(spark, folds):
    df = spark.range(len(folds)).select(
        (col("id") ** 9 - 100).cast("bigint").alias("id")
    )
    assert [fold for _, fold in collect_sorted_rows(with_folds(df, "id", 3))] == folds


def test_folds_are_assigned_per_stratum_without_shuffle(spark):
    folds_df = with_folds(
        spark.range(8).withColumn("rare", col("id") >= 5), "id", 2, stratify_by="rare"
    )
    assert [row[-1] for row in collect_sorted_rows(folds_df)] == [
        0,
        0,
        0,
        1,
        1,
        0,
        0,
        1,
    ]
    assert "Exchange" not in physical_plan(folds_df)


def test_rejects_invalid_fold_count_and_holdout_fraction(spark):
    with pytest.raises(ValueError, match="two folds"):
        with_folds(spark.range(3), "id", 1)
    with pytest.raises(ValueError, match="share"):
        with_holdout(spark.range(3), "id", 0)
