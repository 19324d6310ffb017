import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col

from tabflow.models import metrics
from tabflow.models.mllib import MLlibLearner
from tabflow.workspace import create_local_dataframe
from tests.support import evaluate_expression, collect_sorted_rows


@pytest.fixture
def linear(spark):
    return MLlibLearner(
        estimator=LinearRegression(), features=["strong"], label="amount", row_id="id"
    )


def test_majority_and_unanimous_votes(spark):
    shares = [10 / 20, 19 / 20, 20 / 20]
    assert evaluate_expression(
        spark, metrics.majority_vote(col("share")), shares, "share double"
    ) == [0, 1, 1]
    assert evaluate_expression(
        spark, metrics.unanimous_vote(col("share")), shares, "share double"
    ) == [0, 0, 1]


def test_misclassified_rows_preserve_source_values(spark):
    source_df = create_local_dataframe(
        spark,
        [(" a ", 1, 1), (None, 2, 0), ("c", 3, 0), ("d", 4, 1)],
        "x string, id int, label int",
    )
    predictions_df = create_local_dataframe(
        spark,
        [(1, 0, 0.1), (2, 1, 0.9), (3, 0, 0.2), (9, 1, 0.7)],
        "id int, guess int, p double",
    )
    misclassified_df = metrics.get_misclassified_rows(
        source_df, predictions_df, "id", "label", "guess"
    )
    assert collect_sorted_rows(misclassified_df) == [(" a ", 1, 1, 0), (None, 2, 0, 1)]
