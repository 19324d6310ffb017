"""Decision rules and evaluation metrics. A metric aggregates label and estimate columns; higher is better."""

from collections.abc import Callable, Sequence
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from tabflow.functions.categories import flag

Metric = Callable[[Column, Column], Column]


def majority_vote(estimate: Column) -> Column:
    """Return 1 if the probability or vote share exceeds 0.5, else 0."""
    return flag(estimate > 0.5)


def unanimous_vote(vote_share: Column) -> Column:
    """Return 1 if every vote is 1, else 0."""
    return flag(vote_share >= 1)


def accuracy(label: Column, estimate: Column) -> Column:
    """Return the unweighted accuracy of 0/1 predictions, or of probabilities thresholded at 0.5."""
    return avg(flag(majority_vote(estimate) == label))


def neg_mean_squared_error(label: Column, estimate: Column) -> Column:
    """Return the negated mean squared error."""
    return 0 - avg((estimate - label) * (estimate - label))


def percent_summary(scores: Sequence[float]) -> dict[str, float]:
    """Return the unweighted mean and population standard deviation of the fold scores, as percentages."""
    return {
        "mean_percent": 100 * fmean(scores),
        "deviation_percent": 100 * pstdev(scores),
    }


def get_misclassified_rows(
    source_df: DataFrame,
    predictions_df: DataFrame,
    row_id: str,
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    """Join predictions on ``row_id`` and return the misclassified source rows with their prediction appended."""
    joined_df = source_df.join(predictions_df.select(row_id, prediction_col), row_id)
    return joined_df.filter(col(prediction_col) != col(label_col)).select(
        *source_df.columns, prediction_col
    )
