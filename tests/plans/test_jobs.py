"""Tests for the results and output files of the end-to-end jobs."""

import numpy as np
import pandas as pd
import pytest

from tabflow.operators.relational import RowCountError
from tabflow.passengers.basic_features import BASIC_FEATURES
from tabflow.passengers.tables import LABELLED, passenger_paths
from tabflow.plans import profiling
from tabflow.plans.feature_tables_sql import (
    BASIC_FEATURE_TABLE_SQL,
    GROUP_FEATURE_TABLE_SQL,
)
from tabflow.plans.ingestion_sql import (
    MANIFEST_MERGE_SQL,
    MANIFEST_QUARANTINE_SQL,
    MANIFEST_ROW_COUNT_CHECK_SQL,
)
from tests.models import brute_force
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def csv_paths(small_dir, tmp_path_factory):
    """Write both passenger tables to CSV in reverse row order, using pandas to simulate an external producer."""
    paths = [
        tmp_path_factory.mktemp("csv") / name for name in ("train.csv", "test.csv")
    ]
    headers = {field.name: field.header for field in LABELLED.fields}
    for source_path, csv_path in zip(passenger_paths(small_dir), paths):
        pd.read_parquet(source_path)[::-1].rename(columns=headers).to_csv(
            csv_path, index=False, lineterminator="\r\n"
        )
    return [str(path) for path in paths]


def assert_plausible_scores(scores, passengers):
    """Assert that each unlabelled passenger has one score in [0, 1] and that women score higher than men on average."""
    assert (
        scores.index.equals(passengers.loc["test"].index) and scores.between(0, 1).all()
    )
    mean_by_sex = scores.groupby(passengers.sex["test"]).mean()
    assert mean_by_sex["female"] > mean_by_sex["male"] + 0.2


def compute_reference_probabilities(data_dir):
    pdf = (
        run_sql(BASIC_FEATURE_TABLE_SQL, data_dir)
        .to_pandas()
        .set_index(["split", "passenger_id"])
        .sort_index()
    )
    x = pdf[BASIC_FEATURES].astype(float)
    coefficients = brute_force.fit_l1_logistic_regression(
        x.loc["train"].to_numpy(), pdf.survived["train"].to_numpy()
    )
    return brute_force.predict_probabilities(coefficients, x.loc["test"].to_numpy())


def test_csv_profile_matches_source_table_profile(spark, small_dir, csv_paths, output):
    report_df = profiling.run_profile_report(spark, csv_paths[0], output.folder)
    assert_same_rows(report_df, profiling.passenger_profile_report(spark, small_dir))
    assert output.report("column_types") == {
        field.name: field.data_type for field in LABELLED.fields
    }
