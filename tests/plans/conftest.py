"""Fixtures for the plans that train models."""

import json
from pathlib import Path

import pandas as pd
import pytest

from tabflow.passengers.learners import ModelHyperparams
from tabflow.plans.output import get_latest_output_path
from tabflow.plans.row_features_sql import COMBINED_SQL
from tests.support import run_sql


class Output:
    """An output directory with helpers for reading the results of the latest completed run."""

    def __init__(self, spark, output_dir: Path):
        self.spark, self.folder = spark, str(output_dir)

    def path(self, name: str) -> Path:
        return Path(get_latest_output_path(self.spark, self.folder)) / name

    def table(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.path(name))

    def report(self, name: str):
        return json.loads(self.path(f"{name}.json").read_text())

    def predictions(self, name: str = "predictions") -> dict[int, int]:
        pdf = pd.concat(map(pd.read_csv, self.path(name).glob("*.csv")))
        assert (
            list(pdf.columns) == ["PassengerId", "Survived"]
            and pdf.PassengerId.is_unique
        )
        return dict(pdf.to_numpy())


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, tmp_path / "output")


@pytest.fixture(scope="session")
def few_trees() -> ModelHyperparams:
    return ModelHyperparams(
        forest_trees=4,
        adaboost_stumps=3,
        boosted_trees=20,
        boosted_depth=3,
        weighted_forest_trees=8,
        age_forest_trees=4,
        age_extra_trees=4,
        age_boosted_trees=2,
        age_shallow_trees=3,
    )


@pytest.fixture(scope="session")
def passengers(small_dir) -> pd.DataFrame:
    """Return the passengers in ``small_dir``, indexed by split and passenger ID."""
    return (
        run_sql(COMBINED_SQL, small_dir)
        .to_pandas()
        .set_index(["split", "passenger_id"])
        .sort_index()
    )
