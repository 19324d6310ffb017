"""Output writers for a job's predictions, tables, models and reports."""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tabflow.passengers.tables import LABEL, format_predictions
from tabflow.sources.csv_files import write_csv
from tabflow.sources.files import FileSystem
from tabflow.sources.stored import VersionedFolder
from tabflow.workspace import new_temp_path

log = logging.getLogger(__name__)


class JobOutput:
    """Writes the artifacts of a single run to its output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        df.write.parquet(
            f"{self.folder}/{name}", partitionBy=list(partition_by) or None
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(f"{self.folder}/{name}")
            .select(*df.columns)
        )

    def predictions(
        self, name: str, scored_df: DataFrame, prediction_col: str = LABEL
    ) -> None:
        """Write a folder of CSV files with the header ``PassengerId,Survived``."""
        write_csv(
            format_predictions(scored_df, prediction_col), f"{self.folder}/{name}"
        )

    def model(self, name: str, model: MLWritable) -> str:
        """Save a fitted stage and return its path."""
        model.save(f"{self.folder}/{name}")
        return f"{self.folder}/{name}"

    def report(self, name: str, data: Any) -> None:
        """Log a small report and write it to a JSON file."""
        log.info("%s: %s", name, data)
        FileSystem(self.spark, self.folder).write_text(
            f"{self.folder}/{name}.json", json.dumps(data, indent=2) + "\n"
        )


@contextmanager
def job_output(spark: SparkSession, folder: str | None) -> Iterator[JobOutput]:
    """Yield a ``JobOutput`` for a new version of ``folder``, which defaults to a new shared temporary folder.

    The output atomically replaces that of the previous run when the block exits. A failed run commits nothing.
    """
    with VersionedFolder(spark, folder or new_temp_path(spark, "output")).writing(
        "run"
    ) as path:
        yield JobOutput(spark, path)
    log.info("The results are in %s", path)


def get_latest_output_path(spark: SparkSession, folder: str) -> str:
    """Return the output path of the latest successful run."""
    return VersionedFolder(spark, folder).latest()
