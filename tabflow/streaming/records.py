"""Streaming jobs that process each distinct feed record, and therefore each passenger version, independently.

Records and duplicates can arrive arbitrarily late, so no watermark is used and all record IDs are retained in the
on-disk state store.
"""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, to_date

from tabflow.models.metrics import majority_vote
from tabflow.operators.relational import last_per_key
from tabflow.passengers.learners import PROBABILITY
from tabflow.passengers.tables import ID, LABEL
from tabflow.sources.stored import AppendOnlyTable, KeyedTable, VersionedFolder
from tabflow.streaming.job import StreamJob

NON_NULL_COUNT_COLUMNS = {
    "known_ages": "age",
    "known_fares": "fare",
    "known_cabins": "cabin",
    "known_ports": "embarked",
}


class DailyProfile(StreamJob):
    """Maintains record counts, non-null counts and means for each day, based on ``recorded_at``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        counts_ddl = ", ".join(f"{name} bigint" for name in NON_NULL_COUNT_COLUMNS)
        schema = f"record_day date, records bigint, {counts_ddl}, mean_age double, mean_fare double"
        self.days = KeyedTable(
            spark, f"{self.folder}/days", schema, ["record_day"], _get_latest_profiles
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        grouped_by_day = stream_df.dropDuplicates(["record_id"]).groupBy(
            to_date("recorded_at").alias("record_day")
        )
        return grouped_by_day.agg(
            count("*").alias("records"),
            *(
                count(column).alias(name)
                for name, column in NON_NULL_COUNT_COLUMNS.items()
            ),
            avg("age").alias("mean_age"),
            avg("fare").alias("mean_fare"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.days.read()


class RecordScoring(StreamJob):
    """Appends a prediction for each unlabelled record.

    ``fit_model`` is called only if ``output_dir`` has no saved model, so restarts score with the same model.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        fit_model: Callable[[], PipelineModel],
    ):
        super().__init__(spark, output_dir)
        model_store = VersionedFolder(spark, f"{self.folder}/model")
        if not any(model_store.versions()):
            with model_store.writing("model") as path:
                fit_model().save(path)
        self.model = PipelineModel.load(model_store.latest())
        schema = f"record_id bigint, {ID} bigint, {PROBABILITY} double, predicted int"
        self.predictions = AppendOnlyTable(spark, f"{self.folder}/predictions", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(stream_df.filter(col(LABEL).isNull()))
        predictions = scored_df.select(
            "record_id",
            ID,
            PROBABILITY,
            majority_vote(col(PROBABILITY)).alias("predicted"),
        )
        return predictions.dropDuplicates(["record_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.predictions.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.predictions.read()


def _get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each day. Record counts only increase, so the highest count is the latest."""
    return last_per_key(profiles, ["record_day"], ["records"])
