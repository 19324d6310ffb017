"""Validate manifest lines as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabflow.operators.relational import union_all
from tabflow.passengers.manifests import (
    LINE_KEY,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
    is_record,
    parse_and_validate_records,
)
from tabflow.passengers.tables import LABELLED
from tabflow.sources.stored import AppendOnlyTable
from tabflow.streaming.job import StreamJob


class ManifestIngest(StreamJob):
    """Appends accepted lines to a typed table and rejected lines to a quarantine table.

    The layout comes from the file metadata in ``files``, so a line may arrive before its header. Duplicates can
    arrive arbitrarily late, so all line keys are retained in the state store.
    """

    def __init__(self, spark: SparkSession, output_dir: str, files: DataFrame):
        super().__init__(spark, output_dir)
        self.files = files
        self.records = AppendOnlyTable(spark, f"{self.folder}/records", RECORD_SCHEMA)
        self.quarantine = AppendOnlyTable(
            spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_record()).dropDuplicates(LINE_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted_df, rejected_df = parse_and_validate_records(batch_df, self.files)
        self.records.append(accepted_df, batch_id)
        self.quarantine.append(rejected_df, batch_id)

    def read(self) -> DataFrame:
        """Return each record line with its ``status``: 'accepted' (with passenger fields) or the rejection reason."""
        accepted_df = self.records.read().select(
            *LINE_KEY, lit("accepted").alias("status"), *LABELLED.names
        )
        return union_all(
            [
                accepted_df,
                self.quarantine.read().select(*LINE_KEY, col("reason").alias("status")),
            ]
        )
