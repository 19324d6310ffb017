"""Base class and file source for checkpointed streaming jobs with idempotent table writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabflow.session import session_settings
from tabflow.workspace import materialize

# Deduplication keeps every key seen in state, so use RocksDB to avoid being limited by the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream Parquet files from a directory using the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(input_dir)
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``output_dir`` and resumes from there on restart.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. The tables skip IDs they have
    already committed, so no rows are lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir.rstrip("/")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, such as deduplication, before batches are passed to ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the output tables. Must be idempotent, since batches can be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output committed so far."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        num_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as '1 minute'. If None, process available input and stop.

        Each micro-batch commits state and writes a file per partition. ``num_partitions`` defaults to the session's
        shuffle partition count, and Spark keeps the value from the first run for the lifetime of the checkpoint.
        """
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).foreachBatch(self._take)
        num_partitions = num_partitions or stream_df.sparkSession.conf.get(
            "spark.sql.shuffle.partitions"
        )
        with session_settings(
            stream_df.sparkSession,
            {
                **ROCKSDB_STATE_SETTINGS,
                "spark.sql.shuffle.partitions": str(num_partitions),
            },
        ):
            return writer.start()

    def run(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Start the query, wait for it to terminate and return the result."""
        self.start(stream_df, trigger_interval, num_partitions).awaitTermination()
        return self.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators must run exactly once per batch, even if the tables read it twice or skip a replay.
        self.store(materialize(batch_df), batch_id)
