"""Entry points for the streaming jobs, which read Parquet files from a landing directory.

Each job keeps its tables and checkpoint in ``store``. It stops after processing all available data, or keeps running if
``every`` sets a trigger interval. A later run on the same store resumes from the checkpoint. The first run fixes the
number of state ``partitions``, so size it for the stream's expected future volume.
"""

from pyspark.sql import DataFrame, SparkSession

from tabflow.passengers.tables import LABELLED, SCHEMAS
from tabflow.plans.basic_jobs import fit_basic_model
from tabflow.sources.layout import Source
from tabflow.streaming.current import CurrentPassengers, SurvivalRates, TicketGroups
from tabflow.streaming.job import read_parquet_stream
from tabflow.streaming.manifests import ManifestIngest
from tabflow.streaming.records import DailyProfile, RecordScoring

FEED_VIEWS = {
    "passengers": CurrentPassengers,
    "rates": SurvivalRates,
    "tickets": TicketGroups,
    "days": DailyProfile,
}
FILES_PER_BATCH = 1000


def run_feed_stream(
    spark: SparkSession,
    view: str,
    arrivals: str,
    store: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Incrementally update a view of the feed: current passengers, survival rates, ticket groups or daily profile."""
    feed = read_parquet_stream(
        spark, arrivals, SCHEMAS["passenger_feed"], files_per_batch
    )
    return FEED_VIEWS[view](spark, store).run(feed, every, partitions)


def run_manifest_stream(
    spark: SparkSession,
    files: str,
    arrivals: str,
    store: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Validate incoming manifest lines, writing valid records to a typed table and quarantining invalid ones."""
    lines = read_parquet_stream(
        spark, arrivals, SCHEMAS["manifest_lines"], files_per_batch
    )
    manifest_files = spark.read.schema(SCHEMAS["manifest_files"]).parquet(files)
    return ManifestIngest(spark, store, manifest_files).run(lines, every, partitions)


def run_scoring_stream(
    spark: SparkSession,
    train: Source,
    arrivals: str,
    store: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Score incoming unlabelled records with a model that is fitted and saved on the first run."""
    feed = read_parquet_stream(
        spark, arrivals, SCHEMAS["passenger_feed"], files_per_batch
    )
    job = RecordScoring(
        spark, store, lambda: fit_basic_model(LABELLED.load(spark, train))
    )
    return job.run(feed, every, partitions)
