"""Ingest and export passenger data: raw manifests, CSV files and the change feed."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.ordering import add_row_numbers, split_at
from tabflow.operators.relational import fill_nulls_from_lookup
from tabflow.passengers.feed import VERSION_ORDER, PassengerRegister, current_records
from tabflow.passengers.manifests import (
    LINE_KEY,
    RECORD_COLUMNS,
    ManifestStore,
    is_header,
    is_record,
    parse_manifests,
    check_row_counts,
)
from tabflow.passengers.tables import (
    ID,
    LABEL,
    LABELLED,
    ROW_KEY,
    SPLIT,
    combined_sort_key,
    format_predictions,
    read_combined,
    read_manifest_tables,
    read_labelled,
    read_table,
    read_unlabelled,
)
from tabflow.plans.output import job_output
from tabflow.sources.csv_files import write_csv, write_single_csv
from tabflow.sources.csv_lines import infer_types
from tabflow.workspace import new_temp_path


def manifest_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the valid manifest records. Writes the ``records`` (partitioned by kind) and ``quarantine`` tables."""
    accepted, rejected = parse_manifests(*read_manifest_tables(spark, data_dir))
    with job_output(spark, output) as writer:
        writer.table("quarantine", rejected)
        return writer.table(
            "records", accepted.select(*RECORD_COLUMNS), partition_by=["kind"]
        )


def manifest_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return rejected manifest lines with their raw text and rejection reason. Writes the ``quarantine`` table."""
    _, rejected = parse_manifests(*read_manifest_tables(spark, data_dir))
    with job_output(spark, output) as writer:
        return writer.table("quarantine", rejected)


def manifest_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from its header and all its values. Age is always read as a double."""
    lines = read_table(spark, data_dir, "manifest_lines")
    headers = lines.filter(is_header()).distinct()
    records = lines.filter(is_record()).distinct()
    return infer_types(
        headers, records, "file_id", "line_text", declared={"Age": "double"}
    )


def manifest_row_count_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compare declared and actual row counts per file. Raise on the first mismatch if ``strict``."""
    return check_row_counts(*read_manifest_tables(spark, data_dir), strict)


def manifest_merge(
    spark: SparkSession, data_dir: str, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the manifests in batches into the ``ManifestStore`` at ``store``, and return its passengers."""
    manifest_store = ManifestStore(spark, store or new_temp_path(spark, "manifests"))
    manifest_store.load_pending(*read_manifest_tables(spark, data_dir), batches)
    return manifest_store.passengers.read().select("kind", *LABELLED.names, *LINE_KEY)


def passenger_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled passengers as CSV to the ``passengers`` directory and read them back."""
    with job_output(spark, output) as writer:
        csv_dir = f"{writer.folder}/passengers"
        write_csv(LABELLED.with_headers(read_labelled(spark, data_dir)), csv_dir)
    return LABELLED.read_csv(spark, csv_dir)


def run_prediction_export(spark: SparkSession, predictions: str, file: str) -> str:
    """Merge a job's CSV predictions directory into one file sorted by id, for consumers that need a single file."""
    scored = LABELLED.only(ID, LABEL).read_csv(spark, predictions)
    write_single_csv(format_predictions(scored, LABEL), file, order_by=["PassengerId"])
    return file


def combine_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all passengers and add zero-based row numbers: labelled rows first, then by id. See ``split_combined``."""
    numbered = add_row_numbers(
        read_combined(spark, data_dir), [combined_sort_key()], "row_no"
    )
    return numbered.select(SPLIT, "row_no", *LABELLED.names)


def split_combined(
    spark: SparkSession, data_dir: str, split_index: int
) -> tuple[DataFrame, DataFrame]:
    """Split the result of ``combine_and_split`` in two. Splitting at the labelled row count recovers both tables."""
    return split_at(combine_and_split(spark, data_dir), split_index)


def passenger_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the change feed into the ``PassengerRegister`` at ``store``, seeded from both passenger tables."""
    register = PassengerRegister(spark, store or new_temp_path(spark, "register"))
    register.start_from(
        read_labelled(spark, data_dir), read_unlabelled(spark, data_dir)
    )
    register.upsert(read_table(spark, data_dir, "passenger_feed"))
    return register.read()


def patch_missing_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null ages with each passenger's latest non-null age from the change feed. Existing ages are preserved."""
    age_updates = (
        read_table(spark, data_dir, "passenger_feed")
        .select(ID, *VERSION_ORDER, "age")
        .dropna(subset=["age"])
    )
    passengers = read_combined(spark, data_dir).select(*ROW_KEY, "age")
    return fill_nulls_from_lookup(
        passengers, current_records(age_updates), ID, "age", source="age_source"
    )
