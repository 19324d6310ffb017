"""Ingest manifests: CSV passenger lists that offices register in one table and deliver as raw lines in another."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    every,
    lit,
    when,
    xxhash64,
)

from tabflow.functions.categories import case_when
from tabflow.operators.lookup import lookup_join, estimate_table_bytes
from tabflow.operators.relational import RowCountError, last_per_key, split_by_null
from tabflow.operators.splitting import FOLD, with_folds
from tabflow.passengers.tables import ID, LABELLED, SCHEMAS, TRAIN, UNLABELLED
from tabflow.sources.csv_lines import parse_lines
from tabflow.sources.stored import AppendOnlyTable, KeyedTable
from tabflow.workspace import materialize

LINE_KEY = ["file_id", "line_no"]
RECORD_SCHEMA = f"file_id bigint, line_no bigint, kind string, {LABELLED.ddl}"
RECORD_COLUMNS = [*LINE_KEY, "kind", *LABELLED.names]
QUARANTINE_SCHEMA = f"{SCHEMAS['manifest_lines']}, reason string"
QUARANTINE_COLUMNS = [*LINE_KEY, "line_text", "reason"]

_FILE_STATE_SCHEMA = "file_id bigint, lines bigint, checksum bigint, announced boolean"


def is_header() -> Column:
    return col("line_no") == 1


def is_record() -> Column:
    """Return whether a line is a data record, meaning any non-empty line after the header, valid or not."""
    return (col("line_no") > 1) & (col("line_text") != "")


def parse_and_validate_records(
    record_lines: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse deduplicated record lines once and return the accepted records and the rejected lines.

    Accepted records have ``RECORD_COLUMNS`` and their file's ``received_at``. Rejected lines have ``QUARANTINE_COLUMNS``.
    """
    joined = lookup_join(
        record_lines, files.select("file_id", "kind", "received_at"), "file_id"
    )
    parsed = parse_lines(
        joined, "line_text", [(col("kind") == TRAIN, LABELLED), (lit(True), UNLABELLED)]
    )
    reason = when(col("kind").isNull(), "unlisted_file").otherwise(col("reason"))
    rejected, accepted = split_by_null(
        materialize(parsed.withColumn("reason", reason)), "reason"
    )
    return accepted.select(*RECORD_COLUMNS, "received_at"), rejected.select(
        *QUARANTINE_COLUMNS
    )


def parse_manifests(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop headers, empty lines and duplicates from raw lines, then apply ``parse_and_validate_records``."""
    return parse_and_validate_records(lines.filter(is_record()).distinct(), files)


def check_row_counts(
    lines: DataFrame, files: DataFrame, strict: bool = False
) -> DataFrame:
    """Compare declared and actual row counts per file, including invalid records. Raise on a mismatch if ``strict``."""
    row_counts = lines.groupBy("file_id").agg(
        count_distinct(when(is_record(), col("line_no"))).alias("records")
    )
    expected = col("declared_rows")
    actual = coalesce("records", lit(0))
    rules = [
        (col("kind").isNull(), "unlisted"),
        (expected.isNull(), "undeclared"),
        (expected == actual, "ok"),
    ]
    status = case_when(rules, "mismatch")
    report = files.join(row_counts, "file_id", "full").select(
        "file_id",
        expected.alias("expected_rows"),
        actual.alias("actual_rows"),
        status.alias("status"),
    )
    if strict and (
        row := report.filter(col("status") == "mismatch").orderBy("file_id").first()
    ):
        raise RowCountError(
            f"Expected {row.expected_rows} rows in file {row.file_id}, found {row.actual_rows}"
        )
    return report


def latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest record per kind and passenger id, ordering by ``received_at``, file id and line number."""
    return last_per_key(records, ["kind", ID], ["received_at", *LINE_KEY])


class ManifestStore:
    """Directory-backed store for the latest passenger records, quarantined lines and a log of loaded files.

    The log tracks each file's state: its set of line numbers and whether it is registered. A file becomes pending
    again when new lines arrive or it is registered after being loaded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        record_schema = f"{RECORD_SCHEMA}, received_at timestamp_ntz"
        self.passengers = KeyedTable(
            spark, f"{folder}/passengers", record_schema, ["kind", ID], latest_versions
        )
        self.loaded_files = AppendOnlyTable(
            spark, f"{folder}/loaded_files", _FILE_STATE_SCHEMA
        )
        self._verdicts = KeyedTable(
            spark,
            f"{folder}/quarantine",
            QUARANTINE_SCHEMA,
            LINE_KEY,
            _deduplicate_validation_results,
        )

    def quarantine(self) -> DataFrame:
        """Return the lines that are still quarantined, with their rejection reasons."""
        return self._verdicts.read().filter(col("reason").isNotNull())

    def load(self, lines: DataFrame, files: DataFrame) -> None:
        """Load one batch of lines. Loads are idempotent and order-independent."""
        accepted, rejected = parse_manifests(lines, files)
        self.passengers.upsert(accepted)
        resolved = self._verdicts.read_keys(accepted).withColumn("reason", lit(None))
        self._verdicts.upsert(rejected.unionByName(resolved))
        # Write the file states last so that an interrupted load leaves the batch pending.
        self.loaded_files.append(_compute_file_states(lines, files))

    def load_pending(self, lines: DataFrame, files: DataFrame, batches: int) -> None:
        """Incrementally load new or changed files, split into ``batches`` ranges of file ids."""
        loaded = self.loaded_files.read()
        pending = materialize(
            _compute_file_states(lines, files)
            .join(loaded, loaded.columns, "left_anti")
            .select("file_id")
        )
        batched = (
            pending.withColumn(FOLD, lit(0))
            if batches == 1
            else with_folds(pending, "file_id", batches)
        )
        id_ranges = batched.groupBy(FOLD).agg(F.min("file_id"), F.max("file_id"))
        pending_lookup = pending.withColumn("is_pending", lit(True))
        lookup_bytes = estimate_table_bytes(pending)
        for _, min_id, max_id in sorted(id_ranges.take(batches)):
            in_range = col("file_id").between(min_id, max_id)
            flagged = lookup_join(
                lines.filter(in_range),
                pending_lookup.filter(in_range),
                "file_id",
                lookup_bytes,
            )
            self.load(
                flagged.filter("is_pending").drop("is_pending"), files.filter(in_range)
            )
        self.passengers.compact()


def _compute_file_states(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the count and checksum of each delivered file's distinct line numbers, and whether it is registered."""
    by_file = lines.select(*LINE_KEY).distinct().groupBy("file_id")
    file_stats = by_file.agg(
        count("*").alias("lines"), bit_xor(xxhash64("line_no")).alias("checksum")
    )
    registered = files.select("file_id", lit(True).alias("announced"))
    return file_stats.join(registered, "file_id", "left").fillna({"announced": False})


def _deduplicate_validation_results(verdicts: DataFrame) -> DataFrame:
    """Keep one validation result per line. A null reason means the line was accepted and takes precedence.

    Otherwise, keep the minimum reason: errors found after a file is registered sort before ``unlisted_file``.
    """
    reason = when(every(col("reason").isNotNull()), F.min("reason"))
    return verdicts.groupBy(*LINE_KEY, "line_text").agg(reason.alias("reason"))
