from pathlib import Path

import pytest

from tabflow.operators.relational import RowCountError
from tabflow.passengers.manifests import ManifestStore
from tabflow.passengers.tables import (
    read_manifest_tables,
    read_labelled,
    read_unlabelled,
)
from tabflow.plans import ingestion, ingestion_sql
from tabflow.plans.output import get_latest_output_path
from tests.awkward_data import TRAIN_LINES
from tests.support import assert_matches_sql, assert_same_rows, stopping_at_write


def test_invalid_lines_are_quarantined_with_reason(spark, awkward_dir):
    quarantine_df = ingestion.manifest_quarantine(spark, awkward_dir)
    reasons = dict(
        quarantine_df.filter("file_id = 1").select("line_text", "reason").collect()
    )
    assert reasons == {line: reason for line, reason in TRAIN_LINES.items() if reason}
    assert quarantine_df.filter("file_id = 6").select(
        "reason"
    ).distinct().collect() == [("unlisted_file",)]


def test_writes_quarantine_and_records_partitioned_by_kind(
    spark, awkward_dir, tmp_path
):
    ingestion.manifest_records(spark, awkward_dir, str(tmp_path))
    run_dir = Path(get_latest_output_path(spark, str(tmp_path)))
    assert sorted(path.name for path in run_dir.glob("records/kind=*")) == [
        "kind=test",
        "kind=train",
    ]
    assert_matches_sql(
        spark.read.parquet(str(run_dir / "quarantine")),
        ingestion_sql.MANIFEST_QUARANTINE_SQL,
        awkward_dir,
    )


def test_strict_row_count_check_reports_expected_and_actual_counts(
    spark, awkward_dir, bare_dir
):
    with pytest.raises(RowCountError, match="Expected 9 rows in file 2, found 3"):
        ingestion.manifest_row_count_check(spark, awkward_dir, strict=True)
    assert ingestion.manifest_row_count_check(spark, bare_dir, strict=True).count() == 0


def test_interrupted_manifest_load_resumes_with_pending_files(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(InterruptedError), stopping_at_write(6):
        ingestion.manifest_merge(spark, awkward_dir, str(tmp_path))
    merged_df = ingestion.manifest_merge(spark, awkward_dir, str(tmp_path), batches=2)
    assert_matches_sql(merged_df, ingestion_sql.MANIFEST_MERGE_SQL, awkward_dir)
    store = ManifestStore(spark, str(tmp_path))
    assert_matches_sql(
        store.quarantine(), ingestion_sql.MANIFEST_QUARANTINE_SQL, awkward_dir
    )
    lines_df, _ = read_manifest_tables(spark, awkward_dir)
    assert_same_rows(
        store.loaded_files.read().select("file_id"),
        lines_df.select("file_id").distinct(),
    )


@pytest.mark.parametrize(
    ("early_lines", "early_files"),
    [("line_no <= 5", "true"), ("true", "false")],
    ids=["late lines", "late notice"],
)
def test_late_arriving_data_is_loaded_and_removed_from_quarantine(
    spark, small_dir, tmp_path, early_lines, early_files
):
    lines_df, files_df = read_manifest_tables(spark, small_dir)
    store = ManifestStore(spark, str(tmp_path))
    store.load_pending(
        lines_df.filter(early_lines), files_df.filter(early_files), batches=1
    )
    merged_df = ingestion.manifest_merge(spark, small_dir, str(tmp_path), batches=1)
    assert_matches_sql(merged_df, ingestion_sql.MANIFEST_MERGE_SQL, small_dir)
    assert_matches_sql(
        store.quarantine(), ingestion_sql.MANIFEST_QUARANTINE_SQL, small_dir
    )

    with stopping_at_write(1):
        store.load_pending(lines_df, files_df, batches=1)


def test_manifest_load_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    lines_df, files_df = read_manifest_tables(spark, awkward_dir)
    store = ManifestStore(spark, str(tmp_path))
    for batch_filter in ("file_id = 3", "file_id < 3", "file_id <> 3"):
        store.load(lines_df.filter(batch_filter), files_df)
    expected_df = ingestion.manifest_merge(spark, awkward_dir)
    assert_same_rows(store.passengers.read().select(*expected_df.columns), expected_df)


def test_csv_export_replaces_previous_export(spark, small_dir, awkward_dir, tmp_path):
    ingestion.passenger_csv_round_trip(spark, small_dir, str(tmp_path))
    assert (
        ingestion.passenger_csv_round_trip(spark, awkward_dir, str(tmp_path)).count()
        == 151
    )
    (part_file,) = Path(get_latest_output_path(spark, str(tmp_path))).glob(
        "passengers/*.csv"
    )
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
    assert part_file.read_text().startswith(header)


def test_split_combined_restores_source_tables(spark, awkward_dir):
    train_df, test_df = (
        df.drop("split", "row_no")
        for df in ingestion.split_combined(spark, awkward_dir, 151)
    )
    assert_same_rows(train_df, read_labelled(spark, awkward_dir))
    assert_same_rows(test_df.drop("survived"), read_unlabelled(spark, awkward_dir))
