"""Test that streaming results match their batch equivalents regardless of micro-batch boundaries or restarts."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import avg, count, to_date

from tabflow.operators.groups import aggregate_event_flags
from tabflow.passengers.manifests import parse_manifests
from tabflow.passengers.row_features import person_type
from tabflow.passengers.tables import (
    LABELLED,
    read_manifest_tables,
    read_table,
    table_path,
)
from tabflow.plans.streams import (
    run_feed_stream,
    run_manifest_stream,
    run_scoring_stream,
)
from tests.awkward_data import record, write_rows
from tests.support import assert_same_rows, collect_sorted_rows, stopping_at_write


def build_daily_profile(feed_df):
    counts = map(count, ["*", "age", "fare", "cabin", "embarked"])
    return (
        feed_df.distinct()
        .groupBy(to_date("recorded_at"))
        .agg(*counts, avg("age"), avg("fare"))
    )


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return {
        "arrivals": str(tmp_path / "arrivals"),
        "store": str(tmp_path / "store"),
        "files_per_batch": 1,
    }


def write_input_files(data_dir, table_name, landing_dir, files=3):
    """Write a table's rows round-robin to spread duplicates and record versions across files."""
    rows = pq.read_table(table_path(data_dir, table_name)).to_pylist()
    for i in range(files):
        write_rows(f"{landing_dir}/{i}.parquet", table_name, rows[i::files])


def test_correction_clears_flag_and_stale_update_is_ignored(spark, folders):
    def ingest_and_collect(name, *records):
        write_rows(
            f"{folders['arrivals']}/{name}.parquet", "passenger_feed", list(records)
        )
        return collect_sorted_rows(run_feed_stream(spark, "tickets", **folders))

    woman = {"passenger_id": 1, "sex": "female", "sibsp": 1}
    initial_records = [
        record(1, 5, ticket="A", **woman),
        record(2, 5, passenger_id=2, ticket="B"),
    ]
    assert ingest_and_collect("start", *initial_records) == [
        ("A", 1, 1, 0),
        ("B", 1, 0, 0),
    ]
    assert ingest_and_collect(
        "moved", record(3, 5, ticket="B", survived=None, **woman)
    ) == [("B", 2, 0, 0)]
    assert ingest_and_collect("late", record(4, -300, ticket="C", **woman)) == [
        ("B", 2, 0, 0)
    ]


def test_late_record_is_aggregated_by_event_date(spark, folders):
    for i, records in enumerate(
        [
            [record(1, 0, 1), record(2, 24 * 29, 1)],
            [record(1, 0, 1), record(3, 0.25, 1)],
        ]
    ):
        write_rows(f"{folders['arrivals']}/{i}.parquet", "passenger_feed", records)
        daily_df = run_feed_stream(spark, "days", **folders)
    assert [row[:2] for row in collect_sorted_rows(daily_df)] == [
        (date(2024, 3, 1), 2),
        (date(2024, 3, 30), 1),
    ]


def test_state_partition_count_is_configurable(spark, folders):
    write_rows(
        f"{folders['arrivals']}/first.parquet", "passenger_feed", [record(1, 0, 1)]
    )
    run_feed_stream(spark, "days", **folders, partitions=3)
    assert len(list(Path(folders["store"]).glob("checkpoint/state/0/[0-9]*"))) == 3


def test_manifest_stream_recovers_from_failure_between_table_writes(
    spark, awkward_dir, folders
):
    write_input_files(awkward_dir, "manifest_lines", folders["arrivals"], files=4)
    files = table_path(awkward_dir, "manifest_files")
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping_at_write(4):
        run_manifest_stream(spark, files, **folders)
    result_df = run_manifest_stream(spark, files, **folders)

    accepted_df, rejected_df = parse_manifests(
        *read_manifest_tables(spark, awkward_dir)
    )
    assert_same_rows(
        result_df.filter("status = 'accepted'").drop("status"),
        accepted_df.drop("kind", "received_at"),
    )
    assert_same_rows(
        result_df.filter("status <> 'accepted'").drop(*LABELLED.names),
        rejected_df.drop("line_text"),
    )
