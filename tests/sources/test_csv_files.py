import csv
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tabflow.session import session_settings
from tabflow.sources.csv_files import (
    read_csv,
    read_numbered_lines,
    write_csv,
    write_single_csv,
)
from tabflow.workspace import create_local_dataframe
from tests.support import collect_sorted_rows

# Characters that are special in some CSV dialects. The strings generated from them are intentionally meaningless.
TRICKY_CHARACTERS = '"\\,# \t\0a𠀋'


def test_types_are_inferred_unless_declared(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_bytes(
        b'Id,Name,Age,Fare\r\n1,"Vale, Mr. Jo ""Red""",22,7.25\r\n2,,,8\r\n'
    )
    assert read_csv(spark, str(path)).dtypes == [
        ("Id", "int"),
        ("Name", "string"),
        ("Age", "int"),
        ("Fare", "double"),
    ]
    typed_df = read_csv(spark, str(path), {"Age": "double"})
    assert dict(typed_df.dtypes)["Age"] == "double"
    assert collect_sorted_rows(typed_df) == [
        (1, 'Vale, Mr. Jo "Red"', 22, 7.25),
        (2, None, None, 8),
    ]


def test_single_value_in_any_file_widens_inferred_type(spark, tmp_path):
    (tmp_path / "first").write_text("a.b,c d,e,f,g\n" + "007,1,1,1,\n" * 50)
    (tmp_path / "second.txt").write_text('a.b,c d,e,f,g\n-1,3000000000,1e3,1d,""')
    assert [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes] == [
        "int",
        "bigint",
        "double",
        *["string"] * 2,
    ]


@pytest.mark.parametrize("header_end", [b"\n", b"\r\n"])
def test_handles_mixed_line_endings_and_blank_lines_across_splits(
    spark, tmp_path, header_end
):
    (tmp_path / "list").write_bytes(
        b"a,b" + header_end + b'1,x\r\n  \n2,"y"\r\n\r\n3,z\n\n \r\n4,\r\n' * 500
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        df = read_csv(spark, str(tmp_path))
        assert df.count() == 2000
        assert collect_sorted_rows(df.distinct()) == [
            (1, "x"),
            (2, "y"),
            (3, "z"),
            (4, None),
        ]


def test_preserves_quoted_line_breaks_and_blank_fields(spark, tmp_path):
    (tmp_path / "list").write_bytes(b'a,b\r\n"x\n\n \ny",1\n" ",\r\n')
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
        (" ", None),
        ("x\n\n \ny", 1),
    ]


def test_record_with_missing_fields_raises_on_count(spark, tmp_path):
    (tmp_path / "list").write_text("a,b\n1,2\n3\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).count()


def test_requires_matching_headers_and_keeps_rows_equal_to_header(spark, tmp_path):
    (tmp_path / "first").write_bytes(b"\xef\xbb\xbfa,b\na,b\n")
    (tmp_path / "second").write_text('"a",b')
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [("a", "b")]
    (tmp_path / "third").write_text("b,a\n")
    with pytest.raises(ValueError, match="same header"):
        read_csv(spark, str(tmp_path))


def test_type_mismatch_fails_job(spark, tmp_path):
    (tmp_path / "list.csv").write_text("Age\nold\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), {"Age": "double"}).collect()


@pytest.mark.parametrize(
    "obstacles",
    ["\r\n", "\ufeff", ""],
    ids=["line breaks", "byte order marks", "plain"],
)
def test_strings_with_special_characters_round_trip(spark, tmp_path, obstacles):
    characters = TRICKY_CHARACTERS + obstacles
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(characters, repeat=length)
    ]
    df = create_local_dataframe(
        spark,
        zip(texts, range(len(texts)), texts),
        "first string, place int, last string",
    )
    write_csv(df.coalesce(1), str(tmp_path / "texts"))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        reloaded_df = read_csv(spark, str(tmp_path / "texts"), dict(df.dtypes))
        expected = [(i, text or None, text or None) for i, text in enumerate(texts)]
        assert (
            collect_sorted_rows(reloaded_df.select("place", "first", "last"))
            == expected
        )
        assert reloaded_df.rdd.getNumPartitions() > 1
    for part_file in tmp_path.glob("texts/*.csv"):
        with part_file.open(newline="", encoding="utf-8") as lines:
            assert all(
                record["last"] == texts[int(record["place"])]
                for record in csv.DictReader(lines)
            )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats(allow_nan=False), min_size=100))
def test_doubles_round_trip_without_precision_loss(spark, tmp_path_factory, numbers):
    output_dir = str(tmp_path_factory.mktemp("csv") / "numbers")
    df = create_local_dataframe(spark, enumerate(numbers), "place int, number double")
    write_csv(df, output_dir)
    assert collect_sorted_rows(read_csv(spark, output_dir, dict(df.dtypes))) == list(
        enumerate(numbers)
    )


@pytest.mark.parametrize(
    "file_system",
    ["LocalFileSystem", "RawLocalFileSystem"],
    ids=["copying", "relinking"],
)
def test_write_single_csv_sorts_rows_and_overwrites_existing_file(
    spark, tmp_path, as_if_large, file_system
):
    path = tmp_path / "out" / "numbers.csv"
    fs_conf = {
        "fs.file.impl": f"org.apache.hadoop.fs.{file_system}",
        "fs.file.impl.disable.cache": "true",
    }
    with session_settings(spark, fs_conf):
        write_single_csv(spark.range(0), str(path), ["id"])
        assert path.read_text() == "id\n"
        write_single_csv(spark.range(3000).repartition(5), str(path), ["id"])
    assert path.read_text().split() == ["id", *map(str, range(3000))]
    assert [entry.name for entry in path.parent.glob("[!.]*")] == ["numbers.csv"]


def test_failed_export_preserves_existing_file(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    write_single_csv(spark.range(1), str(path), ["id"])
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_single_csv(
            spark.range(5).select(raise_error("stop").cast("int").alias("id")),
            str(path),
            ["id"],
        )
    assert path.read_text() == "id\n0\n"


def test_write_single_csv_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(IsADirectoryError):
        write_single_csv(spark.range(1), str(tmp_path / "kept"), ["id"])
    assert (tmp_path / "kept").is_dir()


def test_line_numbers_are_preserved_across_splits(spark, tmp_path):
    lines = [f"line {i * 7919 % 1000}" for i in range(2000)]
    (tmp_path / "text").write_text("\n".join(lines) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert collect_sorted_rows(
            read_numbered_lines(spark, str(tmp_path / "text"))
        ) == list(enumerate(lines, start=1))


def test_small_files_are_coalesced(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for i in range(5 * parallelism):
        (tmp_path / f"{i}.csv").write_text(f'id,note\n{i},"two\nlines"\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        df = read_csv(spark, str(tmp_path))
    assert 0 < len(df.inputFiles()) <= parallelism
    assert sorted(df.collect()) == [(i, "two\nlines") for i in range(5 * parallelism)]
