"""Reads web archive (WARC) files and parses their records."""

import gzip
import io
import re
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substring,
    try_element_at,
    when,
)

from tabflow.llm.arrays import CHUNK_BYTES
from tabflow.llm.corpus import arrow_text_udf

# Query parameters used only to track the traffic source.
TRACKING_PARAMETER = "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_URL_PARTS = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#\s]*)([^?#]*)\??([^#]*)"
)

_HEADERS_ARROW_TYPE = pa.map_(pa.string(), pa.string())
_HEAD_ARROW_TYPE = pa.struct(
    {
        "warc": _HEADERS_ARROW_TYPE,
        "status": pa.int32(),
        "http": _HEADERS_ARROW_TYPE,
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_HEAD_TYPE = (
    "warc map<string, string>, status int, http map<string, string>, start int, end int"
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one binary ``record`` per row.

    A task holds one file in memory and decompresses it incrementally. A truncated file still yields all its complete
    records.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            stream = io.BytesIO(content)
            for record in _iter_records(
                gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
            ):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.record_batch({"record": records})
                    records, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(extract_records, "record binary")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record``; other columns are ignored.

    Returns ``record_id``, ``kind``, ``url``, ``captured_at``, all ``warc_headers``, and the HTTP ``status``,
    ``http_headers`` and ``payload``. Header names are lowercased, and the values of a repeated header are joined with
    commas. Missing fields are null; a null, non-WARC or truncated record gives an all-null row.
    """
    head = arrow_text_udf(_parse_heads, _HEAD_TYPE)("record")

    def get_warc_header(name: str) -> Column:
        return btrim(try_element_at(head.warc, lit(name)), lit("<>"))

    return records.select(
        get_warc_header("warc-record-id").alias("record_id"),
        lower(get_warc_header("warc-type")).alias("kind"),
        get_warc_header("warc-target-uri").alias("url"),
        get_warc_header("warc-date").try_cast("timestamp").alias("captured_at"),
        head.warc.alias("warc_headers"),
        head.status.alias("status"),
        head.http.alias("http_headers"),
        substring("record", head.start + 1, head.end - head.start).alias("payload"),
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form that archives use to match equivalent URLs, or null if the URL has no host.

    The scheme, credentials, ``www.``, default ports, fragment and tracking parameters are removed. The host is
    lowercased, an empty path becomes ``/``, and the remaining parameters are sorted.
    """
    host, path, query = (regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3))
    host = nullif(regexp_replace(lower(host), r"^www\.|\.?(:80|:443)?$", ""), lit(""))
    parameters = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat(host, concat_ws("?", when(path == "", "/").otherwise(path), query))


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield records, using Content-Length to find where each ends, since a payload may itself look like a record."""
    with suppress(EOFError):
        for version_line in (line for line in stream if line.startswith(b"WARC/")):
            lines = [version_line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header_block = b"".join(lines)
            yield header_block + stream.read(
                _content_length(_parse_header_fields(header_block)) or 0
            )


def _parse_heads(records: pa.Array) -> pa.StructArray:
    return pa.array(
        [_parse_head(record or b"") for record in records.to_pylist()], _HEAD_ARROW_TYPE
    )


def _parse_head(record: bytes) -> dict:
    """Return a record's WARC headers, HTTP status and headers, and payload offsets."""
    blank_line = _BLANK_LINE.search(record) if record.startswith(b"WARC/") else None
    if not blank_line:
        return {}
    warc_headers = _parse_header_fields(record[: blank_line.start()])
    start = blank_line.end()
    length = _content_length(warc_headers)
    if length is None or start + length > len(record):
        return {}
    head = {"warc": warc_headers, "start": start, "end": start + length}
    if status_line := _STATUS_LINE.match(record, start, head["end"]):
        blank_line = _BLANK_LINE.search(record, start, head["end"])
        head["start"] = blank_line.end() if blank_line else head["end"]
        head |= {
            "status": int(status_line[1]),
            "http": _parse_header_fields(record[start : head["start"]]),
        }
    return head


def _parse_header_fields(header_block: bytes) -> dict[str, str]:
    """Parse header fields into a dict, skipping the leading version or status line."""
    fields = {}
    for line in _HEADER_FOLD.sub(" ", header_block.decode(errors="replace")).split(
        "\n"
    )[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _content_length(headers: dict[str, str]) -> int | None:
    length = headers.get("content-length", "")
    return int(length) if re.fullmatch("[0-9]{1,18}", length) else None
