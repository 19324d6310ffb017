"""Tests for WARC parsing and revisit resolution. All records are synthetic."""

import gzip
import random
from datetime import UTC, datetime

from pyspark.sql.functions import col

from tabflow.llm.revisits import resolve_revisits
from tabflow.llm.warc import canonical_url, parse_records, read_warc
from tabflow.workspace import create_local_dataframe
from tests.support import evaluate_expression

ETAG_HEADER = {"ETag": '"v1"'}


def record(
    record_id, kind, url, timestamp, status, http, payload=b"", warc=None
) -> bytes:
    def build_message(start_line, headers, body):
        lines = [
            start_line,
            *(f"{key}: {value}" for key, value in headers.items() if value is not None),
            "",
            "",
        ]
        return "\r\n".join(lines).encode() + body

    block = build_message(f"HTTP/1.1 {status} Reason", http, payload) if status else b""
    date = (
        None
        if timestamp is None
        else datetime.fromtimestamp(timestamp, UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": url,
        "WARC-Date": date,
    }
    return build_message(
        "WARC/1.1", {**fields, **(warc or {}), "Content-Length": len(block)}, block
    )


def make_response_record(
    record_id, url, timestamp, http=ETAG_HEADER, payload=b"page", status=200, warc=None
) -> bytes:
    return record(record_id, "response", url, timestamp, status, http, payload, warc)


def make_revisit_record(
    record_id, url, timestamp, http=ETAG_HEADER, status=304, warc=None
) -> bytes:
    return record(record_id, "revisit", url, timestamp, status, http, warc=warc)


def resolve_records_by_id(spark, records) -> dict:
    records_df = create_local_dataframe(
        spark,
        [(raw_record, "clash", 1) for raw_record in records],
        "record binary, url string, key int",
    )
    rows = resolve_revisits(records_df.repartition(3)).collect()
    assert len(rows) == len({row.record_id for row in rows})
    return {row.record_id: row for row in rows}


def test_as_of_join_selects_latest_earlier_response(spark):
    rng = random.Random(0)
    events = [
        (rng.randrange(300) * 600, f"r{n:03}", f"http://h{rng.randrange(3)}.example")
        for n in range(400)
    ]
    responses, revisits = events[:60], events[60:]
    records = [
        make_response_record(record_id, url, timestamp)
        for timestamp, record_id, url in responses
    ]
    resolved = resolve_records_by_id(
        spark,
        records
        + [
            make_revisit_record(record_id, url, timestamp)
            for timestamp, record_id, url in revisits
        ],
    )
    for timestamp, record_id, url in revisits:
        earlier_responses = [
            event for event in responses if event[2] == url and event[0] < timestamp
        ]
        assert resolved[record_id].source_id == (
            max(earlier_responses)[1] if earlier_responses else None
        )


def test_outcomes_payloads_and_merged_headers(spark):
    url = "http://example.com/a"
    payload = bytes(range(256)) * 10_000 + b"\r\n\r\n"
    response_headers = {
        **ETAG_HEADER,
        "Last-Modified": "Monday",
        "Content-Length": 7,
        "Content-Type": "text/html",
        "Expires": "soon",
    }
    revisit_headers = {
        "ETag": 'W/"v1"',
        "Content-Length": 0,
        "Expires": "later",
        "Connection": "close",
    }
    profile = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
    }
    records = [
        make_response_record(
            "full",
            url,
            10,
            response_headers,
            payload,
            warc={"WARC-Payload-Digest": "sha1:AA"},
        ),
        make_response_record("error", url, 11, status=500),
        make_response_record("cut", url, 12, warc={"WARC-Truncated": "length"}),
        make_revisit_record(
            "same",
            "https://WWW.example.com:443/a?utm_source=x#top",
            20,
            revisit_headers,
        ),
        make_revisit_record(
            "bare", url, 20, status=None, warc={**profile, "WARC-Refers-To": "<full>"}
        ),
        make_revisit_record(
            "other tag", url, 20, {"ETag": '"v2"', "Last-Modified": "Monday"}
        ),
        make_revisit_record(
            "other digest", url, 20, warc={"WARC-Payload-Digest": "sha1:BB"}
        ),
        make_revisit_record("unproven", url, 20, {}),
        make_revisit_record("too early", url, 10),
        make_revisit_record("no url", None, 20),
        make_revisit_record("no time", url, None),
        make_revisit_record("other profile", url, 20, status=200),
        *(None, b"", b"not a record", make_revisit_record("cut short", url, 20)[:-3]),
    ]
    resolved = resolve_records_by_id(spark, records * 2)
    assert {record_id: row.outcome for record_id, row in resolved.items()} == {
        **dict.fromkeys(["same", "bare"], "resolved"),
        **dict.fromkeys(["other tag", "other digest"], "validator_mismatch"),
        "unproven": "no_validator",
        **dict.fromkeys(["too early", "no url", "no time"], "no_earlier_response"),
    }
    assert {
        record_id for record_id, row in resolved.items() if row.payload is not None
    } == {"same", "bare"}
    assert (
        resolved["same"].payload == payload
        and resolved["bare"].http_headers["expires"] == "soon"
    )
    assert resolved["same"].http_headers == {
        "etag": 'W/"v1"',
        "last-modified": "Monday",
        "content-length": "7",
        "content-type": "text/html",
        "expires": "later",
    }


def test_empty_input_returns_no_rows(spark):
    assert resolve_records_by_id(spark, []) == {}


def test_reads_records_from_plain_and_truncated_gzip_files(spark, tmp_path):
    records = [
        make_response_record(
            f"r{n}",
            "http://example.com",
            n,
            payload=b"\r\n" + make_revisit_record("inner", "x", 0),
        )
        for n in range(6)
    ]
    (tmp_path / "plain.warc").write_bytes(b"\r\n\r\n".join(records[:3]))
    gzip_members = [
        gzip.compress(raw_record + b"\r\n\r\n") for raw_record in records[3:]
    ]
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(gzip_members) + gzip_members[0][:40]
    )
    assert (
        sorted(bytes(row.record) for row in read_warc(spark, str(tmp_path)).collect())
        == records
    )


def test_parses_folded_and_repeated_headers(spark):
    raw_record = make_response_record(
        "r", "http://example.com", 0, {"Vary": "a,\r\n\tb", "vary": "c"}
    )
    assert parse_records(
        create_local_dataframe(spark, [(raw_record,)], "record binary")
    ).first().http_headers == {"vary": "a, b, c"}


def test_canonical_urls(spark):
    cases = {
        "HTTP://User@WWW.Example.COM.:80": "example.com/",
        "https://m.example.com:8080/A/?b=2&utm_term=x&a=1&#part": "m.example.com:8080/A/?a=1&b=2",
        "": None,
        None: None,
    }
    assert evaluate_expression(
        spark, canonical_url(col("url")), list(cases), "url string"
    ) == list(cases.values())
