"""Restores the content of "304 Not Modified" revisit records, which crawlers store without a payload.

An as-of join on capture time matches each revisit to the latest earlier full response for the same canonical URL. If
their cache validators match, the revisit inherits that response's payload and headers, with the header updates that a
304 allows.

The as-of join uses only ids and timestamps. Payloads are joined afterwards, once per revisit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    concat,
    floor,
    last,
    lit,
    lower,
    map_concat,
    map_filter,
    regexp_replace,
    sha2,
    struct,
    to_json,
    try_element_at,
    unix_seconds,
    when,
    xxhash64,
    zip_with,
)

from tabflow.llm.corpus import deduplicate_by_key, materialize
from tabflow.llm.warc import canonical_url, parse_records

# Headers that a 304 can update on a stored response (RFC 9110, section 15.4.5). All others keep their stored values.
UPDATABLE_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
_TIME_BUCKET_SECONDS = 3600


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit among the binary WARC records in the ``record`` column.

    Each row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``; the matched response's
    ``source_id`` and ``source_captured_at``; and an ``outcome``. The outcome is ``no_earlier_response``;
    ``validator_mismatch`` if the ETag, Last-Modified date, payload digest or referenced record id differs;
    ``no_validator`` if none of these is present on both records; or otherwise ``resolved``. Only resolved rows have
    ``http_headers`` and a ``payload``, which may be empty and has no size limit.

    A full response has status 200 and is not marked as truncated. It must be strictly earlier than the revisit, and
    timestamp ties go to the greatest record id. Records are deduplicated. Null or malformed records and all other
    columns are ignored, and a revisit without a URL or timestamp gets ``no_earlier_response``. Empty input returns an
    empty result.
    """
    captures_df = materialize(_extract_captures(records_df))
    revisits_df = captures_df.filter("is_revisit").drop("key", "payload")
    responses_df = captures_df.filter("NOT is_revisit").select(
        col("key").alias("source_key"), struct("*").alias("source")
    )
    matched_df = revisits_df.join(
        materialize(_find_latest_prior_responses(captures_df)),
        ["canonical_url", "captured_at"],
        "left",
    )
    # Salt null join keys with values that never match, so unmatched revisits do not skew a single partition.
    salted_key = coalesce("source_key", xxhash64("record_id", "url").cast("string"))
    joined_df = matched_df.withColumn("source_key", salted_key).join(
        responses_df, "source_key", "left"
    )

    source = col("source")
    revisit_validators = _cache_validators(
        col("http_headers"),
        col("warc_headers"),
        _get_header(col("warc_headers"), "warc-refers-to"),
    )
    source_validators = _cache_validators(
        source.http_headers,
        source.warc_headers,
        _get_header(source.warc_headers, "warc-record-id"),
    )
    validators_match = array_min(
        zip_with(
            revisit_validators, source_validators, lambda left, right: left == right
        )
    )
    outcome = (
        when(source.isNull(), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
    )
    return joined_df.select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        source.record_id.alias("source_id"),
        source.captured_at.alias("source_captured_at"),
        outcome.otherwise("no_validator").alias("outcome"),
        when(
            validators_match, _merge_headers(source.http_headers, col("http_headers"))
        ).alias("http_headers"),
        when(validators_match, source.payload).alias("payload"),
    )


def _extract_captures(records_df: DataFrame) -> DataFrame:
    """Return the full responses and not-modified revisits, deduplicated by a content hash stored in ``key``."""
    warc_headers = col("warc_headers")
    status = col("status")
    is_full_response = (
        (col("kind") == "response")
        & (status == 200)
        & _get_header(warc_headers, "warc-truncated").isNull()
    )
    is_not_modified = _get_header(warc_headers, "warc-profile").contains(
        _NOT_MODIFIED_PROFILE
    ) | (status == 304)
    hash_inputs = [
        to_json(struct(warc_headers, status, "http_headers")),
        xxhash64("payload").cast("string"),
    ]
    columns = {
        "is_revisit": when((col("kind") == "revisit") & is_not_modified, True).when(
            is_full_response, False
        ),
        "canonical_url": canonical_url(col("url")),
        "key": sha2(concat(*hash_inputs), 256),
    }
    return deduplicate_by_key(
        parse_records(records_df).withColumns(columns), "key"
    ).filter("is_revisit IS NOT NULL")


def _find_latest_prior_responses(captures_df: DataFrame) -> DataFrame:
    """Return the ``source_key`` of the latest earlier full response for each revisit's canonical URL and timestamp.

    Captures can be heavily skewed by URL, so a URL's full history is never sorted in one task. They are aggregated to
    one row per URL and timestamp and sorted within hourly buckets. Only each bucket's last response is carried forward.
    """
    response = when(~col("is_revisit"), struct("captured_at", "record_id", "key"))
    timeline = captures_df.dropna(subset=["canonical_url", "captured_at"]).groupBy(
        "canonical_url", "captured_at"
    )
    timeline = timeline.agg(
        F.max(response).alias("response"), bool_or("is_revisit").alias("revisited")
    )
    timeline = timeline.withColumn(
        "slice", floor(unix_seconds("captured_at") / _TIME_BUCKET_SECONDS)
    )

    def get_prior_response_key(order_col: str, *partition_cols: str) -> Column:
        window_spec = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("response.key", ignorenulls=True).over(window_spec)

    within_bucket_df = timeline.withColumn(
        "in_slice", get_prior_response_key("captured_at", "canonical_url", "slice")
    ).filter("revisited")
    buckets_df = timeline.groupBy("canonical_url", "slice").agg(
        F.max("response").alias("response")
    )
    forward_filled_df = buckets_df.select(
        "canonical_url",
        "slice",
        get_prior_response_key("slice", "canonical_url").alias("carried"),
    )
    joined_df = within_bucket_df.join(forward_filled_df, ["canonical_url", "slice"])
    return joined_df.select(
        "canonical_url",
        "captured_at",
        coalesce("in_slice", "carried").alias("source_key"),
    )


def _cache_validators(
    http_headers: Column, warc_headers: Column, record_id: Column
) -> Column:
    """Return the validators that identify a page version. ETags use weak comparison, as in a conditional request."""
    etag = regexp_replace(_get_header(http_headers, "etag"), "^W/", "")
    return array(
        etag,
        _get_header(http_headers, "last-modified"),
        lower(_get_header(warc_headers, "warc-payload-digest")),
        record_id,
    )


def _merge_headers(source_headers: Column, revisit_headers: Column) -> Column:
    updates = map_filter(revisit_headers, lambda name, _: name.isin(*UPDATABLE_HEADERS))
    unchanged = map_filter(
        source_headers, lambda name, _: _get_header(updates, name).isNull()
    )
    return coalesce(map_concat(unchanged, updates), source_headers)


def _get_header(headers: Column, name: Column | str) -> Column:
    return try_element_at(headers, lit(name))
