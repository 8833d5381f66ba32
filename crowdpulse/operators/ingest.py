"""Request validation, payload profiling and health metrics for the ingest API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    size,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from crowdpulse.functions import payloads
from crowdpulse.functions.times import (
    MINUTE,
    SECOND,
    bucket_start,
    elapsed_micros,
    floor_to,
)
from crowdpulse.operators.events import decode_complete_events, with_event_time
from crowdpulse.primitives.columns import with_column_once
from crowdpulse.primitives.running import RunningAggregate, with_running_aggregates
from crowdpulse.session import materialize

ACCEPTED = "accepted"
MISSING_FIELDS = "missing_fields"
MALFORMED = "malformed"


def validate_requests(
    requests: DataFrame,
    body_col: str = "request_body",
    required_fields: Sequence[str] = payloads.EVENT_FIELDS,
) -> DataFrame:
    """Add `status` and `missing_fields` to a batch or streaming DataFrame of requests.

    Only the presence of the keys is checked, so null values, wrong types and extra keys all pass. A
    body that is not exactly one strict JSON object is malformed, and its `missing_fields` is null.
    """
    missing_fields = col("missing_fields")
    status = (
        when(missing_fields.isNull(), MALFORMED)
        .when(size(missing_fields) > 0, MISSING_FIELDS)
        .otherwise(ACCEPTED)
    )
    missing_fields_expr = payloads.missing_fields(
        payloads.object_keys(col(body_col)), required_fields
    )
    validated = with_column_once(requests, "missing_fields", missing_fields_expr)
    return validated.select(*requests.columns, status.alias("status"), missing_fields)


def count_by_status(submissions: DataFrame) -> DataFrame:
    """Count `requests` by validation `status`, with each status's `share` of the total."""
    status_counts = (
        validate_requests(submissions)
        .groupBy("status")
        .agg(count("*").alias("requests"))
    )
    total = F.sum("requests").over(Window.partitionBy())
    return status_counts.withColumn("share", col("requests") / total)


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Compute line count, total bytes and maximum line size per `received_date` and `status`."""
    body_bytes = octet_length("request_body").cast("long")
    return (
        validate_requests(lines)
        .groupBy("received_date", "status")
        .agg(
            count("*").alias("line_count"),
            F.sum(body_bytes).alias("total_bytes"),
            F.max(body_bytes).alias("longest_bytes"),
        )
    )


def profile_payload_keys(submissions: DataFrame) -> DataFrame:
    """Profile top-level JSON keys and value types: request counts and first and last seen times.

    `share` is relative to all bodies that are JSON objects. A null entry is appended for each such
    body so that the denominator is computed in the same pass.
    """
    entries = array_append(payloads.field_types(col("request_body")), lit(None))
    profile = materialize(
        submissions.select("received_at", inline(entries))
        .groupBy("json_key", "json_type")
        .agg(
            count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    object_count = (
        profile.filter(col("json_key").isNull()).agg(F.sum("requests")).scalar()
    )
    return profile.filter(col("json_key").isNotNull()).select(
        "json_key",
        "json_type",
        "requests",
        (col("requests") / object_count).alias("share"),
        "first_seen",
        "last_seen",
    )


def profile_time_formats(
    submissions: DataFrame, tolerance: int = 15 * MINUTE
) -> DataFrame:
    """Profile accepted requests by timestamp `zone` and `fraction_digits`, both null if invalid.

    `far_off` counts timestamps more than `tolerance` from the server's receive time. Timestamps
    without a zone are parsed as UTC, so a high rate in that group suggests senders use local time.
    """
    timestamp_text = col("timestamp_text")
    is_valid = col("event_ts").isNotNull()
    zone = (
        when(timestamp_text.endswith("Z"), "utc")
        .when(col("has_zone"), "offset")
        .otherwise("none")
    )
    precision = length(regexp_extract(timestamp_text, r"\.(\d+)", 1))
    return (
        with_event_time(decode_complete_events(submissions, "request_body"))
        .withColumns(
            {"zone": when(is_valid, zone), "fraction_digits": when(is_valid, precision)}
        )
        .groupBy("zone", "fraction_digits")
        .agg(
            count("*").alias("requests"),
            count_distinct("user_id").alias("senders"),
            count_if(
                F.abs(elapsed_micros("event_ts", "received_at")) > tolerance
            ).alias("far_off"),
        )
    )


def compute_health_metrics(submissions: DataFrame) -> DataFrame:
    """Compute per-minute load, rejections, peak requests per second and longest request gap.

    Gaps are measured from the previous request with no lookback limit, so an outage is reported in
    the minute in which it ends.
    """
    load_metrics = (
        validate_requests(submissions)
        .groupBy(bucket_start("received_at", SECOND).alias("second"))
        .agg(
            count("*").alias("requests"),
            count_if(col("status") != ACCEPTED).alias("rejected"),
            F.sum(zeroifnull(octet_length("request_body"))).alias("body_bytes"),
        )
        .groupBy(bucket_start("second", MINUTE).alias("minute_start"))
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("rejected").alias("rejected"),
            F.sum("body_bytes").alias("body_bytes"),
            F.max("requests").alias("peak_per_second"),
        )
    )
    request_time = col("at")
    timestamps = submissions.select(unix_micros("received_at").alias("at")).distinct()
    max_gaps = (
        with_running_aggregates(
            timestamps,
            [],
            ["at"],
            previous=RunningAggregate(F.max, request_time, "before"),
        )
        .groupBy(timestamp_micros(floor_to(request_time, MINUTE)).alias("minute_start"))
        .agg(F.max(request_time - col("previous")).alias("longest_silence_us"))
    )
    return load_metrics.join(max_gaps, "minute_start")
