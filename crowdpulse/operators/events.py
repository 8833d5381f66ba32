"""Decode and encode reaction events as JSON payloads, for batch and streaming DataFrames."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, when

from crowdpulse.functions import payloads
from crowdpulse.functions.times import format_time, names_zone, parse_time
from crowdpulse.primitives.columns import with_column_once

# The columns that hold an event's three fields as strings.
EVENT_TEXT_COLUMNS = ("user_id", "emoji_type", "timestamp_text")


# Cache both expressions: they take hundreds of JVM calls to build and are needed every micro-batch.
@cache
def _parse_payload_fields(payload: str) -> Column:
    return payloads.object_fields(col(payload))


@cache
def _non_empty_json_text(payload: str) -> Column:
    text = col(payload).cast("string")
    return when(~payloads.is_empty_value(text) & payloads.is_json_value(text), text)


def with_payload_fields(df: DataFrame, payload: str = "record_value") -> DataFrame:
    """Add `fields`, the payload's top-level keys and values; null if not a strict JSON object."""
    return with_column_once(df, "fields", _parse_payload_fields(payload))


def decode_events(df: DataFrame, payload: str = "record_value") -> DataFrame:
    """Add `fields` and the three event string columns, without dropping or failing on bad rows.

    Missing keys, JSON nulls and malformed payloads all produce null.
    """
    values = (payloads.field_value(col("fields"), key) for key in payloads.EVENT_FIELDS)
    return with_payload_fields(df, payload).withColumns(
        dict(zip(EVENT_TEXT_COLUMNS, values, strict=True))
    )


def with_event_time(
    events: DataFrame, timestamp_col: str = "timestamp_text"
) -> DataFrame:
    """Add `event_ts` and `has_zone` (whether a time zone was given); both null if parsing fails."""
    parsed = with_column_once(events, "event_ts", parse_time(col(timestamp_col)))
    return parsed.withColumn(
        "has_zone", when(col("event_ts").isNotNull(), names_zone(col(timestamp_col)))
    )


def decode_timestamped_events(
    df: DataFrame, payload: str = "record_value"
) -> DataFrame:
    """Decode events and keep those with a valid event time, which is required for counting."""
    return with_event_time(decode_events(df, payload)).filter(
        col("event_ts").isNotNull()
    )


def decode_complete_events(df: DataFrame, payload: str = "record_value") -> DataFrame:
    """Decode events and keep those with all three required keys, matching ingest validation."""
    return decode_events(df, payload).filter(payloads.has_fields(col("fields")))


def filter_non_empty_payloads(
    records: DataFrame, payload: str = "record_value"
) -> DataFrame:
    """Keep records with a non-empty JSON value, and add that value as the string column `payload`.

    Undecodable values are dropped, as are null, false, zero and empty strings, arrays and objects.
    Everything else is kept, whether or not it is a reaction.
    """
    return filter_not_null(
        with_column_once(records, "payload", _non_empty_json_text(payload)), "payload"
    )


def encode_events(reactions: DataFrame) -> DataFrame:
    """Add `timestamp_text` and the JSON `payload`.

    Null fields are serialized, because a payload with a missing key would fail validation.
    """
    column_key_pairs = zip(EVENT_TEXT_COLUMNS, payloads.EVENT_FIELDS, strict=True)
    event = struct(*(col(column).alias(key) for column, key in column_key_pairs))
    return reactions.withColumn("timestamp_text", format_time("event_ts")).withColumn(
        "payload", to_json(event, {"ignoreNullFields": "false"})
    )


def require_user(events: DataFrame) -> DataFrame:
    """Drop rows whose `user_id` is null or empty. Whitespace-only IDs are kept."""
    return events.filter(col("user_id") != "")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using predicates that push down to Parquet."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df
