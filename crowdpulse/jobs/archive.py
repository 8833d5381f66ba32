"""Typed topic archive partitioned by event date, with a quarantine table for invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from crowdpulse.functions.times import utc_date
from crowdpulse.operators.events import decode_events, with_event_time
from crowdpulse.session import materialize
from crowdpulse.sources.versioned import VersionedTable

ARCHIVED = "archived"
NO_TIME = "no_time"
UNDECODABLE = "undecodable"

_OFFSET_KEYS = ["record_partition", "record_offset"]
_RECORD_SCHEMA = (
    "record_partition long, record_offset long, record_ts timestamp, user_id string"
)


def events_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the archived events table. Filters on `event_date` use partition pruning."""
    schema = f"{_RECORD_SCHEMA}, emoji_type string, event_ts timestamp, event_date date"
    return VersionedTable(spark, f"{path}/events", schema, folder_per="event_date")


def quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of invalid records, with raw bytes and the failure reason in `outcome`."""
    schema = f"{_RECORD_SCHEMA}, record_value binary, outcome string"
    return VersionedTable(spark, f"{path}/quarantine", schema, folder_per="outcome")


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    events = events_table(spark, path).read().withColumn("outcome", lit(ARCHIVED))
    return events.unionByName(
        quarantine_table(spark, path).read(), allowMissingColumns=True
    )


def _filter_new_records(records: DataFrame, archived: DataFrame) -> DataFrame:
    """Drop already archived records, checking only the input's `record_ts` range of the archive."""
    if archived.isEmpty():
        return records
    bounds = records.agg(
        *(unix_micros(agg_fn("record_ts")) for agg_fn in (F.min, F.max))
    ).first()
    in_range = col("record_ts").between(
        *(timestamp_micros(lit(t or 0)) for t in bounds)
    )
    return records.join(archived.filter(in_range), _OFFSET_KEYS, "left_anti")


def _to_archive_rows(records: DataFrame) -> DataFrame:
    is_event = col("event_ts").isNotNull()
    outcome = (
        when(is_event, ARCHIVED).when(isnull("fields"), UNDECODABLE).otherwise(NO_TIME)
    )
    return with_event_time(decode_events(records)).select(
        *_OFFSET_KEYS,
        "record_ts",
        "user_id",
        "emoji_type",
        "event_ts",
        utc_date("event_ts").alias("event_date"),
        when(~is_event, col("record_value")).alias("record_value"),
        outcome.alias("outcome"),
    )


def archive_records(records: DataFrame, path: str) -> None:
    """Append topic records to the archive, skipping any whose partition and offset already exist.

    Rows written by an interrupted run are skipped the same way, so a rerun completes the load.
    """
    spark = records.sparkSession
    new_rows = materialize(
        _to_archive_rows(_filter_new_records(records, _read_archive(spark, path)))
    )
    is_event = col("outcome") == ARCHIVED
    # Rebalance to avoid small files for outlier dates caused by clock skew, and to split large days.
    for table, rows in [
        (
            events_table(spark, path),
            new_rows.filter(is_event).hint("rebalance", "event_date"),
        ),
        (
            quarantine_table(spark, path),
            new_rows.filter(~is_event).hint("rebalance", "outcome"),
        ),
    ]:
        table.write(rows, table.next_version())


def summarize_archive(spark: SparkSession, path: str) -> DataFrame:
    """Summarize the archive by `outcome`, `event_date` and topic partition."""
    return (
        _read_archive(spark, path)
        .groupBy("outcome", "event_date", "record_partition")
        .agg(
            count("*").alias("records"),
            F.min("record_offset").alias("min_offset"),
            F.max("record_offset").alias("max_offset"),
            count_distinct("user_id").alias("senders"),
        )
    )
