"""Jobs that deduplicate users and events. Their state is unbounded, so it is stored on disk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from crowdpulse.functions.lines import CONNECTED_LINE, render_template, user_or_unknown
from crowdpulse.operators.events import decode_timestamped_events
from crowdpulse.sources.versioned import VersionedTable
from crowdpulse.streaming.runtime import LARGE_STATE_SETTINGS, Run, cached

_USERS_SCHEMA = "user_id string, first_seen timestamp, first_feed_id long, line string"


def _aggregate_with_new_flag(
    df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream for update mode, setting `is_new` in the batch where a key first appears.

    In a stream, `current_timestamp` is the batch timestamp, which is stable across retries. This
    replaces `dropDuplicates`, as partial aggregation collapses duplicates before the shuffle.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(is_new, *aggregates)


def open_user_registry_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the registry table written by `start_user_register`, with one row per user."""
    return VersionedTable(spark, f"{path}/register", _USERS_SCHEMA, key=["user_id"])


def open_announcements_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the announcements table written by `start_user_register`, with one row per user."""
    return VersionedTable(spark, f"{path}/announcements", "user_id string, line string")


def start_user_register(
    feed_requests: DataFrame, output: str, run: Run
) -> StreamingQuery:
    """Register and announce each user on their first feed request.

    An earlier request that arrives late updates the registry without a second announcement.
    """
    spark = feed_requests.sparkSession
    registry = open_user_registry_table(spark, output)
    announcements = open_announcements_table(spark, output)

    def write_batch(users: DataFrame, batch_id: int) -> None:
        with cached(users):
            registry.write(users, batch_id)
            announcements.write(users.filter("is_new"), batch_id)

    request = struct(
        col("opened_at").alias("first_seen"), col("feed_id").alias("first_feed_id")
    )
    users = _aggregate_with_new_flag(
        feed_requests,
        [user_or_unknown().alias("user_id")],
        F.min(request).alias("request"),
    )
    updates = users.select(
        "user_id", "request.*", render_template(CONNECTED_LINE).alias("line"), "is_new"
    )
    return run.start(
        spark,
        updates.writeStream.outputMode("update").foreachBatch(write_batch),
        LARGE_STATE_SETTINGS,
    )


def open_distinct_events_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of deduplicated events written by `start_resend_filter`."""
    return VersionedTable(
        spark, path, "user_id string, emoji_type string, event_ts timestamp"
    )


def start_resend_filter(records: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Append each distinct event once, dropping duplicates from retries and resent flushes.

    No watermark is used: duplicates can arrive days later, and sender clocks can be off by years.
    """
    spark = records.sparkSession
    events = _aggregate_with_new_flag(
        decode_timestamped_events(records), ["event_ts", "user_id", "emoji_type"]
    )
    writer = events.filter("is_new").writeStream.outputMode("update")
    return run.start(
        spark,
        writer.foreachBatch(open_distinct_events_table(spark, output).write),
        LARGE_STATE_SETTINGS,
    )
