"""Streaming sessionization of reactions by sender.

Each session is processed as partial aggregates, one row per emoji. Ingestion accepts any text as an
emoji, so a hot user ID's set of distinct emojis may be too large for a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from crowdpulse.functions.times import floor_to
from crowdpulse.operators.counting import ALLOWED_LATENESS
from crowdpulse.operators.events import filter_not_null
from crowdpulse.operators.idleness import IDLE_TIMEOUT
from crowdpulse.primitives.intervals import with_session
from crowdpulse.sources.versioned import VersionedTable
from crowdpulse.streaming.runtime import Run, cached

_SESSIONS_SCHEMA = """
    user_id string, session_start timestamp, session_end timestamp,
    event_count long, distinct_emojis long
"""
_PARTIAL_SESSIONS_SCHEMA = "user_id string, emoji_type string, first_at long, last_at long, events long, end long"


def _get_session_tables(
    spark: SparkSession, path: str
) -> tuple[VersionedTable, VersionedTable]:
    """Return the tables of closed sessions and of partial aggregates for open sessions."""
    return (
        VersionedTable(spark, f"{path}/settled", _SESSIONS_SCHEMA),
        VersionedTable(spark, f"{path}/carried", _PARTIAL_SESSIONS_SCHEMA),
    )


def _extend_sessions(
    open_partials_df: DataFrame, reactions: DataFrame, gap: int
) -> DataFrame:
    """Merge reactions into open or new sessions and return their per-emoji partial aggregates."""
    ts = unix_micros("received_at")
    events_df = filter_not_null(reactions, "user_id").select(
        "user_id",
        "emoji_type",
        ts.alias("first_at"),
        ts.alias("last_at"),
        lit(1).alias("events"),
    )
    bounds = [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
    combined_df = events_df.unionByName(open_partials_df.drop("end"))
    combined_df = combined_df.withColumn("slot", floor_to(col("first_at"), gap))
    session_bounds_df = with_session(
        combined_df.groupBy("slot", "user_id").agg(*bounds), ["user_id"], gap
    ).select(
        "slot",
        "user_id",
        col("session").alias("first_at"),
        F.max("last_at")
        .over(Window.partitionBy("user_id", "session"))
        .alias("last_at"),
    )
    return (
        combined_df.groupBy("slot", "user_id", "emoji_type")
        .agg(F.sum("events").alias("events"))
        .join(session_bounds_df, ["slot", "user_id"])
        .groupBy("user_id", "emoji_type", "first_at", "last_at")
        .agg(F.sum("events").alias("events"))
        .withColumn("end", col("last_at") + gap)
    )


def _aggregate_session_parts(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(
        "user_id",
        timestamp_micros("first_at").alias("session_start"),
        timestamp_micros("end").alias("session_end"),
    ).agg(
        F.sum("events").alias("event_count"),
        count("emoji_type").alias("distinct_emojis"),
    )


def start_sender_sessions(
    reactions: DataFrame,
    output: str,
    run: Run,
    gap: int = IDLE_TIMEOUT,
    lateness: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Group each sender's reactions into sessions that close after inactivity longer than `gap`.

    Spark's `session_window` would shuffle all rows for a shared user ID to a single task, and would
    not emit sessions still open at the end of the input. This job pre-aggregates rows by time
    bucket instead, and persists open sessions so they can be queried.

    Events may arrive out of order across batches by up to `lateness`.
    """
    spark = reactions.sparkSession
    closed_table, open_table = _get_session_tables(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _extend_sessions(open_table.read(before=batch_id), batch_df, gap)
        ) as partials_df:
            max_event_time = partials_df.agg(F.max("last_at")).first()[0]
            is_closed = col("end") + lateness < lit(max_event_time)
            closed_table.write(
                _aggregate_session_parts(partials_df.filter(is_closed)), batch_id
            )
            open_table.replace(partials_df.filter(~is_closed), batch_id)

    return run.start(spark, reactions.writeStream.foreachBatch(process_batch))


def read_sender_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read all sessions, including those that are still open."""
    closed_table, open_table = _get_session_tables(spark, path)
    next_version = open_table.next_version()
    return closed_table.read(next_version).unionByName(
        _aggregate_session_parts(open_table.read(next_version))
    )
