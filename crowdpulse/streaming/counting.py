"""Windowed counting jobs with three late-data strategies, and the all-time leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from crowdpulse.operators.counting import (
    ALLOWED_LATENESS,
    drop_future_events,
    scaled_counts,
)
from crowdpulse.operators.events import (
    decode_events,
    decode_timestamped_events,
    filter_not_null,
)
from crowdpulse.sources.topics import REACTION_TOPIC, Broker
from crowdpulse.sources.versioned import VersionedTable
from crowdpulse.streaming.ingest import start_publishing
from crowdpulse.streaming.runtime import LARGE_STATE_SETTINGS, Run, cached

CONSOLE = "console"

_COUNTS_SCHEMA = """
    emoji_type string, window_start timestamp, window_end timestamp,
    event_count long, scaled_count double
"""
_LEADERBOARD_SCHEMA = """
    emoji_type string, event_count long, last_published timestamp, place int, total_count long
"""


def open_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the output table of `start_counting` and `start_bounded_counting`."""
    return VersionedTable(
        spark, path, _COUNTS_SCHEMA, key=["emoji_type", "window_start"]
    )


def start_counting(records: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Aggregate topic records into scaled per-minute counts in complete output mode.

    Late reactions always update their window, so state is never evicted and holds one row per
    emoji and minute. `output` is a table path, or `console` to print the results.
    """
    spark = records.sparkSession
    writer = scaled_counts(decode_timestamped_events(records)).writeStream.outputMode(
        "complete"
    )
    if output == CONSOLE:
        writer = writer.format("console").option("truncate", "false")
    else:
        writer = writer.foreachBatch(open_counts_table(spark, output).replace)
    return run.start(spark, writer, LARGE_STATE_SETTINGS)


def start_ingest_and_counting(
    requests: DataFrame,
    broker: Broker,
    output: str,
    run: Run,
    topic: str = REACTION_TOPIC,
) -> list[StreamingQuery]:
    """Publish a stream of requests and count the records that reach the topic.

    The two stages share only the topic, so each can be stopped and resumed independently.
    """

    def start_counting_stage() -> StreamingQuery:
        records = broker.from_oldest().subscribe(requests.sparkSession, topic)
        return start_counting(records, output, run.stage("counting"))

    return run.chain(
        start_publishing(requests, broker, run.stage("ingest"), topic),
        start_counting_stage,
    )


def start_bounded_counting(
    reactions: DataFrame, output: str, run: Run, lateness: int = ALLOWED_LATENESS
) -> StreamingQuery:
    """Maintain per-minute counts with bounded state, upserting only the changed windows.

    Once the watermark passes a window, its state is evicted and any further reactions for it are
    dropped.
    """
    spark = reactions.sparkSession
    counts = scaled_counts(drop_future_events(reactions), lateness=lateness)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        open_counts_table(spark, output).write
    )
    # Skip no-data batches: they cannot change a count, and the next batch with data evicts state.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    return run.start(spark, writer, settings)


def start_window_history(
    reactions: DataFrame, output: str, run: Run, lateness: int = ALLOWED_LATENESS
) -> StreamingQuery:
    """Append each window to a Parquet directory once, after the watermark passes its end."""
    counts = scaled_counts(drop_future_events(reactions), lateness=lateness)
    writer = (
        counts.writeStream.outputMode("append").format("parquet").option("path", output)
    )
    return run.start(reactions.sparkSession, writer, appends_to=output)


def read_window_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the finalized windows written by `start_window_history`."""
    return spark.read.schema(_COUNTS_SCHEMA).parquet(path)


def open_leaderboard_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the output table of `start_leaderboard`."""
    return VersionedTable(spark, path, _LEADERBOARD_SCHEMA)


def _with_rank_and_total(totals: DataFrame) -> DataFrame:
    """Add `place` (the rank) and `total_count`, sorting only the small set of distinct counts."""
    preceding_rows = Window.orderBy(desc("event_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_rows = preceding_rows.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = (
        totals.groupBy("event_count")
        .agg(count("*").alias("tied"))
        .select(
            "event_count",
            (zeroifnull(F.sum("tied").over(preceding_rows)) + 1).alias("place"),
            F.sum(col("tied") * col("event_count")).over(all_rows).alias("total_count"),
        )
    )
    return totals.join(ranks, "event_count")


def start_leaderboard(records: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Overwrite the all-time emoji ranking after each batch. Tied counts share a rank."""
    spark = records.sparkSession
    table = open_leaderboard_table(spark, output)

    def write_batch(totals: DataFrame, batch_id: int) -> None:
        with cached(totals):
            table.replace(_with_rank_and_total(totals), batch_id)

    counts = (
        filter_not_null(decode_events(records), "emoji_type")
        .groupBy("emoji_type")
        .agg(
            count("*").alias("event_count"), F.max("record_ts").alias("last_published")
        )
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch)
    return run.start(spark, writer, LARGE_STATE_SETTINGS)
