"""Streaming topic consumers with a configurable starting position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crowdpulse.sources.files import Folder
from crowdpulse.sources.tables import SCHEMAS, read_parquet
from crowdpulse.sources.topics import REACTION_TOPIC, Broker
from crowdpulse.streaming.runtime import Run

OLDEST = "oldest"
LATEST = "latest"


def subscribe(
    spark: SparkSession,
    broker: Broker,
    run: Run,
    start: str | int = LATEST,
    topic: str = REACTION_TOPIC,
) -> DataFrame:
    """Stream a topic from `oldest`, `latest` (new records only) or a time in epoch microseconds.

    The starting position is saved in the checkpoint on the first run, so a restarted consumer
    resumes where it stopped and receives the records published while it was down.
    """
    marker_dir = Folder(spark, f"{run.checkpoint}/joined")
    if not marker_dir.find("*"):
        marker_dir.touch(
            str(broker.end_time(spark, topic) if start == LATEST else start)
        )
    (position,) = marker_dir.find("*")
    positioned_broker = (
        broker.from_oldest() if position == OLDEST else broker.since(int(position))
    )
    return positioned_broker.subscribe(spark, topic)


def start_following(records: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Append each consumed record to a Parquet directory exactly once, preserving its raw bytes."""
    columns = StructType.fromDDL(SCHEMAS["topic_records"]).names
    writer = (
        records.select(columns).writeStream.format("parquet").option("path", output)
    )
    return run.start(records.sparkSession, writer, appends_to=output)


def read_consumed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by `start_following`."""
    return read_parquet(spark, path, "topic_records")
