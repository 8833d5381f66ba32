"""Topic sources and sinks backed by Kafka or a directory of Parquet files.

Both brokers return records with the `topic_records` schema plus a `headers` map.
Both accept messages with the columns `topic`, `payload` and `headers`, and publish them without a
key.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    current_timestamp,
    element_at,
    lit,
    map_entries,
    map_from_arrays,
    shiftrightunsigned,
    timestamp_micros,
    transform,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from crowdpulse.functions.times import MAX_END_MICROS, MILLISECOND
from crowdpulse.sources.files import Folder
from crowdpulse.sources.tables import stream_parquet

REACTION_TOPIC = "emoji_topic"

_KAFKA_SCHEME = "kafka://"

# `topic` is last because Spark appends partition columns to the end of the schema.
_STORED_RECORD_SCHEMA = """
    record_offset long, record_partition long, record_key binary, record_value binary,
    record_ts timestamp, ts_type int, headers map<string,string>, topic string
"""


def get_dead_letter_topic(topic: str) -> str:
    """Return the name of the dead-letter topic for messages rejected from `topic`."""
    return f"{topic}_rejected"


@dataclass(frozen=True)
class FolderBroker:
    """Broker backed by Parquet files partitioned by topic. Can also read a `topic_records` table.

    Each file written by a task acts as a topic partition, with row indexes as offsets, so offsets
    are contiguous and writers need no coordination. Streaming writes are exactly-once, and new
    consumers start at the earliest record by default. `options` are passed to Spark's file source.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    start: int | None = None

    def read(self, spark: SparkSession, topic: str = REACTION_TOPIC) -> DataFrame:
        """Read all records of a topic as a batch DataFrame."""
        records = spark.read.schema(_STORED_RECORD_SCHEMA).parquet(self.path)
        return _with_partition_and_offset(records).filter(col("topic") == topic)

    def subscribe(
        self, spark: SparkSession, topic: str = REACTION_TOPIC, *extra_topics: str
    ) -> DataFrame:
        """Read one or more topics as a streaming DataFrame."""
        records = _with_partition_and_offset(
            stream_parquet(spark, self.path, _STORED_RECORD_SCHEMA, **self.options)
        )
        if self.start is not None:
            records = records.filter(
                col("record_ts") >= timestamp_micros(lit(self.start))
            )
        return records.filter(col("topic").isin(topic, *extra_topics))

    def from_oldest(self) -> FolderBroker:
        """Return a copy whose new consumers start at the earliest record."""
        return replace(self, start=None)

    def since(self, start_micros: int) -> FolderBroker:
        """Return a copy whose new consumers read records published at or after `start_micros`."""
        return replace(self, start=start_micros)

    def end_time(self, spark: SparkSession, topic: str = REACTION_TOPIC) -> int:
        """Return the exclusive upper bound of a topic's timestamps, in epoch microseconds."""
        latest_micros = (
            self.read(spark, topic).agg(unix_micros(F.max("record_ts"))).first()[0]
        )
        return -MAX_END_MICROS if latest_micros is None else latest_micros + 1

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages to their topics."""
        if Folder(messages.sparkSession, self.path).find("_spark_metadata"):
            raise ValueError(
                f"A stream owns {self.path}; its readers would not see added files."
            )
        _to_records(messages).write.mode("append").partitionBy("topic").parquet(
            self.path
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""
        writer = _to_records(messages).writeStream.format("parquet")
        return writer.partitionBy("topic").option("path", self.path)


@dataclass(frozen=True)
class KafkaBroker:
    """Broker backed by a Kafka cluster. Requires the `spark-sql-kafka-0-10` package.

    Publishing is at-least-once, and new consumers start at the latest offset. `options` are passed
    to the connector, e.g. to set starting offsets, limit batch size or configure authentication.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def settings(self, **defaults: str) -> dict[str, str]:
        """Return the connector options, with `self.options` overriding `defaults`."""
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def read(self, spark: SparkSession, topic: str = REACTION_TOPIC) -> DataFrame:
        """Read all retained records of a topic as a batch DataFrame."""
        settings = self.settings(subscribe=topic, includeHeaders="true")
        return from_kafka(spark.read.format("kafka").options(**settings).load())

    def subscribe(
        self, spark: SparkSession, topic: str = REACTION_TOPIC, *extra_topics: str
    ) -> DataFrame:
        """Read one or more topics as a streaming DataFrame."""
        topics = ",".join([topic, *extra_topics])
        settings = self.settings(
            subscribe=topics, includeHeaders="true", startingOffsets="latest"
        )
        return from_kafka(spark.readStream.format("kafka").options(**settings).load())

    def from_oldest(self) -> KafkaBroker:
        """Return a copy whose new consumers default to the earliest offset."""
        return KafkaBroker(
            self.servers, {"startingOffsets": "earliest", **self.options}
        )

    def since(self, start_micros: int) -> KafkaBroker:
        """Return a copy whose new consumers read records published at or after `start_micros`."""
        start_options = {
            "startingTimestamp": str(-(-start_micros // MILLISECOND)),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return KafkaBroker(self.servers, {**start_options, **self.options})

    def end_time(self, spark: SparkSession, topic: str = REACTION_TOPIC) -> int:
        """Return the current time in epoch microseconds, as records are timestamped on publish."""
        return time.time_ns() // 1000

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""
        to_kafka(messages).write.format("kafka").options(**self.settings()).save()

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""
        return to_kafka(messages).writeStream.format("kafka").options(**self.settings())


Broker = FolderBroker | KafkaBroker


def open_broker(location: str, options: Mapping[str, str] | None = None) -> Broker:
    """Return a `KafkaBroker` for `kafka://host:port[,host:port]`, otherwise a `FolderBroker`."""
    if location.startswith(_KAFKA_SCHEME):
        return KafkaBroker(location.removeprefix(_KAFKA_SCHEME), options or {})
    return FolderBroker(location, options or {})


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the record schema, keeping the last value of each header."""
    header_keys = array_distinct(col("headers.key"))

    def get_last_value(key: Column) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == key)
        return element_at(matches, -1)["value"].cast("string")

    return records.select(
        col("offset").alias("record_offset"),
        col("partition").cast("long").alias("record_partition"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        col("timestamp").alias("record_ts"),
        col("timestampType").alias("ts_type"),
        map_from_arrays(header_keys, transform(header_keys, get_last_value)).alias(
            "headers"
        ),
        "topic",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    headers = map_entries("headers").cast("array<struct<key:string,value:binary>>")
    return messages.select(
        "topic", col("payload").cast("binary").alias("value"), headers.alias("headers")
    )


def _with_partition_and_offset(records: DataFrame) -> DataFrame:
    """Derive partition and offset from the file name and row index, unless already stored."""
    file_hash = shiftrightunsigned(xxhash64("_metadata.file_name"), 1)
    return records.withColumns(
        {
            "record_offset": coalesce("record_offset", "_metadata.row_index"),
            "record_partition": coalesce("record_partition", file_hash),
        }
    )


def _to_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        lit(None).cast("binary").alias("record_key"),
        col("payload").cast("binary").alias("record_value"),
        current_timestamp().alias("record_ts"),
        lit(0).alias("ts_type"),
        col("headers").cast("map<string,string>"),
        "topic",
    )
