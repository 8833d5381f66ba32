"""Queries that decode, filter and encode individual events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crowdpulse.operators import events
from crowdpulse.plans.shared_sql import CLICKS_CTE, TOPIC_EVENTS_CTE
from crowdpulse.session import new_work_dir
from crowdpulse.sources.tables import read_payloads, read_table
from crowdpulse.sources.topics import REACTION_TOPIC, FolderBroker

_POSITION_COLUMNS = ("record_partition", "record_offset")


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the three event fields of each topic record as strings."""
    decoded = events.decode_events(read_payloads(spark, data_dir, "topic_records"))
    return decoded.select(*_POSITION_COLUMNS, *events.EVENT_TEXT_COLUMNS)


DECODE_EVENTS_SQL = f"""
WITH {TOPIC_EVENTS_CTE}
SELECT record_partition, record_offset, user_id, emoji_type, timestamp_text FROM topic_events
"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic record's event time to UTC and flag whether it specified a time zone."""
    decoded = events.decode_events(read_payloads(spark, data_dir, "topic_records"))
    return events.with_event_time(decoded).select(
        *_POSITION_COLUMNS, "event_ts", "has_zone"
    )


PARSE_EVENT_TIME_SQL = f"""
WITH {TOPIC_EVENTS_CTE}
SELECT record_partition, record_offset, event_ts,
       CASE WHEN event_ts IS NOT NULL THEN names_zone END AS has_zone
FROM topic_events
"""


def non_empty_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decodable, non-empty topic records that are eligible for fan-out."""
    non_empty_records = events.filter_non_empty_payloads(
        read_payloads(spark, data_dir, "topic_records")
    )
    return non_empty_records.select(*_POSITION_COLUMNS, "payload")


NON_EMPTY_PAYLOADS_SQL = f"""
WITH {TOPIC_EVENTS_CTE}
SELECT record_partition, record_offset, payload FROM topic_events WHERE is_forwarded
"""


def require_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reactions with a non-empty `user_id`."""
    return events.require_user(read_table(spark, data_dir, "reactions"))


REQUIRE_USER_SQL = f"""
WITH {CLICKS_CTE}
SELECT user_id, emoji_type, event_ts, received_at FROM clicks WHERE user_id <> ''
"""


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored reaction as the JSON payload of a topic record."""
    encoded = events.encode_events(read_table(spark, data_dir, "reactions"))
    return encoded.select(*events.EVENT_TEXT_COLUMNS, "payload")


def republish_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored reactions to a new topic and return the events consumed from it."""
    broker = FolderBroker(new_work_dir(spark, "republished"))
    encoded = events.encode_events(read_table(spark, data_dir, "reactions"))
    broker.publish(
        encoded.withColumns({"topic": lit(REACTION_TOPIC), "headers": lit(None)})
    )
    consumed = events.with_event_time(events.decode_events(broker.read(spark)))
    return consumed.select("user_id", "emoji_type", "event_ts")


REPUBLISH_REACTIONS_SQL = f"""
WITH {CLICKS_CTE}
SELECT user_id, emoji_type, event_ts FROM clicks
"""
