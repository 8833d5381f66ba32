"""Queries on message delivery from clusters to subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.operators import delivery
from crowdpulse.operators.events import filter_non_empty_payloads
from crowdpulse.plans.shared_sql import (
    CLICKS_CTE,
    CONNECTIONS_CTE,
    TOPIC_EVENTS_CTE,
    stays,
)
from crowdpulse.sources.tables import read_payloads, read_table, read_tables


def cluster_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each non-empty topic record to every cluster."""
    non_empty_records = filter_non_empty_payloads(
        read_payloads(spark, data_dir, "topic_records")
    )
    cluster_records = delivery.fan_out(
        non_empty_records, read_table(spark, data_dir, "fanout_clusters")
    )
    return cluster_records.select(
        "cluster_id", "record_partition", "record_offset", "payload"
    )


CLUSTER_FAN_OUT_SQL = f"""
WITH {TOPIC_EVENTS_CTE}
SELECT cluster_id, record_partition, record_offset, payload
FROM topic_events JOIN fanout_clusters ON is_forwarded
"""


def subscriber_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reactions delivered to each connection across all subscribers."""
    tables = read_tables(
        spark, data_dir, "reactions", "subscriptions", "fanout_clusters"
    )
    return delivery.delivery_totals(*tables)


SUBSCRIBER_DELIVERIES_SQL = f"""
WITH {CLICKS_CTE}, {CONNECTIONS_CTE}
SELECT connection_id, cluster_id, count(received_at) AS delivered,
       count(*) FILTER (user_id = recipient) AS own_delivered,
       min(received_at) AS first_delivery, max(received_at) AS last_delivery
FROM connections LEFT JOIN clicks ON received_at >= connected_at AND received_at < until
GROUP BY connection_id, cluster_id
"""


def missed_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reactions that viewers missed while reconnecting."""
    tables = read_tables(spark, data_dir, "subscriptions", "reactions")
    return delivery.count_missed_during_reconnects(*tables)


MISSED_REACTIONS_SQL = f"""
WITH {CLICKS_CTE}, {CONNECTIONS_CTE}, {stays("connections")},
gaps AS (
    SELECT recipient, lag(until) OVER (PARTITION BY recipient ORDER BY since) AS gap_start,
           since AS gap_end
    FROM stays QUALIFY gap_end <= gap_start + INTERVAL 60 SECOND
)
SELECT recipient, gap_start, gap_end, count(received_at) AS missed
FROM gaps LEFT JOIN clicks ON received_at >= gap_start AND received_at < gap_end GROUP BY ALL
"""


def cluster_egress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute egress to all subscribers, in messages and bytes, per cluster and minute."""
    return delivery.compute_egress(
        read_payloads(spark, data_dir, "topic_records"),
        *read_tables(spark, data_dir, "subscriptions", "fanout_clusters"),
    )


CLUSTER_EGRESS_SQL = f"""
WITH {TOPIC_EVENTS_CTE}, {CONNECTIONS_CTE},
copies AS (
    SELECT cluster_id, record_ts, octet_length(record_value) AS bytes,
           (SELECT count(*) FROM connections c WHERE c.cluster_id = fanout_clusters.cluster_id
            AND record_ts >= connected_at AND record_ts < until) AS live
    FROM topic_events JOIN fanout_clusters ON is_forwarded
)
SELECT cluster_id, date_trunc('minute', record_ts) AS minute_start, count(*) AS records,
       sum(live)::BIGINT AS sends, sum(live * bytes)::BIGINT AS sent_bytes
FROM copies GROUP BY 1, 2
"""


def reactions_by_sender_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactions by emoji, minute and the cluster the sender was connected to."""
    tables = read_tables(
        spark, data_dir, "reactions", "subscriptions", "fanout_clusters"
    )
    return delivery.counts_by_sender_cluster(*tables)


REACTIONS_BY_SENDER_CLUSTER_SQL = f"""
WITH {CLICKS_CTE}, {CONNECTIONS_CTE},
placed AS (
    SELECT emoji_type, received_at,
           (SELECT arg_max(cluster_id, (connected_at, connection_id)) FROM connections
            WHERE recipient = user_id AND received_at >= connected_at AND received_at < until)
               AS cluster_id
    FROM clicks
)
SELECT cluster_id, emoji_type, date_trunc('minute', received_at) AS minute_start,
       count(*) AS event_count
FROM placed GROUP BY ALL
"""
