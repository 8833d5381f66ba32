"""Queries on users' text feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.jobs.feed_store import read_feeds, write_feeds
from crowdpulse.operators import feeds, idleness
from crowdpulse.plans.shared_sql import (
    CLICKS_CTE,
    CONNECTIONS_CTE,
    FEEDS_CTE,
    MONITOR_CONNECTIONS_CTE,
    TOPIC_EVENTS_CTE,
    stays,
)
from crowdpulse.session import new_work_dir
from crowdpulse.sources.tables import read_payloads, read_table, read_tables

_FEED_LINE_EXPR = """'Received: ' || coalesce(emoji_type, 'None') || ' from ' || coalesce(user_id, 'None')
           || ' in ' || cluster_id"""


def user_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a feed of reactions and presence notices for each monitor subscriber."""
    path = new_work_dir(spark, "feeds")
    write_feeds(
        read_payloads(spark, data_dir, "topic_records"),
        *read_tables(
            spark, data_dir, "monitor_subscriptions", "fanout_clusters", "feed_requests"
        ),
        path,
    )
    return read_feeds(spark, path)


USER_FEED_SQL = f"""
WITH {TOPIC_EVENTS_CTE}, {MONITOR_CONNECTIONS_CTE}, {FEEDS_CTE}
SELECT recipient, record_ts AS line_at, 'reaction' AS kind, {_FEED_LINE_EXPR} AS line
FROM topic_events JOIN connections ON record_ts >= connected_at AND record_ts < until
WHERE list_has_all(keys, ['emoji_type', 'user_id'])
UNION ALL
SELECT recipient, notice_at, kind, line
FROM notices JOIN (SELECT recipient, min(connected_at) AS since FROM connections GROUP BY recipient)
     ON since <= notice_at
"""


def first_seen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and ID of each user's first feed request, computed in one batch."""
    first_requests = feeds.get_first_requests(
        read_table(spark, data_dir, "feed_requests")
    )
    return first_requests.select(
        "user_id", "first_seen", first_requests["feed_id"].alias("first_feed_id")
    )


FIRST_SEEN_USERS_SQL = f"""
WITH {FEEDS_CTE}
SELECT user_id, opened_at AS first_seen, feed_id AS first_feed_id FROM first_feeds
"""


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to the cluster they first requested, distributing the rest evenly."""
    return feeds.assign_clusters(
        *read_tables(spark, data_dir, "feed_requests", "fanout_clusters")
    )


def notice_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each presence notice with its recipient count."""
    return feeds.count_notice_recipients(read_table(spark, data_dir, "feed_requests"))


NOTICE_BROADCAST_SQL = f"""
WITH {FEEDS_CTE}
SELECT *, (SELECT count(*) FROM first_feeds WHERE opened_at <= notice_at) AS recipients FROM notices
"""


def feed_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five reaction lines delivered to each viewer connection."""
    tables = read_tables(
        spark, data_dir, "reactions", "subscriptions", "fanout_clusters"
    )
    return feeds.get_latest_feed_lines(*tables)


FEED_TAIL_SQL = f"""
WITH {CLICKS_CTE}, {CONNECTIONS_CTE},
numbered AS (
    SELECT *, row_number() OVER (
        ORDER BY received_at DESC, user_id NULLS LAST, emoji_type NULLS LAST) AS age
    FROM clicks
),
tails AS (
    SELECT connection_id, cluster_id, min(age, 5) AS ages
    FROM connections JOIN numbered ON received_at >= connected_at AND received_at < until
    GROUP BY connection_id, cluster_id
)
SELECT connection_id, (age - ages[1] + 1)::INTEGER AS line_no, received_at AS delivered_at,
       {_FEED_LINE_EXPR} AS line
FROM (SELECT *, unnest(ages) AS age FROM tails) JOIN numbered USING (age)
"""


def feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reaction lines that accumulate in each user's queue after they disconnect."""
    return feeds.compute_feed_backlog(
        *read_tables(spark, data_dir, "feed_requests", "reactions")
    )


FEED_BACKLOG_SQL = f"""
WITH {CLICKS_CTE}, {FEEDS_CTE},
users AS (
    SELECT user_id, count(*) AS feeds, min(opened_at) AS since,
           CASE WHEN count(closed_at) = count(*) THEN max(closed_at) END AS left_at
    FROM feeds GROUP BY user_id
)
SELECT users.user_id, users.feeds, left_at, count(received_at) AS queued,
       count(*) FILTER (received_at >= left_at) AS unread
FROM users LEFT JOIN clicks ON received_at >= since GROUP BY ALL
"""


def idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each viewer's feed deliveries using a 20-second inactivity gap."""
    return idleness.idle_sessions(
        *read_tables(spark, data_dir, "reactions", "subscriptions")
    )


IDLE_SESSIONS_SQL = f"""
WITH {CLICKS_CTE}, {CONNECTIONS_CTE}, {stays("connections")},
seconds AS (
    SELECT recipient, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n
    FROM stays JOIN clicks ON received_at >= since AND received_at < until
    GROUP BY recipient, date_trunc('second', received_at)
),
marked AS (
    SELECT *, coalesce(lag(last_at) OVER (PARTITION BY recipient ORDER BY first_at)
                       < first_at - INTERVAL 20 SECOND, true) AS opens
    FROM seconds
)
SELECT recipient, session_start, max(last_at) + INTERVAL 20 SECOND AS session_end,
       sum(n)::BIGINT AS deliveries
FROM (SELECT *, max(first_at) FILTER (opens) OVER (PARTITION BY recipient ORDER BY first_at)
                AS session_start
      FROM marked)
GROUP BY recipient, session_start
"""


def idle_disconnect_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute idle disconnects when every presence notice resets all viewers' idle timers.

    Notices triggered by the idle disconnects themselves also reset the timers.
    """
    tables = read_tables(spark, data_dir, "reactions", "subscriptions", "feed_requests")
    return idleness.compute_disconnect_cascade(*tables)
