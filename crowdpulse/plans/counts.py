"""Queries that count reactions per emoji and window."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crowdpulse.jobs import count_tables, purge
from crowdpulse.operators import counting
from crowdpulse.plans.shared_sql import (
    CLICKS_CTE,
    RUNS_CTE,
    TOPIC_EVENTS_CTE,
    build_scaled_count_expr,
)
from crowdpulse.session import new_work_dir
from crowdpulse.sources.tables import read_payloads, read_table


def scaled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactions per emoji and minute, including the scaled count used for display."""
    return counting.scaled_counts(read_table(spark, data_dir, "reactions"))


SCALED_COUNTS_SQL = f"""
WITH {CLICKS_CTE}
SELECT emoji_type, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS event_count, {build_scaled_count_expr("count(*)")} AS scaled_count
FROM clicks WHERE event_ts IS NOT NULL GROUP BY emoji_type, window_start
"""


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaled counts per emoji over a one-minute window that slides every two seconds."""
    return counting.sliding_counts(read_table(spark, data_dir, "reactions"))


SLIDING_COUNTS_SQL = f"""
WITH {CLICKS_CTE},
windows AS (
    SELECT emoji_type,
           time_bucket(INTERVAL 2 SECOND, event_ts) - to_seconds(unnest(range(0, 60, 2))) AS since
    FROM clicks WHERE event_ts IS NOT NULL
)
SELECT emoji_type, since AS window_start, since + INTERVAL 1 MINUTE AS window_end,
       count(*) AS event_count, {build_scaled_count_expr("count(*)")} AS scaled_count
FROM windows GROUP BY emoji_type, since
"""


def refresh_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a changelog of displayed counts per window and refresh, including late corrections."""
    return counting.build_refresh_changelog(read_table(spark, data_dir, "reactions"))


REFRESH_CHANGELOG_SQL = f"""
WITH {CLICKS_CTE},
steps AS (
    SELECT time_bucket(INTERVAL 2 SECOND, received_at) + INTERVAL 2 SECOND AS refresh_at,
           emoji_type, window_start, count(*) AS added
    FROM clicks WHERE event_ts IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(added) OVER (PARTITION BY emoji_type, window_start ORDER BY refresh_at))::BIGINT
           AS event_count,
       {build_scaled_count_expr("event_count")} AS scaled_count,
       refresh_at > window_start + INTERVAL 2 MINUTE AS is_correction
FROM steps
"""


def count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactions and distinct senders by minute, hour, day and total, per emoji and overall."""
    return counting.count_rollup(read_table(spark, data_dir, "reactions"))


COUNT_ROLLUP_SQL = f"""
WITH {CLICKS_CTE},
periods AS (
    SELECT user_id, emoji_type, unnest(['minute', 'hour', 'day', 'total']) AS grain,
           unnest([window_start, date_trunc('hour', event_ts), date_trunc('day', event_ts), NULL])
               AS period_start
    FROM clicks WHERE event_ts IS NOT NULL
)
SELECT grain, period_start, grouping(emoji_type) = 1 AS all_emoji, emoji_type,
       count(*) AS event_count, count(DISTINCT user_id) AS senders
FROM periods GROUP BY grain, period_start, ROLLUP (emoji_type)
"""


def unique_reactors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and new senders per emoji and minute, with the top sender's share."""
    return counting.unique_reactors(read_table(spark, data_dir, "reactions"))


UNIQUE_REACTORS_SQL = f"""
WITH {CLICKS_CTE},
used AS (
    SELECT *, min(window_start) OVER (PARTITION BY user_id, emoji_type) AS first_window,
           count(*) OVER (PARTITION BY user_id, emoji_type, window_start) AS own
    FROM clicks WHERE event_ts IS NOT NULL AND user_id <> ''
)
SELECT emoji_type, window_start, count(*) AS event_count, count(DISTINCT user_id) AS senders,
       count(DISTINCT user_id) FILTER (first_window = window_start) AS new_senders,
       max(own) / count(*) AS top_sender_share
FROM used GROUP BY ALL
"""


def clock_corrected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute counts after correcting timestamps from senders with a wrong zone or date."""
    return counting.clock_corrected_counts(read_table(spark, data_dir, "reactions"))


CLOCK_CORRECTED_COUNTS_SQL = f"""
WITH {CLICKS_CTE},
drifts AS (
    SELECT user_id, list_sort(list(epoch_us(event_ts) - epoch_us(received_at))) AS leads
    FROM clicks WHERE event_ts IS NOT NULL GROUP BY user_id
),
moved AS (
    SELECT emoji_type, event_ts,
           coalesce(floor((leads[(len(leads) + 1) // 2] + 900000000) / 1800000000), 0)::BIGINT
               AS steps
    FROM clicks LEFT JOIN drifts USING (user_id) WHERE event_ts IS NOT NULL
)
SELECT emoji_type, date_trunc('minute', event_ts - to_minutes(30 * steps)) AS window_start,
       count(*) AS event_count, count(*) FILTER (steps <> 0) AS moved_count,
       {build_scaled_count_expr("count(*)")} AS scaled_count
FROM moved GROUP BY 1, 2
"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped reactions and affected windows for each candidate allowed lateness."""
    return counting.lateness_tradeoff(read_table(spark, data_dir, "reactions"))


LATENESS_TRADEOFF_SQL = f"""
WITH {CLICKS_CTE},
marked AS (
    SELECT emoji_type, window_start, max(event_ts) OVER (
        ORDER BY time_bucket(INTERVAL 2 SECOND, received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 2 SECOND PRECEDING) AS mark
    FROM clicks WHERE event_ts <= received_at + INTERVAL 60 SECOND
),
judged AS (
    SELECT lateness_seconds, emoji_type, window_start,
           window_start + INTERVAL 1 MINUTE <= mark - to_seconds(lateness_seconds) AS is_dropped
    FROM (VALUES (0), (10), (60), (300), (3600)) choices(lateness_seconds) LEFT JOIN marked ON true
)
SELECT lateness_seconds, count(*) FILTER (is_dropped) AS dropped,
       count(window_start) - dropped AS kept,
       count(DISTINCT (emoji_type, window_start)) FILTER (is_dropped) AS affected_windows
FROM judged GROUP BY lateness_seconds
"""


def upsert_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's arrivals into the minute counts table and return the table."""
    path = new_work_dir(spark, "loaded-counts")
    count_tables.merge_loads(
        read_table(spark, data_dir, "reactions"), path, datetime.date.max
    )
    return count_tables.loaded_counts_table(spark, path).read()


UPSERT_MINUTE_COUNTS_SQL = f"""
WITH {CLICKS_CTE}
SELECT emoji_type, window_start, count(*) AS event_count, {build_scaled_count_expr("count(*)")} AS scaled_count,
       count(DISTINCT received_at::DATE) AS loads,
       min(received_at)::DATE AS first_load, max(received_at)::DATE AS last_load
FROM clicks WHERE event_ts IS NOT NULL GROUP BY emoji_type, window_start
"""


def downtime_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write consumed counts, backfill records missed in downtime and return the updated windows."""
    records = read_payloads(spark, data_dir, "topic_records")
    runs = read_table(spark, data_dir, "consumer_runs")
    path = new_work_dir(spark, "repaired-counts")
    count_tables.store_seen_counts(records, runs, path)
    count_tables.repair_downtime(records, runs, path)
    return (
        count_tables.repaired_counts_table(spark, path)
        .read()
        .filter(col("missed_count") > 0)
    )


DOWNTIME_BACKFILL_SQL = f"""
WITH {TOPIC_EVENTS_CTE}, {RUNS_CTE},
judged AS (
    SELECT emoji_type, window_start,
           EXISTS (FROM runs WHERE record_ts >= since AND record_ts < until) AS seen
    FROM topic_events WHERE event_ts IS NOT NULL
)
SELECT emoji_type, window_start, count(*) FILTER (seen) AS seen_count,
       count(*) FILTER (NOT seen) AS missed_count, {build_scaled_count_expr("count(*)")} AS scaled_count
FROM judged GROUP BY emoji_type, window_start HAVING missed_count > 0
"""


def purge_automated_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete automated senders' reactions from stored history and return the change per window."""
    path = new_work_dir(spark, "purged-history")
    purge.store_history(read_table(spark, data_dir, "reactions"), path)
    removed = purge.purge_automated(read_table(spark, data_dir, "sender_labels"), path)
    return purge.join_removed_counts(
        removed, purge.history_counts_table(spark, path).read()
    )


PURGE_AUTOMATED_SENDERS_SQL = f"""
WITH {CLICKS_CTE}
SELECT emoji_type, window_start, count(*) FILTER (is_automated) AS removed_count,
       count(*) - removed_count AS event_count,
       CASE WHEN event_count > 0 THEN {build_scaled_count_expr("event_count")} END AS scaled_count
FROM clicks LEFT JOIN sender_labels USING (user_id)
WHERE event_ts IS NOT NULL GROUP BY emoji_type, window_start
"""
