"""Queries that audit and archive the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.jobs.archive import archive_records, summarize_archive
from crowdpulse.operators import topic
from crowdpulse.plans.shared_sql import (
    RECORDS_CTE,
    REQUESTS_CTE,
    RUNS_CTE,
    TOPIC_EVENTS_CTE,
    build_scaled_count_expr,
)
from crowdpulse.session import new_work_dir
from crowdpulse.sources.tables import read_payloads, read_table, read_tables


def topic_scan_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the offsets read by each consumer run when starting from the latest offset."""
    return topic.summarize_consumer_runs(
        *read_tables(spark, data_dir, "topic_records", "consumer_runs")
    )


TOPIC_SCAN_FROM_LATEST_SQL = f"""
WITH {RECORDS_CTE}, {RUNS_CTE}
SELECT run_id, record_partition, count(*) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM records JOIN runs ON record_ts >= since AND record_ts < until
WHERE topic = 'emoji_topic' GROUP BY ALL
"""


def publish_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published messages per 500 ms bucket, with a running total."""
    return topic.compute_throughput(read_table(spark, data_dir, "topic_records"))


PUBLISH_THROUGHPUT_SQL = f"""
WITH {RECORDS_CTE}
SELECT time_bucket(INTERVAL 500 MILLISECOND, record_ts) AS bucket_start, count(*) AS messages,
       (sum(count(*)) OVER (ORDER BY bucket_start))::BIGINT AS running_total
FROM records GROUP BY bucket_start
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that are missing from the stored topic."""
    return topic.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


OFFSET_GAPS_SQL = f"""
WITH {RECORDS_CTE}
SELECT record_partition, lag(record_offset) OVER log + 1 AS first_missing,
       record_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
       lag(record_ts) OVER log AS before_ts, record_ts AS after_ts
FROM records
WINDOW log AS (PARTITION BY record_partition ORDER BY record_offset)
QUALIFY missing_count > 0
"""


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile submissions with topic records to find lost, resent and unlogged events."""
    return topic.reconcile(
        read_payloads(spark, data_dir, "submissions"),
        read_payloads(spark, data_dir, "topic_records"),
    )


PUBLISH_RECONCILIATION_SQL = f"""
WITH {REQUESTS_CTE}, {TOPIC_EVENTS_CTE},
both_sides AS (
    SELECT user_id, emoji_type, timestamp_text, status, true AS is_request FROM requests
    UNION ALL
    SELECT user_id, emoji_type, timestamp_text, status, false FROM topic_events
)
SELECT user_id, emoji_type, timestamp_text, count(*) FILTER (is_request) AS accepted,
       count(*) FILTER (NOT is_request) AS published,
       CASE WHEN accepted = 0 THEN 'unlogged' WHEN published < accepted THEN 'lost'
            ELSE 'resent' END AS finding
FROM both_sides WHERE status = 'accepted'
GROUP BY user_id, emoji_type, timestamp_text HAVING accepted <> published
"""


def publish_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute peak backlog of accepted requests waiting to be published."""
    return topic.compute_publish_backlog(
        read_payloads(spark, data_dir, "submissions"),
        read_payloads(spark, data_dir, "topic_records"),
    )


PUBLISH_BACKLOG_SQL = f"""
WITH {REQUESTS_CTE}, {TOPIC_EVENTS_CTE},
waits AS (
    SELECT received_at, min(record_ts) AS published_at
    FROM requests r JOIN topic_events t
      ON r.user_id IS NOT DISTINCT FROM t.user_id AND r.emoji_type IS NOT DISTINCT FROM t.emoji_type
     AND r.timestamp_text IS NOT DISTINCT FROM t.timestamp_text AND record_ts >= received_at
    WHERE r.status = 'accepted' AND t.status = 'accepted'
    GROUP BY request_id, received_at HAVING received_at < published_at
),
steps AS (
    SELECT unnest([received_at, published_at]) AS tick, unnest([1, -1]) AS step FROM waits
    UNION ALL
    SELECT unnest(generate_series(
        date_trunc('minute', received_at), published_at, INTERVAL 1 MINUTE)), 0
    FROM waits
),
levels AS (
    SELECT *, (sum(step) OVER (ORDER BY tick))::BIGINT AS waiting FROM steps
)
SELECT date_trunc('minute', tick) AS minute_start, count(*) FILTER (step = 1) AS queued,
       count(*) FILTER (step = -1) AS published, max(waiting) AS peak_waiting,
       arg_max(waiting, tick) AS waiting_at_end
FROM levels GROUP BY 1
"""


def resend_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much retries and resent flushes inflate each emoji's per-minute count."""
    return topic.resend_inflation(read_payloads(spark, data_dir, "topic_records"))


RESEND_INFLATION_SQL = f"""
WITH {TOPIC_EVENTS_CTE},
copies AS (
    SELECT user_id, emoji_type, event_ts, window_start, count(*) AS n
    FROM topic_events WHERE event_ts IS NOT NULL GROUP BY ALL
)
SELECT emoji_type, window_start, sum(n)::BIGINT AS record_count, count(*) AS distinct_count,
       max(n) AS max_copies, {build_scaled_count_expr("sum(n)")} - {build_scaled_count_expr("count(*)")} AS scaled_excess
FROM copies GROUP BY emoji_type, window_start
"""


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic by event date, quarantine invalid records and summarize the output."""
    path = new_work_dir(spark, "archive")
    archive_records(read_payloads(spark, data_dir, "topic_records"), path)
    return summarize_archive(spark, path)


ARCHIVE_TOPIC_SQL = f"""
WITH {TOPIC_EVENTS_CTE}
SELECT CASE WHEN keys IS NULL THEN 'undecodable' WHEN event_ts IS NULL THEN 'no_time'
            ELSE 'archived' END AS outcome,
       event_ts::DATE AS event_date, record_partition, count(*) AS records,
       min(record_offset) AS min_offset, max(record_offset) AS max_offset,
       count(DISTINCT user_id) AS senders
FROM topic_events GROUP BY ALL
"""
