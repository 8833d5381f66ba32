"""Queries that run a streaming job to completion over the stored tables and return its output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, unix_micros, zeroifnull

from crowdpulse.functions.times import MAX_END_MICROS, HOUR, WEEK, bucket_start
from crowdpulse.operators.events import EVENT_TEXT_COLUMNS, decode_events
from crowdpulse.plans.registry import LIVE_SUBSCRIBERS_SQL
from crowdpulse.plans.shared_sql import (
    CHANGES_CTE,
    CLICKS_CTE,
    FEEDS_CTE,
    MATCHES_CTE,
    MONITOR_CONNECTIONS_CTE,
    RECORDS_CTE,
    REQUESTS_CTE,
    RUNS_CTE,
    TOPIC_EVENTS_CTE,
    build_scaled_count_expr,
)
from crowdpulse.session import new_work_dir
from crowdpulse.sources.tables import (
    read_table,
    read_tables,
    stream_payloads,
    stream_table,
    get_table_path,
)
from crowdpulse.sources.topics import FolderBroker
from crowdpulse.streaming import (
    consumers,
    counting,
    delivery,
    first_seen,
    ingest,
    monitoring,
    service,
    sessions,
)
from crowdpulse.streaming.replay import replay
from crowdpulse.streaming.runtime import Run, await_termination

# Reactions timestamped at most 60 seconds after they were received, with the watermarks from
# one and two hourly micro-batches earlier.
_WATERMARKED_CTE = f"""{CLICKS_CTE},
hours AS (
    SELECT date_trunc('hour', received_at) AS batch,
           max(max(event_ts) FILTER (event_ts <= received_at + INTERVAL 60 SECOND))
               OVER (ORDER BY batch) - INTERVAL 1 MINUTE AS mark
    FROM clicks GROUP BY batch
),
marked AS (
    SELECT emoji_type, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
           one_back, two_back
    FROM clicks JOIN (
        SELECT batch, lag(mark, 1) OVER (ORDER BY batch) AS one_back,
               lag(mark, 2) OVER (ORDER BY batch) AS two_back
        FROM hours) ON batch = date_trunc('hour', received_at)
    WHERE event_ts <= received_at + INTERVAL 60 SECOND
)"""


def _create_output_and_run(spark: SparkSession, job_name: str) -> tuple[str, Run]:
    """Return a new output path and a `Run` that stops once all available input is processed."""
    work_dir = new_work_dir(spark, job_name)
    return f"{work_dir}/output", Run(f"{work_dir}/checkpoint", refresh=None)


def _read_reaction_history(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[tuple[DataFrame, str]]:
    reactions = read_table(spark, data_dir, "reactions")
    return [(reactions.select(*columns, "received_at"), "received_at")]


def ingest_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job to validate the request stream and return the published records."""
    output, run = _create_output_and_run(spark, "ingest")
    requests = stream_payloads(spark, data_dir, "submissions")
    broker = FolderBroker(f"{output}/topics")
    for query in ingest.start_ingest(requests, broker, f"{output}/reports", run):
        await_termination(query)
    published = decode_events(ingest.with_request_id(broker.read(spark)))
    payload = col("record_value").cast("string").alias("payload")
    return published.select("request_id", "topic", payload, *EVENT_TEXT_COLUMNS)


INGEST_AND_PUBLISH_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, 'emoji_topic' AS topic, payload, user_id, emoji_type, timestamp_text
FROM requests WHERE status = 'accepted'
"""


def stream_ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published and rejected counts and the running total per hourly ingest micro-batch."""
    output = new_work_dir(spark, "ingest-totals")
    broker = FolderBroker(f"{output}/topics")
    reports_path = f"{output}/reports"
    sources = [(read_table(spark, data_dir, "submissions"), "received_at")]
    replay(
        sources, HOUR, partial(ingest.start_ingest, broker=broker, output=reports_path)
    )
    hour_start = bucket_start("first_received", HOUR).alias("hour_start")
    reports = ingest.read_reports(spark, reports_path)
    return reports.select(hour_start, "published", "rejected", "running_total")


STREAM_INGEST_TOTALS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) FILTER (status = 'accepted') AS published, count(*) - published AS rejected,
       (sum(published) OVER (ORDER BY hour_start))::BIGINT AS running_total
FROM requests GROUP BY hour_start
"""


def stream_follow_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records stored by two consumers that subscribe from the topic's latest offsets.

    One subscribes at the start of the first consumer run, the other at the start of the last.
    """
    start_exprs = (unix_micros(agg_fn("started_at")) for agg_fn in (F.min, F.max))
    start_times = read_table(spark, data_dir, "consumer_runs").agg(*start_exprs).first()
    broker = FolderBroker(get_table_path(data_dir, "topic_records"))
    consumer_dfs = []
    for name, start_us in zip(("early", "late"), start_times, strict=True):
        output, run = _create_output_and_run(spark, f"{name}-consumer")
        records = consumers.subscribe(
            spark, broker, run, MAX_END_MICROS if start_us is None else start_us
        )
        await_termination(consumers.start_following(records, output, run))
        consumer_dfs.append(
            consumers.read_consumed_records(spark, output).withColumn(
                "consumer", lit(name)
            )
        )
    value_bytes = (
        zeroifnull(octet_length("record_value")).cast("long").alias("value_bytes")
    )
    combined = DataFrame.unionByName(*consumer_dfs)
    return combined.select(
        "consumer", "record_partition", "record_offset", "record_ts", value_bytes
    )


STREAM_FOLLOW_TOPIC_SQL = f"""
WITH {RECORDS_CTE}, {RUNS_CTE},
consumers AS (
    SELECT unnest(['early', 'late']) AS consumer, unnest([min(since), max(since)]) AS joined
    FROM runs
)
SELECT consumer, record_partition, record_offset, record_ts,
       coalesce(octet_length(record_value), 0) AS value_bytes
FROM records JOIN consumers ON record_ts >= joined WHERE topic = 'emoji_topic'
"""


def stream_scaled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaled counts per emoji and minute from the topic stream, including late events."""
    output, run = _create_output_and_run(spark, "counting")
    await_termination(
        counting.start_counting(
            stream_payloads(spark, data_dir, "topic_records"), output, run
        )
    )
    return counting.open_counts_table(spark, output).read().drop("event_count")


STREAM_SCALED_COUNTS_SQL = f"""
WITH {TOPIC_EVENTS_CTE}
SELECT emoji_type, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       {build_scaled_count_expr("count(*)")} AS scaled_count
FROM topic_events WHERE event_ts IS NOT NULL GROUP BY emoji_type, window_start
"""


def submissions_to_scaled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and counting end to end, from raw requests through a topic to scaled counts."""
    output, run = _create_output_and_run(spark, "ingest-and-counting")
    requests = stream_payloads(spark, data_dir, "submissions")
    broker = FolderBroker(f"{output}/topics")
    counts_path = f"{output}/counts"
    for query in counting.start_ingest_and_counting(requests, broker, counts_path, run):
        await_termination(query)
    return counting.open_counts_table(spark, counts_path).read()


SUBMISSIONS_TO_SCALED_COUNTS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT emoji_type, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS event_count, {build_scaled_count_expr("count(*)")} AS scaled_count
FROM requests WHERE status = 'accepted' AND event_ts IS NOT NULL GROUP BY emoji_type, window_start
"""


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each non-empty record once to every monitor connection live at its publish time."""
    output, run = _create_output_and_run(spark, "fan-out")
    records = stream_payloads(spark, data_dir, "topic_records")
    routing_tables = read_tables(
        spark, data_dir, "monitor_subscriptions", "fanout_clusters"
    )
    await_termination(delivery.start_fan_out(records, *routing_tables, output, run))
    return delivery.open_deliveries_table(spark, output).read()


STREAM_FAN_OUT_SQL = f"""
WITH {TOPIC_EVENTS_CTE}, {MONITOR_CONNECTIONS_CTE}
SELECT connection_id, record_partition, record_offset, cluster_id, recipient, payload
FROM topic_events JOIN connections ON record_ts >= connected_at AND record_ts < until
WHERE is_forwarded
"""


def stream_live_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the registry job on the connection log and return each cluster's live subscribers."""
    output, run = _create_output_and_run(spark, "registry")
    connection_log = stream_table(spark, data_dir, "connection_log")
    await_termination(
        delivery.start_registry(
            connection_log, read_table(spark, data_dir, "fanout_clusters"), output, run
        )
    )
    return delivery.read_live_subscribers(spark, output)


STREAM_LIVE_SUBSCRIBERS_SQL = LIVE_SUBSCRIBERS_SQL


def stream_delivery_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery stats per connection from the log and the topic in weekly micro-batches."""
    output = new_work_dir(spark, "delivery-service")
    table_names = "connection_log", "topic_records", "fanout_clusters"
    connection_log, records, clusters = read_tables(spark, data_dir, *table_names)
    sources = [
        (connection_log, "logged_at"),
        (records.select("record_value", "record_ts"), "record_ts"),
    ]
    start_job = partial(
        service.start_delivery_service, clusters=clusters, output=output
    )
    replay(sources, WEEK, start_job)
    return service.read_delivery_stats(spark, output)


STREAM_DELIVERY_SERVICE_SQL = f"""
WITH {CHANGES_CTE}, {TOPIC_EVENTS_CTE},
entries AS (
    SELECT *, lead(logged_at, 1, 'infinity')
        OVER (PARTITION BY connection_id ORDER BY logged_at, seq) AS until
    FROM (SELECT DISTINCT * FROM changes)
),
connects AS (
    SELECT connection_id, logged_at, until,
           first_value(coalesce(cluster_id, 'cluster_0')) OVER own AS cluster_id,
           first_value(recipient) OVER own AS recipient
    FROM entries LEFT JOIN fanout_clusters ON cluster_id = split_part(trim(url_path, '/'), '/', 1)
    WHERE change_kind = 'connect'
    WINDOW own AS (PARTITION BY connection_id ORDER BY logged_at, seq)
)
SELECT connection_id, cluster_id, recipient, count(record_ts) AS delivered,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS delivered_bytes,
       max(record_ts) AS last_delivery, max(until) = 'infinity' AS is_live
FROM connects LEFT JOIN (FROM topic_events WHERE is_forwarded)
  ON record_ts >= logged_at AND record_ts < until
GROUP BY connection_id, cluster_id, recipient
"""


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user registry from the feed request stream, with one connect notice per user."""
    output, run = _create_output_and_run(spark, "user-register")
    await_termination(
        first_seen.start_user_register(
            stream_table(spark, data_dir, "feed_requests"), output, run
        )
    )
    return first_seen.open_user_registry_table(spark, output).read()


STREAM_FIRST_SEEN_SQL = f"""
WITH {FEEDS_CTE}
SELECT user_id, notice_at AS first_seen, feed_id AS first_feed_id, line
FROM notices WHERE kind = 'connected'
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's events, removing retries and resent batches."""
    output, run = _create_output_and_run(spark, "resend-filter")
    records = stream_payloads(spark, data_dir, "topic_records")
    await_termination(first_seen.start_resend_filter(records, output, run))
    return first_seen.open_distinct_events_table(spark, output).read()


STREAM_DROP_RESENDS_SQL = f"""
WITH {TOPIC_EVENTS_CTE}
SELECT DISTINCT user_id, emoji_type, event_ts FROM topic_events WHERE event_ts IS NOT NULL
"""


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time emoji leaderboard and the total count of published events."""
    output, run = _create_output_and_run(spark, "leaderboard")
    await_termination(
        counting.start_leaderboard(
            stream_payloads(spark, data_dir, "topic_records"), output, run
        )
    )
    return counting.open_leaderboard_table(spark, output).read()


STREAM_LEADERBOARD_SQL = f"""
WITH {TOPIC_EVENTS_CTE}
SELECT emoji_type, count(*) AS event_count, max(record_ts) AS last_published,
       (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS place,
       (sum(count(*)) OVER ())::BIGINT AS total_count
FROM topic_events WHERE emoji_type IS NOT NULL GROUP BY emoji_type
"""


def stream_late_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactions per emoji and minute over hourly micro-batches.

    A watermark bounds the state, so reactions that arrive too late are dropped.
    """
    output = new_work_dir(spark, "bounded-counts")
    sources = _read_reaction_history(spark, data_dir, "emoji_type", "event_ts")
    replay(sources, HOUR, partial(counting.start_bounded_counting, output=output))
    return counting.open_counts_table(spark, output).read().drop("window_end")


STREAM_LATE_DROPPED_SQL = f"""
WITH {_WATERMARKED_CTE}
SELECT emoji_type, window_start, count(*) AS event_count, {build_scaled_count_expr("count(*)")} AS scaled_count
FROM marked WHERE two_back IS NULL OR window_end > two_back GROUP BY emoji_type, window_start
"""


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized one-minute windows, each appended once, over hourly micro-batches."""
    output = new_work_dir(spark, "window-history")
    sources = _read_reaction_history(spark, data_dir, "emoji_type", "event_ts")
    replay(sources, HOUR, partial(counting.start_window_history, output=output))
    return counting.read_window_history(spark, output).drop("window_end")


STREAM_CLOSED_WINDOWS_SQL = f"""
WITH {_WATERMARKED_CTE}
SELECT emoji_type, window_start, count(*) AS event_count, {build_scaled_count_expr("count(*)")} AS scaled_count
FROM marked
WHERE (one_back IS NULL OR window_end > one_back) AND window_end <= (SELECT max(mark) FROM hours)
GROUP BY emoji_type, window_start
"""


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reactions by sender with a 20-second inactivity gap, over weekly micro-batches."""
    output = new_work_dir(spark, "sender-sessions")
    sources = _read_reaction_history(spark, data_dir, "user_id", "emoji_type")
    replay(sources, WEEK, partial(sessions.start_sender_sessions, output=output))
    return sessions.read_sender_sessions(spark, output)


STREAM_SENDER_SESSIONS_SQL = f"""
WITH {CLICKS_CTE},
marked AS (
    SELECT *, coalesce(lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at)
                       < received_at - INTERVAL 20 SECOND, true) AS opens
    FROM clicks WHERE user_id IS NOT NULL
)
SELECT user_id, session_start, max(received_at) + INTERVAL 20 SECOND AS session_end,
       count(*) AS event_count, count(DISTINCT emoji_type) AS distinct_emojis
FROM (SELECT *, max(received_at) FILTER (opens) OVER (PARTITION BY user_id ORDER BY received_at)
                AS session_start
      FROM marked)
GROUP BY user_id, session_start
"""


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per emoji and minute whose count exceeds 1000, over weekly micro-batches."""
    output = new_work_dir(spark, "alerts")
    sources = _read_reaction_history(spark, data_dir, "emoji_type", "event_ts")
    replay(sources, WEEK, partial(monitoring.start_threshold_alerts, output=output))
    return monitoring.open_alerts_table(spark, output).read()


STREAM_THRESHOLD_ALERTS_SQL = f"""
WITH {CLICKS_CTE}
SELECT emoji_type, window_start, received_at AS crossed_at,
       count(*) OVER arrival AS count_at_crossing
FROM clicks WHERE event_ts IS NOT NULL
WINDOW arrival AS (PARTITION BY emoji_type, window_start ORDER BY received_at)
QUALIFY row_number() OVER arrival = 1001
"""


def stream_publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute publish latency per accepted request from two streams in weekly micro-batches."""
    output = new_work_dir(spark, "publish-latency")
    requests, records = read_tables(spark, data_dir, "submissions", "topic_records")
    sources = [
        (requests, "received_at"),
        (records.select("record_value", "record_ts"), "record_ts"),
    ]
    replay(sources, WEEK, partial(monitoring.start_publish_latency, output=output))
    return monitoring.read_publish_latency(spark, output)


STREAM_PUBLISH_LATENCY_SQL = f"""
WITH {MATCHES_CTE}
SELECT request_id, matches, epoch_us(published_at) - epoch_us(received_at) AS latency_us
FROM matched
"""
