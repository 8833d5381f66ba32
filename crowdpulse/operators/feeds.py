"""User text feeds: reaction lines, presence notices and queue backlogs.

A user is registered at their first feed request and never removed. As a result, reconnects produce
no notice, and disconnected users keep receiving notices.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    nullif,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
)

from crowdpulse.functions.lines import (
    CONNECTED_LINE,
    DISCONNECTED_LINE,
    REACTION_LINE,
    render_template,
    user_or_unknown,
)
from crowdpulse.functions.payloads import has_fields
from crowdpulse.functions.routing import hashed_cluster
from crowdpulse.functions.times import MAX_END_MICROS, end_micros
from crowdpulse.operators.delivery import with_arrival_time, deliver
from crowdpulse.operators.events import decode_events, filter_not_null
from crowdpulse.operators.registry import to_connection_intervals, route_connections
from crowdpulse.primitives.intervals import interval_join, get_time_span
from crowdpulse.primitives.joins import collect_config_values
from crowdpulse.primitives.timeline import with_events_before, with_latest_events
from crowdpulse.session import materialize


def get_first_requests(feed_requests: DataFrame) -> DataFrame:
    """Return each user's earliest feed request, breaking ties by the lowest `feed_id`."""
    request = struct(
        col("opened_at").alias("first_seen"), "feed_id", "requested_cluster"
    )
    return (
        feed_requests.groupBy(user_or_unknown().alias("user_id"))
        .agg(F.min(request).alias("request"))
        .select("user_id", "request.*")
    )


def assign_clusters(feed_requests: DataFrame, clusters: DataFrame) -> DataFrame:
    """Set each user's `cluster_id` from their first request, or else by hash (flagged `assigned`)."""
    fallback_cluster = hashed_cluster(
        col("user_id"), collect_config_values(clusters, "cluster_id")
    )
    return get_first_requests(feed_requests).select(
        "user_id",
        "first_seen",
        "requested_cluster",
        col("requested_cluster").isNull().alias("assigned"),
        coalesce("requested_cluster", fallback_cluster).alias("cluster_id"),
    )


def build_presence_notices(feed_requests: DataFrame) -> DataFrame:
    """Build one `connected` notice per user and one `disconnected` notice per closed feed."""
    connected = get_first_requests(feed_requests).select(
        "feed_id",
        lit("connected").alias("kind"),
        "user_id",
        col("first_seen").alias("notice_at"),
        render_template(CONNECTED_LINE).alias("line"),
    )
    disconnected = (
        filter_not_null(feed_requests, "closed_at")
        .select(
            "feed_id",
            user_or_unknown().alias("user_id"),
            col("closed_at").alias("notice_at"),
        )
        .distinct()
        .withColumns(
            {"kind": lit("disconnected"), "line": render_template(DISCONNECTED_LINE)}
        )
    )
    return connected.unionByName(disconnected)


def count_notice_recipients(feed_requests: DataFrame) -> DataFrame:
    """Return each notice with `recipients`, the number of users first seen at or before it."""
    notices = materialize(build_presence_notices(feed_requests))
    notice_micros = unix_micros("notice_at")
    registrations = notices.filter(col("kind") == "connected").select(
        notice_micros.alias("at")
    )
    return with_events_before(
        notices.withColumn("at", notice_micros + 1), registrations
    ).select(*notices.columns, col("events_before").alias("recipients"))


def _get_task_count(df: DataFrame, rows_per_task: int | None) -> int | None:
    """Return a task count that meets `rows_per_task`, or None if no repartitioning is needed."""
    if not rows_per_task or (row_count := df.count()) <= rows_per_task:
        return None
    return max(
        ceil(row_count / rows_per_task), df.sparkSession.sparkContext.defaultParallelism
    )


def fan_out_notices(
    feed_requests: DataFrame, subscriptions: DataFrame, rows_per_task: int | None = None
) -> DataFrame:
    """Fan out each notice to every `recipient` who had connected by then, even if disconnected.

    If set, `rows_per_task` is the approximate limit on input notices per task.
    """
    recipient_intervals = (
        filter_not_null(subscriptions, "recipient")
        .groupBy("recipient")
        .agg(
            unix_micros(F.min("connected_at")).alias("start"),
            lit(MAX_END_MICROS).alias("end"),
        )
    )
    timestamps = feed_requests.select(
        explode(array("opened_at", "closed_at")).alias("instant")
    )
    notices = build_presence_notices(feed_requests)
    if num_tasks := _get_task_count(timestamps, rows_per_task):
        notices = notices.repartition(num_tasks, "feed_id")
    return interval_join(
        notices,
        "notice_at",
        recipient_intervals,
        get_time_span(timestamps, "instant"),
        num_tasks,
    )


def build_reaction_lines(
    records: DataFrame,
    subscriptions: DataFrame,
    clusters: DataFrame,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Build a feed `line` for each delivery of a record that has `emoji_type` and `user_id` keys.

    If set, `rows_per_task` is the approximate limit on input records per task.
    """
    time_span = get_time_span(records, "record_ts")
    if num_tasks := _get_task_count(records, rows_per_task):
        records = records.repartition(num_tasks, "record_partition", "record_offset")
    valid_events = decode_events(records).filter(
        has_fields(col("fields"), ["emoji_type", "user_id"])
    )
    deliveries = deliver(
        valid_events.drop("fields"),
        subscriptions,
        clusters,
        span=time_span,
        tasks=num_tasks,
    )
    return deliveries.withColumn("line", render_template(REACTION_LINE))


def build_user_feeds(
    records: DataFrame,
    subscriptions: DataFrame,
    clusters: DataFrame,
    feed_requests: DataFrame,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Return all reaction and presence lines as `recipient`, `line_at`, `kind` and `line`.

    If set, `rows_per_task` is the approximate limit on input records or notices per task. Larger
    inputs are repartitioned before the fan-out to recipients.
    """
    reaction_lines = build_reaction_lines(
        records, subscriptions, clusters, rows_per_task
    ).select(
        "recipient",
        col("record_ts").alias("line_at"),
        lit("reaction").alias("kind"),
        "line",
    )
    presence_lines = fan_out_notices(
        feed_requests, subscriptions, rows_per_task
    ).select("recipient", col("notice_at").alias("line_at"), "kind", "line")
    return reaction_lines.unionByName(presence_lines)


def get_latest_feed_lines(
    reactions: DataFrame,
    subscriptions: DataFrame,
    clusters: DataFrame,
    max_lines: int = 5,
) -> DataFrame:
    """Return the latest `max_lines` reaction lines per connection; `line_no` 1 is the newest."""
    connections = to_connection_intervals(
        route_connections(subscriptions, clusters)
    ).select("connection_id", "cluster_id", "start", col("end").alias("at"))
    tiebreakers = [asc_nulls_last("user_id"), asc_nulls_last("emoji_type")]
    return (
        with_latest_events(
            connections, with_arrival_time(reactions), tiebreakers, max_lines
        )
        .select(
            "connection_id",
            "cluster_id",
            "start",
            posexplode("latest").alias("age", "event"),
        )
        .select("*", "event.*")
        .filter(col("at") >= col("start"))
        .select(
            "connection_id",
            (col("age") + 1).alias("line_no"),
            timestamp_micros("at").alias("delivered_at"),
            render_template(REACTION_LINE).alias("line"),
        )
    )


def compute_feed_backlog(feed_requests: DataFrame, reactions: DataFrame) -> DataFrame:
    """Count each user's reactions `queued` since their first request and `unread` since `left_at`.

    `left_at` is null until all of the user's feeds are closed.
    """
    users = materialize(
        feed_requests.groupBy(user_or_unknown().alias("user_id")).agg(
            count_distinct("feed_id").alias("feeds"),
            F.min(unix_micros("opened_at")).alias("joined"),
            F.max(end_micros("closed_at")).alias("left"),
        )
    )
    boundaries = users.withColumn(
        "at", explode(array("joined", greatest("joined", "left")))
    )
    remaining_count = reactions.count() - col("events_before")
    left_at = timestamp_micros(nullif("left", lit(MAX_END_MICROS))).alias("left_at")
    return (
        with_events_before(boundaries, with_arrival_time(reactions))
        .groupBy("user_id", "feeds", "left")
        .agg(
            F.max(remaining_count).alias("queued"),
            F.min(remaining_count).alias("unread"),
        )
        .select("user_id", "feeds", left_at, "queued", "unread")
    )
