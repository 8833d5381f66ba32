"""Subscriber registry: cluster routing, connection state and connection metrics.

A connection is live from `connected_at` (inclusive) to `disconnected_at` (exclusive). A null
`disconnected_at` means that it is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from crowdpulse.functions.routing import DEFAULT_CLUSTER, client_id, first_segment
from crowdpulse.functions.times import (
    MINUTE,
    SECOND,
    elapsed_micros,
    floor_to,
    mean_seconds,
    utc_date,
)
from crowdpulse.operators.events import filter_not_null
from crowdpulse.primitives.intervals import (
    to_intervals,
    merge_intervals,
    count_overlaps,
)
from crowdpulse.primitives.joins import lookup_join, collect_config_values
from crowdpulse.primitives.timeline import with_events_within
from crowdpulse.session import materialize

CONNECT = "connect"
DISCONNECT = "disconnect"
SEND_FAILED = "send_failed"


def route_connections(
    connections: DataFrame, clusters: DataFrame, default: str = DEFAULT_CLUSTER
) -> DataFrame:
    """Add `cluster_id` from the first `url_path` segment, or `default` (flagged `used_default`)."""
    requested_cluster = first_segment(col("url_path"))
    is_known = requested_cluster.isin(
        collect_config_values(clusters, "cluster_id")
    ).eqNullSafe(True)
    return connections.withColumns(
        {
            "cluster_id": when(is_known, requested_cluster).otherwise(default),
            "used_default": ~is_known,
        }
    )


def with_client_id(connections: DataFrame) -> DataFrame:
    """Add `client_id`, a display label. Use `connection_id` as the join key."""
    return connections.withColumn(
        "client_id", client_id(col("cluster_id"), col("connection_id"))
    )


def to_connection_intervals(connections: DataFrame) -> DataFrame:
    """Convert connection lifetimes to intervals with `start` and `end` in microseconds."""
    return to_intervals(connections, "connected_at", "disconnected_at")


def _filter_failed_sends(change_log: DataFrame) -> DataFrame:
    return change_log.filter(col("change_kind") == SEND_FAILED)


def evict_failed_connections(
    subscriptions: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Remove connections that have a failed send in the change log."""
    failed_ids = _filter_failed_sends(change_log).select("connection_id").distinct()
    return subscriptions.join(failed_ids, "connection_id", "left_anti")


def compute_eviction_rates(
    subscriptions: DataFrame, change_log: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Compute failed-send eviction counts, rates and timing per cluster and connection date."""
    first_failure = F.min(struct("logged_at", "seq", "failure_reason")).alias("failure")
    evictions = (
        _filter_failed_sends(change_log).groupBy("connection_id").agg(first_failure)
    )
    time_to_eviction = elapsed_micros("connected_at", "failure.logged_at")
    return (
        route_connections(subscriptions, clusters)
        .join(evictions, "connection_id", "left")
        .groupBy("cluster_id", utc_date("connected_at").alias("connected_date"))
        .agg(
            count("*").alias("connections"),
            count("failure").alias("evicted"),
            count_if(col("failure.failure_reason") == "timeout").alias("timeouts"),
            (count("failure") / count("*")).alias("eviction_rate"),
            mean_seconds(time_to_eviction).alias("mean_seconds_to_eviction"),
        )
    )


def get_latest_entries(change_log: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each connection's latest state, with `is_live`, from a batch or streaming change log.

    Closed connections are kept as tombstones so that a late-arriving connect cannot reopen them.
    """
    entry = struct("logged_at", "seq", "change_kind", "recipient", "url_path")
    latest = change_log.groupBy("connection_id").agg(F.max(entry).alias("entry"))
    return route_connections(
        latest.select("connection_id", "entry.*"), clusters
    ).select(
        "connection_id",
        "cluster_id",
        "recipient",
        col("logged_at").alias("connected_at"),
        (col("change_kind") == CONNECT).alias("is_live"),
    )


def filter_live_connections(entries: DataFrame) -> DataFrame:
    """Filter the output of `get_latest_entries` to live connections."""
    return entries.filter("is_live").drop("is_live")


def merge_log(subscriptions: DataFrame, change_log: DataFrame) -> DataFrame:
    """Upsert a change log into stored connections; `outcome` is inserted, updated or unchanged.

    New connections use their earliest connect entry, and `disconnected_at` is the earliest known
    end time. Both are minima, so the merge is idempotent and independent of log order.
    """
    change_kind = col("change_kind")
    entry = struct("logged_at", "seq", "recipient", "url_path")
    changes = change_log.groupBy("connection_id").agg(
        F.min(when(change_kind == CONNECT, entry)).alias("connect"),
        F.min(when(change_kind.isin(DISCONNECT, SEND_FAILED), col("logged_at"))).alias(
            "ended_at"
        ),
    )
    is_stored = col("connected_at").isNotNull()
    earliest_end = least("disconnected_at", "ended_at")
    outcome = (
        when(~is_stored, "inserted")
        .when(earliest_end.eqNullSafe(col("disconnected_at")), "unchanged")
        .otherwise("updated")
    )
    return (
        subscriptions.join(changes, "connection_id", "full")
        .filter(is_stored | col("connect").isNotNull())
        .select(
            "connection_id",
            *(
                when(is_stored, col(name)).otherwise(col("connect")[name]).alias(name)
                for name in ("recipient", "url_path")
            ),
            coalesce("connected_at", "connect.logged_at").alias("connected_at"),
            earliest_end.alias("disconnected_at"),
            outcome.alias("outcome"),
        )
    )


def compute_concurrency(subscriptions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute connects, disconnects, and peak and final concurrency per cluster and minute.

    Minutes without changes are omitted. Changes with the same timestamp are applied together, so a
    reconnect never counts as two connections.
    """
    connections = to_connection_intervals(route_connections(subscriptions, clusters))
    return count_overlaps(connections, ["cluster_id"], MINUTE).toDF(
        "cluster_id",
        "minute_start",
        "connects",
        "disconnects",
        "peak_live",
        "live_at_end",
    )


def mass_disconnects(
    subscriptions: DataFrame,
    clusters: DataFrame,
    min_dropped: int = 1,
    min_percent: int = 25,
    reconnect_timeout: int = MINUTE,
) -> DataFrame:
    """Detect seconds in which a cluster lost many connections, such as during a server restart.

    A second is reported if at least `min_dropped` and `min_percent` percent of its `connections`
    ended. A dropped connection counts as `returned` if its recipient reconnected to any cluster in
    less than `reconnect_timeout`.
    """
    connections = to_connection_intervals(route_connections(subscriptions, clusters))
    connections = connections.filter(col("start") < col("end"))
    disconnect_second = timestamp_micros(floor_to(col("end"), SECOND))
    dropped_count = col("ends")
    total_count = col("ends") + col("final")
    incidents = materialize(
        count_overlaps(connections, ["cluster_id"], SECOND)
        .filter(
            (dropped_count >= min_dropped)
            & (dropped_count * 100 >= total_count * min_percent)
        )
        .withColumns(
            {
                "incident": struct("cluster_id", "bucket_start"),
                "connections": total_count,
            }
        )
    )
    reconnect_windows = filter_not_null(connections, "recipient").select(
        struct("cluster_id", disconnect_second.alias("bucket_start")).alias("incident"),
        "connection_id",
        "recipient",
        col("end").alias("start"),
        (col("end") + reconnect_timeout).alias("end"),
    )
    reconnect_windows = lookup_join(
        reconnect_windows, incidents, "incident", "left_semi"
    )
    connect_events = connections.select("recipient", col("start").alias("at"))
    recovery_metrics = (
        with_events_within(reconnect_windows, connect_events, ["recipient"])
        .groupBy("incident")
        .agg(
            count("first_at").alias("returned"),
            mean_seconds(col("first_at") - col("start")).alias(
                "mean_seconds_to_return"
            ),
        )
    )
    return incidents.join(recovery_metrics, "incident", "left").select(
        "incident.cluster_id",
        col("incident.bucket_start").alias("second_start"),
        "connections",
        dropped_count.alias("dropped"),
        zeroifnull("returned").alias("returned"),
        "mean_seconds_to_return",
    )


def compute_watch_time(subscriptions: DataFrame) -> DataFrame:
    """Compute connection count, session count (`stays`) and watch time per non-null recipient.

    Overlapping connections are merged so their time is counted once. Open connections are capped at
    the latest timestamp in the table.
    """
    latest_micros = unix_micros(F.max(greatest("connected_at", "disconnected_at")))
    cutoff_ts = timestamp_micros(
        lit(subscriptions.agg(latest_micros).first()[0]).cast("long")
    )
    capped = subscriptions.withColumn(
        "disconnected_at", coalesce("disconnected_at", cutoff_ts)
    )
    duration = col("end") - col("start")
    return (
        merge_intervals(
            to_connection_intervals(filter_not_null(capped, "recipient")), ["recipient"]
        )
        .groupBy("recipient")
        .agg(
            F.sum("intervals").alias("connections"),
            count("*").alias("stays"),
            F.sum(duration).alias("watched_us"),
            F.max(duration).alias("longest_stay_us"),
        )
    )
