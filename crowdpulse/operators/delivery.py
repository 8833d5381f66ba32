"""Fan-out: every event is delivered through every cluster to all connections active at that time.

Events are never replayed, and senders receive their own events. `deliver` produces one row per
delivery, which suits a few long-lived subscribers. For the whole audience the output would grow as
events times viewers, so the reports here use running counts and never materialize the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    count,
    explode,
    get,
    isnull,
    octet_length,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from crowdpulse.functions.routing import DEFAULT_CLUSTER
from crowdpulse.functions.times import MINUTE, floor_to
from crowdpulse.operators.events import filter_non_empty_payloads, filter_not_null
from crowdpulse.operators.registry import to_connection_intervals, route_connections
from crowdpulse.primitives.intervals import (
    count_interval_changes,
    find_interval_gaps,
    interval_join,
    find_latest_active_interval,
)
from crowdpulse.primitives.joins import build_hot_key_predicate, collect_config_array
from crowdpulse.primitives.running import (
    RunningAggregate,
    latest,
    with_running_aggregates,
)
from crowdpulse.primitives.timeline import with_events_within
from crowdpulse.session import materialize


def with_arrival_time(reactions: DataFrame) -> DataFrame:
    """Return each reaction's sender, emoji and `at`, its arrival (and delivery) time in micros."""
    return reactions.select(
        unix_micros("received_at").alias("at"), "user_id", "emoji_type"
    )


def fan_out(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replicate each batch or streaming row for every `cluster_id`, without a join or shuffle."""
    return df.withColumn(
        "cluster_id", explode(collect_config_array(clusters, "cluster_id"))
    )


def deliver(
    records: DataFrame,
    subscriptions: DataFrame,
    clusters: DataFrame,
    timestamp_col: str = "record_ts",
    span: tuple[int, int] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join each batch or streaming record to every connection active at its `timestamp_col`.

    Adds `connection_id`, `cluster_id` and `recipient`. Every cluster receives every record, so a
    connection's cluster only labels its deliveries. Passing the records' time `span` avoids an
    extra scan. If the input is partitioned across `tasks` tasks, delivery keeps that parallelism.
    """
    connections = to_connection_intervals(
        route_connections(subscriptions, clusters)
    ).select("connection_id", "cluster_id", "recipient", "start", "end")
    return interval_join(records, timestamp_col, connections, span, tasks)


def delivery_totals(
    reactions: DataFrame, subscriptions: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Compute the `delivered` count and the first and last delivery times per connection.

    `own_delivered` counts the delivered reactions that the connection's recipient sent.
    """
    connections = to_connection_intervals(route_connections(subscriptions, clusters))
    events = with_arrival_time(reactions).withColumnRenamed("user_id", "recipient")
    totals = with_events_within(
        connections.select("connection_id", "cluster_id", "start", "end"), events
    )
    own_totals = with_events_within(
        filter_not_null(connections, "recipient").select(
            "connection_id", "recipient", "start", "end"
        ),
        filter_not_null(events, "recipient"),
        ["recipient"],
    ).select("connection_id", col("events").alias("own"))
    return totals.join(own_totals, "connection_id", "left").select(
        "connection_id",
        "cluster_id",
        col("events").alias("delivered"),
        zeroifnull("own").alias("own_delivered"),
        timestamp_micros("first_at").alias("first_delivery"),
        timestamp_micros("last_at").alias("last_delivery"),
    )


def count_missed_during_reconnects(
    subscriptions: DataFrame, reactions: DataFrame, max_gap: int = MINUTE
) -> DataFrame:
    """Count the reactions `missed` in each gap between a recipient's connections.

    Gaps longer than `max_gap` are treated as absences rather than reconnects, and are excluded.
    """
    connections = to_connection_intervals(filter_not_null(subscriptions, "recipient"))
    gaps = find_interval_gaps(connections, ["recipient"])
    reconnects = materialize(gaps.filter(col("end") - col("start") <= max_gap))
    return with_events_within(reconnects, with_arrival_time(reactions)).select(
        "recipient",
        timestamp_micros("start").alias("gap_start"),
        timestamp_micros("end").alias("gap_end"),
        col("events").alias("missed"),
    )


def compute_egress(
    records: DataFrame, subscriptions: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Compute forwarded `records`, `sends` and `sent_bytes` per cluster and minute."""
    traffic = materialize(
        filter_non_empty_payloads(records)
        .groupBy(unix_micros("record_ts").alias("at"))
        .agg(count("*").alias("records"), F.sum(octet_length("payload")).alias("bytes"))
    )
    connection_changes = count_interval_changes(
        to_connection_intervals(route_connections(subscriptions, clusters)),
        ["cluster_id"],
    )
    timeline = fan_out(traffic, clusters).unionByName(
        connection_changes, allowMissingColumns=True
    )
    running_connection_count = RunningAggregate(F.sum, col("starts") - col("ends"))
    active_connections = zeroifnull("live")
    # Connection changes have null `records`, so they sort before traffic with the same timestamp.
    return (
        with_running_aggregates(
            timeline, ["cluster_id"], ["at", "records"], live=running_connection_count
        )
        .filter(col("records").isNotNull())
        .groupBy(
            "cluster_id",
            timestamp_micros(floor_to(col("at"), MINUTE)).alias("minute_start"),
        )
        .agg(
            F.sum("records").alias("records"),
            F.sum(active_connections * col("records")).alias("sends"),
            F.sum(active_connections * col("bytes")).alias("sent_bytes"),
        )
    )


def counts_by_sender_cluster(
    reactions: DataFrame, subscriptions: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Count reactions by minute, emoji and the cluster of the sender's latest active connection.

    The cluster is null if the sender was not connected. A shared id has many connections and many
    reactions, so a direct join would cause a row explosion. Instead, connections are reduced to the
    timestamps at which an id's cluster changes, and that cluster is forward-filled onto reactions.
    """
    connections = to_connection_intervals(
        route_connections(filter_not_null(subscriptions, "recipient"), clusters)
    )
    # Encode clusters as 1-based indexes (0 for none), since integers aggregate without a sort.
    cluster_ids = array_append(
        collect_config_array(clusters, "cluster_id"), DEFAULT_CLUSTER
    )
    cluster_index = (
        array_position(cluster_ids, col("cluster_id")).cast("int").alias("number")
    )
    cluster_changes = find_latest_active_interval(
        connections, "recipient", struct("connection_id", cluster_index)
    ).select(
        col("recipient").alias("user_id"),
        "at",
        zeroifnull("label.number").alias("switch"),
    )
    timeline = with_arrival_time(reactions).unionByName(
        materialize(cluster_changes), allowMissingColumns=True
    )
    forward_filled = with_running_aggregates(
        timeline.withColumn("is_reaction", isnull("switch")),
        ["user_id"],
        ["at", "is_reaction"],
        copies="copies",
        is_hot=build_hot_key_predicate(timeline, "user_id"),
        number=RunningAggregate(latest, col("switch")),
    )
    return (
        forward_filled.filter("is_reaction")
        .groupBy(
            get(cluster_ids, col("number") - 1).alias("cluster_id"),
            "emoji_type",
            timestamp_micros(floor_to(col("at"), MINUTE)).alias("minute_start"),
        )
        .agg(F.sum("copies").alias("event_count"))
    )
