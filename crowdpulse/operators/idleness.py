"""Idle timeouts: a feed is disconnected when it receives no deliveries within the timeout."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from crowdpulse.functions.lines import (
    DISCONNECTED_LINE,
    render_template,
    user_or_unknown,
)
from crowdpulse.functions.times import DAY, MAX_END_MICROS, SECOND, floor_to
from crowdpulse.operators.delivery import with_arrival_time
from crowdpulse.operators.events import filter_not_null
from crowdpulse.operators.feeds import build_presence_notices
from crowdpulse.operators.registry import to_connection_intervals
from crowdpulse.primitives.intervals import (
    to_intervals,
    trim_overlaps,
    create_time_sentinels,
    interval_join,
    sessionize,
)
from crowdpulse.primitives.joins import lookup_join
from crowdpulse.primitives.running import RunningAggregate, with_running_aggregates
from crowdpulse.primitives.timeline import with_events_before
from crowdpulse.session import materialize

# Maximum time a feed waits for its next line before disconnecting.
IDLE_TIMEOUT = 20 * SECOND


def _find_idle_gaps(events: DataFrame, timeout: int) -> DataFrame:
    """Return the `start` and `end` of each gap longer than `timeout` between event times (`at`).

    The periods before the first event and after the last also count as gaps. Events are grouped
    into `timeout`-sized buckets, which are too short to contain such a gap. Only one row per bucket
    is sorted, and the bucket count bounds the number of gaps regardless of event volume.
    """
    return (
        events.select("at")
        .unionByName(create_time_sentinels(events.sparkSession))
        .groupBy(floor_to(col("at"), timeout))
        .agg(F.min("at").alias("end"), F.max("at").alias("last"))
        .select(lag("last").over(Window.orderBy("end")).alias("start"), "end")
        .filter(col("end") - col("start") > timeout)
    )


def _find_active_periods(events: DataFrame, timeout: int) -> DataFrame:
    """Return the active periods with a sequence `number` and cumulative event count (`through`).

    As in `_find_idle_gaps`, only one row per time bucket is sorted.
    """
    event_time = col("at")
    window = Window.orderBy("first_at")
    event_intervals = events.select(
        event_time.alias("first_at"),
        event_time.alias("last_at"),
        lit(1).alias("events"),
    )
    return sessionize(event_intervals, [], timeout).withColumns(
        {"number": row_number().over(window), "through": F.sum("events").over(window)}
    )


def _build_delivery_sessions(
    reactions: DataFrame, subscriptions: DataFrame, timeout: int
) -> DataFrame:
    """Group each recipient's deliveries into partial sessions: `first_at`, `last_at`, `events`.

    All connected recipients receive the same reactions, so they are idle only during global idle
    gaps. This avoids a row per delivery: the first and last delivery of a connection interval
    determine which active periods it overlaps.
    """
    events = with_arrival_time(reactions)
    connections = to_connection_intervals(filter_not_null(subscriptions, "recipient"))
    disjoint_intervals = materialize(trim_overlaps(connections, ["recipient"]))
    active_periods = materialize(_find_active_periods(events, timeout))

    boundaries = disjoint_intervals.select(
        "*", posexplode(array("start", "end")).alias("side", "at")
    )
    delivery_time = when(col("side") == 0, col("next_at")).otherwise(col("previous_at"))
    matched_boundaries = with_events_before(boundaries, events).filter(
        delivery_time.between(col("start"), col("end") - 1)
    )
    deliveries = matched_boundaries.select(
        "recipient",
        col("start").alias("span"),
        "events_before",
        delivery_time.alias("at"),
    ).withColumn("instant", timestamp_micros("at"))
    active_intervals = active_periods.selectExpr(
        "number", "first_at AS start", "last_at + 1 AS end"
    )
    overlapping_periods = (
        interval_join(
            deliveries,
            "instant",
            active_intervals,
            span=(-MAX_END_MICROS, MAX_END_MICROS),
        )
        .groupBy("recipient", "span")
        .agg(
            F.min("at").alias("earliest"),
            F.max("at").alias("latest"),
            F.min("events_before").alias("skipped"),
            F.max("events_before").alias("reached"),
            sequence(F.min("number"), F.max("number")).alias("number"),
        )
        .withColumn("number", explode("number"))
    )
    start_offset = greatest("skipped", col("through") - col("events"))
    return lookup_join(overlapping_periods, active_periods, "number").select(
        "recipient",
        greatest("earliest", "first_at").alias("first_at"),
        least("latest", "last_at").alias("last_at"),
        (least("reached", "through") - start_offset).alias("events"),
    )


def idle_sessions(
    reactions: DataFrame, subscriptions: DataFrame, timeout: int = IDLE_TIMEOUT
) -> DataFrame:
    """Split each recipient's deliveries into sessions that end `timeout` after the last delivery.

    A gap of exactly `timeout` does not split a session, even across a reconnect. Reactions are
    counted once across overlapping connections. Presence notices are ignored; see
    `compute_disconnect_cascade` to account for them.
    """
    partial_sessions = _build_delivery_sessions(reactions, subscriptions, timeout)
    return sessionize(partial_sessions, ["recipient"], timeout).select(
        "recipient",
        timestamp_micros("first_at").alias("session_start"),
        timestamp_micros(col("last_at") + timeout).alias("session_end"),
        col("events").alias("deliveries"),
    )


def _find_user_idle_intervals(
    reactions: DataFrame,
    subscriptions: DataFrame,
    feed_requests: DataFrame,
    timeout: int,
) -> DataFrame:
    """Return the intervals in which a user has an open feed but no activity to reset its timer.

    Activity is a delivery or a feed being opened. Each interval runs from the last activity
    (`last_at`) to the next one or to the close of the user's last open feed (`until`).
    """
    feeds = to_intervals(feed_requests, "opened_at", "closed_at").select(
        user_or_unknown().alias("recipient"), "start", "end"
    )
    feed_opens = feeds.groupBy("recipient", col("start").alias("last_at")).agg(
        F.max("end").alias("open_until")
    )
    activity = _build_delivery_sessions(reactions, subscriptions, timeout).unionByName(
        feed_opens.select("recipient", col("last_at").alias("first_at"), "last_at"),
        allowMissingColumns=True,
    )
    window = Window.partitionBy("recipient").orderBy("first_at")
    activity_gaps = materialize(
        sessionize(activity, ["recipient"], timeout).select(
            "recipient",
            "last_at",
            lead("first_at", 1, MAX_END_MICROS).over(window).alias("resumed"),
        )
    )
    return (
        with_running_aggregates(
            activity_gaps.unionByName(feed_opens, allowMissingColumns=True),
            ["recipient"],
            ["last_at", "resumed"],
            open_until=RunningAggregate(F.max, col("open_until")),
        )
        .filter(
            col("resumed").isNotNull() & (col("open_until") > col("last_at") + timeout)
        )
        .select("recipient", "last_at", least("resumed", "open_until").alias("until"))
    )


def _find_expiring_intervals(
    idle_intervals: DataFrame, notice_times: DataFrame, timeout: int
) -> DataFrame:
    """Return the idle intervals that would time out given only the logged notices.

    Timers can expire only in a quiet period, which runs from `timeout` after a logged notice to the
    next notice. Adds the expiry time (`due`), the bounds of its quiet period (`calm_start`,
    `calm_end`) and the start of the next quiet period (`next_calm`).
    """
    window = Window.orderBy("end")
    quiet_start = col("start") + timeout
    # Match each quiet period to the timers due within it and those postponed since the previous one.
    expiry_ranges = _find_idle_gaps(notice_times, timeout).withColumns(
        {
            "calm_start": quiet_start,
            "calm_end": col("end"),
            "next_calm": lead(quiet_start, 1, MAX_END_MICROS).over(window),
            "start": lag("end", 1, -MAX_END_MICROS).over(window),
        }
    )
    base_expiry = col("last_at") + timeout
    timers = idle_intervals.withColumn("expiry", timestamp_micros(base_expiry))
    return (
        interval_join(timers, "expiry", materialize(expiry_ranges))
        .withColumn("due", greatest(base_expiry, "calm_start"))
        .filter(col("due") < col("until"))
        .drop("expiry")
    )


def _prune_dominated_intervals(
    expiring_intervals: DataFrame, timeout: int
) -> DataFrame:
    """Keep only the idle intervals that can determine a disconnect time.

    The next disconnect depends only on the latest-ending interval among those due within `timeout`
    of the previous disconnect. An interval therefore matters only if it ends later than all
    preceding intervals, or all following intervals, in its time bucket.
    """
    interval_end = col("until")
    bucket_window = Window.partitionBy(floor_to(col("due"), timeout))

    def exceeds_preceding_max(sort_order: Column) -> Column:
        preceding_window = bucket_window.orderBy(sort_order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return coalesce(
            interval_end > F.max(interval_end).over(preceding_window), lit(True)
        )

    is_non_dominated = exceeds_preceding_max(asc("due")) | exceeds_preceding_max(
        desc("due")
    )
    return (
        expiring_intervals.groupBy("due", "calm_end", "next_calm")
        .agg(F.max(interval_end).alias("until"))
        .withColumn("is_decisive", is_non_dominated)
        .filter("is_decisive")
    )


def _compute_disconnect_times_per_block(
    intervals: DataFrame, carry_in: Mapping[int, int], timeout: int
) -> DataFrame:
    """Compute the disconnect times (`at`) of each `block`, with one iteration per disconnect time.

    `carry_in` maps each block to process to the last disconnect time before it.
    """

    def simulate_block(table: pa.Table) -> pa.Table:
        table, block = table.sort_by("due"), table["block"][0].as_py()
        due, interval_end, quiet_end, next_quiet_start = (
            table[name].to_numpy() for name in ("due", "until", "calm_end", "next_calm")
        )
        disconnect_times = [carry_in[block]]
        while True:
            # Select the timers reset by the last disconnect, plus the first one it did not reset.
            lo, hi = np.searchsorted(
                due, [disconnect_times[-1], disconnect_times[-1] + timeout], "right"
            )
            candidates = slice(lo, hi + 1)
            expiry = np.maximum(due[candidates], disconnect_times[-1] + timeout)
            expiry = np.where(
                expiry < quiet_end[candidates], expiry, next_quiet_start[candidates]
            )
            if not len(expired := expiry[expiry < interval_end[candidates]]):
                timestamps = np.array(disconnect_times[1:], np.int64)
                return pa.table(
                    {"block": np.full_like(timestamps, block), "at": timestamps}
                )
            disconnect_times.append(expired[0])

    selected_intervals = intervals.filter(col("block").isin(*carry_in))
    return selected_intervals.groupBy("block").applyInArrow(
        simulate_block, "block long, at long"
    )


def _compute_disconnect_times(
    expiring_intervals: DataFrame, timeout: int, block: int
) -> DataFrame:
    """Compute the times (`at`) at which idle disconnects occur.

    Each disconnect resets all running timers, so each time depends on the previous one. All time
    blocks are first computed in parallel, assuming no earlier disconnect. Only blocks affected by a
    disconnect in an earlier block are then recomputed, until the results converge.
    """
    intervals = _prune_dominated_intervals(expiring_intervals, timeout)
    intervals = materialize(intervals.withColumn("block", floor_to(col("due"), block)))
    block_starts = sorted(
        start for (start,) in intervals.select("block").distinct().collect()
    )
    carry_in = {}
    carry_out = {}
    pending = dict.fromkeys(block_starts, -MAX_END_MICROS)
    while pending:
        carry_in |= pending
        latest_per_block = (
            _compute_disconnect_times_per_block(intervals, pending, timeout)
            .groupBy("block")
            .agg(F.max("at"))
        )
        carry_out |= dict.fromkeys(pending, -MAX_END_MICROS) | dict(
            latest_per_block.collect()
        )
        pending, last_disconnect = {}, -MAX_END_MICROS
        for start in block_starts:
            new_carry_in = (
                last_disconnect
                if last_disconnect + timeout > start
                else -MAX_END_MICROS
            )
            if new_carry_in != carry_in[start]:
                pending[start] = new_carry_in
            last_disconnect = max(last_disconnect, carry_out[start])
    return _compute_disconnect_times_per_block(intervals, carry_in, timeout).select(
        "at"
    )


def compute_disconnect_cascade(
    reactions: DataFrame,
    subscriptions: DataFrame,
    feed_requests: DataFrame,
    timeout: int = IDLE_TIMEOUT,
    block: int = DAY,
) -> DataFrame:
    """Compute idle disconnects, given that every presence notice resets all users' timers.

    A user's timer starts when they open a feed or receive a reaction while one is open. It stops
    when their last feed closes or when it expires. A line that arrives exactly at expiry still
    resets it. An idle disconnect also emits a notice, which postpones all other timers, so distinct
    disconnect times are at least `timeout` apart. `postponed_us` is the delay added by notices.
    `block` is the length of time processed per task and does not affect the result.
    """
    notice_times = build_presence_notices(feed_requests).select(
        unix_micros("notice_at").alias("at")
    )
    idle_intervals = _find_user_idle_intervals(
        reactions, subscriptions, feed_requests, timeout
    )
    expiring_intervals = materialize(
        _find_expiring_intervals(idle_intervals, notice_times, timeout)
    )
    candidates = expiring_intervals.select(
        col("recipient").alias("user_id"), "last_at", "until", col("due").alias("at")
    )
    return (
        with_events_before(
            candidates,
            materialize(_compute_disconnect_times(expiring_intervals, timeout, block)),
        )
        .filter(col("next_at") < col("until"))
        .select(
            "user_id",
            timestamp_micros("last_at").alias("last_activity_at"),
            timestamp_micros("next_at").alias("disconnected_at"),
            (col("next_at") - col("last_at") - timeout).alias("postponed_us"),
            render_template(DISCONNECTED_LINE).alias("line"),
        )
    )
