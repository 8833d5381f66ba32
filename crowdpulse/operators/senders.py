"""Sender analytics: activity profiles, send rates, retention and funnel conversion.

User ids are matched exactly. A shared id such as `guest` can be a hot key covering a large share of
all rows, so these operators avoid processing all of its reactions in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    max_by,
    stack,
    timestamp_micros,
    unix_micros,
    when,
)

from crowdpulse.functions.times import SECOND, elapsed_micros, mean_seconds, utc_date
from crowdpulse.operators.emojis import filter_to_palette
from crowdpulse.operators.events import require_user, filter_not_null
from crowdpulse.primitives.debounce import debounce
from crowdpulse.primitives.joins import build_hot_key_predicate, lookup_join
from crowdpulse.primitives.ranking import (
    exact_percentile,
    most_frequent,
    get_top_k_per_group,
)
from crowdpulse.primitives.running import (
    RunningAggregate,
    with_running_aggregates,
    with_trailing_sum,
)

# Maximum reactions per second emitted by the service's own automated sender.
RATE_LIMIT = 200


def count_sender_arrivals(reactions: DataFrame) -> DataFrame:
    """Count `events` per sender and arrival timestamp (`at`, in epoch microseconds)."""
    return (
        filter_not_null(reactions, "user_id")
        .groupBy("user_id", unix_micros("received_at").alias("at"))
        .agg(count("*").alias("events"))
    )


def compute_sender_gaps(reactions: DataFrame) -> DataFrame:
    """Return arrival counts with the `gap` since the sender's previous arrival (null if none)."""
    previous_arrival = RunningAggregate(F.max, col("at"), "before")
    arrivals = with_running_aggregates(
        count_sender_arrivals(reactions), ["user_id"], ["at"], previous=previous_arrival
    )
    return arrivals.withColumn("gap", col("at") - col("previous")).drop("previous")


def build_sender_profiles(reactions: DataFrame) -> DataFrame:
    """Return each sender's event and emoji counts, top emoji, active days and exact median gap.

    A sender's gaps sum to at most their active time span, which bounds the number of distinct gap
    values to about eight million over a year, regardless of the number of reactions.
    """
    sender_reactions = filter_not_null(reactions, "user_id")
    emoji_stats = (
        sender_reactions.groupBy("user_id", "emoji_type")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("event_count"),
            count("emoji_type").alias("distinct_emojis"),
            most_frequent("emoji_type", "count").alias("favourite_emoji"),
        )
    )
    activity = sender_reactions.groupBy("user_id").agg(
        count_distinct(utc_date("received_at")).alias("active_days"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    # Each additional event at the same timestamp contributes a gap of zero.
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    weighted_gaps = stack(lit(2), "gap", one, zero, col("events") - 1)
    gaps = (
        compute_sender_gaps(reactions)
        .select("user_id", weighted_gaps.alias("median_gap_us", "times"))
        .filter(col("median_gap_us").isNotNull() & (col("times") > 0))
    )
    median_gaps = exact_percentile(gaps, ["user_id"], "median_gap_us", 50, col("times"))
    return emoji_stats.join(activity, "user_id").join(median_gaps, "user_id", "left")


def top_senders(reactions: DataFrame, palette: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` identified senders per palette emoji and day, with cumulative share."""
    group_cols = ["received_date", "emoji_type"]
    counts = (
        filter_to_palette(require_user(reactions), palette)
        .groupBy(
            utc_date("received_at").alias("received_date"), "emoji_type", "user_id"
        )
        .agg(count("*").alias("event_count"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("event_count").alias("total"))
    cumulative_count = F.sum("event_count").over(
        Window.partitionBy(*group_cols).orderBy("place")
    )
    return (
        get_top_k_per_group(
            counts, group_cols, [desc("event_count"), asc("user_id")], k
        )
        .join(totals, group_cols)
        .select(
            *group_cols,
            "place",
            "user_id",
            "event_count",
            (cumulative_count / col("total")).alias("cumulative_share"),
        )
    )


def compute_peak_rates(reactions: DataFrame, limit: int = RATE_LIMIT) -> DataFrame:
    """Return each sender's peak rate per sliding second, peak time and event count over `limit`."""
    rates = with_trailing_sum(
        count_sender_arrivals(reactions), ["user_id"], "at", "events", SECOND, "rate"
    )
    return (
        rates.groupBy("user_id", "rate")
        .agg(F.sum("events").alias("events"), F.min("at").alias("at"))
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.max("rate").alias("peak_rate"),
            timestamp_micros(max_by("at", "rate")).alias("peak_at"),
            F.sum(when(col("rate") > limit, col("events")).otherwise(0)).alias(
                "over_limit"
            ),
        )
    )


def apply_cooldown(reactions: DataFrame, cooldown: int = SECOND) -> DataFrame:
    """Keep at most one reaction per sender per `cooldown` and count the `suppressed` rows.

    Suppressed rows do not reset the cooldown. Timestamp ties are broken by ascending emoji.
    """
    clicks = filter_not_null(reactions, "user_id").select(
        unix_micros("received_at").alias("at"),
        lit(1).cast("long").alias("weight"),
        "user_id",
        "emoji_type",
    )
    is_hot_key = build_hot_key_predicate(clicks, "user_id")
    return debounce(
        clicks, "user_id", cooldown, tie="emoji_type", is_hot=is_hot_key
    ).select(
        "user_id",
        timestamp_micros("at").alias("received_at"),
        "emoji_type",
        (col("weight") - 1).alias("suppressed"),
    )


def compute_daily_retention(reactions: DataFrame) -> DataFrame:
    """Compute day-N retention of identified senders, in cohorts by first reaction date."""
    day = utc_date("received_at").alias("day")
    active_user_days = require_user(reactions).select("user_id", day).distinct()
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        active_user_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("days_later"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def _advance_funnel_stage(
    previous_stage: DataFrame, stage_events: DataFrame
) -> DataFrame:
    """Keep users with an event at or after `reached_at`, updating it to the earliest such time."""
    return (
        lookup_join(stage_events, previous_stage, "user_id")
        .filter(col("at") >= col("reached_at"))
        .groupBy("user_id", "opened_at")
        .agg(F.min("at").alias("reached_at"))
    )


def compute_funnel(
    feed_requests: DataFrame, subscriptions: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Compute the open -> connect -> react funnel of identified users by first feed open date."""
    opened = (
        require_user(feed_requests)
        .groupBy("user_id")
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.min("opened_at").alias("reached_at"),
        )
    )
    connected = _advance_funnel_stage(
        opened, subscriptions.select("recipient", "connected_at").toDF("user_id", "at")
    )
    reacted = _advance_funnel_stage(
        connected, reactions.select("user_id", col("received_at").alias("at"))
    )
    stage = col("stage")
    time_to_react = when(stage == "reacted", elapsed_micros("opened_at", "reached_at"))
    return (
        opened.withColumn("stage", lit("opened"))
        .unionByName(connected.withColumn("stage", lit("connected")))
        .unionByName(reacted.withColumn("stage", lit("reacted")))
        .groupBy(utc_date("opened_at").alias("opened_date"))
        .agg(
            count_if(stage == "opened").alias("opened_users"),
            count_if(stage == "connected").alias("connected_users"),
            count_if(stage == "reacted").alias("reacted_users"),
            mean_seconds(time_to_react).alias("mean_seconds_to_react"),
        )
    )
