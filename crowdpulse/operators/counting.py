"""Reaction counts per emoji and event-time window: the service's main output and its variants.

Reactions have no id and identical clicks are separate reactions, so rows are never deduplicated.
Rows with a null event time are dropped. A null emoji forms its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from crowdpulse.functions.scaling import SCALE_THRESHOLD, scaled_count
from crowdpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    as_interval,
    bucket_start,
    elapsed_micros,
    floor_to,
    add_micros,
)
from crowdpulse.operators.events import require_user, filter_not_null
from crowdpulse.primitives.joins import lookup_join
from crowdpulse.primitives.ranking import exact_percentile
from crowdpulse.primitives.running import RunningAggregate, with_running_aggregates
from crowdpulse.session import materialize

# The display's window duration, allowed event lateness and refresh interval.
WINDOW = MINUTE
ALLOWED_LATENESS = MINUTE
REFRESH_INTERVAL = 2 * SECOND

# Rollup time grains, in addition to the grand total.
GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def event_minute() -> Column:
    """Return the start of the display window containing `event_ts`, as `window_start`."""
    return bucket_start("event_ts", WINDOW).alias("window_start")


def windowed_counts(
    events: DataFrame,
    keys: Sequence[str] = ("emoji_type",),
    window: int = WINDOW,
    lateness: int | None = None,
) -> DataFrame:
    """Compute `event_count` per key and tumbling window for a batch or streaming DataFrame.

    `lateness` sets a watermark. In update and append mode it evicts old window state and drops late
    rows; complete mode counts every row regardless. Partial aggregation runs before the single
    shuffle, so a dominant emoji causes no skew.
    """
    events = filter_not_null(events, "event_ts")
    group_cols = [*keys, bucket_start("event_ts", window).alias("window_start")]
    if lateness is not None:
        # Spark's watermark starts at the epoch, so clamp earlier timestamps to keep them from being
        # treated as late from the start.
        events = events.withColumn(
            "clock", greatest("event_ts", timestamp_micros(lit(0)))
        )
        events = events.withWatermark("clock", as_interval(lateness))
        group_cols.append(F.window("clock", as_interval(window)))
    window_end = add_micros("window_start", window).alias("window_end")
    counts = events.groupBy(*group_cols).agg(count("*").alias("event_count"))
    return counts.select(*keys, "window_start", window_end, "event_count")


def with_scaled_count(counts: DataFrame, threshold: int = SCALE_THRESHOLD) -> DataFrame:
    """Add `scaled_count`, the display value of `event_count`."""
    return counts.withColumn(
        "scaled_count", scaled_count(col("event_count"), threshold)
    )


def scaled_counts(
    events: DataFrame,
    window: int = WINDOW,
    threshold: int = SCALE_THRESHOLD,
    lateness: int | None = None,
) -> DataFrame:
    """Compute raw and scaled counts per emoji and window for a batch or streaming DataFrame."""
    return with_scaled_count(
        windowed_counts(events, window=window, lateness=lateness), threshold
    )


def sliding_counts(
    reactions: DataFrame, window: int = WINDOW, slide: int = REFRESH_INTERVAL
) -> DataFrame:
    """Compute scaled counts over sliding windows. `window` must be a multiple of `slide`.

    Rows are pre-aggregated per slide, so only those counts are exploded into overlapping windows.
    """
    if window % slide:
        raise ValueError("The slide must divide the window.")
    window_offset = explode(lit(list(range(0, window, slide)))).alias("back")
    counts = (
        windowed_counts(reactions, window=slide)
        .select("*", window_offset)
        .groupBy(
            "emoji_type", add_micros("window_start", -col("back")).alias("window_start")
        )
        .agg(F.sum("event_count").alias("event_count"))
    )
    return with_scaled_count(
        counts.select(
            "emoji_type",
            "window_start",
            add_micros("window_start", window).alias("window_end"),
            "event_count",
        )
    )


def build_refresh_changelog(
    reactions: DataFrame, refresh_interval: int = REFRESH_INTERVAL
) -> DataFrame:
    """Return every update to a window's counts, with the refresh at which it was first displayed.

    `is_correction` marks updates made after the window's allowed lateness had passed.
    """
    refresh_at = add_micros(
        bucket_start("received_at", refresh_interval), refresh_interval
    ).alias("refresh_at")
    changes = (
        filter_not_null(reactions, "event_ts")
        .groupBy(refresh_at, "emoji_type", event_minute())
        .agg(count("*").alias("added"))
    )
    cumulative_window = Window.partitionBy("emoji_type", "window_start").orderBy(
        "refresh_at"
    )
    totals = with_scaled_count(
        changes.withColumn("event_count", F.sum("added").over(cumulative_window))
    )
    return totals.withColumn(
        "is_correction",
        elapsed_micros("window_start", "refresh_at") > WINDOW + ALLOWED_LATENESS,
    )


def explode_periods(timestamp_col: str) -> Column:
    """Explode a timestamp into a `grain` and `period_start` row for each period containing it."""
    starts = {
        grain: bucket_start(timestamp_col, width) for grain, width in GRAINS.items()
    }
    starts["total"] = lit(None).cast("timestamp")
    return inline(
        array(
            *(
                struct(lit(grain).alias("grain"), start.alias("period_start"))
                for grain, start in starts.items()
            )
        )
    )


def count_rollup(reactions: DataFrame) -> DataFrame:
    """Roll up reaction counts and exact distinct sender counts, per emoji and overall.

    The grains are minute, hour, day and total. Rows are pre-aggregated by sender, emoji and minute
    before being exploded into the eight grouping sets. `all_emoji` distinguishes the all-emoji
    subtotal from the null emoji group.
    """
    return (
        filter_not_null(reactions, "event_ts")
        .groupBy("user_id", "emoji_type", event_minute())
        .count()
        .select("*", explode_periods("window_start"))
        .withColumn("all_emoji", explode(lit([False, True])))
        .withColumn("emoji_type", when(~col("all_emoji"), col("emoji_type")))
        .groupBy("grain", "period_start", "all_emoji", "emoji_type")
        .agg(
            F.sum("count").alias("event_count"),
            count_distinct("user_id").alias("senders"),
        )
    )


def unique_reactors(reactions: DataFrame) -> DataFrame:
    """Compute distinct senders, new senders and the top sender's share per emoji and minute.

    A sender is new in the first minute they use that emoji. Anonymous reactions are excluded.
    """
    sender_counts = (
        filter_not_null(require_user(reactions), "event_ts")
        .groupBy("emoji_type", "user_id", event_minute())
        .count()
    )
    sender_emoji_window = Window.partitionBy("user_id", "emoji_type").orderBy(
        "window_start"
    )
    return (
        sender_counts.withColumn("is_new", row_number().over(sender_emoji_window) == 1)
        .groupBy("emoji_type", "window_start")
        .agg(
            F.sum("count").alias("event_count"),
            count("*").alias("senders"),
            count_if("is_new").alias("new_senders"),
            (F.max("count") / F.sum("count")).alias("top_sender_share"),
        )
    )


def estimate_clock_offsets(reactions: DataFrame, step: int = 30 * MINUTE) -> DataFrame:
    """Estimate each sender's clock `offset` as the median of event time minus arrival time.

    Offsets are rounded to the nearest time zone `step` first, which leaves few distinct values per
    sender. Rounding preserves order, so the median of the rounded offsets is the rounded median.
    """
    offset = floor_to(
        elapsed_micros("received_at", "event_ts") + step // 2, step
    ).alias("offset")
    event_offsets = filter_not_null(reactions, "user_id", "event_ts").select(
        "user_id", offset
    )
    return exact_percentile(event_offsets, ["user_id"], "offset", 50)


def clock_corrected_counts(reactions: DataFrame) -> DataFrame:
    """Count per emoji and minute after correcting clock skew. `moved_count` counts adjusted rows."""
    nonzero_offsets = estimate_clock_offsets(reactions).filter(col("offset") != 0)
    return with_scaled_count(
        lookup_join(
            filter_not_null(reactions, "event_ts"), nonzero_offsets, "user_id", "left"
        )
        .withColumn("event_ts", add_micros("event_ts", -zeroifnull("offset")))
        .groupBy("emoji_type", event_minute())
        .agg(count("*").alias("event_count"), count("offset").alias("moved_count"))
    )


def drop_future_events(reactions: DataFrame, max_clock_skew: int = MINUTE) -> DataFrame:
    """Keep rows whose event time is at most `max_clock_skew` ahead of their arrival time.

    Otherwise, one sender with a fast clock could advance the watermark past everyone's windows.
    """
    return reactions.filter(elapsed_micros("received_at", "event_ts") <= max_clock_skew)


def lateness_tradeoff(
    reactions: DataFrame,
    lateness_seconds: Sequence[int] = (0, 10, 60, 300, 3600),
    refresh_interval: int = REFRESH_INTERVAL,
) -> DataFrame:
    """Simulate a watermark for each allowed lateness, counting dropped rows and affected windows.

    Rows arrive in one micro-batch per refresh. A row is dropped if its window ended at least the
    allowed lateness before the maximum event time of all earlier batches.
    """
    batch = floor_to(unix_micros("received_at"), refresh_interval).alias("batch")
    batch_counts = materialize(
        drop_future_events(reactions)
        .groupBy(batch, "emoji_type", event_minute())
        .agg(count("*").alias("rows"), F.max("event_ts").alias("newest"))
    )
    max_event_times = with_running_aggregates(
        batch_counts.groupBy("batch").agg(F.max("newest").alias("mark")),
        [],
        ["batch"],
        HOUR,
        mark=RunningAggregate(F.max, col("mark"), "before"),
    )
    lateness_micros = elapsed_micros("window_start", "mark") - WINDOW
    dropped_cols = {seconds: f"dropped_at_{seconds}" for seconds in lateness_seconds}
    window_counts = (
        batch_counts.join(max_event_times, "batch")
        .groupBy("emoji_type", "window_start")
        .agg(
            F.sum("rows").alias("rows"),
            *(
                F.sum(when(lateness_micros >= seconds * SECOND, col("rows"))).alias(
                    column
                )
                for seconds, column in dropped_cols.items()
            ),
        )
    )
    lateness_metrics = [
        struct(
            lit(seconds).alias("lateness_seconds"),
            zeroifnull(F.sum(column)).alias("dropped"),
            zeroifnull(F.sum(col("rows") - zeroifnull(column))).alias("kept"),
            count(column).alias("affected_windows"),
        )
        for seconds, column in dropped_cols.items()
    ]
    return window_counts.agg(array(*lateness_metrics).alias("choices")).select(
        inline("choices")
    )
