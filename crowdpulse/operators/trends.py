"""Reaction reports over time: top emojis, trends, highlights and dashboard time series.

Each report pre-aggregates reactions by emoji and time bucket, so its window functions and joins
process one row per bucket rather than one per reaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from crowdpulse.functions.scaling import SCALE_THRESHOLD
from crowdpulse.functions.times import HOUR, MINUTE, SECOND, floor_div, floor_to
from crowdpulse.operators.counting import event_minute, windowed_counts
from crowdpulse.operators.events import filter_not_null
from crowdpulse.primitives.intervals import sessionize
from crowdpulse.primitives.joins import collect_config_values, get_shuffle_partitions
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
from crowdpulse.session import materialize


def _count_by_bucket(reactions: DataFrame, bucket_width: int) -> DataFrame:
    """Return `event_count` per emoji and bucket, with the bucket start `at` in microseconds."""
    return windowed_counts(reactions, window=bucket_width).select(
        "emoji_type", unix_micros("window_start").alias("at"), "event_count"
    )


def get_top_emojis(reactions: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` emojis per minute and their shares, breaking ties by code point."""
    counts = windowed_counts(filter_not_null(reactions, "emoji_type"))
    totals = counts.groupBy("window_start").agg(F.sum("event_count").alias("total"))
    top_emojis = get_top_k_per_group(
        counts, ["window_start"], [desc("event_count"), asc("emoji_type")], k
    )
    share = (col("event_count") / col("total")).alias("share")
    return top_emojis.join(totals, "window_start").select(
        "window_start", "place", "emoji_type", "event_count", share
    )


def find_leader_streaks(reactions: DataFrame) -> DataFrame:
    """Find streaks of consecutive minutes with the same top emoji. An empty minute ends a streak."""
    top_emojis = (
        _count_by_bucket(filter_not_null(reactions, "emoji_type"), MINUTE)
        .groupBy("at")
        .agg(
            most_frequent("emoji_type", "event_count").alias("emoji_type"),
            F.max("event_count").alias("leader_count"),
            F.sum("event_count").alias("total_count"),
        )
    )
    # Gaps and islands: the minute index minus the emoji's row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("emoji_type").orderBy("at"))
    return (
        top_emojis.withColumn("streak", floor_div(col("at"), MINUTE) - row_number)
        .groupBy("emoji_type", "streak")
        .agg(
            timestamp_micros(F.min("at")).alias("streak_start"),
            F.count("*").alias("minute_count"),
            F.sum("leader_count").alias("leader_count"),
            F.sum("total_count").alias("total_count"),
        )
        .select(
            "streak_start", "emoji_type", "minute_count", "leader_count", "total_count"
        )
    )


def build_minute_series(
    reactions: DataFrame, palette: DataFrame, moving_avg_minutes: int = 5
) -> DataFrame:
    """Build a dense minute time series per palette emoji, covering every hour with any reactions.

    Includes the change from the previous minute, a moving average and a running total. Minutes
    without reactions count as zero, including those outside the covered hours.
    """
    emojis = collect_config_values(palette, "emoji_type")
    emoji, at = col("emoji_type"), col("at")
    counts = materialize(
        _count_by_bucket(
            reactions.withColumn("emoji_type", when(emoji.isin(emojis), emoji)), MINUTE
        )
    )
    time_spine = (
        counts.select(floor_to(at, HOUR).alias("at"))
        .distinct()
        .select(explode(sequence(at, at + (HOUR - MINUTE), lit(MINUTE))).alias("at"))
        .withColumn("emoji_type", explode(lit(emojis).cast("array<string>")))
    )
    emoji_window = Window.partitionBy("emoji_type").orderBy("at")
    total = F.sum("event_count")
    previous_count = zeroifnull(total.over(emoji_window.rangeBetween(-MINUTE, -MINUTE)))
    moving_sum = total.over(
        emoji_window.rangeBetween((1 - moving_avg_minutes) * MINUTE, 0)
    )
    return (
        time_spine.join(counts, ["emoji_type", "at"], "left")
        .withColumn("event_count", zeroifnull("event_count"))
        .select(
            "emoji_type",
            timestamp_micros("at").alias("window_start"),
            "event_count",
            (col("event_count") - previous_count).alias("count_change"),
            (moving_sum / moving_avg_minutes).alias("moving_average"),
            total.over(emoji_window).alias("running_count"),
        )
    )


def detect_trending_emojis(
    reactions: DataFrame,
    bucket_width: int = 10 * SECOND,
    prior_buckets: int = 30,
    min_count: int = 20,
    min_lift: int = 4,
) -> DataFrame:
    """Find buckets where an emoji's count is at least `min_lift` times its mean over prior buckets.

    Empty buckets count as zero, and `lift` is null if all prior buckets are empty.
    """
    counts = _count_by_bucket(filter_not_null(reactions, "emoji_type"), bucket_width)
    window_duration = (prior_buckets + 1) * bucket_width
    count = col("event_count")
    prior_count = col("prior_count")
    return (
        with_trailing_sum(
            counts, ["emoji_type"], "at", "event_count", window_duration, "recent"
        )
        .withColumn("prior_count", col("recent") - count)
        .filter(
            (count >= min_count) & (count * prior_buckets >= prior_count * min_lift)
        )
        .select(
            "emoji_type",
            timestamp_micros("at").alias("bucket_start"),
            count,
            prior_count,
            try_divide(count * prior_buckets, prior_count).alias("lift"),
        )
    )


def detect_highlights(
    reactions: DataFrame, percentile: int = 98, max_gap: int = 5 * SECOND
) -> DataFrame:
    """Detect intervals of high reaction volume, with the peak and top emoji of each.

    A second is busy if its volume reaches the given percentile of non-empty seconds. Busy seconds
    at most `max_gap` apart are sessionized into one highlight, whose counts also include the
    lower-volume seconds between them.
    """
    at = col("at")
    counts = materialize(_count_by_bucket(reactions, SECOND))
    volume_per_second = counts.groupBy("at").agg(F.sum("event_count").alias("volume"))
    threshold = exact_percentile(volume_per_second, [], "volume", percentile).first()[
        "volume"
    ]
    busy_seconds = volume_per_second.filter(col("volume") >= threshold)
    highlights = sessionize(
        busy_seconds.select(at, at, "volume").toDF("first_at", "last_at", "events"),
        [],
        max_gap,
    )
    covered_seconds = explode(sequence("first_at", "last_at", lit(SECOND)))
    highlight_counts = materialize(
        counts.join(
            highlights.select("first_at", covered_seconds).toDF("start", "at"), "at"
        )
    )

    top_emojis = (
        highlight_counts.groupBy("start", "emoji_type")
        .agg(F.sum("event_count").alias("event_count"))
        .groupBy("start")
        .agg(most_frequent("emoji_type", "event_count").alias("top_emoji"))
    )
    peaks = (
        highlight_counts.groupBy("start", "at")
        .agg(F.sum("event_count").alias("volume"))
        .groupBy("start")
        .agg(
            timestamp_micros("start").alias("moment_start"),
            timestamp_micros(F.max(at) + SECOND).alias("moment_end"),
            F.sum("volume").alias("event_count"),
            timestamp_micros(most_frequent("at", "volume")).alias("peak_second"),
            F.max("volume").alias("peak_count"),
        )
    )
    return peaks.join(top_emojis, "start").drop("start")


def sample_reactions(
    reactions: DataFrame, one_in: int = SCALE_THRESHOLD, seed: int = 0
) -> DataFrame:
    """Sample `ceil(n / one_in)` of the `n` reactions per emoji and minute with equal probability.

    Uses systematic sampling: each group is ordered by hash, and rows are selected at evenly spaced
    positions from a hashed offset. Unlike a hash threshold, this gives each duplicate row its own
    chance of selection. The sample is independent of input order, and each group's `weight` values
    sum to `n`.
    """
    group_cols = ["emoji_type", "window_start"]
    hash_range = 2**62
    sort_hash = pmod(xxhash64("event_ts", "user_id", lit(seed)), lit(hash_range))
    hashed_reactions = filter_not_null(reactions, "event_ts").select(
        "emoji_type", event_minute(), sort_hash.alias("place"), "event_ts", "user_id"
    )
    copy_count = col("copies")
    cumulative_count = col("through")
    group_size = col("size")
    running_counts = with_running_aggregates(
        hashed_reactions,
        group_cols,
        ["place", "event_ts", "user_id"],
        hash_range // get_shuffle_partitions(reactions.sparkSession),
        copies="copies",
        through=RunningAggregate(F.sum, copy_count),
        size=RunningAggregate(F.sum, copy_count, "all"),
    )
    sample_size = floor_div(group_size + (one_in - 1), one_in)
    offset = pmod(xxhash64(*group_cols, lit(seed)), group_size)

    def count_samples_up_to(position: Column) -> Column:
        """Compute `(position * sample_size + offset) // group_size` without integer overflow."""
        quotient = floor_div(position, one_in)
        residual = (
            quotient * (sample_size * one_in - group_size)
            + position % one_in * sample_size
        )
        return quotient + floor_div(residual + offset, group_size)

    sampled_copies = count_samples_up_to(cumulative_count) - count_samples_up_to(
        cumulative_count - copy_count
    )
    sample_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("event_ts", "user_id")
    )
    return (
        running_counts.filter(sampled_copies > 0)
        .withColumn("copy", explode(sequence(lit(1), sampled_copies)))
        .withColumns({"pick_no": sample_number, "weight": group_size / sample_size})
        .select(*group_cols, "pick_no", "user_id", "event_ts", "weight")
    )
