"""Approximate aggregations using mergeable sketches whose size does not grow with the audience.

Each task pre-aggregates its rows into sketches before the shuffle, so high-volume minutes cost no
more to shuffle than low-volume ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from crowdpulse.functions.times import HOUR, bucket_start, elapsed_micros, utc_date
from crowdpulse.operators.counting import event_minute, explode_periods
from crowdpulse.operators.events import filter_not_null
from crowdpulse.session import materialize


def _sender_hash() -> Column:
    # Hash the id because sketches ignore the empty string, which is a valid user id.
    return xxhash64("user_id")


def _hour_start() -> Column:
    return bucket_start("received_at", HOUR).alias("hour_start")


def minute_summaries(reactions: DataFrame, precision: int = 14) -> DataFrame:
    """Return `event_count` and a HyperLogLog sketch of `senders` per emoji and minute.

    Each sketch uses at most `2 ** precision` bytes. The default has a standard error under 1%.
    """
    return (
        filter_not_null(reactions, "user_id", "event_ts")
        .groupBy(event_minute(), "emoji_type")
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg(_sender_hash(), precision).alias("senders"),
        )
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct senders per emoji by minute, hour, day and total from minute summaries."""
    return (
        summaries.select("*", explode_periods("window_start"))
        .groupBy("grain", "period_start", "emoji_type")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("senders")).alias("approx_senders"),
        )
    )


def estimate_delay_quantiles(
    reactions: DataFrame,
    percentiles: Sequence[int] = (1, 50, 90, 95, 99),
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate percentiles of the click-to-arrival delay for each arrival hour.

    The KLL sketch stores integer microseconds, so each result is an observed delay, even when a
    clock is off by centuries. At the default sketch size, the rank error is at most about 0.04%.
    """
    ranks = lit([percentile / 100 for percentile in percentiles])
    delay_sketch = kll_sketch_agg_bigint(
        elapsed_micros("event_ts", "received_at"), sketch_size
    )
    return (
        filter_not_null(reactions, "event_ts")
        .groupBy(_hour_start())
        .agg(
            count("*").alias("event_count"),
            lit(list(percentiles)).alias("pct"),
            kll_sketch_get_quantile_bigint(delay_sketch, ranks).alias("delay_us"),
        )
        .select("hour_start", "event_count", inline(arrays_zip("pct", "delay_us")))
        .select("hour_start", "pct", "event_count", "delay_us")
    )


def estimate_heavy_hitters(
    reactions: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Estimate counts for senders with at least `1 / share_denominator` of an hour's reactions.

    The frequent-items sketch is sized for an error under 10% of that share, and the cutoff is set
    at 90% of it. As a result, there are no false negatives, and no sender below 80% of the share is
    reported.
    """
    max_items_tracked = 30 * share_denominator
    top_senders = call_function(
        "approx_top_k",
        col("user_id"),
        lit(2 * share_denominator),
        lit(max_items_tracked),
    )
    return (
        filter_not_null(reactions, "user_id")
        .groupBy(_hour_start())
        .agg(top_senders.alias("heaviest"), count("*").alias("hour_count"))
        .select(
            "hour_start",
            inline("heaviest").alias("user_id", "approx_count"),
            "hour_count",
        )
        .filter(col("approx_count") * (10 * share_denominator) >= col("hour_count") * 9)
    )


def estimate_audience_overlap(reactions: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate sender union and intersection sizes for each pair of days using theta sketches."""
    daily_sketches = materialize(
        filter_not_null(reactions, "user_id")
        .groupBy(utc_date("received_at").alias("day"))
        .agg(theta_sketch_agg(_sender_hash(), precision).alias("audience"))
    )
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    date_pairs = daily_sketches.select(
        collect_list("day").over(prior_days_window).alias("earlier"), "day"
    ).select(explode("earlier").alias("date_a"), col("day").alias("date_b"))
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", precision)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    return (
        date_pairs.join(daily_sketches.toDF("date_a", "audience_a"), "date_a")
        .join(daily_sketches.toDF("date_b", "audience_b"), "date_b")
        .select(
            "date_a",
            "date_b",
            union_size.alias("approx_either"),
            least(intersection_size, union_size).alias("approx_both"),
        )
    )
