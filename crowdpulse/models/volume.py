"""One-minute-ahead forecasts of reaction volume for each palette emoji.

Traffic has a slowly drifting baseline with bursts lasting a few seconds. A naive forecast that
repeats the previous minute underestimates each burst and overestimates the minute after it. This
model blends robust baseline estimates with the rate in the previous minute's final seconds, which
indicates whether a burst is still in progress.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from crowdpulse.functions.times import MINUTE, SECOND, floor_to
from crowdpulse.models.fitting import fit_robust_blend
from crowdpulse.primitives.joins import collect_config_values
from crowdpulse.session import materialize

_SLICE = 10 * SECOND
_CLOSING_WINDOW = 3 * SECOND
_ESTIMATE_COLUMNS = ["minute_level", "slice_level", "closing_rate"]


def _count_arrivals_per_minute(
    reactions: DataFrame, emojis: Sequence[str]
) -> DataFrame:
    """Count arrivals per emoji for every `minute` with traffic.

    `actual` is the total, `slices` the count per slice, and `closing` the count in the last seconds.
    """
    arrival_micros = unix_micros("received_at")
    emoji = col("emoji_type")
    offset_in_minute = pmod(arrival_micros, lit(MINUTE))
    slice_starts = range(0, MINUTE, _SLICE)
    counts = reactions.groupBy(
        "is_history",
        floor_to(arrival_micros, MINUTE).alias("minute"),
        when(emoji.isin(list(emojis)), emoji).alias("emoji_type"),
    ).agg(
        count("*").alias("actual"),
        array(
            *(
                count_if(floor_to(offset_in_minute, _SLICE) == start)
                for start in slice_starts
            )
        ).alias("slices"),
        count_if(offset_in_minute >= MINUTE - _CLOSING_WINDOW).alias("closing"),
    )
    counts = materialize(counts)
    grid = counts.select("is_history", "minute").distinct()
    grid = grid.withColumn(
        "emoji_type", explode(lit(list(emojis)).cast("array<string>"))
    )
    return (
        grid.join(counts, grid.columns, "left")
        .fillna(0, ["actual", "closing"])
        .withColumn("slices", coalesce("slices", lit([0] * len(slice_starts))))
    )


def _interquartile_mean(values: Column) -> Column:
    """Average an array's middle 50% by value. Robust to bursts like a median, but less coarse."""
    trim_count = floor(size(values) / 4).cast("int")
    middle_count = size(values) - 2 * trim_count
    middle_values = F.slice(sort_array(values), trim_count + 1, middle_count)
    total = F.aggregate(middle_values, lit(0.0), lambda acc, value: acc + value)
    return total / greatest(middle_count, lit(1))


def _with_estimates(minute_counts: DataFrame) -> DataFrame:
    """Add `previous` and the estimate columns. All window frames end before the current minute."""
    emoji_window = Window.partitionBy("emoji_type").orderBy("minute")

    def over_trailing_minutes(num_minutes: int, aggregate: Column) -> Column:
        return aggregate.over(emoji_window.rangeBetween(-num_minutes * MINUTE, -MINUTE))

    recent_slices = flatten(over_trailing_minutes(3, collect_list("slices")))
    return minute_counts.withColumns(
        {
            "previous": zeroifnull(over_trailing_minutes(1, F.sum("actual"))),
            "minute_level": _interquartile_mean(
                over_trailing_minutes(12, collect_list("actual"))
            ),
            "slice_level": _interquartile_mean(recent_slices) * (MINUTE / _SLICE),
            "closing_rate": zeroifnull(over_trailing_minutes(1, F.sum("closing")))
            * (MINUTE / _CLOSING_WINDOW),
        }
    )


def forecast_volume(
    history: DataFrame, holdout: DataFrame, palette: DataFrame
) -> DataFrame:
    """Return `forecast`, `actual` and `previous` per emoji and minute with traffic in `holdout`.

    The blend is fitted on `history` only, and each forecast uses only reactions received before its
    minute.
    """
    reactions = history.withColumn("is_history", lit(True)).unionByName(
        holdout.withColumn("is_history", lit(False))
    )
    minute_counts = _count_arrivals_per_minute(
        reactions, collect_config_values(palette, "emoji_type")
    )
    minute_counts = materialize(_with_estimates(minute_counts))
    blend = fit_robust_blend(
        minute_counts.filter("is_history"), _ESTIMATE_COLUMNS, "actual"
    )
    return minute_counts.filter(~col("is_history")).select(
        "emoji_type",
        timestamp_micros("minute").alias("minute_start"),
        "actual",
        "previous",
        greatest(blend, lit(0.0)).alias("forecast"),
    )
