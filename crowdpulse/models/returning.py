"""Retention model: predict which known senders will react again on the next day with a show."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    explode,
    lit,
    log,
    when,
)

from crowdpulse.functions.times import utc_date
from crowdpulse.models.fitting import fit_probability
from crowdpulse.operators.events import filter_not_null
from crowdpulse.session import materialize

_FEATURES = ["attendance", "loyalty", "absence"]


def _get_active_days(history: DataFrame) -> tuple[DataFrame, int]:
    """Return each sender's active days and the total number of days with traffic.

    `day` is a zero-based index into the days with traffic.
    """
    day = utc_date("received_at").alias("day")
    daily_activity = materialize(
        filter_not_null(history, "user_id").select("user_id", day).distinct()
    )
    days = sorted(
        row["day"] for row in daily_activity.select("day").distinct().collect()
    )
    day_index = array_position(lit(days).cast("array<date>"), col("day")) - 1
    return daily_activity.withColumn("day", day_index), len(days)


def _build_features_as_of(
    daily_activity: DataFrame, target_days: Sequence[int]
) -> DataFrame:
    """Build point-in-time features and the `came` label per target day and sender seen before it."""
    day = col("day")
    target = col("target")
    active_days = col("active_days")
    prior_day = when(day < target, day)
    inactive_days = target - col("first_day") - active_days
    return (
        daily_activity.withColumn(
            "target", explode(lit(list(target_days)).cast("array<int>"))
        )
        .groupBy("user_id", "target")
        .agg(
            count(prior_day).alias("active_days"),
            F.min(prior_day).alias("first_day"),
            F.max(prior_day).alias("last_day"),
            bool_or(day == target).alias("came"),
        )
        .filter(active_days > 0)
        .withColumns(
            {
                "attendance": active_days / target,
                "loyalty": log(active_days / (inactive_days + 1)),
                "absence": log(target - col("last_day")),
            }
        )
    )


def predict_return_probabilities(
    history: DataFrame, training_days: int = 3
) -> DataFrame:
    """Return each known sender's `active_days` and probability of reacting the next day (`score`).

    The model is trained with each of the last `training_days` days of history as a target, using
    only data from before that day for its features.
    """
    daily_activity, num_days = _get_active_days(history)
    examples = _build_features_as_of(
        daily_activity, range(max(num_days - training_days, 1), num_days)
    )
    score = fit_probability(examples, _FEATURES, "came")
    return _build_features_as_of(daily_activity, [num_days]).select(
        "user_id", "active_days", score.alias("score")
    )


def with_outcome(predictions: DataFrame, next_day_reactions: DataFrame) -> DataFrame:
    """Add the observed `came_back` label to each prediction, from the predicted day's reactions."""
    returning_senders = next_day_reactions.select(
        "user_id", lit(True).alias("came_back")
    ).distinct()
    labelled = predictions.join(returning_senders, "user_id", "left").fillna(
        {"came_back": False}
    )
    return labelled.select("user_id", "active_days", "came_back", "score")
