"""Time-based holdout split for evaluating predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from crowdpulse.functions.times import DAY, floor_to


def split_latest_day(reactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reactions into those received before the latest UTC day and those received on it."""
    cutoff_micros = reactions.agg(
        floor_to(unix_micros(F.max("received_at")), DAY)
    ).first()[0]
    is_history = col("received_at") < timestamp_micros(lit(cutoff_micros or 0))
    return reactions.filter(is_history), reactions.filter(~is_history)
