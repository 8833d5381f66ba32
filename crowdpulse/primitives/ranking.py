"""Top-k rows and exact quantiles per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct, when


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `place`.

    For `k` up to 1000, Spark also applies the limit before the shuffle, so each task sends at most
    `k` rows per group regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Build an aggregate for the non-null value with the highest count, taking the lowest on ties."""
    candidate = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), candidate))["value"]


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentile: int,
    weight: Column | None = None,
) -> DataFrame:
    """Return the value at rank `ceil(n * percentile / 100)` in ascending order for each key.

    A percentile of 50 gives the lower median. Rows are first aggregated into a histogram, so this
    suits values with low cardinality per key, regardless of the row count.
    """
    weight = lit(1) if weight is None else weight
    histogram = df.groupBy(*keys, value_col).agg(F.sum(weight).alias("_weight"))
    window = Window.partitionBy(*keys)
    cumulative_weight = F.sum("_weight").over(window.orderBy(value_col))
    reaches_percentile = (
        cumulative_weight * 100 >= F.sum("_weight").over(window) * percentile
    )
    return (
        histogram.withColumn("_reached", reaches_percentile)
        .filter("_reached")
        .groupBy(*keys)
        .agg(F.min(value_col).alias(value_col))
    )
