"""Approximate queries with bounded memory use, regardless of audience size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.operators import sketches
from crowdpulse.session import new_work_dir
from crowdpulse.sources.tables import read_table


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per emoji and minute, then estimate distinct senders from those sketches."""
    path = new_work_dir(spark, "minute-summaries")
    summaries = sketches.minute_summaries(read_table(spark, data_dir, "reactions"))
    summaries.write.parquet(path)
    return sketches.estimate_reach(spark.read.schema(summaries.schema).parquet(path))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the click-to-arrival delay."""
    return sketches.estimate_delay_quantiles(read_table(spark, data_dir, "reactions"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters: senders that account for a large share of each hour's traffic."""
    return sketches.estimate_heavy_hitters(read_table(spark, data_dir, "reactions"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of senders shared by each pair of days."""
    return sketches.estimate_audience_overlap(read_table(spark, data_dir, "reactions"))
