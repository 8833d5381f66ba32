"""Batch job that merges the connection log into the subscriptions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.operators.registry import merge_log
from crowdpulse.sources.tables import SCHEMAS, read_parquet
from crowdpulse.sources.versioned import VersionedTable


def merged_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the merged subscriptions table, with each row's merge result in `outcome`."""
    return VersionedTable(spark, path, f"{SCHEMAS['subscriptions']}, outcome string")


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    """Read subscriptions from the latest merged table version, falling back to plain Parquet."""
    table = merged_table(spark, path)
    if table.versions():
        return table.read().drop("outcome")
    return read_parquet(spark, path, "subscriptions")


def apply_log(subscriptions: DataFrame, log: DataFrame, path: str) -> None:
    """Write the merged subscriptions as a new table version, leaving the inputs unchanged.

    `subscriptions` may be read from the current version of the target table.
    """
    table = merged_table(subscriptions.sparkSession, path)
    table.replace(merge_log(subscriptions, log), table.next_version())
