"""Batch job that builds and stores one text feed per subscribed recipient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from crowdpulse.operators.feeds import build_user_feeds
from crowdpulse.sources.versioned import VersionedTable

_NUM_BUCKETS = 256


def _feeds_table(spark: SparkSession, path: str) -> VersionedTable:
    schema = "recipient string, line_at timestamp, kind string, line string, shelf int"
    return VersionedTable(spark, path, schema, folder_per="shelf")


def _recipient_bucket(recipient: Column) -> Column:
    """Hash a recipient to a bucket, since free-text names are unsafe as partition directories."""
    return pmod(F.hash(recipient), lit(_NUM_BUCKETS))


def write_feeds(
    records: DataFrame,
    subscriptions: DataFrame,
    clusters: DataFrame,
    feed_requests: DataFrame,
    path: str,
    task_lines: int = 2**21,
) -> None:
    """Rebuild all feeds and publish them atomically.

    The table is partitioned by recipient hash bucket, so reading a feed scans only one partition.
    Lines are not shuffled by recipient, since every recipient receives all the traffic.

    Each task sorts its lines by bucket, and a small compressed input split fans out to many lines.
    Tasks are therefore sized to about `task_lines` lines each, assuming one active connection per
    recipient.
    """
    table = _feeds_table(records.sparkSession, path)
    num_recipients = subscriptions.select("recipient").distinct().count()
    rows_per_task = max(task_lines // max(num_recipients, 1), 1)
    lines = build_user_feeds(
        records, subscriptions, clusters, feed_requests, rows_per_task
    )
    bucketed_lines = lines.withColumn("shelf", _recipient_bucket(col("recipient")))
    table.replace(bucketed_lines, table.next_version())


def read_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed lines for all recipients."""
    return _feeds_table(spark, path).read().drop("shelf")


def read_feed(spark: SparkSession, path: str, recipient: str) -> DataFrame:
    """Read one recipient's feed lines in chronological order."""
    predicate = (col("shelf") == _recipient_bucket(lit(recipient))) & (
        col("recipient") == recipient
    )
    lines = _feeds_table(spark, path).read().filter(predicate).drop("shelf")
    return lines.orderBy("line_at", "kind", "line")
