"""Streaming jobs for fan-out delivery and the live subscriber registry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crowdpulse.operators.delivery import deliver
from crowdpulse.operators.events import filter_non_empty_payloads
from crowdpulse.operators.registry import get_latest_entries, filter_live_connections
from crowdpulse.primitives.intervals import get_time_span
from crowdpulse.sources.versioned import VersionedTable
from crowdpulse.streaming.runtime import LARGE_STATE_SETTINGS, Run, cached

_DELIVERIES_SCHEMA = """
    connection_id long, record_partition long, record_offset long,
    cluster_id string, recipient string, payload string
"""
_REGISTRY_SCHEMA = """
    connection_id long, cluster_id string, recipient string, connected_at timestamp, is_live boolean
"""


def open_deliveries_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the deliveries table, which supports partition pruning on `cluster_id`."""
    return VersionedTable(spark, path, _DELIVERIES_SCHEMA, folder_per="cluster_id")


def start_fan_out(
    records: DataFrame,
    subscriptions: DataFrame | Callable[[], DataFrame],
    clusters: DataFrame,
    output: str,
    run: Run,
) -> StreamingQuery:
    """Write each non-empty record once per connection live at the time, partitioned by cluster.

    To pick up subscriber changes while the job runs, pass `subscriptions` as a callable, which is
    invoked for every batch. Past deliveries are never updated.
    """
    spark = records.sparkSession
    table = open_deliveries_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        connections = subscriptions() if callable(subscriptions) else subscriptions
        with cached(batch_df):
            span = get_time_span(batch_df, "record_ts")
            non_empty_records = filter_non_empty_payloads(batch_df).drop("record_value")
            table.write(
                deliver(non_empty_records, connections, clusters, span=span), batch_id
            )

    projected = records.select(
        "record_partition", "record_offset", "record_ts", "record_value"
    )
    return run.start(spark, projected.writeStream.foreachBatch(write_batch))


def _open_registry_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, _REGISTRY_SCHEMA, key=["connection_id"])


def start_registry(
    log: DataFrame, clusters: DataFrame, output: str, run: Run
) -> StreamingQuery:
    """Upsert connects, disconnects and failed sends into the registry, in any arrival order."""
    spark = log.sparkSession
    writer = get_latest_entries(log, clusters).writeStream.outputMode("update")
    return run.start(
        spark,
        writer.foreachBatch(_open_registry_table(spark, output).write),
        LARGE_STATE_SETTINGS,
    )


def read_live_subscribers(spark: SparkSession, path: str) -> DataFrame:
    """Read the live connections from the registry table."""
    return filter_live_connections(_open_registry_table(spark, path).read())
