"""End-to-end delivery service: compute per-connection stats from the connection log and the topic.

A live connection receives every record, so its deliveries are the topic's running totals at
disconnect minus those at connect. Each micro-batch therefore upserts only the connections it has
log entries for, regardless of how many are live. Rows are buffered in a backlog until the
watermarks of both streams have passed them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    octet_length,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from crowdpulse.functions.times import MAX_END_MICROS
from crowdpulse.operators.counting import ALLOWED_LATENESS
from crowdpulse.operators.events import filter_non_empty_payloads
from crowdpulse.operators.registry import CONNECT, route_connections
from crowdpulse.primitives.running import RunningAggregate, with_running_aggregates
from crowdpulse.session import materialize
from crowdpulse.sources.versioned import VersionedTable
from crowdpulse.streaming.runtime import Run, cached, compute_watermarks

# `totals` holds the topic's cumulative record and byte counts and its latest record timestamp.
_TOTALS_TYPE = "struct<records: long, bytes: long, last_at: long>"
_CONNECT_TYPE = "struct<at: long, seq: long, cluster_id: string, recipient: string>"
_BACKLOG_SCHEMA = f"at long, connection_id long, seq long, connect {_CONNECT_TYPE}, records long, bytes long"
# Per connection: the earliest `connect`, the `latest` log entry, and deliveries up to it (`got`).
_DELIVERY_STATS_SCHEMA = f"""
    connection_id long, connect {_CONNECT_TYPE}, got {_TOTALS_TYPE},
    latest struct<at: long, seq: long, is_live: boolean, totals: {_TOTALS_TYPE}>
"""


def _open_state_tables(spark: SparkSession, path: str) -> tuple[VersionedTable, ...]:
    return (
        VersionedTable(
            spark, f"{path}/tallies", _DELIVERY_STATS_SCHEMA, key=["connection_id"]
        ),
        VersionedTable(spark, f"{path}/totals", f"totals {_TOTALS_TYPE}, until long"),
        VersionedTable(spark, f"{path}/backlog", _BACKLOG_SCHEMA),
    )


def _is_log_entry() -> Column:
    return col("connection_id").isNotNull()


def _sum_totals(totals: Column) -> Column:
    sums = [
        zeroifnull(F.sum(totals[name])).alias(name) for name in ("records", "bytes")
    ]
    return struct(*sums, F.max(totals["last_at"]).alias("last_at"))


def _delivered_since(entry: Column, totals: Column) -> Column:
    """Compute a connection's deliveries between a log entry and a later topic totals snapshot."""
    record_count, byte_count = (
        totals[name] - entry["totals"][name] for name in ("records", "bytes")
    )
    delivered = totals.withField("records", record_count).withField("bytes", byte_count)
    return when(entry["is_live"] & (record_count > 0), delivered)


def _prepend_prior_totals(backlog_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Prepend a summary row with the totals of all earlier records to the backlog."""
    timestamped_df = backlog_df.withColumn("last_at", when(~_is_log_entry(), col("at")))
    prior_totals_df = totals_df.select("totals.*", lit(-MAX_END_MICROS).alias("at"))
    return timestamped_df.unionByName(prior_totals_df, allowMissingColumns=True)


def _aggregate_traffic_totals(traffic_df: DataFrame) -> DataFrame:
    return traffic_df.agg(
        _sum_totals(struct("records", "bytes", "last_at")).alias("totals")
    )


def _compute_updated_stats(traffic_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Compute updated delivery stats for connections with log entries in `traffic_df`."""
    # Log entries have null `records`, so they sort before records with the same timestamp.
    running_totals_df = with_running_aggregates(
        traffic_df,
        [],
        ["at", "records"],
        copies="copies",
        records_before=RunningAggregate(F.sum, col("records") * col("copies")),
        bytes_before=RunningAggregate(F.sum, col("bytes") * col("copies")),
        last_before=RunningAggregate(F.max, col("last_at")),
    )
    sums = (zeroifnull(f"{name}_before").alias(name) for name in ("records", "bytes"))
    totals = struct(*sums, col("last_before").alias("last_at")).alias("totals")
    latest = struct("at", "seq", isnotnull("connect").alias("is_live"), totals).alias(
        "latest"
    )
    entries_df = materialize(
        running_totals_df.filter(_is_log_entry()).select(
            "connection_id", "connect", latest
        )
    )

    # Treat each stored stats row as its connection's latest previously processed log entry.
    existing_stats_df = stats_df.join(entries_df, "connection_id", "left_semi")
    history_df = entries_df.unionByName(existing_stats_df, allowMissingColumns=True)
    history_df = history_df.select("*", "latest.at", "latest.seq")
    previous_entry = RunningAggregate(F.max, col("latest"), "before")
    delivered = coalesce("got", _delivered_since(col("previous"), col("latest.totals")))
    return (
        with_running_aggregates(
            history_df, ["connection_id"], ["at", "seq"], previous=previous_entry
        )
        .groupBy("connection_id")
        .agg(
            F.min("connect").alias("connect"),
            _sum_totals(delivered).alias("got"),
            F.max("latest").alias("latest"),
        )
    )


def start_delivery_service(
    log: DataFrame,
    records: DataFrame,
    clusters: DataFrame,
    output: str,
    run: Run,
    lateness: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Maintain per-connection delivery stats as subscribers connect and disconnect.

    A non-empty record is delivered to every connection whose latest log entry as of the record's
    timestamp is a connect. Either stream may run ahead of the other, and each may be out of order
    across batches by up to `lateness`.
    """
    spark, event_time = log.sparkSession, col("at")
    stats_table, totals_table, backlog_table = _open_state_tables(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregated_df = batch_df.groupBy("at", "connection_id", "seq", "connect").agg(
            *(F.sum(name).alias(name) for name in ("records", "bytes"))
        )
        with cached(aggregated_df) as new_df:
            backlog_df = backlog_table.read(before=batch_id)
            prev_watermark, watermark = map(
                min, compute_watermarks(backlog_df, new_df, _is_log_entry(), lateness)
            )
            ready_df = (
                backlog_df.filter(event_time >= prev_watermark)
                .unionByName(new_df)
                .filter(event_time < watermark)
            )
            traffic_df = _prepend_prior_totals(
                ready_df, totals_table.read(before=batch_id)
            )
            stats_table.write(
                _compute_updated_stats(traffic_df, stats_table.read(before=batch_id)),
                batch_id,
            )
            totals_table.replace(
                _aggregate_traffic_totals(traffic_df).withColumn(
                    "until", lit(watermark)
                ),
                batch_id,
            )
            backlog_table.write(
                new_df.filter(event_time >= watermark),
                batch_id,
                retain=event_time >= prev_watermark,
            )

    logged_at = unix_micros("logged_at").alias("at")
    connect = struct(logged_at, "seq", "cluster_id", "recipient")
    connect = when(col("change_kind") == CONNECT, connect).alias("connect")
    entries_df = route_connections(log, clusters).select(
        logged_at, "connection_id", "seq", connect
    )
    forwarded_df = filter_non_empty_payloads(records).select(
        unix_micros("record_ts").alias("at"),
        lit(1).alias("records"),
        octet_length("payload").alias("bytes"),
    )
    combined_df = entries_df.unionByName(forwarded_df, allowMissingColumns=True)
    return run.start(spark, combined_df.writeStream.foreachBatch(process_batch))


def read_delivery_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read delivery stats for every connection that ever connected, including backlog rows."""
    tables = _open_state_tables(spark, path)
    next_version = tables[-1].next_version()
    stats_df, totals_df, backlog_df = (
        table.read(before=next_version) for table in tables
    )
    traffic_df = _prepend_prior_totals(
        backlog_df.filter(col("at") >= totals_df.select("until").scalar()), totals_df
    )
    updates_df = materialize(_compute_updated_stats(traffic_df, stats_df))
    current_df = stats_df.join(updates_df, "connection_id", "left_anti").unionByName(
        updates_df
    )
    delivered_since_latest = _delivered_since(
        col("latest"), _aggregate_traffic_totals(traffic_df).scalar()
    )
    return (
        current_df.filter(col("connect").isNotNull())
        .withColumn("since", delivered_since_latest)
        .select(
            "connection_id",
            "connect.cluster_id",
            "connect.recipient",
            (col("got.records") + zeroifnull("since.records")).alias("delivered"),
            (col("got.bytes") + zeroifnull("since.bytes")).alias("delivered_bytes"),
            timestamp_micros(greatest("got.last_at", "since.last_at")).alias(
                "last_delivery"
            ),
            "latest.is_live",
        )
    )
