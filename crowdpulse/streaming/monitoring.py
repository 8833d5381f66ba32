"""Monitoring jobs for publish latency and volume alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from crowdpulse.functions.scaling import SCALE_THRESHOLD
from crowdpulse.functions.times import MAX_END_MICROS, SECOND, bucket_start
from crowdpulse.operators.counting import ALLOWED_LATENESS, event_minute
from crowdpulse.operators.events import filter_not_null
from crowdpulse.operators.topic import (
    PUBLISH_DEADLINE,
    publish_latency,
    union_requests_and_records,
)
from crowdpulse.primitives.joins import any_hot_key, fits_broadcast
from crowdpulse.sources.versioned import VersionedTable
from crowdpulse.streaming.runtime import Run, cached, compute_watermarks

_WINDOW_KEYS = ["emoji_type", "window_start"]
_WINDOW_SCHEMA = "emoji_type string, window_start timestamp"
_OBSERVATIONS_SCHEMA = "event string, at long, request_id long"


def _open_latency_tables(
    spark: SparkSession, path: str
) -> tuple[VersionedTable, VersionedTable]:
    """Open the table of finalized requests and the state table of buffered observations.

    `due` is the cutoff of the batch that wrote the row: all earlier requests were finalized.
    """
    return (
        VersionedTable(
            spark, f"{path}/settled", "request_id long, matches long, latency_us long"
        ),
        VersionedTable(spark, f"{path}/carried", f"{_OBSERVATIONS_SCHEMA}, due long"),
    )


def start_publish_latency(
    requests: DataFrame,
    records: DataFrame,
    output: str,
    run: Run,
    lateness: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Match accepted requests to their topic records. Either stream may lag behind the other.

    A request is finalized once the topic watermark passes its deadline. Until then it is buffered,
    as are records that could match a pending or future request. Both are appended to the state
    table once and expire by time. A stream-stream join would cross-join the duplicates of a
    retried event and withhold the last unmatched requests.

    Each stream may be out of order across batches by up to `lateness`.
    """
    spark = requests.sparkSession
    results_table, state_table = _open_latency_tables(spark, output)
    observed_at = col("at")
    is_request = col("request_id").isNotNull()
    first_new_request_time = F.min(when(is_request & isnull("is_stored"), observed_at))
    aggregates = coalesce(first_new_request_time, lit(MAX_END_MICROS)), any_hot_key(
        "event"
    )

    def should_retain(request_watermark: int, record_watermark: int) -> Column:
        return observed_at >= min(
            request_watermark, record_watermark - PUBLISH_DEADLINE
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            state_df = state_table.read(before=batch_id).drop("due")
            prev_watermarks, watermarks, range_start, skewed = compute_watermarks(
                state_df, batch_df, is_request, lateness, *aggregates
            )
            prev_cutoff, cutoff = (
                pair[1] - PUBLISH_DEADLINE for pair in (prev_watermarks, watermarks)
            )
            pending = state_df.filter(
                should_retain(*prev_watermarks)
                & (~is_request | (observed_at >= prev_cutoff))
            )
            candidates = pending.unionByName(batch_df).filter(
                ~is_request | (observed_at < cutoff)
            )
            # Records accumulate while the request stream is idle, so read only the matchable range.
            has_pending_request = (
                prev_watermarks[0] > -MAX_END_MICROS
                and prev_watermarks[0] + lateness >= prev_cutoff
            )
            if has_pending_request:
                range_start = min(range_start, prev_cutoff)
            in_range = observed_at.between(range_start, cutoff + PUBLISH_DEADLINE)
            results_table.write(
                publish_latency(candidates.filter(in_range), skewed=skewed), batch_id
            )
            retained = batch_df.filter(should_retain(*watermarks)).withColumn(
                "due", lit(cutoff)
            )
            state_table.write(
                retained, batch_id, retain=should_retain(*prev_watermarks)
            )

    return run.start(
        spark,
        union_requests_and_records(requests, records).writeStream.foreachBatch(
            process_batch
        ),
    )


def read_publish_latency(spark: SparkSession, path: str) -> DataFrame:
    """Read `matches` and `latency_us` per accepted request. Pending results are provisional."""
    tables = _open_latency_tables(spark, path)
    next_version = tables[-1].next_version()
    results_df, state_df = (table.read(before=next_version) for table in tables)
    is_pending = col("request_id").isNull() | (
        col("at") >= state_df.agg(F.max("due")).scalar()
    )
    return results_df.unionByName(
        publish_latency(state_df.filter(is_pending).drop("due"))
    )


def open_alerts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the alerts table written by `start_threshold_alerts`."""
    schema = f"{_WINDOW_SCHEMA}, crossed_at timestamp, count_at_crossing long"
    return VersionedTable(spark, f"{path}/alerts", schema)


def _find_threshold_crossings(
    counts: DataFrame, order_by: str, initial_total: Column, threshold: int
) -> DataFrame:
    """Return the row in each window where the running `total` first exceeds the threshold."""
    running_total = initial_total + F.sum("count").over(
        Window.partitionBy(*_WINDOW_KEYS).orderBy(order_by)
    )
    return counts.withColumn("total", running_total).filter(
        (col("total") > threshold) & (col("total") - col("count") <= threshold)
    )


def _cell() -> Column:
    """Build a join key from the window keys and second. The struct makes null emoji match."""
    return struct(*_WINDOW_KEYS, "second").alias("cell")


def _detect_new_alerts(
    events: DataFrame, second_counts: DataFrame, threshold: int
) -> DataFrame:
    """Find threshold crossings by second first, so only that second's timestamps need sorting."""
    crossings = filter_not_null(
        _find_threshold_crossings(second_counts, "second", lit(0), threshold), "second"
    )
    crossings = crossings.select(
        _cell(), (col("total") - col("count")).alias("earlier")
    )
    events = events.select("*", _cell())
    if fits_broadcast(crossings):
        crossings = broadcast(crossings)
        events = events.join(crossings, "cell", "left_semi")
    arrival_counts = crossings.join(
        events.groupBy("cell", *_WINDOW_KEYS, "received_at").count(), "cell"
    )
    return _find_threshold_crossings(
        arrival_counts, "received_at", col("earlier"), threshold
    ).select(
        *_WINDOW_KEYS,
        col("received_at").alias("crossed_at"),
        col("total").alias("count_at_crossing"),
    )


def _lookup_window_totals(totals: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored totals for the windows in `batch_df`, dropping the rest by semi join."""
    batch_windows = batch_df.select(_WINDOW_KEYS).distinct().toDF("emoji", "minute")
    if fits_broadcast(batch_windows):
        batch_windows = broadcast(batch_windows)
    join_condition = col("emoji_type").eqNullSafe(col("emoji")) & expr(
        "window_start = minute"
    )
    return totals.join(batch_windows, join_condition, "left_semi")


def start_threshold_alerts(
    reactions: DataFrame, output: str, run: Run, threshold: int = SCALE_THRESHOLD
) -> StreamingQuery:
    """Append one alert when an emoji's minute count first exceeds the threshold, even on late data.

    If batches are in arrival order, the alert records the exact arrival time of the crossing and
    the count including ties. Each batch upserts totals only for the windows it has reactions for.
    """
    spark = reactions.sparkSession
    alerts_table = open_alerts_table(spark, output)
    totals_table = VersionedTable(
        spark, f"{output}/totals", f"{_WINDOW_SCHEMA}, count long", _WINDOW_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        second = bucket_start("received_at", SECOND).alias("second")
        events = filter_not_null(batch_df, "event_ts").select(
            "emoji_type", event_minute(), second, "received_at"
        )
        with cached(events.groupBy(*_WINDOW_KEYS, "second").count()) as batch_counts:
            # Previous totals get a null `second` in the union, so they sort first.
            previous_totals = _lookup_window_totals(
                totals_table.read(before=batch_id), batch_counts
            )
            with cached(
                previous_totals.unionByName(batch_counts, allowMissingColumns=True)
            ) as second_counts:
                alerts_table.write(
                    _detect_new_alerts(events, second_counts, threshold), batch_id
                )
                totals_table.write(
                    second_counts.groupBy(*_WINDOW_KEYS).agg(
                        F.sum("count").alias("count")
                    ),
                    batch_id,
                )

    return run.start(spark, reactions.writeStream.foreachBatch(process_batch))
