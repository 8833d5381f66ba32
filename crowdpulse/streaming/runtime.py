"""Streaming query lifecycle management and watermark computation."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crowdpulse.functions.times import MAX_END_MICROS, as_interval
from crowdpulse.operators.counting import REFRESH_INTERVAL
from crowdpulse.sources.files import Folder

log = logging.getLogger(__name__)

_QUERY_START_LOCK = threading.Lock()
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# State that is never evicted outgrows the heap, so store it on disk with RocksDB.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, Spark's default checkpoint file manager spawns several subprocesses per
# rename, which takes half of a small batch's runtime. A plain rename is also atomic there.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming job.

    A job restarted with the same `checkpoint` and outputs resumes where it stopped.
    With `refresh=None`, it processes all available input and then terminates.
    """

    checkpoint: str
    refresh: int | None = REFRESH_INTERVAL

    def stage(self, name: str) -> Run:
        """Return a `Run` for one stage of a job, with the same trigger and its own checkpoint."""
        return Run(f"{self.checkpoint}/{name}", self.refresh)

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        defaults: Mapping[str, str] | None = None,
        appends_to: str | None = None,
    ) -> StreamingQuery:
        """Start a query. `defaults` apply only to this query, and session settings take precedence.

        The number of state partitions is the session's shuffle partition count, or one per core if
        unset. `appends_to` is the output directory of a file sink. It is validated because the sink
        would silently skip batch IDs already committed under another checkpoint.
        """
        if appends_to and not Folder(spark, self.checkpoint).find("offsets/[0-9]*"):
            if Folder(spark, appends_to).find("_spark_metadata/[0-9]*"):
                raise ValueError(
                    f"{appends_to} belongs to another stream; use its checkpoint."
                )
        if self.refresh is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=as_interval(self.refresh))
        requested = dict(defaults or {})
        if Folder(spark, self.checkpoint).is_mounted():
            requested |= _MOUNTED_CHECKPOINT_SETTINGS
        settings = {
            name: requested[name]
            for name in requested
            if spark.conf.get(name, None) is None
        }
        cores = spark.sparkContext.defaultParallelism
        settings[_SHUFFLE_PARTITIONS_SETTING] = spark.conf.get(
            _SHUFFLE_PARTITIONS_SETTING, None
        ) or str(cores)
        with _QUERY_START_LOCK, _override_settings(spark, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def chain(
        self, upstream: StreamingQuery, start_downstream: Callable[[], StreamingQuery]
    ) -> list[StreamingQuery]:
        """Start a downstream query concurrently with `upstream`, or after it if `refresh=None`."""
        try:
            if self.refresh is None:
                await_termination(upstream)
            return [upstream, start_downstream()]
        except BaseException:
            upstream.stop()
            raise


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings.

    A query copies the settings on start, so they can be restored immediately afterwards.
    """
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch while multiple outputs use it. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def process_available_input(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # The first call can return early because of a source poll that was already in progress.
    query.processAllAvailable()
    query.processAllAvailable()


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate and propagate any error. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def supervise(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Log batch progress until all queries terminate. Stop them all on failure or interrupt."""
    last_batch_ids = {query.id: -1 for query in queries}
    try:
        while True:
            any_active = any(query.isActive for query in queries)
            for query in queries:
                last_batch_ids[query.id] = _log_batches(
                    query, after=last_batch_ids[query.id]
                )
                if not query.isActive:
                    query.awaitTermination()
            if not any_active:
                return
            time.sleep(poll_seconds)
    finally:
        for query in queries:
            query.stop()


def _log_batches(query: StreamingQuery, after: int) -> int:
    for progress in query.recentProgress:
        if progress.batchId > after and progress.numInputRows:
            after = progress.batchId
            metrics = {
                name: row.asDict() for name, row in progress.observedMetrics.items()
            }
            log.info(
                "Batch %d read %d rows %s", after, progress.numInputRows, metrics or ""
            )
    return after


def compute_watermarks(
    state_df: DataFrame,
    batch_df: DataFrame,
    is_first_stream: Column,
    lateness: int,
    *extra_aggs: Column,
) -> tuple:
    """Compute the event-time watermarks of two streams, before and after a micro-batch.

    The event time is in `at`, and `is_first_stream` distinguishes the streams. `state_df` must
    still contain the latest row of each stream. Returns the two watermark pairs followed by the
    value of each aggregate in `extra_aggs`. These are computed in the same pass over all rows,
    with `is_stored` null for rows from `batch_df`.
    """
    combined_df = state_df.withColumn("is_stored", lit(True)).unionByName(
        batch_df, allowMissingColumns=True
    )
    max_event_times = (
        F.max(when(row_filter & stream_filter, col("at")))
        for row_filter in (col("is_stored"), lit(True))
        for stream_filter in (is_first_stream, ~is_first_stream)
    )
    agg_row = combined_df.agg(*max_event_times, *extra_aggs).first()
    watermarks = [
        -MAX_END_MICROS if ts is None else ts - lateness for ts in agg_row[:4]
    ]
    return tuple(watermarks[:2]), tuple(watermarks[2:]), *agg_row[4:]
