"""Topic audits: throughput, offset gaps, duplicates and consumer coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    octet_length,
    sequence,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    zeroifnull,
)

from crowdpulse.functions.scaling import scaled_count
from crowdpulse.functions.times import HOUR, MILLISECOND, MINUTE, floor_to
from crowdpulse.operators.counting import event_minute
from crowdpulse.operators.events import (
    EVENT_TEXT_COLUMNS,
    decode_complete_events,
    decode_timestamped_events,
)
from crowdpulse.primitives.intervals import to_intervals, interval_join, count_overlaps
from crowdpulse.primitives.running import (
    RunningAggregate,
    latest,
    with_running_aggregates,
)
from crowdpulse.primitives.timeline import with_events_ahead, with_events_before
from crowdpulse.session import materialize
from crowdpulse.sources.topics import REACTION_TOPIC

# The ingest API flushes to the topic at least this often.
FLUSH_INTERVAL = 500 * MILLISECOND

# An accepted request counts as unpublished if it does not reach the topic within this time.
PUBLISH_DEADLINE = MINUTE

_OFFSET_BLOCK_SIZE = 2**18


def compute_throughput(
    records: DataFrame,
    timestamp_col: str = "record_ts",
    bucket_width: int = FLUSH_INTERVAL,
) -> DataFrame:
    """Count `messages` per non-empty time bucket and compute their `running_total`."""
    bucket_counts = records.groupBy(
        floor_to(unix_micros(timestamp_col), bucket_width).alias("at")
    ).agg(count("*").alias("messages"))
    totals = with_running_aggregates(
        bucket_counts, [], ["at"], HOUR, total=RunningAggregate(F.sum, col("messages"))
    )
    return totals.select(
        timestamp_micros("at").alias("bucket_start"),
        "messages",
        col("total").alias("running_total"),
    )


def summarize_consumer_runs(
    records: DataFrame, runs: DataFrame, topic: str = REACTION_TOPIC
) -> DataFrame:
    """Summarize consumed records per run and partition, assuming runs start at the latest offset.

    Each run consumes all partitions, so overlapping runs count the same records.
    """
    run_intervals = to_intervals(runs, "started_at", "stopped_at")
    return (
        interval_join(records.filter(col("topic") == topic), "record_ts", run_intervals)
        .groupBy("run_id", "record_partition")
        .agg(
            count("*").alias("records"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.sum(zeroifnull(octet_length("record_value"))).alias("value_bytes"),
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the publish times of the adjacent records."""
    offset = col("record_offset")
    previous_offset = col("before")
    records_with_previous = with_running_aggregates(
        records.select("record_partition", "record_offset", "record_ts"),
        ["record_partition"],
        ["record_offset"],
        _OFFSET_BLOCK_SIZE,
        before=RunningAggregate(F.max, offset, "before"),
        before_ts=RunningAggregate(latest, col("record_ts"), "before"),
    )
    return records_with_previous.filter(previous_offset + 1 < offset).select(
        "record_partition",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_count"),
        "before_ts",
        col("record_ts").alias("after_ts"),
    )


def reconcile(submissions: DataFrame, records: DataFrame) -> DataFrame:
    """Return events whose accepted and published counts differ.

    Events have no id, so they are matched on their three fields as strings. The `finding` is
    `unlogged` if there is no matching request, `lost` if there are fewer records than requests, and
    `resent` if there are more.
    """
    accepted = decode_complete_events(submissions, "request_body").select(
        *EVENT_TEXT_COLUMNS, lit(True).alias("is_request")
    )
    published = decode_complete_events(records).select(
        *EVENT_TEXT_COLUMNS, lit(False).alias("is_request")
    )
    finding = (
        when(col("accepted") == 0, "unlogged")
        .when(col("published") < col("accepted"), "lost")
        .otherwise("resent")
    )
    return (
        accepted.unionByName(published)
        .groupBy(*EVENT_TEXT_COLUMNS)
        .agg(
            count_if("is_request").alias("accepted"),
            count_if(~col("is_request")).alias("published"),
        )
        .filter(col("accepted") != col("published"))
        .withColumn("finding", finding)
    )


def resend_inflation(records: DataFrame) -> DataFrame:
    """Measure overcounting from retries and resent flushes per emoji and minute."""
    records_per_event = (
        decode_timestamped_events(records)
        .groupBy("user_id", "emoji_type", "event_ts")
        .count()
    )
    window_counts = records_per_event.groupBy("emoji_type", event_minute()).agg(
        F.sum("count").alias("record_count"),
        count("*").alias("distinct_count"),
        F.max("count").alias("max_copies"),
    )
    excess = scaled_count(col("record_count")) - scaled_count(col("distinct_count"))
    return window_counts.withColumn("scaled_excess", excess)


def union_requests_and_records(submissions: DataFrame, records: DataFrame) -> DataFrame:
    """Union accepted requests and complete records (batch or stream) as `event`, `at`, `request_id`.

    `event` is a string key built from the three event fields. `request_id` is null for records.
    """
    event_key = to_json(array(*reversed(EVENT_TEXT_COLUMNS))).alias("event")
    requests = decode_complete_events(submissions, "request_body").select(
        event_key, unix_micros("received_at").alias("at"), "request_id"
    )
    published = decode_complete_events(records).select(
        event_key, unix_micros("record_ts").alias("at")
    )
    return requests.unionByName(published, allowMissingColumns=True)


def _split_requests_and_records(
    requests_and_records: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    return requests_and_records.filter(
        col("request_id").isNotNull()
    ), requests_and_records.filter(col("request_id").isNull())


def publish_latency(
    requests_and_records: DataFrame,
    deadline: int = PUBLISH_DEADLINE,
    skewed: bool = True,
) -> DataFrame:
    """Return each request's number of `matches` within the deadline and its `latency_us`.

    Takes the output of `union_requests_and_records`. A heavily retried event has many requests and
    many records, so matches are counted to avoid a many-to-many join. If there are no such hot
    keys, `skewed=False` gives the same result at lower cost.
    """
    return with_events_ahead(
        *_split_requests_and_records(requests_and_records), ["event"], deadline, skewed
    ).select(
        "request_id",
        col("events").alias("matches"),
        (col("first_at") - col("at")).alias("latency_us"),
    )


def compute_publish_backlog(submissions: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the peak number of accepted requests waiting to be published in each minute.

    This is the buffer capacity the API needs. A request is pending until the next record for its
    event, with no timeout, and every minute with a pending request has a row. Requests with no
    subsequent record are treated as lost rather than queued, and are excluded.
    """
    requests_and_records = materialize(union_requests_and_records(submissions, records))
    matched = with_events_before(
        *_split_requests_and_records(requests_and_records), ["event"]
    )
    wait_intervals = materialize(matched.select("at", "next_at").toDF("start", "end"))
    minute_backlog = count_overlaps(wait_intervals, [], MINUTE).withColumn(
        "at", unix_micros("bucket_start")
    )

    # Forward-fill the remaining backlog until the next minute with a change.
    at, minute = col("at"), col("minute")
    fill_end = when(col("final") > 0, lead(at).over(Window.orderBy(at)) - MINUTE)
    fill_ranges = minute_backlog.withColumn("through", coalesce(fill_end, at))
    return fill_ranges.withColumn(
        "minute", explode(sequence(at, "through", lit(MINUTE)))
    ).select(
        timestamp_micros(minute).alias("minute_start"),
        when(minute == at, col("starts")).otherwise(0).alias("queued"),
        when(minute == at, col("ends")).otherwise(0).alias("published"),
        when(minute == at, col("peak")).otherwise(col("final")).alias("peak_waiting"),
        col("final").alias("waiting_at_end"),
    )
