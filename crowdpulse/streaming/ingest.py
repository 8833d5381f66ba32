"""The ingest job: validate submitted requests, publish the accepted ones, and report the totals."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    create_map,
    current_timestamp,
    lit,
    map_concat,
    map_from_arrays,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from crowdpulse.operators.events import filter_not_null
from crowdpulse.operators.ingest import ACCEPTED, validate_requests
from crowdpulse.sources.topics import (
    REACTION_TOPIC,
    Broker,
    FolderBroker,
    get_dead_letter_topic,
)
from crowdpulse.sources.versioned import VersionedTable
from crowdpulse.streaming.runtime import Run, cached

log = logging.getLogger(__name__)

# Name of the observation that exposes each batch's `published` and `rejected` counts in the query
# progress.
INGEST_METRICS = "ingest"

_REPORTS_SCHEMA = """
    batch_time timestamp, first_received timestamp,
    published long, rejected long, running_total long
"""


def to_messages(requests: DataFrame, topic: str = REACTION_TOPIC) -> DataFrame:
    """Route each request body, unchanged, to `topic` or, if rejected, to its dead-letter topic.

    Headers contain `request_id`, plus `received_at` and `batch_time` in epoch microseconds.
    Rejected requests also get `status` and `missing_fields` headers.
    """
    is_accepted = col("status") == ACCEPTED
    header_values = array(
        "request_id", *map(unix_micros, ["received_at", current_timestamp()])
    )
    base_headers = map_from_arrays(
        lit(["request_id", "received_at", "batch_time"]),
        header_values.cast("array<string>"),
    )
    error_headers = create_map(
        lit("status"), "status", lit("missing_fields"), concat_ws(",", "missing_fields")
    )
    return validate_requests(requests).select(
        when(is_accepted, topic).otherwise(get_dead_letter_topic(topic)).alias("topic"),
        col("request_body").alias("payload"),
        when(is_accepted, base_headers)
        .otherwise(map_concat(base_headers, error_headers))
        .alias("headers"),
    )


def start_publishing(
    requests: DataFrame, broker: Broker, run: Run, topic: str = REACTION_TOPIC
) -> StreamingQuery:
    """Validate and publish a stream of requests, routing rejected ones to the dead-letter topic."""
    is_published = col("topic") == topic
    messages = to_messages(requests, topic).observe(
        INGEST_METRICS,
        count_if(is_published).alias("published"),
        count_if(~is_published).alias("rejected"),
    )
    sink_path = broker.path if isinstance(broker, FolderBroker) else None
    return run.start(
        requests.sparkSession, broker.publisher(messages), appends_to=sink_path
    )


def _start_reporting(
    spark: SparkSession, broker: Broker, output: str, run: Run, topic: str
) -> StreamingQuery:
    """Count records read back from the topics, so totals stay correct if publishing fails."""
    reports_table = VersionedTable(spark, output, _REPORTS_SCHEMA)
    cumulative_published = F.sum("published").over(Window.orderBy("batch_time"))

    def report_batch(records: DataFrame, batch_id: int) -> None:
        previous_total = (
            reports_table.read(before=batch_id).agg(F.max("running_total")).scalar()
        )
        batch_counts = records.groupBy("batch_time").agg(
            F.min("received_at").alias("first_received"),
            count_if(col("topic") == topic).alias("published"),
            count_if(col("topic") != topic).alias("rejected"),
        )
        reports = batch_counts.coalesce(1).withColumn(
            "running_total", zeroifnull(previous_total) + cumulative_published
        )
        with cached(reports):
            reports_table.write(reports, batch_id)
            # Safe to collect: there is only one row per batch of the publishing stage.
            for row in reports.select(
                "published", "rejected", "running_total"
            ).collect():
                log.info(
                    "Published %d records, rejected %d requests; %d records so far",
                    *row,
                )

    timestamp_columns = [
        timestamp_micros(col("headers")[name].try_cast("long")).alias(name)
        for name in ("batch_time", "received_at")
    ]
    records = broker.from_oldest().subscribe(spark, topic, get_dead_letter_topic(topic))
    ingest_records = filter_not_null(
        records.select("topic", *timestamp_columns), "batch_time"
    )
    return run.start(spark, ingest_records.writeStream.foreachBatch(report_batch))


def start_ingest(
    requests: DataFrame,
    broker: Broker,
    output: str,
    run: Run,
    topic: str = REACTION_TOPIC,
) -> list[StreamingQuery]:
    """Validate and publish a stream of requests, reporting per-batch counts and a running total.

    Reports are logged and written to `output`. The total persists across restarts, and retried
    batches are counted only once.
    """
    spark = requests.sparkSession
    return run.chain(
        start_publishing(requests, broker, run.stage("ingest"), topic),
        lambda: _start_reporting(spark, broker, output, run.stage("report"), topic),
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read `first_received`, `published`, `rejected` and `running_total` per `batch_time`."""
    # A batch size limit can split one publishing batch across several reports, so re-aggregate.
    return (
        VersionedTable(spark, path, _REPORTS_SCHEMA)
        .read()
        .groupBy("batch_time")
        .agg(
            F.min("first_received").alias("first_received"),
            *(F.sum(name).alias(name) for name in ("published", "rejected")),
            F.max("running_total").alias("running_total"),
        )
    )


def with_request_id(records: DataFrame) -> DataFrame:
    """Add a `request_id` column from the header set by the ingest job."""
    return records.withColumn("request_id", col("headers")["request_id"].cast("long"))


def read_rejected(
    spark: SparkSession, broker: Broker, topic: str = REACTION_TOPIC
) -> DataFrame:
    """Read rejected requests as `request_id`, `status`, `missing_fields` and `request_body`."""
    return with_request_id(broker.read(spark, get_dead_letter_topic(topic))).select(
        "request_id",
        col("headers")["status"].alias("status"),
        col("headers")["missing_fields"].alias("missing_fields"),
        col("record_value").cast("string").alias("request_body"),
    )
