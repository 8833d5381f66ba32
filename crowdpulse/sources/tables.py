"""Schemas and readers for the service's tables, each stored as a `<table>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.sources.files import Folder, escape_glob

_MIN_SPLIT_BYTES = 4 * 2**20

_SUBSCRIPTIONS_SCHEMA = """
    connection_id long, recipient string, url_path string,
    connected_at timestamp, disconnected_at timestamp
"""

SCHEMAS = {
    "reactions": "user_id string, emoji_type string, event_ts timestamp, received_at timestamp",
    "submissions": "request_id long, received_at timestamp, request_body string",
    "topic_records": """
        record_offset long, record_partition long, topic string, record_key binary,
        record_value binary, record_ts timestamp, ts_type int
    """,
    "subscriptions": _SUBSCRIPTIONS_SCHEMA,
    "monitor_subscriptions": _SUBSCRIPTIONS_SCHEMA,
    "connection_log": """
        connection_id long, seq long, change_kind string, logged_at timestamp,
        recipient string, url_path string, failure_reason string
    """,
    "feed_requests": """
        feed_id long, user_id string, requested_cluster string,
        opened_at timestamp, closed_at timestamp
    """,
    "sender_labels": "user_id string, is_automated boolean",
    "consumer_runs": "run_id long, started_at timestamp, stopped_at timestamp",
    "fanout_clusters": "cluster_id string, listen_port int",
    "emoji_palette": "emoji_type string, caption string",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet path with the table's declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet directory or single file with an explicit schema.

    Options are passed to Spark's file source. Use `maxFilesPerTrigger` or `maxBytesPerTrigger` to
    limit the micro-batch size.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # The file source rejects a single-file path but accepts a glob that matches one file.
        path = escape_glob(path.removesuffix(".parquet")) + "[.]parquet"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`."""
    return read_parquet(spark, get_table_path(data_dir, table_name), table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from `data_dir`, in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table from `data_dir`."""
    return stream_parquet(
        spark, get_table_path(data_dir, table_name), SCHEMAS[table_name]
    )


def read_payloads(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of JSON payloads, repartitioning small inputs to parallelize parsing."""
    return _repartition_if_small(
        read_table(spark, data_dir, table_name), get_table_path(data_dir, table_name)
    )


def stream_payloads(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table of JSON payloads, repartitioning small inputs to parallelize parsing."""
    return _repartition_if_small(
        stream_table(spark, data_dir, table_name), get_table_path(data_dir, table_name)
    )


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table that is too small for Spark to split across all cores.

    JSON compresses so well that a few megabytes can take seconds to parse. Larger tables are not
    shuffled.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if Folder(spark, path).is_smaller_than(parallelism * _MIN_SPLIT_BYTES):
        return df.repartition(parallelism, df.columns[0])
    return df
