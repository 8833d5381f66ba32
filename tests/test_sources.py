"""Tests for brokers, JSON Lines files and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, current_timestamp, lit

from crowdpulse import session
from crowdpulse.operators.topic import find_offset_gaps
from crowdpulse.sources import topics
from crowdpulse.sources.submission_files import (
    read_submission_files,
    write_submission_files,
)
from tests.compare import assert_rows, collect_rows
from tests.tables import at, create_table_df

MESSAGES_SCHEMA = "topic string, payload string, headers map<string,string>"


def test_messages_round_trip_through_kafka_schema(spark):
    messages_df = spark.createDataFrame(
        [("t", "❤️", {"request_id": "7"}), ("t", None, None)], MESSAGES_SCHEMA
    )
    kafka_df = topics.to_kafka(messages_df).withColumns(
        {
            "key": lit(None).cast("binary"),
            "partition": lit(3),
            "offset": lit(12).cast("long"),
            "timestamp": current_timestamp(),
            "timestampType": lit(0),
            "headers": concat("headers", "headers"),
        }
    )
    records_df = topics.from_kafka(kafka_df)
    assert_rows(
        records_df.select(
            "record_partition", "record_offset", "record_value", "headers"
        ),
        [(3, 12, "❤️".encode(), [("request_id", "7")]), (3, 12, None, None)],
    )


def test_uri_selects_broker_and_options_override_defaults():
    kafka_broker = topics.open_broker(
        "kafka://a:9092,b:9092", {"startingOffsets": "earliest"}
    )
    assert kafka_broker.settings(subscribe="t", startingOffsets="latest") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "t",
        "startingOffsets": "earliest",
    }
    replay_broker = topics.open_broker("kafka://a:9092").from_oldest()
    assert (
        replay_broker.settings(startingOffsets="latest")["startingOffsets"]
        == "earliest"
    )
    assert replay_broker.since(1_500_001).settings()["startingTimestamp"] == "1501"
    assert topics.open_broker("hdfs:///topics") == topics.FolderBroker("hdfs:///topics")


def test_repeated_folder_publish_keeps_offsets_unique_and_topics_isolated(
    spark, tmp_path
):
    broker = topics.FolderBroker(str(tmp_path))
    messages_df = spark.createDataFrame(
        [("a", "1", None), ("a", "1", None), ("b", "2", None)], MESSAGES_SCHEMA
    )
    broker.publish(messages_df)
    broker.publish(messages_df)
    records_df = broker.read(spark, "a").select(
        "record_partition", "record_offset", "record_value"
    )
    assert [value for *_, value in set(collect_rows(records_df))] == [b"1"] * 4


def test_parallel_publish_has_no_offset_gaps(spark, tmp_path):
    broker = topics.FolderBroker(str(tmp_path))
    columns = (
        "if(id % 7 = 0, 'other', 'a') AS topic",
        "string(id) AS payload",
        "NULL AS headers",
    )
    broker.publish(spark.range(0, 700, 1, 4).selectExpr(*columns))
    records_df = broker.read(spark, "a")
    assert find_offset_gaps(records_df).isEmpty()
    offset_ranges_df = records_df.groupBy("record_partition").agg(
        F.min("record_offset"), F.max("record_offset")
    )
    assert_rows(offset_ranges_df.drop("record_partition"), [(0, 149)] * 4)


def test_submission_files_round_trip(spark, tmp_path):
    # These malformed request bodies are synthetic.
    bodies = [
        "",
        " ",
        "a\r\nb",
        "\ufeff{}",
        "x\u2028y\x00",
        "ü" * 300_000,
        "same",
        "same",
        None,
    ]
    bodies += ["\ufeff", "\ufeff\ufeff{}"]
    requests_df = create_table_df(
        spark, "submissions", [(n, at(100 * n), body) for n, body in enumerate(bodies)]
    )
    write_submission_files(requests_df, str(tmp_path / "lines"))
    expected = [
        (body.replace("\r\n", "  "), at(100 * n).date())
        for n, body in enumerate(bodies)
        if body is not None
    ]
    assert_rows(read_submission_files(spark, str(tmp_path / "lines")), expected)


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (session.new_work_dir(spark, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialize_checkpoints_once_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialized_df = session.materialize(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert session.materialize(materialized_df) is materialized_df


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
