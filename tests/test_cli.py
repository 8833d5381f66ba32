"""Test that CLI commands run the right jobs with the given inputs."""

import logging
from pathlib import Path

import pytest

from crowdpulse import cli
from crowdpulse.jobs.feed_store import read_feeds
from crowdpulse.plans.counts import SCALED_COUNTS_SQL
from crowdpulse.plans.feeds import USER_FEED_SQL
from crowdpulse.plans.streams import STREAM_FAN_OUT_SQL
from crowdpulse.sources.tables import get_table_path
from crowdpulse.streaming.consumers import read_consumed_records
from crowdpulse.streaming.counting import open_counts_table
from crowdpulse.streaming.delivery import open_deliveries_table
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import at, event


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Provide a CLI runner that takes input tables as kwargs and returns the output directory."""

    def run_command(*args, **tables):
        output_dir = str(tmp_path / "output")
        input_args = [
            f"--{option.replace('_', '-')}={get_table_path(awkward_dir, table)}"
            for option, table in tables.items()
        ]
        checkpoint_args = (
            [f"--checkpoint={tmp_path / 'checkpoint'}"] if "--once" in args else []
        )
        cli.main([*args, *input_args, *checkpoint_args, f"--output={output_dir}"])
        return output_dir

    return run_command


def test_ingests_and_counts_json_lines(spark, run, tmp_path, caplog):
    partition_dir = tmp_path / "lines" / "received_date=2025-03-08"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.jsonl").write_text(
        "\n".join([event("ann", "👍", 1)] * 2 + ["not json"])
    )
    with caplog.at_level(logging.INFO):
        output_dir = run(
            "ingest-and-count",
            "--once",
            "--lines",
            f"--requests={partition_dir.parent}",
            f"--broker={tmp_path / 'topics'}",
            "--topic=rehearsal",
        )
    assert_rows(
        open_counts_table(spark, output_dir).read(), [("👍", at(0), at(60), 2, 1.0)]
    )
    assert "'published': 2, 'rejected': 1" in caplog.text


def test_fan_out_command_matches_sql(spark, run, awkward_dir):
    output_dir = run(
        "fan-out",
        "--once",
        source="topic_records",
        subscriptions="monitor_subscriptions",
        clusters="fanout_clusters",
    )
    assert_matches_sql(
        open_deliveries_table(spark, output_dir).read(), awkward_dir, STREAM_FAN_OUT_SQL
    )


def test_feeds_command_matches_sql(spark, run, awkward_dir):
    output_dir = run(
        "feeds",
        source="topic_records",
        subscriptions="monitor_subscriptions",
        clusters="fanout_clusters",
        feed_requests="feed_requests",
    )
    assert_matches_sql(read_feeds(spark, output_dir), awkward_dir, USER_FEED_SQL)


@pytest.mark.parametrize(
    ("words", "tables"),
    [
        (["bounded-count", "--once"], {"reactions": "reactions"}),
        (
            ["registry", "--once"],
            {"connection_log": "connection_log", "clusters": "fanout_clusters"},
        ),
        (
            ["publish-latency", "--once"],
            {"requests": "submissions", "source": "topic_records"},
        ),
        (["merge-loads", "--through=2025-03-08"], {"reactions": "reactions"}),
        (["backfill"], {"source": "topic_records", "runs": "consumer_runs"}),
        (
            ["merge-log"],
            {"subscriptions": "subscriptions", "connection_log": "connection_log"},
        ),
    ],
)
def test_jobs_with_other_input_types_commit_output(run, words, tables):
    assert list(Path(run(*words, **tables)).rglob("_commits/[0-9]*"))


@pytest.mark.parametrize(("start", "is_empty"), [("oldest", False), ("latest", True)])
def test_consumer_starts_from_requested_position(spark, run, start, is_empty):
    output_dir = run("follow", "--once", f"--start={start}", source="topic_records")
    assert read_consumed_records(spark, output_dir).isEmpty() == is_empty


def test_count_command_supports_console_sink(spark, awkward_dir, tmp_path):
    source = get_table_path(awkward_dir, "topic_records")
    cli.main(
        [
            "count",
            "--once",
            f"--source={source}",
            "--output=console",
            f"--checkpoint={tmp_path}",
        ]
    )
    assert (tmp_path / "commits" / "0").exists() and not Path("console").exists()


def test_named_queries_are_listed_and_run(spark, run, awkward_dir, capsys):
    cli.main(["list"])
    assert "scaled_counts " in capsys.readouterr().out
    output_dir = run("query", "scaled_counts", f"--data={awkward_dir}")
    assert_matches_sql(spark.read.parquet(output_dir), awkward_dir, SCALED_COUNTS_SQL)
