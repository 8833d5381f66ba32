"""Command-line interface with one subcommand per job, plus `query` to run named queries."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from crowdpulse import catalog
from crowdpulse.functions.times import SECOND
from crowdpulse.jobs import archive, count_tables, feed_store, purge, subscriptions
from crowdpulse.operators.counting import REFRESH_INTERVAL
from crowdpulse.session import build_session
from crowdpulse.sources.submission_files import to_requests, read_submission_files
from crowdpulse.sources.tables import SCHEMAS, read_parquet, stream_parquet
from crowdpulse.sources.topics import REACTION_TOPIC, open_broker
from crowdpulse.streaming import (
    consumers,
    counting,
    delivery,
    first_seen,
    ingest,
    monitoring,
    service,
    sessions,
)
from crowdpulse.streaming.runtime import Run, supervise

# Maps each Parquet input option to the table that defines its schema.
_TABLE_OPTIONS = {
    "requests": "submissions",
    "reactions": "reactions",
    "clusters": "fanout_clusters",
    "connection-log": "connection_log",
    "feed-requests": "feed_requests",
    "runs": "consumer_runs",
    "labels": "sender_labels",
}

_OPTION_HELP = {
    **{
        option: f"Parquet file or folder of {table}"
        for option, table in _TABLE_OPTIONS.items()
    },
    "subscriptions": "Parquet file or folder of subscriptions, or the output of merge-log",
    "source": "broker to read from: kafka://host:port, or Parquet files of topic records",
    "broker": "broker to publish to: kafka://host:port, or a folder",
    "output": "folder for the results; the count and ingest-and-count jobs also take `console`",
}


class _Job(NamedTuple):
    """A job function and the CLI options that supply its leading positional arguments."""

    function: Callable
    options: Sequence[str]

    def takes(self, parameter: str) -> bool:
        return parameter in inspect.signature(self.function).parameters


_JOBS = {
    "ingest": _Job(ingest.start_ingest, ["requests", "broker", "output"]),
    "follow": _Job(consumers.start_following, ["source", "output"]),
    "count": _Job(counting.start_counting, ["source", "output"]),
    "ingest-and-count": _Job(
        counting.start_ingest_and_counting, ["requests", "broker", "output"]
    ),
    "bounded-count": _Job(counting.start_bounded_counting, ["reactions", "output"]),
    "window-history": _Job(counting.start_window_history, ["reactions", "output"]),
    "leaderboard": _Job(counting.start_leaderboard, ["source", "output"]),
    "fan-out": _Job(
        delivery.start_fan_out, ["source", "subscriptions", "clusters", "output"]
    ),
    "registry": _Job(delivery.start_registry, ["connection-log", "clusters", "output"]),
    "delivery-service": _Job(
        service.start_delivery_service,
        ["connection-log", "source", "clusters", "output"],
    ),
    "user-register": _Job(first_seen.start_user_register, ["feed-requests", "output"]),
    "drop-resends": _Job(first_seen.start_resend_filter, ["source", "output"]),
    "sender-sessions": _Job(sessions.start_sender_sessions, ["reactions", "output"]),
    "publish-latency": _Job(
        monitoring.start_publish_latency, ["requests", "source", "output"]
    ),
    "alerts": _Job(monitoring.start_threshold_alerts, ["reactions", "output"]),
    "feeds": _Job(
        feed_store.write_feeds,
        ["source", "subscriptions", "clusters", "feed-requests", "output"],
    ),
    "archive": _Job(archive.archive_records, ["source", "output"]),
    "merge-loads": _Job(count_tables.merge_loads, ["reactions", "output"]),
    "store-seen": _Job(count_tables.store_seen_counts, ["source", "runs", "output"]),
    "backfill": _Job(count_tables.repair_downtime, ["source", "runs", "output"]),
    "merge-log": _Job(
        subscriptions.apply_log, ["subscriptions", "connection-log", "output"]
    ),
    "store-history": _Job(purge.store_history, ["reactions", "output"]),
    "purge": _Job(purge.purge_automated, ["labels", "output"]),
}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_job_arguments(parser: argparse.ArgumentParser, job: _Job) -> None:
    for option in job.options:
        parser.add_argument(
            f"--{option}", dest=option, required=True, help=_OPTION_HELP[option]
        )
    if {"source", "broker"} & set(job.options):
        parser.add_argument("--topic", default=REACTION_TOPIC)
        parser.add_argument(
            "--broker-option",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="passed to Spark's Kafka connector or file source",
        )
    if "broker" in job.options:
        parser.add_argument(
            "--lines",
            action="store_true",
            help="the requests are daily folders of JSON lines",
        )
    if job.takes("through"):
        parser.add_argument(
            "--through",
            type=datetime.date.fromisoformat,
            help="the last day that is complete",
        )
    if job.takes("run") and "source" in job.options:
        parser.add_argument(
            "--start",
            choices=[consumers.OLDEST, consumers.LATEST],
            help="where a new consumer joins; by default latest for Kafka and oldest for a folder",
        )
    if job.takes("run"):
        parser.add_argument(
            "--checkpoint", required=True, help="folder that a restart resumes from"
        )
        parser.add_argument(
            "--refresh",
            type=float,
            default=REFRESH_INTERVAL / SECOND,
            help="seconds per batch",
        )
        parser.add_argument(
            "--once", action="store_true", help="handle the present input, then end"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crowdpulse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in _JOBS.items():
        summary = inspect.getdoc(job.function).splitlines()[0]
        _add_job_arguments(
            commands.add_parser(name, help=summary, description=summary), job
        )
    commands.add_parser("list", help="List the named queries.")
    query = commands.add_parser(
        "query", help="Run a named query on a folder of stored tables."
    )
    query.add_argument("name", choices=catalog.discover_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    query.add_argument(
        "--output", help="new Parquet folder; without it the first rows are printed"
    )
    return parser


def _resolve_option(
    spark: SparkSession, option: str, args: argparse.Namespace, run: Run | None
) -> object:
    """Resolve an option to a DataFrame, broker or path. Tables are streamed if `run` is set."""
    location = getattr(args, option)
    is_streaming = run is not None
    if option == "output":
        return location
    if option in ("source", "broker"):
        broker = open_broker(location, dict(args.broker_option))
        if option == "broker":
            return broker
        if is_streaming and args.start:
            return consumers.subscribe(spark, broker, run, args.start, args.topic)
        return (broker.subscribe if is_streaming else broker.read)(spark, args.topic)
    if option == "requests" and getattr(args, "lines", False):
        return to_requests(read_submission_files(spark, location, is_streaming))
    if option == "subscriptions":
        read_fn = partial(subscriptions.read_subscriptions, spark, location)
        return read_fn if is_streaming else read_fn()
    if is_streaming and option != "clusters":
        return stream_parquet(spark, location, SCHEMAS[_TABLE_OPTIONS[option]])
    return read_parquet(spark, location, _TABLE_OPTIONS[option])


def _run_job(spark: SparkSession, job: _Job, args: argparse.Namespace) -> None:
    run = None
    if job.takes("run"):
        run = Run(args.checkpoint, None if args.once else int(args.refresh * SECOND))
    job_args = [_resolve_option(spark, option, args, run) for option in job.options]
    job_kwargs = {
        name: getattr(args, name) for name in ("topic", "through") if job.takes(name)
    }
    if not run:
        job.function(*job_args, **job_kwargs)
        return
    queries = job.function(*job_args, run, **job_kwargs)
    # Schedulers stop jobs with SIGTERM; raising SystemExit lets the queries shut down first.
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: sys.exit(0))
    try:
        supervise(queries if isinstance(queries, list) else [queries])
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.discover_queries().items():
            print(f"{name:30} {query.purpose}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crowdpulse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"crowdpulse {args.command}"
    )
    if args.command != "query":
        _run_job(spark, _JOBS[args.command], args)
        return
    result = catalog.discover_queries()[args.name].run(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
