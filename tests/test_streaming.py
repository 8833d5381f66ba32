"""Tests for the streaming jobs across micro-batches, restarts and crashes."""

import logging
import random
import time
from functools import partial
from pathlib import Path

import pytest

from crowdpulse.jobs import subscriptions
from crowdpulse.operators.topic import find_offset_gaps
from crowdpulse.plans import streams
from crowdpulse.plans.ingest import VALIDATE_SUBMISSIONS_SQL
from crowdpulse.primitives import joins
from crowdpulse.sources.tables import SCHEMAS, read_table, read_tables, stream_parquet
from crowdpulse.sources.topics import FolderBroker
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
from crowdpulse.streaming.runtime import Run, process_available_input, await_termination
from tests.compare import assert_matches_sql, assert_rows, collect_rows, fetch_sql_rows
from tests.tables import (
    CLUSTERS,
    append_stream_file,
    at,
    generate_dirty_tables,
    event,
    create_table_df,
    record,
)

TABLES = generate_dirty_tables(seed=1)


class BatchReplayHarness:
    """Runs a job with one new batch per start, forcing each restart to replay the last batch."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.output = str(base_dir / "output")
        self.run = Run(str(base_dir / "checkpoint"), refresh=None)

    def stream(self, table_name):
        (self.folder / table_name).mkdir(exist_ok=True)
        return stream_parquet(
            self.spark, str(self.folder / table_name), SCHEMAS[table_name]
        )

    def feed(self, start, **rows_by_table):
        self._crash_before_last_commit()
        for table_name, rows in rows_by_table.items():
            append_stream_file(self.folder / table_name, table_name, rows)
        queries = start(*map(self.stream, rows_by_table), run=self.run)
        for query in queries if isinstance(queries, list) else [queries]:
            await_termination(query)
        return queries

    def _crash_before_last_commit(self):
        """Simulate a crash between writing a batch and committing it to the checkpoint."""
        for commits_dir in self.folder.glob("checkpoint/**/commits"):
            last_batch_id = max(
                (entry.name for entry in commits_dir.glob("[0-9]*")), key=int
            )
            (commits_dir / last_batch_id).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def job(spark, tmp_path):
    return BatchReplayHarness(spark, tmp_path)


def _split_rows_in_half(table_name):
    rows = random.Random(3).sample(TABLES[table_name], len(TABLES[table_name]))
    return rows[::2], rows[1::2]


def _get_rows_between(table_name, column_index, start, end):
    return [
        row for row in TABLES[table_name] if at(start) <= row[column_index] < at(end)
    ]


def test_ingest_processes_each_request_exactly_once(spark, job, awkward_dir, caplog):
    broker = FolderBroker(str(job.folder / "topics"))
    batch_counts = []
    start = partial(ingest.start_ingest, broker=broker, output=job.output)
    for batch in _split_rows_in_half("submissions"):
        with caplog.at_level(logging.INFO, "crowdpulse"):
            query, _ = job.feed(start, submissions=batch)
        batch_counts.append(
            query.lastProgress.observedMetrics[ingest.INGEST_METRICS]["published"]
        )

    validation_rows = fetch_sql_rows(awkward_dir, VALIDATE_SUBMISSIONS_SQL)
    published_df = ingest.with_request_id(broker.read(spark)).select(
        "request_id", "record_key"
    )
    assert_rows(
        published_df,
        [
            (request_id, None)
            for request_id, status, _ in validation_rows
            if status == "accepted"
        ],
    )
    assert_rows(
        ingest.read_rejected(spark, broker).drop("request_body"),
        [
            (request_id, status, ",".join(missing_fields or []))
            for request_id, status, missing_fields in validation_rows
            if status != "accepted"
        ],
    )
    report_df = ingest.read_reports(spark, job.output).select(
        "published", "running_total"
    )
    assert_rows(
        report_df,
        [(batch_counts[0], batch_counts[0]), (batch_counts[1], sum(batch_counts))],
    )
    assert f"; {sum(batch_counts)} records so far" in caplog.text
    assert find_offset_gaps(broker.read(spark)).isEmpty()


def test_consumer_starts_at_latest_offset_and_resumes_from_checkpoint(spark, job):
    topic_dir = job.folder / "topic"
    broker = FolderBroker(str(topic_dir))
    for batch in (
        [record(5, "old", 10)],
        [record(1, b"\xff", 11)],
        [record(9, None, 12)],
    ):
        append_stream_file(topic_dir, "topic_records", batch)
        records_df = consumers.subscribe(spark, broker, job.run)
        job.feed(partial(consumers.start_following, records_df, job.output))
    consumed_df = consumers.read_consumed_records(spark, job.output)
    assert_rows(consumed_df, [record(1, b"\xff", 11), record(9, None, 12)])


@pytest.mark.parametrize("start", [counting.start_counting, consumers.start_following])
def test_rejects_new_checkpoint_for_existing_output(job, start):
    job.feed(
        partial(start, output=job.output),
        topic_records=[record(0, event("a", "👍", 0), 0)],
    )
    with pytest.raises(Exception, match="belongs to another stream"):
        await_termination(
            start(job.stream("topic_records"), job.output, job.run.stage("new"))
        )


def test_counting_state_uses_rocksdb_and_session_shuffle_partitions(job, settings):
    settings("spark.sql.shuffle.partitions", "5")
    start = partial(counting.start_counting, output=job.output)
    query = job.feed(start, topic_records=[record(0, event("ann", "👍", 0), 0)])
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 5 and "rocksdbGetCount" in state.customMetrics


def test_delivery_stats_are_correct_when_either_stream_lags(spark, job, awkward_dir):
    clusters_df = read_table(spark, awkward_dir, "fanout_clusters")
    start = partial(
        service.start_delivery_service, clusters=clusters_df, output=job.output
    )
    for log_range, record_range in [
        ((-1e6, 300), (-1e6, 130)),
        ((300, 340), (130, 1e6)),
        ((340, 1e6), (0, 0)),
    ]:
        job.feed(
            start,
            connection_log=_get_rows_between("connection_log", 3, *log_range),
            topic_records=_get_rows_between("topic_records", 5, *record_range),
        )
    result_df = service.read_delivery_stats(spark, job.output)
    assert_matches_sql(result_df, awkward_dir, streams.STREAM_DELIVERY_SERVICE_SQL)


def _count_last_commit_rows(spark, table_path):
    return spark.read.parquet(str(max(Path(table_path).glob("commit=*")))).count()


def test_small_batch_writes_only_changed_alert_totals(spark, job):
    start = partial(monitoring.start_threshold_alerts, output=job.output, threshold=1)
    job.feed(
        start, reactions=[("ann", None, at(60 * minute), at(0)) for minute in range(50)]
    )
    job.feed(start, reactions=[("bob", None, at(61), at(1))])
    assert _count_last_commit_rows(spark, f"{job.output}/totals") == 1
    assert_rows(
        monitoring.open_alerts_table(spark, job.output).read(),
        [(None, at(60), at(1), 2)],
    )


def test_buffered_records_are_written_once_while_request_stream_is_idle(spark, job):
    start = partial(monitoring.start_publish_latency, output=job.output)
    records = [record(n, event("ann", "👍", n), 100 * n) for n in range(51)]
    job.feed(start, submissions=[], topic_records=records[:50])
    job.feed(start, submissions=[], topic_records=records[50:])
    assert _count_last_commit_rows(spark, f"{job.output}/carried") == 1


def test_ingest_and_counting_resume_together(spark, job, awkward_dir, tmp_path):
    broker = FolderBroker(str(tmp_path / "topics"))
    start = partial(
        counting.start_ingest_and_counting, broker=broker, output=job.output
    )
    for batch in _split_rows_in_half("submissions"):
        job.feed(start, submissions=batch)
    result_df = counting.open_counts_table(spark, job.output).read()
    assert_matches_sql(result_df, awkward_dir, streams.SUBMISSIONS_TO_SCALED_COUNTS_SQL)


def test_ingest_and_counting_run_continuously_from_empty_source(spark, job, tmp_path):
    broker = FolderBroker(str(tmp_path / "topics"))
    run = Run(job.run.checkpoint, refresh=100_000)
    queries = counting.start_ingest_and_counting(
        job.stream("submissions"), broker, job.output, run
    )
    try:
        append_stream_file(
            tmp_path / "submissions", "submissions", [(1, at(0), event("ann", "👍", 5))]
        )
        table = counting.open_counts_table(spark, job.output)
        deadline = time.monotonic() + 120
        while not table.versions() and time.monotonic() < deadline:
            assert [query.exception() for query in queries] == [None, None]
            time.sleep(0.1)
        assert_rows(table.read(), [("👍", at(0), at(60), 1, 1.0)])
    finally:
        for query in queries:
            query.stop()


def test_late_reaction_handling_depends_on_output_mode(spark, tmp_path):
    batches = [[("a", 10), ("a", 50)], [("a", 300)], [("b", 310)], [("a", 30)]]
    complete_job, update_job, append_job = (
        BatchReplayHarness(spark, tmp_path / name) for name in "abc"
    )
    for harness in (complete_job, update_job, append_job):
        harness.folder.mkdir()
    for batch in batches:
        records = [
            record(0, event("ann", emoji, seconds), 400) for emoji, seconds in batch
        ]
        reactions = [("ann", emoji, at(seconds), at(400)) for emoji, seconds in batch]
        complete_job.feed(
            partial(counting.start_counting, output=complete_job.output),
            topic_records=records,
        )
        append_job.feed(
            partial(counting.start_window_history, output=append_job.output),
            reactions=reactions,
        )
        bounded_query = update_job.feed(
            partial(counting.start_bounded_counting, output=update_job.output),
            reactions=reactions,
        )

    def select_counts(df):
        return df.select("emoji_type", "window_start", "event_count")

    open_windows = [("a", at(300), 1), ("b", at(300), 1)]
    assert_rows(
        select_counts(counting.open_counts_table(spark, complete_job.output).read()),
        [("a", at(0), 3), *open_windows],
    )
    assert_rows(
        select_counts(counting.open_counts_table(spark, update_job.output).read()),
        [("a", at(0), 2), *open_windows],
    )
    assert_rows(
        select_counts(counting.read_window_history(spark, append_job.output)),
        [("a", at(0), 2)],
    )
    assert bounded_query.lastProgress.stateOperators[0].numRowsTotal == len(
        open_windows
    )


def test_leaderboard_preserves_totals_across_restarts(spark, job, awkward_dir):
    for batch in _split_rows_in_half("topic_records"):
        job.feed(
            partial(counting.start_leaderboard, output=job.output), topic_records=batch
        )
    result_df = counting.open_leaderboard_table(spark, job.output).read()
    assert_matches_sql(result_df, awkward_dir, streams.STREAM_LEADERBOARD_SQL)


def test_fan_out_delivers_exactly_once(spark, job, awkward_dir):
    monitors_df, clusters_df = read_tables(
        spark, awkward_dir, "monitor_subscriptions", "fanout_clusters"
    )
    start = partial(
        delivery.start_fan_out,
        subscriptions=monitors_df,
        clusters=clusters_df,
        output=job.output,
    )
    for batch in _split_rows_in_half("topic_records"):
        job.feed(start, topic_records=batch)
    result_df = delivery.open_deliveries_table(spark, job.output).read()
    assert_matches_sql(result_df, awkward_dir, streams.STREAM_FAN_OUT_SQL)
    assert (Path(job.output) / "cluster_id=cluster_0").is_dir()


def test_fan_out_picks_up_subscription_changes_while_running(spark, job, tmp_path):
    subscriptions_path = str(tmp_path / "subscriptions")
    load_subscriptions = partial(
        subscriptions.read_subscriptions, spark, subscriptions_path
    )
    log_rows = [
        (1, 1, "send_failed", at(10), None, None, "timeout"),
        (2, 0, "connect", at(10), "desk", "/cluster_2", None),
    ]
    initial_df = create_table_df(
        spark, "subscriptions", [(1, "wall", "/cluster_1", at(0), None)]
    )
    subscriptions.apply_log(
        initial_df, create_table_df(spark, "connection_log", []), subscriptions_path
    )
    append_stream_file(
        tmp_path / "topic_records", "topic_records", [record(7, '"early"', 5)]
    )

    clusters_df = create_table_df(spark, "fanout_clusters", CLUSTERS)
    run = Run(job.run.checkpoint, refresh=0)
    query = delivery.start_fan_out(
        job.stream("topic_records"), load_subscriptions, clusters_df, job.output, run
    )
    try:
        process_available_input(query)
        subscriptions.apply_log(
            load_subscriptions(),
            create_table_df(spark, "connection_log", log_rows),
            subscriptions_path,
        )
        append_stream_file(
            tmp_path / "topic_records", "topic_records", [record(8, '"later"', 10)]
        )
        process_available_input(query)
    finally:
        query.stop()
    assert_rows(
        delivery.open_deliveries_table(spark, job.output).read(),
        [
            (1, 0, 7, "cluster_1", "wall", '"early"'),
            (2, 0, 8, "cluster_2", "desk", '"later"'),
        ],
    )


def test_registry_does_not_depend_on_arrival_order(spark, job, awkward_dir):
    clusters_df = read_table(spark, awkward_dir, "fanout_clusters")
    for batch in _split_rows_in_half("connection_log"):
        job.feed(
            partial(delivery.start_registry, clusters=clusters_df, output=job.output),
            connection_log=batch,
        )
    result_df = delivery.read_live_subscribers(spark, job.output)
    assert_matches_sql(result_df, awkward_dir, streams.STREAM_LIVE_SUBSCRIBERS_SQL)


def test_each_user_is_announced_once(spark, job, awkward_dir):
    for batch in _split_rows_in_half("feed_requests"):
        job.feed(
            partial(first_seen.start_user_register, output=job.output),
            feed_requests=batch,
        )
    registry_df = first_seen.open_user_registry_table(spark, job.output).read()
    assert_matches_sql(registry_df, awkward_dir, streams.STREAM_FIRST_SEEN_SQL)
    announcements_df = first_seen.open_announcements_table(spark, job.output).read()
    assert_rows(announcements_df, collect_rows(registry_df.select("user_id", "line")))


def test_deduplicates_resends_across_restarts(spark, job, awkward_dir):
    for batch in _split_rows_in_half("topic_records"):
        job.feed(
            partial(first_seen.start_resend_filter, output=job.output),
            topic_records=batch,
        )
    result_df = first_seen.open_distinct_events_table(spark, job.output).read()
    assert_matches_sql(result_df, awkward_dir, streams.STREAM_DROP_RESENDS_SQL)


def test_restart_does_not_split_sessions(spark, job, awkward_dir):
    start = partial(sessions.start_sender_sessions, output=job.output)
    for time_range in [(-1, 40), (40, 119), (119, 1e6)]:
        job.feed(start, reactions=_get_rows_between("reactions", 3, *time_range))
    result_df = sessions.read_sender_sessions(spark, job.output)
    assert_matches_sql(result_df, awkward_dir, streams.STREAM_SENDER_SESSIONS_SQL)


def test_slightly_late_reaction_merges_two_sessions(spark, job):
    start = partial(sessions.start_sender_sessions, output=job.output)
    job.feed(start, reactions=[("ann", "👍", None, at(0)), ("ann", "🔥", None, at(40))])
    job.feed(start, reactions=[("ann", "👍", None, at(20))])
    assert_rows(
        sessions.read_sender_sessions(spark, job.output), [("ann", at(0), at(60), 3, 2)]
    )


def test_alert_fires_once_in_batch_that_crosses_threshold(spark, job, awkward_dir):
    alerts_table = monitoring.open_alerts_table(spark, job.output)
    alert_counts = []
    start = partial(monitoring.start_threshold_alerts, output=job.output)
    for time_range in [(-1, 119), (119, 120.3), (120.3, 1e6)]:
        job.feed(start, reactions=_get_rows_between("reactions", 3, *time_range))
        alert_counts.append(alerts_table.read().count())
    assert alert_counts == [0, 1, 1]
    assert_matches_sql(
        alerts_table.read(), awkward_dir, streams.STREAM_THRESHOLD_ALERTS_SQL
    )


def test_latency_is_correct_when_either_stream_lags(spark, job, awkward_dir):
    start = partial(monitoring.start_publish_latency, output=job.output)
    for request_range, record_range in [
        ((-9, 141), (-9, 20)),
        ((141, 160), (20, 400)),
        ((160, 1e6), (400, 1e6)),
    ]:
        job.feed(
            start,
            submissions=_get_rows_between("submissions", 1, *request_range),
            topic_records=_get_rows_between("topic_records", 5, *record_range),
        )
    result_df = monitoring.read_publish_latency(spark, job.output)
    assert_matches_sql(result_df, awkward_dir, streams.STREAM_PUBLISH_LATENCY_SQL)


def test_slightly_late_record_still_matches_its_request(spark, job):
    start = partial(monitoring.start_publish_latency, output=job.output)
    ann_event = event("ann", "👍", 0)
    bob_event = event("bob", "👍", 0)
    job.feed(
        start,
        submissions=[(1, at(0), ann_event)],
        topic_records=[record(0, bob_event, 90)],
    )
    job.feed(start, submissions=[], topic_records=[record(1, ann_event, 45)])
    assert_rows(
        monitoring.read_publish_latency(spark, job.output), [(1, 1, 45_000_000)]
    )


@pytest.mark.parametrize("few_rows", [0, 10_000], ids=["hot event", "no hot event"])
def test_latency_of_pending_and_late_requests(spark, job, monkeypatch, few_rows):
    monkeypatch.setattr(joins, "_FEW_ROWS", few_rows)
    start = partial(monitoring.start_publish_latency, output=job.output)
    ann_event = event("ann", "👍", 0)
    bob_event = event("bob", "👍", 0)
    # The first batch finalizes all requests before second 0, so the two on that boundary stay pending.
    requests = [(1, at(0), ann_event), (2, at(0), ann_event), (3, at(0), None)]
    job.feed(
        start,
        submissions=requests,
        topic_records=[record(0, ann_event, 0), record(1, bob_event, 120)],
    )
    job.feed(start, submissions=[], topic_records=[record(2, bob_event, 900)])
    job.feed(
        start,
        submissions=[(4, at(100), bob_event), (5, at(200), bob_event)],
        topic_records=[],
    )
    expected = [(1, 1, 0), (2, 1, 0), (4, 1, 20_000_000), (5, 0, None)]
    assert_rows(monitoring.read_publish_latency(spark, job.output), expected)


def test_latency_batch_computes_stats_once_and_joins_in_one_shuffle(spark, job):
    start = partial(monitoring.start_publish_latency, output=job.output)
    ann_event = event("ann", "👍", 0)
    records = [record(0, ann_event, 1), record(1, ann_event, 900)]
    query = job.feed(start, submissions=[(1, at(0), ann_event)], topic_records=records)
    # One Spark job to cache the batch, two for its stats, two to join and one to write pending rows.
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId)))
        <= 6
    )
    assert_rows(monitoring.read_publish_latency(spark, job.output), [(1, 1, 1_000_000)])


def test_starting_job_leaves_session_config_unchanged(spark, job):
    original_conf = spark.conf.getAll
    job.feed(
        partial(first_seen.start_user_register, output=job.output), feed_requests=[]
    )
    assert spark.conf.getAll == original_conf
