"""Tests for failure recovery and idempotency of stored tables and their batch jobs."""

import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    input_file_name,
    lit,
    regexp_extract,
    struct,
)

from crowdpulse.jobs import count_tables, feed_store, purge, subscriptions
from crowdpulse.jobs.archive import archive_records, summarize_archive, quarantine_table
from crowdpulse.plans.counts import (
    PURGE_AUTOMATED_SENDERS_SQL,
    UPSERT_MINUTE_COUNTS_SQL,
)
from crowdpulse.plans.feeds import USER_FEED_SQL
from crowdpulse.plans.streams import STREAM_SCALED_COUNTS_SQL
from crowdpulse.plans.topic import ARCHIVE_TOPIC_SQL
from crowdpulse.sources.files import Folder
from crowdpulse.sources.tables import read_table, read_tables
from crowdpulse.sources.versioned import VersionedTable
from tests.compare import assert_matches_sql, assert_rows, collect_rows, fetch_sql_rows
from tests.tables import CLUSTERS, at, event, create_table_df, record, write_tables

KEY_VALUE_SCHEMA = "key string, value long"


def _create_key_value_df(spark, *rows):
    return spark.range(0, 1, 1, 1).select(
        inline(
            array(
                *(struct(lit(k).alias("key"), lit(v).alias("value")) for k, v in rows)
            )
        )
    )


def test_upserts_replace_rows_by_key_across_compaction(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"], compact_every=2
    )
    assert_rows(table.read(), [])
    table.write(_create_key_value_df(spark, ("a", 1), (None, 1)), 0)
    table.write(_create_key_value_df(spark, ("b", 2), (None, 2)), 1)
    table.write(_create_key_value_df(spark, ("a", 3)), 2)
    table.write(_create_key_value_df(spark, ("c", 4)), 3)
    assert_rows(table.read(), [("a", 3), ("b", 2), ("c", 4), (None, 2)])
    assert_rows(table.read(before=2), [("a", 1), ("b", 2), (None, 2)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_compaction_bounds_directory_count_and_drops_expired_rows(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, compact_every=3, keep_versions=2
    )
    for version in range(40):
        batch_df = _create_key_value_df(spark, ("kept", version), ("passing", version))
        table.write(batch_df, version, retain=col("key") == "kept")
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 7
        assert len(list(tmp_path.glob("commit=*"))) <= 10
    reopened_table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert_rows(
        reopened_table.read(),
        [*(("kept", version) for version in range(40)), ("passing", 39)],
    )


def test_write_ignores_duplicate_version_and_rejects_older_version(spark, tmp_path):
    for value, version in enumerate([0, 1, 1, 1]):
        VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).write(
            _create_key_value_df(spark, ("a", value)), version
        )
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert_rows(table.read(), [("a", 0), ("a", 1)])
    with pytest.raises(ValueError, match="cannot go back"):
        table.write(_create_key_value_df(spark, ("a", 9)), 0)


def test_compaction_preserves_rows_when_last_batch_is_retried(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, folder_per="key")

    open_table().write(_create_key_value_df(spark, ("a", 0), ("b", 0)), 0)
    open_table().write(_create_key_value_df(spark, ("a", 1)), 1)
    open_table().compact()
    open_table().write(_create_key_value_df(spark, ("a", 1)), 1)
    open_table().write(_create_key_value_df(spark, ("b", 2)), 2)
    assert_rows(open_table().read(), [("a", 0), ("b", 0), ("a", 1), ("b", 2)])


def test_writer_expires_only_its_own_old_snapshots(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(
        _create_key_value_df(spark, ("a", 0)), 0
    )
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keep_versions=2)
    for version in (1, 2, 3):
        table.replace(_create_key_value_df(spark, ("a", version)), version)
    assert table.versions() == [0, 2, 3]
    assert_rows(table.read(), [("a", 3)])


def test_archive_deduplicates_overlapping_replays(spark, awkward_dir, tmp_path):
    records_df = read_table(spark, awkward_dir, "topic_records")
    for replay_df in (
        records_df.filter("record_offset % 3 = 0"),
        records_df,
        records_df,
    ):
        archive_records(replay_df, str(tmp_path))
    assert_matches_sql(
        summarize_archive(spark, str(tmp_path)), awkward_dir, ARCHIVE_TOPIC_SQL
    )
    assert (tmp_path / "events" / "event_date=2025-03-08").is_dir()
    quarantine_df = quarantine_table(spark, str(tmp_path)).read()
    quarantined_records_df = quarantine_df.select(
        "record_partition", "record_offset", "record_value"
    )
    assert set(collect_rows(quarantined_records_df)) <= set(
        collect_rows(records_df.select(*quarantined_records_df.columns))
    )


def test_archive_handles_boundary_timestamps(spark, tmp_path):
    timestamps = [
        "0001-01-01T00:00:00+18:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-18:00",
    ]
    records = [
        record(offset, json.dumps({"timestamp": ts}), 0)
        for offset, ts in enumerate(timestamps)
    ]
    archive_records(create_table_df(spark, "topic_records", records), str(tmp_path))
    event_dates_df = summarize_archive(spark, str(tmp_path)).select(
        col("event_date").cast("string")
    )
    assert_rows(event_dates_df, [("0000-12-31",), ("1582-10-10",), ("+10000-01-01",)])


def test_merge_loads_resumes_after_failed_commit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    reactions_df = read_table(spark, awkward_dir, "reactions")
    path = str(tmp_path)
    original_touch = Folder.touch

    def fail_on_second_commit(folder, name):
        if folder.find("_commits/*"):
            raise OSError("stopped")
        original_touch(folder, name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "touch", fail_on_second_commit)
        count_tables.merge_loads(reactions_df, path)

    assert count_tables.merge_loads(reactions_df, path)[0] == date(2025, 3, 9)
    assert count_tables.merge_loads(reactions_df, path) == []
    stored_df = count_tables.loaded_counts_table(spark, path).read()
    assert_matches_sql(stored_df, awkward_dir, UPSERT_MINUTE_COUNTS_SQL)
    with pytest.raises(ValueError, match="in order"):
        count_tables.merge_loads(
            create_table_df(spark, "reactions", [("a", "👍", at(0), at(-1e6))]), path
        )


def test_merge_loads_defers_day_until_complete(spark, tmp_path):
    reactions = [("ann", "👍", at(0), at(seconds)) for seconds in (0, 200, 300)]
    for available_rows, cutoff_date in [
        (reactions[:2], date(2025, 3, 8)),
        (reactions, date(2025, 3, 9)),
    ]:
        merged_dates = count_tables.merge_loads(
            create_table_df(spark, "reactions", available_rows),
            str(tmp_path),
            cutoff_date,
        )
        assert merged_dates == [cutoff_date]
    stored_df = count_tables.loaded_counts_table(spark, str(tmp_path)).read()
    assert_rows(stored_df.select("event_count", "loads"), [(3, 2)])


def test_purge_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    reactions_df, labels_df = read_tables(
        spark, awkward_dir, "reactions", "sender_labels"
    )
    path, original_touch = str(tmp_path), Folder.touch
    purge.store_history(reactions_df, path)

    def fail_on_counts_commit(folder, name):
        if folder.path.endswith("counts"):
            raise OSError("stopped")
        original_touch(folder, name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "touch", fail_on_counts_commit)
        purge.purge_automated(labels_df, path)
    purge.purge_automated(labels_df, path)
    files_before_rerun = set(tmp_path.rglob("*"))
    assert (
        purge.purge_automated(labels_df, path).isEmpty()
        and set(tmp_path.rglob("*")) == files_before_rerun
    )

    remaining_counts_sql = (
        f"SELECT * EXCLUDE (removed_count) FROM ({PURGE_AUTOMATED_SENDERS_SQL})"
    )
    counts_df = purge.history_counts_table(spark, path).read()
    assert_matches_sql(
        counts_df, awkward_dir, f"{remaining_counts_sql} WHERE event_count > 0"
    )
    automated_senders = {
        user for user, is_automated in collect_rows(labels_df) if is_automated
    }
    human_reactions = [
        row for row in collect_rows(reactions_df) if row[0] not in automated_senders
    ]
    assert_rows(purge.history_table(spark, path).read(), human_reactions)


def test_repair_downtime_is_idempotent_and_matches_full_recount(
    spark, awkward_dir, tmp_path
):
    job_args = *read_tables(spark, awkward_dir, "topic_records", "consumer_runs"), str(
        tmp_path
    )
    count_tables.store_seen_counts(*job_args)
    count_tables.repair_downtime(*job_args)
    count_tables.repair_downtime(*job_args)
    stored_df = count_tables.repaired_counts_table(spark, str(tmp_path)).read()
    recount_sql = f"SELECT * EXCLUDE (window_end) FROM ({STREAM_SCALED_COUNTS_SQL})"
    assert_matches_sql(
        stored_df.drop("seen_count", "missed_count"), awkward_dir, recount_sql
    )


def test_applying_connection_log_is_idempotent(spark, awkward_dir, tmp_path):
    subscriptions_df, log_df = read_tables(
        spark, awkward_dir, "subscriptions", "connection_log"
    )
    table = subscriptions.merged_table(spark, str(tmp_path))
    subscriptions.apply_log(subscriptions_df, log_df, str(tmp_path))
    first_run_rows = collect_rows(table.read().drop("outcome"))
    subscriptions.apply_log(table.read(), log_df, str(tmp_path))
    assert_rows(table.read(), [(*row, "unchanged") for row in first_run_rows])


def test_feed_write_is_idempotent_and_read_is_sorted_and_partition_pruned(
    spark, awkward_dir, tmp_path, capsys
):
    table_names = (
        "topic_records",
        "monitor_subscriptions",
        "fanout_clusters",
        "feed_requests",
    )
    for _ in range(2):
        feed_store.write_feeds(
            *read_tables(spark, awkward_dir, *table_names), str(tmp_path)
        )
    expected_sql = (
        f"FROM ({USER_FEED_SQL}) WHERE recipient = 'wall' ORDER BY line_at, kind, line"
    )
    feed_df = feed_store.read_feed(spark, str(tmp_path), "wall")
    assert collect_rows(feed_df) == fetch_sql_rows(awkward_dir, expected_sql)
    feed_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*\(shelf#\d+ = \d+\)", capsys.readouterr().out
    )


def test_no_task_sorts_much_more_than_its_portion_of_the_feed_lines(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        topic_records=[
            record(offset, event("guest", "👍", 1), 1) for offset in range(1_000)
        ],
        monitor_subscriptions=[
            (n, f"wall {n}", "/cluster_1", at(0), None) for n in range(3)
        ],
        fanout_clusters=CLUSTERS,
        feed_requests=[
            (feed_id, "guest", None, at(1), at(2)) for feed_id in range(1_000)
        ],
    )
    table_names = (
        "topic_records",
        "monitor_subscriptions",
        "fanout_clusters",
        "feed_requests",
    )
    path = str(tmp_path / "feeds")
    feed_store.write_feeds(
        *read_tables(spark, input_dir, *table_names), path, task_lines=300
    )
    assert_matches_sql(feed_store.read_feeds(spark, path), input_dir, USER_FEED_SQL)
    task_id = regexp_extract(input_file_name(), r"/part-(\d+)", 1).alias("task")
    rows_per_task_df = spark.read.parquet(path).select(task_id).groupBy("task").count()
    assert rows_per_task_df.agg(F.max("count")).first()[0] <= 450


def test_feed_write_stays_balanced_with_auto_broadcast_disabled(
    spark, tmp_path, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    test_no_task_sorts_much_more_than_its_portion_of_the_feed_lines(spark, tmp_path)
