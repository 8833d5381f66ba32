"""Check that every query with a SQL equivalent matches its DuckDB reference result."""

import pytest

from crowdpulse import catalog
from tests.compare import assert_matches_sql

QUERIES = catalog.discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]

MAIN_JOBS = [
    "ingest_and_publish",
    "scaled_counts",
    "stream_scaled_counts",
    "stream_fan_out",
    "stream_live_subscribers",
    "user_feed",
]

# Queries that choose between a broadcast and a fallback strategy based on table size.
SIZE_DEPENDENT_QUERIES = [
    "audience_funnel",
    "clock_corrected_counts",
    "downtime_backfill",
    "echo_rank",
    "hops_to_known_automation",
    "idle_sessions",
    "mass_disconnects",
    "purge_automated_senders",
    "reactions_by_sender_cluster",
    "stream_fan_out",
    "stream_threshold_alerts",
    "subscriber_deliveries",
    "topic_scan_from_latest",
    "user_feed",
]


def _assert_query_matches_sql(spark, name, input_dir):
    assert_matches_sql(
        QUERIES[name].run(spark, input_dir), input_dir, QUERIES[name].sql
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    _assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_sql_on_stored_tables(spark, data_dir, name):
    _assert_query_matches_sql(spark, name, data_dir)


@pytest.mark.usefixtures("like_a_large_job")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_without_broadcast(spark, awkward_dir, name):
    _assert_query_matches_sql(spark, name, awkward_dir)
