"""Tests for physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from crowdpulse import catalog

QUERIES = catalog.discover_queries()


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query_name):
        QUERIES[query_name].run(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_scaled_counts_prunes_columns_and_shuffles_partial_counts_once(plan_of):
    plan = plan_of("scaled_counts")
    assert "ReadSchema: struct<emoji_type:string,event_ts:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(event_ts)]" in plan
    assert "partial_count" in plan and _count_plan_nodes(plan, "Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "validate_submissions",
        "parse_event_time",
        "cluster_fan_out",
        "resend_inflation",
        "ingest_health",
    ],
)
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count('{"items":[') == 1


@pytest.mark.parametrize("name", ["require_user", "encode_events", "route_subscribers"])
def test_row_level_transformations_do_not_shuffle(plan_of, name):
    assert _count_plan_nodes(plan_of(name), "Exchange") == 0


@pytest.mark.parametrize("name", ["top_senders", "top_emojis_per_minute", "feed_tail"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "subscriber_deliveries",
        "topic_scan_from_latest",
        "cluster_egress",
        "feed_backlog",
    ],
)
def test_time_range_queries_avoid_nested_loop_joins_and_python_udfs(plan_of, name):
    assert not re.search("NestedLoop|Cartesian|Python|InPandas|InArrow", plan_of(name))
