"""Test skew handling: regular keys use the fast path and hot keys are split, with identical results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from crowdpulse.functions.times import SECOND
from crowdpulse.operators.delivery import counts_by_sender_cluster
from crowdpulse.operators.senders import apply_cooldown
from crowdpulse.plans.delivery import (
    REACTIONS_BY_SENDER_CLUSTER_SQL,
    reactions_by_sender_cluster,
)
from crowdpulse.primitives import joins
from crowdpulse.primitives.debounce import debounce
from crowdpulse.primitives.intervals import find_latest_active_interval
from crowdpulse.primitives.running import RunningAggregate, with_running_aggregates
from crowdpulse.primitives.timeline import with_events_ahead
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    count_shuffled_rows,
)
from tests.tables import CLUSTERS, at, create_table_df

pytestmark = pytest.mark.usefixtures("like_a_large_job")


@pytest.fixture
def small_keys_can_be_hot(monkeypatch):
    monkeypatch.setattr(joins, "_FEW_ROWS", 0)


def _create_uniform_reactions(spark, num_rows):
    return spark.range(num_rows).select(
        (col("id") % 500).cast("string").alias("user_id"),
        lit("👍").alias("emoji_type"),
        timestamp_seconds("id").alias("received_at"),
    )


@pytest.mark.usefixtures("small_keys_can_be_hot")
def test_only_keys_with_large_share_of_rows_are_hot(spark):
    keys = ["guest"] * 300 + [None] * 100 + [str(n) for n in range(1_000)] * 2
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    assert_rows(
        df.filter(joins.build_hot_key_predicate(df, "key")).distinct(),
        [("guest",), (None,)],
    )
    assert df.filter(~joins.build_hot_key_predicate(df.limit(0), "key")).count() == len(
        keys
    )


def test_running_aggregates_split_hot_key_and_merge_duplicates(spark):
    rows = [("hot", n * SECOND) for n in range(400)] * 3 + [
        ("ann", 0),
        ("ann", 99 * SECOND),
    ]
    result = with_running_aggregates(
        spark.createDataFrame(rows, "key string, at long"),
        ["key"],
        ["at"],
        copies="copies",
        is_hot=col("key") == "hot",
        total=RunningAggregate(F.sum, col("copies")),
    )
    actual = collect_rows(result.withColumn("task", spark_partition_id()))
    expected = [("hot", n * SECOND, 3, 3 * n + 3) for n in range(400)]
    expected += [("ann", 0, 1, 1), ("ann", 99 * SECOND, 1, 2)]
    assert_rows([row[:-1] for row in actual], expected)
    assert len({row[-1] for row in actual if row[0] == "hot"}) == 4


def test_latest_active_interval_handles_regular_hot_and_null_keys(spark):
    intervals = [
        (1, 0, 50),
        (2, 10, 20),
        (3, 10, 15),
        (3, 10, 15),
        (4, 50, 60),
        (5, 7, 7),
        (6, 9, 8),
    ]
    rows = [
        (key, *interval)
        for key in ["few", None, *["many"] * 20]
        for interval in intervals
    ]
    df = spark.createDataFrame(rows, "key string, number long, start long, end long")
    starts = [(0, 1), (10, 3), (50, 4)]
    ends = [(15, 2), (20, 1), (60, None)]
    expected = [(key, *change) for key in ["few", "many"] for change in starts + ends]
    expected += [(None, *change) for change in starts]
    assert_rows(find_latest_active_interval(df, "key", col("number")), expected)


def test_latest_active_interval_uses_one_join_for_keys_with_few_intervals(spark):
    df = spark.range(2_000).selectExpr(
        "id % 500 AS key", "id AS start", "2 * id + 1 AS end"
    )
    assert (
        0
        < count_shuffled_rows(find_latest_active_interval(df, "key", col("end")))
        <= 2 * 2_000
    )


def test_counts_by_cluster_shuffles_regular_sender_reactions_once(spark):
    counts = counts_by_sender_cluster(
        _create_uniform_reactions(spark, 5_000),
        create_table_df(spark, "subscriptions", [(1, "7", "/cluster_1", at(0), None)]),
        create_table_df(spark, "fanout_clusters", CLUSTERS),
    )
    assert 5_000 <= count_shuffled_rows(counts) < 6_000


@pytest.mark.usefixtures("small_keys_can_be_hot")
def test_counts_by_cluster_with_hot_and_regular_senders(spark, awkward_dir):
    counts = reactions_by_sender_cluster(spark, awkward_dir)
    assert_matches_sql(counts, awkward_dir, REACTIONS_BY_SENDER_CLUSTER_SQL)


@pytest.mark.parametrize("copies", [0, 2])
def test_counts_by_cluster_without_connections_or_senders(spark, copies):
    counts = counts_by_sender_cluster(
        create_table_df(spark, "reactions", [(None, None, None, at(1))] * copies),
        create_table_df(spark, "subscriptions", []),
        create_table_df(spark, "fanout_clusters", CLUSTERS),
    )
    assert_rows(counts, [(None, None, at(0), copies)] if copies else [])


def test_cooldown_shuffles_regular_sender_reactions_once(spark):
    assert (
        count_shuffled_rows(apply_cooldown(_create_uniform_reactions(spark, 5_000)))
        == 5_000
    )


@pytest.mark.parametrize(
    "few_rows", [0, 300, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_cooldown_with_ties_duplicates_and_nulls(spark, monkeypatch, few_rows):
    monkeypatch.setattr(joins, "_FEW_ROWS", few_rows)
    rng = random.Random(4)
    users = ["guest"] * 4 + ["ann", "Ann", "", None]
    emojis = ["ｚ", "🌟", "", None]
    rows = [
        (rng.choice(users), rng.choice(emojis), None, at(100 + rng.randrange(240) / 4))
        for _ in range(900)
    ]
    rows += rows[:200]
    rows_with_user = (row for row in rows if row[0] is not None)
    expected = []
    for user, emoji, _, received_at in sorted(
        rows_with_user, key=lambda r: (r[0], r[3], r[1] is None, r[1] or "")
    ):
        if (
            expected
            and expected[-1][0] == user
            and (received_at - expected[-1][1]).total_seconds() < 1
        ):
            expected[-1][3] += 1
        else:
            expected.append([user, received_at, emoji, 0])
    assert_rows(apply_cooldown(create_table_df(spark, "reactions", rows)), expected)


@pytest.mark.parametrize("rows", [[], [(None, "👍", None, at(0))]])
def test_cooldown_without_senders(spark, rows):
    assert_rows(apply_cooldown(create_table_df(spark, "reactions", rows)), [])


def test_rejects_zero_cooldown(spark):
    with pytest.raises(ValueError, match="positive"):
        apply_cooldown(_create_uniform_reactions(spark, 1), cooldown=0)


def test_debounce_handles_many_keys_with_large_time_ranges(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    rows = [(key, ts, 1) for key in range(1_000) for ts in (0, 9, 2**57, 2**57 + 9)]
    df = spark.createDataFrame(rows, "key long, at long, weight long")
    expected = [(key, ts, 2) for key in range(1_000) for ts in (0, 2**57)]
    assert_rows(debounce(df, "key", 10, is_hot=lit(False)), expected)


@pytest.mark.parametrize(("rows", "shared"), [(0, 0), (60_000, 500), (60_000, 12_000)])
def test_sketch_detects_whether_any_key_is_hot(spark, rows, shared):
    df = spark.range(rows).select(greatest("id", lit(shared)).alias("key"))
    assert df.agg(joins.any_hot_key("key")).first()[0] is (shared > 10_000)


@pytest.mark.parametrize("skewed", [False, True])
def test_events_ahead_with_duplicates_and_nulls(spark, skewed):
    rng = random.Random(6)
    timestamps = [None, *range(-40, 40)]
    rows = [
        (rng.choice(["a", "a", "", None]), rng.choice(timestamps)) for _ in range(300)
    ]
    probes = [(n % 5, *row) for n, row in enumerate(rows[:150])] * 2
    events = rows[150:]
    result = with_events_ahead(
        spark.createDataFrame(probes, "id long, key string, at long"),
        spark.createDataFrame(events, "key string, at long"),
        ["key"],
        3,
        skewed,
    )
    expected = []
    for probe_id, key, ts in (probe for probe in probes if None not in probe):
        matches = [t for k, t in events if k == key and t in range(ts, ts + 4)]
        expected.append((key, ts, probe_id, len(matches), min(matches, default=None)))
    assert_rows(result, expected)
