"""Test operator rules not covered by reference SQL, using examples and brute-force implementations."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, rand

from crowdpulse.functions.times import SECOND
from crowdpulse.operators import counting, emojis, feeds, idleness, registry, trends
from crowdpulse.plans.feeds import assign_clusters, idle_disconnect_cascade
from crowdpulse.plans.registry import route_subscribers
from crowdpulse.plans.senders import cooldown_filter
from crowdpulse.plans.shared_sql import CLICKS_CTE, CONNECTIONS_CTE, FEEDS_CTE
from crowdpulse.plans.trends import EMOJI_AFFINITY_SQL, thinned_feed
from crowdpulse.sources.tables import read_table, read_tables
from tests.compare import assert_matches_sql, assert_rows, collect_rows, fetch_sql_rows
from tests.tables import CLUSTERS, at, create_table_df, write_tables


def test_counts_are_scaled_only_above_threshold(spark):
    expected = [
        (1, 1.0),
        (999, 1.0),
        (1000, 1.0),
        (1001, 1.001),
        (1500, 1.5),
        (2000, 2.0),
    ]
    counts = spark.createDataFrame([row[:1] for row in expected], "event_count long")
    assert_rows(counting.with_scaled_count(counts), expected)


def test_routing_and_subscriber_ids(spark, awkward_dir):
    rows = collect_rows(route_subscribers(spark, awkward_dir))
    routes_sql = f"WITH {CONNECTIONS_CTE} SELECT connection_id, cluster_id, used_default FROM connections"
    assert_rows([row[:3] for row in rows], fetch_sql_rows(awkward_dir, routes_sql))
    assert all(
        re.fullmatch(f"{cluster}_[0-9a-f]{{8}}", client_id)
        for _, cluster, _, client_id in rows
    )


@pytest.mark.parametrize("step", [1, 2**32, -1_000_003])
def test_subscriber_ids_have_low_collision_rate(spark, step):
    connections = spark.range(200_000).select(
        (col("id") * step).alias("connection_id"), lit("cluster_0").alias("cluster_id")
    )
    assert (
        registry.with_client_id(connections).select("client_id").distinct().count()
        > 199_000
    )


def test_requested_cluster_is_preserved(spark, awkward_dir):
    rows = collect_rows(assign_clusters(spark, awkward_dir))
    first_feeds_sql = """
        SELECT user_id, opened_at, requested_cluster, requested_cluster IS NULL FROM first_feeds
    """
    assert_rows(
        [row[:4] for row in rows],
        fetch_sql_rows(awkward_dir, f"WITH {FEEDS_CTE} {first_feeds_sql}"),
    )
    for _, _, requested_cluster, is_assigned, cluster in rows:
        assert (
            cluster in dict(CLUSTERS) if is_assigned else cluster == requested_cluster
        )


def test_cluster_assignment_is_balanced_and_depends_only_on_user_id(spark):
    def get_assignments(clusters, seconds):
        requests = [(n, f"user_{n}", None, at(seconds), None) for n in range(3_000)]
        result = feeds.assign_clusters(
            create_table_df(spark, "feed_requests", requests),
            create_table_df(spark, "fanout_clusters", clusters),
        )
        return dict(collect_rows(result.select("user_id", "cluster_id")))

    assignments = get_assignments(CLUSTERS, 0)
    assert assignments == get_assignments(CLUSTERS[::-1], 5)
    assert all(
        abs(size - 1_000) < 100 for size in Counter(assignments.values()).values()
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "data_dir"])
def test_cooldown_filter_matches_sequential_scan(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ordered_clicks_sql = f"""
        WITH {CLICKS_CTE} SELECT user_id, received_at, emoji_type FROM clicks
        WHERE user_id IS NOT NULL ORDER BY user_id, received_at, emoji_type NULLS LAST
    """
    expected = []
    for user, received_at, emoji in fetch_sql_rows(folder, ordered_clicks_sql):
        if (
            expected
            and expected[-1][0] == user
            and received_at < expected[-1][1] + timedelta(seconds=1)
        ):
            expected[-1][3] += 1
        else:
            expected.append([user, received_at, emoji, 0])
    assert_rows(cooldown_filter(spark, folder), expected)


def test_affinity_with_vocabulary_spanning_many_tiles(spark, awkward_dir):
    result = emojis.compute_affinity(
        read_table(spark, awkward_dir, "reactions"), tile_size=3
    )
    assert_matches_sql(result, awkward_dir, EMOJI_AFFINITY_SQL)


def test_affinity_when_one_sender_uses_most_of_vocabulary(spark):
    user_emojis = [("guest", f"{n:02}") for n in range(40)] + [
        ("ann", "03"),
        ("ann", "31"),
    ]
    reactions = create_table_df(
        spark, "reactions", [(*pair, None, at(0)) for pair in user_emojis]
    )
    pairs = combinations([emoji for _, emoji in user_emojis[:40]], 2)
    assert_rows(
        emojis.compute_affinity(reactions, tile_size=4).select(
            "emoji_a", "emoji_b", "shared_users"
        ),
        [(*pair, 2 if pair == ("03", "31") else 1) for pair in pairs],
    )


def test_thinned_feed_samples_input_rows_regardless_of_order(spark, awkward_dir):
    groups = defaultdict(Counter)
    samples_by_group = defaultdict(list)
    timestamped_clicks_sql = """
        SELECT emoji_type, window_start, user_id, event_ts FROM clicks WHERE event_ts IS NOT NULL
    """
    for row in fetch_sql_rows(
        awkward_dir, f"WITH {CLICKS_CTE} {timestamped_clicks_sql}"
    ):
        groups[row[:2]][row[2:]] += 1
    sampled_rows = collect_rows(thinned_feed(spark, awkward_dir))
    for row in sorted(sampled_rows, key=lambda row: row[2]):
        samples_by_group[row[:2]].append(row[2:])

    assert samples_by_group.keys() == groups.keys()
    for group, row_counts in groups.items():
        sample_numbers, users, timestamps, weights = zip(
            *samples_by_group[group], strict=True
        )
        assert sample_numbers == tuple(
            range(1, math.ceil(row_counts.total() / 1000) + 1)
        )
        assert list(timestamps) == sorted(timestamps)
        assert Counter(zip(users, timestamps, strict=True)) <= row_counts
        assert sum(weights) == pytest.approx(row_counts.total())
    reordered_df = (
        read_table(spark, awkward_dir, "reactions").orderBy(rand(3)).repartition(5)
    )
    assert_rows(trends.sample_reactions(reordered_df), sampled_rows)


def test_sampling_gives_each_duplicate_row_equal_probability(spark):
    counts_by_user = {"often": 6, "twice": 2, "once": 1, None: 1}
    rows = [
        (user, "👍", at(60 * minute), at(0))
        for minute in range(2_000)
        for user in Counter(counts_by_user).elements()
    ]
    sampled_df = trends.sample_reactions(
        create_table_df(spark, "reactions", rows), one_in=4
    )
    for user, count in collect_rows(sampled_df.groupBy("user_id").count()):
        assert count == pytest.approx(2_000 * 3 * counts_by_user[user] / 10, abs=100)


def _simulate_idle_disconnects(data_dir, timeout):
    """Compute idle disconnects by replaying all events in order with one timer per user."""
    ctes = f"WITH {CLICKS_CTE}, {CONNECTIONS_CTE}, {FEEDS_CTE}"
    arrival_times = {
        row[0]
        for row in fetch_sql_rows(data_dir, f"{ctes} SELECT received_at FROM clicks")
    }
    notice_times = {
        row[0]
        for row in fetch_sql_rows(data_dir, f"{ctes} SELECT notice_at FROM notices")
    }
    feed_intervals = fetch_sql_rows(
        data_dir, f"{ctes} SELECT user_id, opened_at, closed_at FROM feeds"
    )
    connection_intervals = fetch_sql_rows(
        data_dir,
        f"{ctes} SELECT recipient, connected_at, disconnected_at FROM connections",
    )

    def get_active_users(intervals, now):
        return {
            user
            for user, start, end in intervals
            if start <= now and (end is None or now < end)
        }

    pending_times = sorted(
        arrival_times | notice_times | {feed[1] for feed in feed_intervals},
        reverse=True,
    )
    last_activity, deadlines, disconnects = {}, {}, []
    while pending_times or deadlines:
        now = min(pending_times[-1:] + list(deadlines.values()))
        if pending_times and pending_times[-1] == now:
            pending_times.pop()
        users_to_reset = {user for user, start, _ in feed_intervals if start == now}
        users_to_reset |= (
            get_active_users(connection_intervals, now)
            if now in arrival_times
            else set()
        )
        last_activity |= dict.fromkeys(users_to_reset, now)
        deadlines |= dict.fromkeys(users_to_reset, now + timeout)
        deadlines = {
            user: deadlines[user]
            for user in deadlines.keys() & get_active_users(feed_intervals, now)
        }
        expired = [
            user
            for user, deadline in deadlines.items()
            if deadline == now and now not in notice_times
        ]
        disconnects += [(user, last_activity[user], now) for user in expired]
        if expired or now in notice_times:
            deadlines = dict.fromkeys(deadlines.keys() - expired, now + timeout)
    return disconnects


def test_idle_disconnect_resets_other_users_timers(spark):
    requests = [
        (1, "a", None, at(0), None),
        (2, "b", None, at(0), None),
        (3, "c", None, at(0), None),
    ]
    connections = [(1, "b", None, at(0), at(10)), (2, "c", None, at(0), None)]
    reactions = [("x", "👍", None, at(5)), ("x", "👍", None, at(25))]
    result = idleness.compute_disconnect_cascade(
        create_table_df(spark, "reactions", reactions),
        create_table_df(spark, "subscriptions", connections),
        create_table_df(spark, "feed_requests", requests),
    )
    assert_rows(
        result,
        [
            ("a", at(0), at(20), 0, "a has disconnected from the system."),
            ("b", at(5), at(40), 15_000_000, "b has disconnected from the system."),
            ("c", at(25), at(60), 15_000_000, "c has disconnected from the system."),
        ],
    )


@pytest.mark.usefixtures("like_a_large_job")
def test_disconnect_cascade_matches_timer_simulation(spark, tmp_path):
    rng = random.Random(11)
    users = [None, *(f"user_{n}" for n in range(40))]

    def generate_interval(max_duration):
        start = rng.randrange(4_000)
        return at(start), (
            None if rng.random() < 0.01 else at(start + rng.randrange(-2, max_duration))
        )

    data_dir = write_tables(
        tmp_path,
        reactions=[("x", "👍", None, at(rng.randrange(4_000))) for _ in range(900)],
        subscriptions=[
            (n, rng.choice(users), None, *generate_interval(25)) for n in range(2_500)
        ],
        feed_requests=[
            (n, rng.choice(users), None, *generate_interval(2_000)) for n in range(90)
        ],
    )
    expected = _simulate_idle_disconnects(data_dir, timedelta(seconds=20))
    assert len(expected) > 200
    result = idle_disconnect_cascade(spark, data_dir)
    assert_rows(
        result.select("user_id", "last_activity_at", "disconnected_at"), expected
    )
    tables = read_tables(spark, data_dir, "reactions", "subscriptions", "feed_requests")
    small_block_result = idleness.compute_disconnect_cascade(
        *tables, block=150 * SECOND
    )
    assert_rows(
        small_block_result.select("user_id", "last_activity_at", "disconnected_at"),
        expected,
    )


def test_each_disconnect_delays_the_next_in_long_cascade(spark):
    # User n's last activity comes 5 seconds after user n - 2 disconnects; user n - 1's disconnect then resets n's timer.
    users = range(1, 60)
    result = idleness.compute_disconnect_cascade(
        create_table_df(
            spark, "reactions", [("x", "👍", None, at(20 * n - 15)) for n in users]
        ),
        create_table_df(
            spark,
            "subscriptions",
            [(n, str(n), None, at(0), at(20 * n - 14)) for n in users],
        ),
        create_table_df(
            spark, "feed_requests", [(n, str(n), None, at(0), None) for n in range(60)]
        ),
        block=300 * SECOND,
    )
    expected = [(str(n), at(20 * n + 20)) for n in range(60)]
    assert_rows(result.select("user_id", "disconnected_at"), expected)
