"""Report tests on small inputs with hand-computed results, mostly covering boundary cases."""

from crowdpulse.operators import (
    coordination,
    delivery,
    feeds,
    idleness,
    registry,
    topic,
)
from crowdpulse.plans import counts, streams, trends
from tests.compare import assert_rows
from tests.tables import CLUSTERS, at, event, create_table_df, record, write_tables


def _create_reactions_df(spark, *seconds, user="x"):
    return create_table_df(
        spark, "reactions", [(user, "👍", None, at(second)) for second in seconds]
    )


def _create_connections_df(spark, *rows):
    """Build subscriptions from `(recipient, cluster number, start, end)` rows, with IDs from 1."""
    return create_table_df(
        spark,
        "subscriptions",
        [
            (
                connection_id,
                recipient,
                f"/cluster_{cluster}",
                at(start),
                None if end is None else at(end),
            )
            for connection_id, (recipient, cluster, start, end) in enumerate(rows, 1)
        ],
    )


def _create_clusters_df(spark):
    return create_table_df(spark, "fanout_clusters", CLUSTERS)


def test_delayed_request_counts_as_backlog_every_minute_until_published(spark):
    slow_event, quick_event, lost_event = (
        event(user, "👍", 0) for user in ("slow", "quick", "lost")
    )
    requests = [
        (1, at(10), slow_event),
        (2, at(20), quick_event),
        (3, at(30), lost_event),
    ]
    messages = [
        (lost_event, 29),
        (quick_event, 21),
        (slow_event, 190),
        (slow_event, 500),
    ]
    records = [record(offset, *message) for offset, message in enumerate(messages)]
    assert_rows(
        topic.compute_publish_backlog(
            create_table_df(spark, "submissions", requests),
            create_table_df(spark, "topic_records", records),
        ),
        [
            (at(0), 2, 1, 2, 1),
            (at(60), 0, 0, 1, 1),
            (at(120), 0, 0, 1, 1),
            (at(180), 0, 1, 1, 0),
        ],
    )


def test_detects_mass_disconnect_when_quarter_of_small_cluster_disconnects(spark):
    open_connections = [("s", 1, 0, None)] * 3 + [("s", 2, 0, None)] * 4
    connections_df = _create_connections_df(
        spark,
        *open_connections,
        ("ann", 1, 0, 10.5),
        ("bob", 2, 0, 10.5),
        ("ann", 0, 13, None),
    )
    assert_rows(
        registry.mass_disconnects(connections_df, _create_clusters_df(spark)),
        [("cluster_1", at(10), 4, 1, 1, 2.5)],
    )


def test_delivery_interval_includes_connection_start_and_excludes_end(spark):
    reactions_df = _create_reactions_df(spark, 9, 10, 10, 20).unionByName(
        _create_reactions_df(spark, 15, 20, user="ann")
    )
    connections_df = _create_connections_df(
        spark, ("ann", 1, 10, 20), (None, 9, 20, None), ("ann", 2, 15, 15)
    )
    assert_rows(
        delivery.delivery_totals(
            reactions_df, connections_df, _create_clusters_df(spark)
        ),
        [
            (1, "cluster_1", 3, 1, at(10), at(15)),
            (2, "cluster_0", 2, 0, at(20), at(20)),
            (3, "cluster_2", 0, 0, None, None),
        ],
    )


def test_session_spans_twenty_second_gap_and_reconnect(spark):
    reactions_df = _create_reactions_df(spark, 0, 10, 20, 40.000001)
    connections_df = _create_connections_df(
        spark,
        ("ann", 0, 0, 5),
        ("ann", 0, 15, None),
        ("ann", 1, 18, 22),
        ("bob", 0, 1, 9),
    )
    assert_rows(
        idleness.idle_sessions(reactions_df, connections_df),
        [("ann", at(0), at(40), 2), ("ann", at(40.000001), at(60.000001), 1)],
    )


def test_latest_feed_lines_span_multi_day_gaps(spark):
    seconds = [1, 2, 25, 90_000, 200_000, 200_001, 400_000]
    connections_df = _create_connections_df(
        spark, ("ann", 0, 0, 400_000), ("bob", 0, 200_001, None)
    )
    latest_lines_df = feeds.get_latest_feed_lines(
        _create_reactions_df(spark, *seconds),
        connections_df,
        _create_clusters_df(spark),
    )
    expected = [(1, rank, at(second)) for rank, second in enumerate(seconds[5:0:-1], 1)]
    assert_rows(
        latest_lines_df.drop("line"),
        [*expected, (2, 1, at(400_000)), (2, 2, at(200_001))],
    )


def test_egress_multiplies_each_forwarded_record_by_live_connections(spark):
    records = [
        record(0, '"é"', 5),
        record(1, "17", 10),
        record(2, "{}", 11),
        record(3, "[0]", 60),
    ]
    connections_df = _create_connections_df(
        spark, ("ann", 1, 0, 10), ("bob", 1, 5, None)
    )
    egress_df = delivery.compute_egress(
        create_table_df(spark, "topic_records", records),
        connections_df,
        _create_clusters_df(spark),
    )
    assert_rows(
        egress_df.filter("cluster_id <> 'cluster_2'"),
        [
            ("cluster_0", at(0), 2, 0, 0),
            ("cluster_0", at(60), 1, 0, 0),
            ("cluster_1", at(0), 2, 3, 10),
            ("cluster_1", at(60), 1, 1, 3),
        ],
    )


def test_window_ending_exactly_at_watermark_is_dropped(spark, tmp_path):
    event_times = [(70, 70), (5, 71.9), (5, 72), (6, 72), (65, 72), (900, 72), (65, 80)]
    data_dir = write_tables(
        tmp_path,
        reactions=[
            ("x", "👍", at(sent), at(received)) for sent, received in event_times
        ],
    )
    assert_rows(
        counts.lateness_tradeoff(spark, data_dir),
        [(0, 2, 4, 1), (10, 2, 4, 1), (60, 0, 6, 0), (300, 0, 6, 0), (3600, 0, 6, 0)],
    )


def test_highlights_merge_at_five_seconds_apart_and_split_at_six(spark, tmp_path):
    events = [
        ("b", 0),
        ("b", 0),
        ("a", 2),
        ("a", 5),
        (None, 5),
        (None, 11),
        (None, 11.5),
    ]
    data_dir = write_tables(
        tmp_path, reactions=[("x", emoji, at(s), at(s)) for emoji, s in events]
    )
    assert_rows(
        trends.highlight_moments(spark, data_dir),
        [(at(0), at(6), 5, at(0), 2, "a"), (at(11), at(12), 2, at(11), 2, None)],
    )


def test_senders_who_echo_each_other_have_equal_rank(spark):
    events = [
        ("ann", 0),
        ("bob", 2),
        ("ann", 3),
        ("ann", 4),
        ("bob", 5),
        ("late", 7.000001),
    ]
    reactions_df = create_table_df(
        spark, "reactions", [(user, "👍", at(s), at(s)) for user, s in events]
    )
    assert_rows(
        coordination.echo_rank(reactions_df, iterations=2),
        [("ann", 2, 0.5), ("bob", 1, 0.5)],
    )


def test_delivery_service_uses_connection_state_as_of_record_time(spark, tmp_path):
    log_rows = [
        *[(1, 0, "connect", at(10), "ann", "/cluster_1", None)] * 2,
        (1, 1, "send_failed", at(20), None, None, "timeout"),
        (1, 2, "connect", at(30), "other", "/cluster_2", None),
        (2, 0, "connect", at(10), None, None, None),
        (2, 1, "disconnect", at(10), None, None, None),
        (3, 5, "disconnect", at(15), None, None, None),
    ]
    messages = [
        ("1", 9),
        ("22", 10),
        ("null", 15),
        ("333", 20),
        ("4444", 30),
        ("4444", 30),
    ]
    records = [record(offset, *message) for offset, message in enumerate(messages)]
    data_dir = write_tables(
        tmp_path,
        connection_log=log_rows,
        topic_records=records,
        fanout_clusters=CLUSTERS,
    )
    assert_rows(
        streams.stream_delivery_service(spark, data_dir),
        [
            (1, "cluster_1", "ann", 3, 10, at(30), True),
            (2, "cluster_0", None, 0, 0, None, False),
        ],
    )


def test_purge_rescales_one_window_and_empties_another(spark, tmp_path):
    events = (
        [("bot", "👍")] * 600 + [("Bot", "👍")] * 1_001 + [("bot", None), (None, "🔥")]
    )
    data_dir = write_tables(
        tmp_path,
        reactions=[(*row, at(5), at(5)) for row in events]
        + [("bot", "👍", None, at(5))],
        sender_labels=[("bot", True), ("Bot", False)],
    )
    assert_rows(
        counts.purge_automated_senders(spark, data_dir),
        [
            ("👍", at(0), 600, 1_001, 1.001),
            (None, at(0), 1, 0, None),
            ("🔥", at(0), 0, 1, 1.0),
        ],
    )
