"""Compare skew-safe primitives with plain Python, using random rows with ties and a hot key."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    lit,
    repeat,
    spark_partition_id,
    struct,
    timestamp_micros,
    when,
)

from crowdpulse.functions.times import MAX_END_MICROS, SECOND
from crowdpulse.primitives import graphs, intervals, joins, timeline
from crowdpulse.primitives.debounce import debounce
from crowdpulse.primitives.running import (
    RunningAggregate,
    with_running_aggregates,
    with_trailing_sum,
)
from tests.compare import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_large_job")

KEYS = ["hot", "hot", "hot", "a", "b"]


def _generate_intervals(rng, count):
    """Generate intervals of widely varying length around the epoch, some empty or open-ended."""
    spans = []
    for span_id in range(count):
        start = rng.choice([-1, 1]) * rng.randrange(
            2 ** rng.choice([3, 26, 29, 35, 50])
        )
        end = start + rng.randrange(-2, 2 ** rng.choice([2, 26, 29, 35, 50]))
        spans.append(
            (
                span_id,
                rng.choice(KEYS),
                start,
                MAX_END_MICROS if rng.random() < 0.03 else end,
            )
        )
    return spans


def _create_intervals_df(spark, spans):
    return spark.createDataFrame(spans, "number long, key string, start long, end long")


def test_running_aggregates_for_all_window_frames(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([*KEYS, None]),
            rng.randrange(-60, 60),
            tiebreaker,
            rng.choice([None, None, 1, -7, 3]),
        )
        for tiebreaker in range(300)
    ]
    value = col("value")
    result_df = with_running_aggregates(
        spark.createDataFrame(rows, "key string, at long, tie long, value long"),
        ["key"],
        ["at", "tie"],
        block=7,
        before=RunningAggregate(F.max, value, "before"),
        through=RunningAggregate(F.sum, value),
        onwards=RunningAggregate(F.sum, value, "onwards"),
        least=RunningAggregate(F.min, value, "onwards"),
        total=RunningAggregate(F.sum, value, "all"),
    )

    def aggregate_frame(agg_func, frame):
        values = [row[3] for row in frame if row[3] is not None]
        return agg_func(values) if values else None

    expected = []
    for key in {row[0] for row in rows}:
        group = sorted((row for row in rows if row[0] == key), key=lambda row: row[1:3])
        for index, row in enumerate(group):
            frames = [
                group[:index],
                group[: index + 1],
                group[index:],
                group[index:],
                group,
            ]
            expected.append(
                (*row, *map(aggregate_frame, [max, sum, sum, min, sum], frames))
            )
    assert_rows(result_df, expected)


def test_trailing_sum_across_block_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(KEYS), rng.randrange(-100, 100), rng.randrange(9))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, at long, value long")
    expected = [
        (key, ts, value, sum(v for k, t, v in rows if k == key and ts - 3 < t <= ts))
        for key, ts, value in rows
    ]
    assert_rows(with_trailing_sum(df, ["key"], "at", "value", 3, "recent"), expected)


def test_interval_join_finds_each_pair_once(spark):
    spans = _generate_intervals(random.Random(3), 60)
    points = {
        bound + offset
        for span in spans
        for bound in span[2:]
        for offset in (-1, 0)
        if bound < MAX_END_MICROS
    }
    points_df = spark.createDataFrame([(point,) for point in points], "at long")
    joined_df = intervals.interval_join(
        points_df.withColumn("instant", timestamp_micros("at")),
        "instant",
        _create_intervals_df(spark, spans),
    )
    expected = [
        (ts, span_id)
        for ts in points
        for span_id, _, start, end in spans
        if start <= ts < end
    ]
    assert_rows(joined_df.select("at", "number"), expected)


def test_interval_join_distributes_hot_minute_and_skips_unused_bucket_sizes(
    spark, capsys
):
    points_df = spark.range(0, 4_000, 1, 1).select(
        timestamp_micros("id").alias("instant")
    )
    unbounded_df = _create_intervals_df(
        spark, [(1, "hot", -MAX_END_MICROS, MAX_END_MICROS)]
    )
    joined_df = intervals.interval_join(points_df, "instant", unbounded_df)
    sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 4_000 and max(sizes) < 2_200
    joined_df.explain()
    assert f"explode([{2**26}])" in capsys.readouterr().out


def test_merge_intervals_and_find_gaps(spark):
    rng = random.Random(4)
    starts = [rng.randrange(-200, 200) for _ in range(200)]
    spans = [
        (rng.choice(KEYS), start, start + rng.choice([-1, 0, 1, 2, 3, 35]))
        for start in starts
    ]
    merged = []
    for key, start, end in sorted(span for span in spans if span[1] < span[2]):
        if merged and merged[-1][0] == key and start * SECOND <= merged[-1][2]:
            merged[-1][2:] = max(merged[-1][2], end * SECOND), merged[-1][3] + 1
        else:
            merged.append([key, start * SECOND, end * SECOND, 1])
    intervals_df = _create_intervals_df(
        spark, [(0, key, start * SECOND, end * SECOND) for key, start, end in spans]
    )
    assert_rows(intervals.merge_intervals(intervals_df, ["key"]), merged)
    gaps = [
        (a[0], a[2], b[1])
        for a, b in zip(merged, merged[1:], strict=False)
        if a[0] == b[0]
    ]
    assert_rows(intervals.find_interval_gaps(intervals_df, ["key"]), gaps)


def test_latest_active_interval_at_each_boundary(spark):
    spans = _generate_intervals(random.Random(5), 300)
    expected = []
    for key, ts in {
        (key, ts) for _, key, start, end in spans if start < end for ts in (start, end)
    }:
        active = [
            (start, span_id)
            for span_id, k, start, end in spans
            if k == key and start <= ts < end
        ]
        expected.append((key, ts, max(active)[1] if active else None))
    assert_rows(
        intervals.find_latest_active_interval(
            _create_intervals_df(spark, spans), "key", col("number")
        ),
        expected,
    )


def test_events_within_intervals(spark):
    rng = random.Random(6)
    spans = _generate_intervals(rng, 100)
    events = [
        (key, rng.choice([start, end - 1, end])) for _, key, start, end in spans * 3
    ]
    result_df = timeline.with_events_within(
        _create_intervals_df(spark, spans),
        spark.createDataFrame(events, "key string, at long"),
        ["key"],
    )
    expected = []
    for span_id, key, start, end in spans:
        matches = [ts for k, ts in events if k == key and start <= ts < end]
        bounds = min(matches, default=None), max(matches, default=None)
        expected.append((span_id, key, start, end, len(matches), *bounds))
    assert_rows(result_df, expected)


@pytest.mark.parametrize("hot_spans", [0, 100])
def test_events_are_shuffled_once_without_hot_keys(spark, capsys, hot_spans):
    rng = random.Random(14)
    spans = [
        (span_id, "hot" if span_id < hot_spans else str(span_id % 50), start, end)
        for span_id, _, start, end in _generate_intervals(rng, 300)
    ]
    events = [
        (key, rng.choice([start, end - 1, end])) for _, key, start, end in spans * 3
    ]
    result_df = timeline.with_events_within(
        _create_intervals_df(spark, [*spans, (-1, None, 0, 9)]),
        spark.createDataFrame([*events, (None, 1)], "key string, at long"),
        ["key"],
    )
    result_df.explain()
    assert (capsys.readouterr().out.count("Exchange") == 1) == (hot_spans == 0)
    expected = []
    for span_id, key, start, end in spans:
        matches = [ts for k, ts in events if k == key and start <= ts < end]
        bounds = min(matches, default=None), max(matches, default=None)
        expected.append((span_id, key, start, end, len(matches), *bounds))
    assert_rows(result_df, expected)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_preaggregating_dense_events_preserves_counts(spark, settings, threshold):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    timestamps = range(-30_000_000, 30_000_000, 1_001)
    bounds = [ts + ts % 3 - 1 for ts in random.Random(13).sample(timestamps, 80)]
    spans = [(n, "hot", bounds[n], bounds[-1 - n]) for n in range(40)]
    events_df = spark.range(timestamps.start, timestamps.stop, timestamps.step, 3).toDF(
        "at"
    )
    probes_df = spark.createDataFrame(zip(bounds), "at long")
    assert (
        timeline.preaggregate_events(events_df, probes_df).count()
        < len(timestamps) / 10
    )
    expected = []
    for span in spans:
        matches = [ts for ts in timestamps if span[2] <= ts < span[3]]
        expected.append(
            (
                *span,
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
            )
        )
    assert_rows(
        timeline.with_events_within(_create_intervals_df(spark, spans), events_df),
        expected,
    )


def test_interval_counts_scan_events_once_without_joins(spark, capsys):
    spans = [(n, "hot", n * SECOND // 2, (n + 6) * SECOND // 2) for n in range(10)]
    events_df = spark.range(0, 9 * SECOND, 1_000, 3).toDF("at")
    result_df = timeline.with_events_within(
        _create_intervals_df(spark, spans), events_df
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("Range (") == 1
    assert_rows(result_df, [(*span, 3_000, span[2], span[3] - 1_000) for span in spans])


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_sort_parallelism_scales_with_input_size(spark, monkeypatch, keys):
    monkeypatch.setattr(timeline, "_TASK_ROWS", 200)
    df = spark.range(4_000).select(
        col("id").alias("key"), (col("id") * SECOND).alias("at")
    )
    result_df = timeline.with_events_before(df, df, keys)
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        count_if(col("next_at") == col("at"))
    )
    sizes = [size for _, size in collect_rows(partition_counts_df)]
    assert sum(sizes) == 4_000 and max(sizes) <= 150


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_events_before_handles_skewed_timestamps(spark, monkeypatch, keys):
    monkeypatch.setattr(timeline, "_TASK_ROWS", 100)
    rng = random.Random(15)
    uniform = [
        (rng.choice(KEYS), rng.randrange(-300, 300) * SECOND // 4) for _ in range(200)
    ]
    burst = [("hot", rng.randrange(500) * 2_000) for _ in range(330)]
    events = [*uniform[:120], *burst[:300], *[("hot", 7 * SECOND)] * 150, (None, 5)]
    probes = [*uniform[100:], *burst[300:], ("hot", -MAX_END_MICROS), (None, 9)]
    probes += [
        ("hot", 7 * SECOND),
        ("hot", 7 * SECOND + 1),
        ("hot", MAX_END_MICROS),
    ] * 150
    probes = [(probe_id, *probe) for probe_id, probe in enumerate(probes)]
    result_df = timeline.with_events_before(
        spark.createDataFrame(probes, "number long, key string, at long"),
        spark.createDataFrame(events, "key string, at long"),
        keys,
    )
    expected = []
    for probe_id, key, ts in probes:
        if key or not keys:
            timestamps = [t for k, t in events if k == key or not keys]
            before = [t for t in timestamps if t < ts]
            at_or_after = [t for t in timestamps if t >= ts]
            nearest = max(before, default=None), min(at_or_after, default=None)
            expected.append((probe_id, len(before), *nearest))
    assert_rows(
        result_df.select("number", "events_before", "previous_at", "next_at"), expected
    )


def test_probes_with_same_timestamp_are_distributed_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(timeline, "_TASK_ROWS", 100)
    probes_df = spark.range(4_000).withColumn("at", lit(5))
    result_df = timeline.with_events_before(probes_df, spark.range(9).toDF("at"))
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        count_if(col("events_before") == 5)
    )
    sizes = [size for _, size in collect_rows(partition_counts_df)]
    assert sum(sizes) == 4_000 and max(sizes) < 700


def test_events_ahead_across_block_boundaries(spark):
    rng = random.Random(12)
    points = [(rng.choice(KEYS), rng.randrange(-99, 99)) for _ in range(400)]
    probes, events = points[:200], points[200:]
    input_dfs = (
        spark.createDataFrame(rows, "key string, at long") for rows in (probes, events)
    )
    expected = []
    for key, ts in probes:
        matches = [t for k, t in events if k == key and ts <= t <= ts + 3]
        expected.append((key, ts, len(matches), min(matches, default=None)))
    assert_rows(timeline.with_events_ahead(*input_dfs, ["key"], 3), expected)


def test_latest_events_lookback_across_sparse_blocks(spark):
    rng = random.Random(7)
    events = [
        (rng.randrange(-40, 40) * 5 * SECOND, rng.randrange(3)) for _ in range(70)
    ]
    probes = [(seconds * SECOND,) for seconds in range(-210, 220, 5)] + [
        (MAX_END_MICROS,)
    ] * 3
    result_df = timeline.with_latest_events(
        spark.createDataFrame(probes, "at long"),
        spark.createDataFrame(events, "at long, tie long"),
        [asc("tie")],
        4,
    )
    newest_first = [
        {"at": ts, "tie": tiebreaker}
        for ts, tiebreaker in sorted(events, key=lambda e: (-e[0], e[1]))
    ]
    assert_rows(
        result_df,
        [(ts, [e for e in newest_first if e["at"] < ts][:4]) for (ts,) in probes],
    )


@pytest.mark.parametrize("block_factors", [(), (1, 2), (3, 12, 48)])
def test_debounce_matches_sequential_implementation(spark, block_factors):
    rng = random.Random(8)
    timestamps_by_key = {
        "metronome": range(-3_000, 3_000, 3),
        "dense": rng.sample(range(-3_000, 3_000), 2_500),
        "patchy": rng.sample(range(-3_000, 3_000), 500),
        "sparse": rng.sample(range(-3_000, 3_000), 40),
        "alone": [29],
    }
    rows = [
        (key, ts, rng.randint(1, 3))
        for key, timestamps in timestamps_by_key.items()
        for ts in sorted(timestamps)
    ]
    expected = []
    for key, ts, weight in rows:
        if expected and expected[-1][0] == key and ts < expected[-1][1] + 10:
            expected[-1][2] += weight
        else:
            expected.append([key, ts, weight])
    df = spark.createDataFrame(rows, "key string, at long, weight long")
    assert_rows(debounce(df, "key", 10, block_factors), expected)


def _compute_shortest_distances(edges, sources):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = random.Random(9)
    chain = rng.sample(range(300), 300)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *(rng.sample(range(300, 500), 2) for _ in range(120)),
    ]
    edges = [(f"n\0{a}", f"n\0{b}") for a, b in pairs]
    result_df = graphs.connected_components(
        spark.createDataFrame(edges, "source string, target string")
    )
    nodes = {node for edge in edges for node in edge}
    assert_rows(
        result_df,
        [(node, min(_compute_shortest_distances(edges, [node]))) for node in nodes],
    )


@pytest.mark.parametrize("task_arcs", [4, 1_000])
def test_nearest_seed_breaks_ties_by_smallest_id(spark, task_arcs):
    rng = random.Random(10)
    edges = [tuple(rng.sample(range(40), 2)) for _ in range(55)]
    distances_by_seed = {
        seed: _compute_shortest_distances(edges, [seed])
        for seed in {edge[0] for edge in edges[:5]}
    }
    result_df = graphs.find_nearest_seeds(
        spark.createDataFrame(edges, "source long, target long"),
        spark.createDataFrame([(seed,) for seed in distances_by_seed], "node long"),
        task_arcs,
    )
    expected = [
        (
            node,
            *min(
                (hops[node], seed)
                for seed, hops in distances_by_seed.items()
                if node in hops
            ),
        )
        for node in set().union(*distances_by_seed.values())
    ]
    assert_rows(result_df.select("node", "hops", "seed"), expected)


def test_nearest_seed_on_long_chain_avoids_iterative_joins(spark, monkeypatch):
    monkeypatch.delattr(graphs, "_search_by_joins")
    edges_df = spark.range(500).selectExpr("id AS source", "id + 1 AS target")
    result_df = graphs.find_nearest_seeds(
        edges_df, spark.createDataFrame([(500,), (999,)], "node long")
    )
    assert_rows(result_df, [(node, 500, 500 - node) for node in range(501)])


def test_salting_splits_hot_key_with_identical_rows(spark):
    facts_df = spark.range(0, 9_000, 1, 8).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    )
    salter = joins.SkewJoinSalter.measure(facts_df, "key")
    sizes = collect_rows(
        salter.split(facts_df).filter("key = 0").groupBy("_lane").count()
    )
    assert len(salter.hot_hashes) == 1 and len(sizes) == salter.count
    assert max(size for _, size in sizes) <= 3_000 / salter.count + 8


@pytest.mark.parametrize(
    ("how", "rows"), [("inner", 600), ("left", 900), ("left_anti", 300)]
)
def test_salted_join_preserves_rows_when_key_types_differ(spark, how, rows):
    facts_df = spark.range(0, 900, 1, 8).select((col("id") % 3).alias("key"))
    lookup_df = spark.range(2).select(col("id").cast("int").alias("key"))
    assert joins.lookup_join(facts_df, lookup_df, "key", how).count() == rows


def test_broadcast_check_counts_string_bytes_against_session_threshold(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "10k")
    ids_df = spark.range(100)
    long_text = repeat(lit("x"), 200).alias("text")
    assert joins.fits_broadcast(ids_df)
    assert not joins.fits_broadcast(ids_df.select(long_text))
    assert not joins.fits_broadcast(ids_df.select(struct(long_text).alias("nested")))


def test_config_table_exceeding_row_limit_is_rejected(spark):
    with pytest.raises(ValueError, match="at most"):
        joins.collect_config_values(spark.range(joins.SETTINGS_ROWS + 1), "id")
