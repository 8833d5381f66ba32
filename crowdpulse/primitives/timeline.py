"""As-of joins and event counts over time spans, without a range join.

Joining a million open connections to a million events produces a trillion pairs. But the number of
events in a span is the count before its end minus the count before its start, so it is enough to
sort span endpoints together with the events and keep a running count. A probe is a row whose
timestamp is looked up among the events. Timestamps are microseconds in the `at` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from crowdpulse.functions.times import DAY, HOUR, SECOND, floor_to
from crowdpulse.primitives.joins import (
    SkewJoinSalter,
    lookup_join,
    get_shuffle_partitions,
)
from crowdpulse.primitives.ranking import get_top_k_per_group
from crowdpulse.primitives.running import (
    TIME_BLOCK,
    RunningAggregate,
    with_running_aggregates,
)
from crowdpulse.session import materialize

# A time cell spans 2 ** bits microseconds (64 microseconds to about 19 hours) in 2 ** 6 slices.
_CELL_BITS = range(6, 37, 2)
_SLICE_BITS = 6
_PROBES_PER_CELL = 3
_MARK_BYTES = 32
# Target rows per sort task, which is also the number of distinct timestamps in a second.
_TASK_ROWS = 1_000_000


def _with_salt(probes: DataFrame) -> DataFrame:
    """Salt the join key to spread probes that share a timestamp, e.g. after a server restart.

    Each distinct timestamp and salt is looked up once, so unique timestamps incur no extra lookups.
    """
    num_salts = get_shuffle_partitions(probes.sparkSession)
    return probes.withColumn("_salt", pmod(xxhash64(*probes.columns), lit(num_salts)))


def _choose_cell_bits(probes: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the largest cell width in bits with few probe timestamps per cell, and the probe count."""
    probes_by_width = probes.withColumn("bits", explode(lit([0, *_CELL_BITS])))
    cell_hash = xxhash64(*keys, call_function("shiftright", col("at"), col("bits")))
    cell_count = hll_sketch_estimate(hll_sketch_agg(cell_hash)).alias("cells")
    if not (
        width_stats := sorted(
            probes_by_width.groupBy("bits").agg(cell_count, F.count("*")).collect()
        )
    ):
        return _SLICE_BITS, 0
    _, timestamp_count, probe_count = width_stats[0]
    candidate_bits = (
        row.bits
        for row in width_stats
        if timestamp_count <= _PROBES_PER_CELL * row.cells
    )
    return max(_SLICE_BITS, *candidate_bits), probe_count


def preaggregate_events(
    events: DataFrame, probes: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate events into runs that no probe splits, with the first `at`, `last_at` and `events`.

    A 64-bit bitmap per time cell marks the slices that contain a probe. Only those slices keep
    individual timestamps; events between two marked slices are combined before the shuffle and sort.
    """
    probes = probes.select(
        *(col(key).cast(events.schema[key].dataType) for key in keys), "at"
    )
    (cell_bits, probe_count), timestamp = _choose_cell_bits(probes, keys), col(
        "at"
    ).cast("long")
    cell = shiftright(timestamp, cell_bits)
    # Hash collisions are safe: the cells share a bitmap, which only makes their runs shorter.
    cell_hash = xxhash64(*keys, cell).alias("_cell")
    slice_index = (
        shiftright(timestamp, cell_bits - _SLICE_BITS)
        .bitwiseAND(2**_SLICE_BITS - 1)
        .cast("int")
    )
    slice_mask = call_function("shiftleft", lit(1).cast("long"), slice_index)
    bitmaps = probes.groupBy(cell_hash).agg(bit_or(slice_mask).alias("_marks"))

    remaining_bits = call_function(
        "shiftrightunsigned", zeroifnull("_marks"), slice_index
    )
    keyed_events = events.select(*keys, "at", cell_hash)
    return (
        lookup_join(keyed_events, bitmaps, "_cell", "left", probe_count * _MARK_BYTES)
        .groupBy(
            *keys,
            cell,
            bit_count(remaining_bits),
            when(remaining_bits.bitwiseAND(1) == 1, timestamp),
        )
        .agg(
            F.min(timestamp).alias("at"),
            F.max(timestamp).alias("last_at"),
            F.count("*").alias("events"),
        )
        .select(*keys, "at", "last_at", "events")
    )


def _as_of_join_within_groups(
    df: DataFrame, partition_cols: Sequence[str], count: int
) -> DataFrame:
    """As-of join probes to events in each group, with one shuffle and sort of about `count` rows.

    `_events` is the number of events a row represents. It is null for probes, so they sort before
    events with the same timestamp.
    """
    num_partitions = max(
        ceil(count / _TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism
    )
    window = Window.partitionBy(*partition_cols).orderBy("at", "_events")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    window_exprs = {
        "events_before": zeroifnull(F.sum("_events").over(running_window)),
        "previous_at": F.max("_event_at").over(running_window),
        "next_at": expr("lead(_event_at) IGNORE NULLS").over(window),
    }
    return (
        df.repartition(num_partitions, *partition_cols)
        .withColumn("_event_at", when(isnotnull("_events"), col("at")))
        .withColumns(window_exprs)
        .filter(isnull("_events"))
        .drop("_events", "_event_at")
    )


def _build_boundary_rows(seconds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build two rows for each second with probes: a summary of earlier events, and the next event."""
    edge = col("_edge")
    edges = explode(when(col("_probes"), lit([-1, 1])).otherwise(lit([0])))
    running_df = with_running_aggregates(
        seconds.withColumn("_edge", edges),
        keys,
        ["_second", "_edge"],
        HOUR,
        _earlier=RunningAggregate(F.sum, when(edge == 0, col("_rows"))),
        _previous=RunningAggregate(F.max, when(edge == 0, col("_last"))),
        _next=RunningAggregate(F.min, when(edge == 0, col("_first")), "onwards"),
    )
    return running_df.filter(edge != 0).select(
        *keys,
        "_second",
        when(edge < 0, col("_previous")).otherwise(col("_next")).alias("at"),
        zeroifnull(when(edge < 0, col("_earlier"))).alias("_events"),
    )


def _preaggregate_where(
    df: DataFrame, keys: Sequence[str], predicate: Column
) -> DataFrame:
    """Replace events matching `predicate` with the first and last timestamp of each aggregated run."""
    is_probe = isnull("_events")
    matched_df = df.filter(predicate)
    run_start = struct("at", col("events").alias("_events"))
    run_end = struct(col("last_at").alias("at"), lit(0).alias("_events"))
    event_runs = preaggregate_events(
        matched_df.filter(~is_probe), matched_df.filter(is_probe), keys
    )
    run_bounds = event_runs.select(*keys, inline(array(run_start, run_end)))
    return df.filter(is_probe | ~predicate).unionByName(
        run_bounds, allowMissingColumns=True
    )


def _as_of_join_by_second(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As-of join each second's probes to its own events and a summary of all other seconds.

    If a second has too many events for one task, they are pre-aggregated. If it has too many
    probes, e.g. after a server restart, they are salted and its events are replicated per salt.
    """
    is_probe = isnull("_events")
    second = floor_to(col("at"), SECOND)
    per_second_stats = materialize(
        df.groupBy(*keys, second.alias("_second"), is_probe.alias("_probes")).agg(
            F.count("*").alias("_rows"),
            F.min("at").alias("_first"),
            F.max("at").alias("_last"),
        )
    )
    bucket_load = struct(
        xxhash64(*keys, "_second"), "_probes", F.ceil(col("_rows") / _TASK_ROWS)
    )
    row_count, hot_buckets = per_second_stats.agg(
        zeroifnull(F.sum("_rows")),
        collect_list(when(col("_rows") > _TASK_ROWS, bucket_load)),
    ).first()

    timeline_df = df.filter(isnotnull("at"))
    if hot_event_hashes := [
        bucket_hash for bucket_hash, has_probes, _ in hot_buckets if not has_probes
    ]:
        timeline_df = _preaggregate_where(
            timeline_df, keys, xxhash64(*keys, second).isin(hot_event_hashes)
        )
    timeline_df = timeline_df.withColumn("_second", second).unionByName(
        _build_boundary_rows(per_second_stats, keys), allowMissingColumns=True
    )
    partition_cols = [*keys, "_second"]
    if salt_counts := {
        bucket_hash: num_salts
        for bucket_hash, has_probes, num_salts in hot_buckets
        if has_probes
    }:
        salt_count_map = map_from_arrays(
            lit(list(salt_counts)), lit(list(salt_counts.values()))
        )
        num_salts = coalesce(
            try_element_at(salt_count_map, xxhash64(*partition_cols)), lit(1)
        )
        probe_salt = array(pmod(xxhash64(*df.columns), num_salts))
        target_salts = when(is_probe, probe_salt).otherwise(
            sequence(lit(0), num_salts - 1)
        )
        timeline_df = timeline_df.withColumn("_lane", explode(target_salts))
        partition_cols.append("_lane")
    return _as_of_join_within_groups(timeline_df, partition_cols, row_count).drop(
        "_second", "_lane"
    )


def _build_as_of_join_parts(
    probes: DataFrame, events: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Return the DataFrames that `with_events_before` unions, with cold keys still partitioned by key.

    Only hot keys are split into one-second buckets. A cold key would have nearly one bucket per
    event, so it is processed unsplit in a single task.
    """
    event_times = events.select(*keys, col("at").cast("long"), lit(1).alias("_events"))
    timeline_df = probes.filter(isnotnull("at")).unionByName(
        event_times, allowMissingColumns=True
    )
    if not keys:
        return [_as_of_join_by_second(timeline_df, keys)]
    for column in keys:
        timeline_df = timeline_df.filter(isnotnull(column))
    join_key = struct(*keys)
    salter = SkewJoinSalter.measure(timeline_df.select(join_key.alias("key")), "key")
    is_hot = xxhash64(join_key).isin(salter.hot_hashes)
    cold_df = _as_of_join_within_groups(timeline_df.filter(~is_hot), keys, salter.rows)
    return (
        [cold_df, _as_of_join_by_second(timeline_df.filter(is_hot), keys)]
        if salter.hot_hashes
        else [cold_df]
    )


def with_events_before(
    probes: DataFrame, events: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """As-of join each probe on `at` to the events with matching, non-null keys.

    Adds `events_before`, the count of strictly earlier events; `previous_at`, the latest of their
    timestamps; and `next_at`, the earliest event timestamp at or after the probe.
    """
    return reduce(DataFrame.unionByName, _build_as_of_join_parts(probes, events, keys))


def _aggregate_span_endpoints(endpoints: DataFrame, span: Sequence[str]) -> DataFrame:
    """Aggregate each span's two as-of joined endpoints into `events`, `first_at` and `last_at`."""

    def get_endpoint_value(side: int, column: str) -> Column:
        return F.max(when(col("_side") == side, col(column)))

    event_count = get_endpoint_value(1, "events_before") - get_endpoint_value(
        0, "events_before"
    )
    return endpoints.groupBy(*span).agg(
        greatest(event_count, lit(0)).alias("events"),
        when(event_count > 0, get_endpoint_value(0, "next_at")).alias("first_at"),
        when(event_count > 0, get_endpoint_value(1, "previous_at")).alias("last_at"),
    )


def with_events_within(
    spans: DataFrame, events: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the `events` count, `first_at` and `last_at` to distinct spans `[start, end)`.

    Only events with matching, non-null keys are counted. A span with `end <= start` has no events.
    """
    endpoints = spans.select(
        "*", posexplode(array("start", "end")).alias("_side", "at")
    )
    parts = (
        _aggregate_span_endpoints(part, spans.columns)
        for part in _build_as_of_join_parts(endpoints, events, keys)
    )
    return reduce(DataFrame.unionByName, parts)


def _aggregate_lookahead(
    df: DataFrame, keys: Sequence[str], lookahead: int
) -> DataFrame:
    """Aggregate the events in each probe's lookahead window with one shuffle.

    `_events` is the number of events a row represents, or null for a probe.
    """
    timestamp = col("at")
    is_event = isnotnull("_events")
    block_size = 10 * lookahead
    earliest_probe_at = when(is_event, timestamp - lookahead).otherwise(timestamp)
    target_blocks = array_distinct(
        array(floor_to(timestamp, block_size), floor_to(earliest_probe_at, block_size))
    )

    newest_first = Window.partitionBy("_block", *keys).orderBy(-timestamp)
    at_or_after = newest_first.rangeBetween(Window.unboundedPreceding, 0)
    after_lookahead = newest_first.rangeBetween(
        Window.unboundedPreceding, -lookahead - 1
    )
    event_sum = F.sum("_events")
    event_count = zeroifnull(event_sum.over(at_or_after)) - zeroifnull(
        event_sum.over(after_lookahead)
    )
    return (
        df.withColumn("_block", explode(target_blocks))
        .withColumns(
            {
                "events": event_count,
                "first_at": F.min(when(is_event, timestamp)).over(at_or_after),
            }
        )
        .filter(~is_event)
        .withColumn("first_at", when(col("events") > 0, col("first_at")))
        .drop("_block", "_events")
    )


def with_events_ahead(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    lookahead: int,
    skewed: bool = True,
) -> DataFrame:
    """Add the `events` count and `first_at` for each probe's window `[at, at + lookahead]`.

    Cheaper than `with_events_within`: the lookahead is fixed, so a time block needs no summaries of
    other blocks, only a copy of the events just after its end.

    If `skewed` is true, rows with the same key and timestamp are pre-aggregated, and the probes are
    read again to join the results back. Probes with a null key or `at` are always dropped.
    """
    key_time_cols = [*keys, "at"]
    events = events.select(key_time_cols)
    if not skewed:
        probes = probes.select(*key_time_cols, *probes.drop(*key_time_cols).columns)
        for column in key_time_cols:
            probes = probes.filter(isnotnull(column))
        timeline_df = probes.unionByName(
            events.withColumn("_events", lit(1)), allowMissingColumns=True
        )
        return _aggregate_lookahead(timeline_df, keys, lookahead)

    probes = _with_salt(probes)
    join_keys = [*key_time_cols, "_salt"]
    preaggregated_df = (
        events.unionByName(probes.select(join_keys), allowMissingColumns=True)
        .groupBy(join_keys)
        .agg(when(isnull("_salt"), F.count("*")).alias("_events"))
    )
    return probes.join(
        _aggregate_lookahead(preaggregated_df, keys, lookahead), join_keys
    ).drop("_salt")


def _collect_previous_events(window: WindowSpec, k: int) -> Column:
    """Collect the previous `k` non-null `_event` values into an array, most recent first."""
    lags = [
        expr(f"lag(_event, {offset}) IGNORE NULLS").over(window)
        for offset in range(1, k + 1)
    ]
    return array_compact(array(*lags))


def with_latest_events(
    probes: DataFrame, events: DataFrame, tiebreakers: Sequence[Column], k: int
) -> DataFrame:
    """Add `latest`: the last `k` events strictly before each probe's `at`, newest first.

    `tiebreakers` orders events with the same timestamp. Each probe searches its own time block,
    then the `k` events before that block. Those are looked up by sequence number among each block's
    last `k` events, so no task has to process all events of more than one block together.
    """
    probes = _with_salt(probes)
    block = floor_to(col("at"), TIME_BLOCK).alias("_block")
    events = events.select("*", block, struct(*events.columns).alias("_event"))
    distinct_probes = probes.select("at", "_salt").distinct().select("*", block)
    event_cols = ["_block", "at", "place", "_event"]
    oldest_first = [col("at"), desc_nulls_first("place")]

    block_tails = materialize(
        get_top_k_per_group(events, ["_block"], [desc("at"), *tiebreakers], k).select(
            *event_cols
        )
    )
    block_stats = (
        block_tails.unionByName(distinct_probes, allowMissingColumns=True)
        .groupBy(col("_block").alias("_start"))
        .agg(F.count("place").alias("_ends"), F.count("_salt").alias("_marks"))
    )
    running_count = RunningAggregate(F.sum, col("_ends"))
    block_stats = with_running_aggregates(
        block_stats, [], ["_start"], DAY, _through=running_count
    )
    block_stats = materialize(block_stats.withColumnRenamed("_start", "_block"))
    numbered_events = block_tails.join(block_stats, "_block").select(
        (col("_through") - col("place")).alias("_number"), "at", "_event"
    )
    carry_in_events = (
        block_stats.filter("_marks > 0")
        .withColumn("place", explode(sequence(lit(1), lit(k))))
        .withColumn("_number", col("_through") - col("_ends") - col("place"))
        .join(numbered_events, "_number")
        .select(*event_cols)
    )

    block_window = Window.partitionBy("_block").orderBy(*oldest_first)
    latest_events = (
        get_top_k_per_group(events, ["at"], tiebreakers, k)
        .select(*event_cols)
        .unionByName(distinct_probes, allowMissingColumns=True)
        .unionByName(carry_in_events, allowMissingColumns=True)
        .withColumn("latest", _collect_previous_events(block_window, k))
        .filter(col("_salt").isNotNull())
        .select("at", "_salt", "latest")
    )
    return probes.join(latest_events, ["at", "_salt"]).drop("_salt")
