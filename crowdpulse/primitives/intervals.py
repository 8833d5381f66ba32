"""Join, merge and overlay half-open intervals `[start, end)` in microseconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from crowdpulse.functions.times import MAX_END_MICROS, end_micros, floor_div, floor_to
from crowdpulse.primitives.joins import (
    get_broadcast_threshold,
    lookup_join,
    estimate_row_bytes,
    get_shuffle_partitions,
    repartition_by,
)
from crowdpulse.primitives.running import RunningAggregate, with_running_aggregates
from crowdpulse.session import materialize

# Hierarchical time grids, with cell widths from about a minute to about two thousand years.
_CELL_FAN_OUT = 64
_CELL_WIDTHS = [2**26 * _CELL_FAN_OUT**level for level in range(6)]

# Up to this many intervals per key, a self-join is about as small as the interval tree, even if
# they all overlap.
_SMALL_INTERVAL_COUNT = 16


def to_intervals(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Replace two timestamp columns with `start` and `end`; a null end means open-ended."""
    bounds = {"start": unix_micros(start_col), "end": end_micros(end_col)}
    return df.withColumns(bounds).drop(start_col, end_col)


def create_time_sentinels(spark: SparkSession) -> DataFrame:
    """Create minimum and maximum `at` sentinels to bound the first and last gaps."""
    return spark.range(0, 1, 1, 1).select(
        explode(lit([-MAX_END_MICROS, MAX_END_MICROS])).alias("at")
    )


def _ceil_to(value: Column, width: int | Column) -> Column:
    return -floor_to(-value, width)


def _cells_between(low: Column, high: Column, width: Column) -> Column:
    cells = sequence(low, high - width, width)
    return when(low < high, cells).otherwise(array().cast("array<long>"))


def _explode_to_grid_cells(intervals: DataFrame) -> DataFrame:
    """Explode each interval into disjoint grid cells, coarse in the middle and fine at the ends."""
    low = floor_to(col("start"), _CELL_WIDTHS[0])
    high = _ceil_to(col("end"), _CELL_WIDTHS[0])
    width = col("_width")
    aligned_start = _ceil_to(low, width)
    aligned_end = floor_to(high, width)
    parent_width = width * _CELL_FAN_OUT
    parent_start = _ceil_to(low, parent_width)
    parent_end = floor_to(high, parent_width)
    boundary_cells = concat(
        _cells_between(aligned_start, parent_start, width),
        _cells_between(parent_end, aligned_end, width),
    )
    cells = when(parent_start < parent_end, boundary_cells).otherwise(
        _cells_between(aligned_start, aligned_end, width)
    )
    return (
        intervals.filter(col("start") < col("end"))
        .withColumn("_width", explode(lit(_CELL_WIDTHS)))
        .withColumn("_cell", explode(cells))
    )


def get_time_span(df: DataFrame, timestamp_col: str) -> tuple[int, int]:
    """Return the smallest interval covering a timestamp column, or the full range for a stream."""
    if df.isStreaming:
        return -MAX_END_MICROS, MAX_END_MICROS
    first, last = df.agg(
        *(unix_micros(agg_func(timestamp_col)) for agg_func in (F.min, F.max))
    ).first()
    return (0, 0) if first is None else (first, last + 1)


def interval_join(
    points: DataFrame,
    timestamp_col: str,
    intervals: DataFrame,
    span: tuple[int, int] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join each batch or streaming row to every interval that contains its `timestamp_col`.

    Uses an equi-join on grid cells, since Spark would run a pure range join as a nested loop.
    Intervals are clipped to the points' time span; pass `span` to skip `get_time_span` when the
    points are expensive to compute. Each interval then covers at most a few hundred cells, and each
    point probes one cell per grid level in use. If the cells are too large to broadcast, the join
    is salted and the cells are replicated per task, since all points in a busy period share the
    same cells. `intervals` is read twice.

    Pass the points' partition count as `num_partitions` to keep that parallelism after a shuffle.
    """
    at = unix_micros(timestamp_col)
    low, high = map(lit, span or get_time_span(points, timestamp_col))
    clipped_bounds = {"start": greatest("start", low), "end": least("end", high)}
    cells = _explode_to_grid_cells(
        intervals.filter(col("start") < col("end")).withColumns(clipped_bounds)
    )
    bytes_by_width = dict(
        cells.groupBy("_width").agg(F.sum(estimate_row_bytes(cells))).collect()
    )
    probes = points.withColumn(
        "_width", explode(lit(sorted(bytes_by_width)).cast("array<long>"))
    )
    probes = probes.withColumn("_cell", floor_to(at, col("_width")))
    if sum(bytes_by_width.values()) <= get_broadcast_threshold(points.sparkSession):
        candidates = probes.join(broadcast(cells), ["_width", "_cell"])
    else:
        num_salts = num_partitions or get_shuffle_partitions(points.sparkSession)
        # The partition ID spreads equal timestamps; the hash spreads points from the same partition.
        salt = pmod(
            F.hash(at).cast("long") + spark_partition_id(), lit(num_salts)
        ).cast("int")
        cells = cells.withColumn("_lane", explode(sequence(lit(0), lit(num_salts - 1))))
        probes = probes.withColumn("_lane", salt)
        if num_partitions:
            probes, cells = (
                df.repartitionById(num_partitions, "_lane") for df in (probes, cells)
            )
        candidates = probes.join(cells.hint("merge"), ["_width", "_cell", "_lane"])
    in_interval = (col("start") <= at) & (at < col("end"))
    return candidates.filter(in_interval).drop(
        "_width", "_cell", "_lane", "start", "end"
    )


def _with_previous_max_end(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and start, with the maximum end of earlier intervals as `_reach`."""
    starts = (
        intervals.filter(col("start") < col("end"))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), count("*").alias("intervals"))
    )
    return with_running_aggregates(
        starts, keys, ["start"], _reach=RunningAggregate(F.max, col("end"), "before")
    )


def find_interval_gaps(intervals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the uncovered gaps between each key's intervals, as `start` and `end`."""
    return (
        _with_previous_max_end(intervals, keys)
        .filter(col("_reach") < col("start"))
        .select(*keys, col("_reach").alias("start"), col("start").alias("end"))
    )


def trim_overlaps(intervals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Trim each key's intervals so that they cover the same time without overlapping."""
    trimmed_start = greatest("start", "_reach").alias("start")
    trimmed = _with_previous_max_end(intervals, keys).select(
        *keys, trimmed_start, "end"
    )
    return trimmed.filter(col("start") < col("end"))


def merge_intervals(intervals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, counting them in the `intervals` column.

    Intervals whose end is not after their start are ignored.
    """
    is_group_start = col("_reach").isNull() | (col("_reach") < col("start"))
    labelled = with_running_aggregates(
        materialize(_with_previous_max_end(intervals, keys)),
        keys,
        ["start"],
        _opened=RunningAggregate(F.max, when(is_group_start, col("start"))),
    )
    return labelled.groupBy(*keys, col("_opened").alias("start")).agg(
        F.max("end").alias("end"), F.sum("intervals").alias("intervals")
    )


def count_interval_changes(intervals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count interval `starts` and `ends` per key and timestamp `at`."""
    return (
        intervals.filter(col("start") < col("end"))
        .select(*keys, posexplode(array("start", "end")).alias("side", "at"))
        .filter(col("at") < MAX_END_MICROS)
        .groupBy(*keys, "at")
        .agg(
            count_if(col("side") == 0).alias("starts"),
            count_if(col("side") == 1).alias("ends"),
        )
    )


def count_overlaps(
    intervals: DataFrame, keys: Sequence[str], bucket_width: int
) -> DataFrame:
    """Compute `starts`, `ends`, and `peak` and `final` concurrency per key and `bucket_start`.

    Only buckets with a change are returned. Changes at the same timestamp are applied together, so
    adjacent intervals never count as overlapping.
    """
    at, concurrency = col("at"), col("level")
    net_change = col("starts") - col("ends")
    bucket_start = floor_to(at, bucket_width)
    prev_concurrency = when(at > bucket_start, concurrency - net_change)
    return (
        with_running_aggregates(
            count_interval_changes(intervals, keys),
            keys,
            ["at"],
            level=RunningAggregate(F.sum, net_change),
        )
        .groupBy(*keys, timestamp_micros(bucket_start).alias("bucket_start"))
        .agg(
            F.sum("starts").alias("starts"),
            F.sum("ends").alias("ends"),
            F.max(greatest(concurrency, prev_concurrency)).alias("peak"),
            max_by(concurrency, at).alias("final"),
        )
    )


def with_session(buckets: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Label each activity range (`first_at` to `last_at`) with its `session` start time.

    Inactivity longer than `gap` ends a session. All rows of a key share one window partition, so
    they must be pre-aggregated to about one row per time bucket, as in `sessionize`.
    """
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = coalesce(col("first_at") - prev_max_end <= gap, lit(False))
    with_session_starts = buckets.withColumn(
        "session", when(~is_same_session, col("first_at"))
    )
    return with_session_starts.withColumn("session", F.max("session").over(window))


def sessionize(activity: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge each key's activity ranges (`first_at`, `last_at`, `events`) at most `gap` apart.

    Ranges that start in the same `gap`-wide time bucket always belong to the same session. They are
    pre-aggregated before the shuffle, leaving at most one row per key and bucket, even for hot
    keys.
    """
    agg_exprs = [F.max("last_at").alias("last_at"), F.sum("events").alias("events")]
    buckets = activity.groupBy(*keys, floor_to(col("first_at"), gap)).agg(
        F.min("first_at").alias("first_at"), *agg_exprs
    )
    labelled = with_session(buckets, keys, gap)
    return labelled.groupBy(*keys, col("session").alias("first_at")).agg(*agg_exprs)


def _find_latest_pairwise(spans: DataFrame, key: str) -> DataFrame:
    """Find the latest active interval (`_best`) at each endpoint with a per-key self-join."""
    spans = repartition_by(spans, key)
    at = col("at")
    endpoint_expr = explode(array("start", "end")).alias("at")
    endpoints = spans.select(col(key).alias("_key"), endpoint_expr)
    is_active = (col("_key") == col(key)) & (col("start") <= at) & (at < col("end"))
    return (
        endpoints.join(spans.hint("merge"), is_active, "left")
        .groupBy(col("_key").alias(key), "at")
        .agg(F.max("_claim").alias("_best"))
    )


def _find_latest_by_interval_tree(spans: DataFrame, key: str) -> DataFrame:
    """Find the latest active interval (`_best`) at each endpoint, for keys of any size.

    Each interval crosses exactly one highest power-of-two time boundary, which splits it into two
    segments. Left of the boundary it is active from its start, and right of it until its end. Among
    intervals that share a boundary, a running maximum towards the boundary therefore finds the
    latest active one. Each end probes the tree levels that its key uses, starts need no probe, and
    overlapping intervals are never joined to each other.
    """
    # `_role` breaks timestamp ties: interval start (0), inclusive end (1), then probe (2).
    endpoint_expr = posexplode(array("start", col("end") - 1)).alias("_role", "at")
    segments = spans.select(key, "_width", "_claim", endpoint_expr)
    ends = spans.select(key, col("end").alias("at"), "_widths").distinct()
    probes = (
        repartition_by(ends, key, "at")
        .withColumn("_width", explode(lit([2**power for power in range(63)])))
        .filter(col("_widths").bitwiseAND(col("_width")) != 0)
        .select(key, "_width", lit(2).alias("_role"), "at")
    )

    cell_index = floor_div(col("at"), col("_width"))
    sweep_events = segments.unionByName(probes, allowMissingColumns=True).withColumns(
        {
            "_arm": cell_index,
            "_inwards": when(cell_index % 2 == 0, col("at")).otherwise(-col("at")),
        }
    )
    running_max = RunningAggregate(F.max, col("_claim"))
    return (
        with_running_aggregates(
            sweep_events,
            ["_arm", "_width", key],
            ["_inwards", "_role"],
            _best=running_max,
        )
        .filter(col("_role") != 1)
        .groupBy("at", key)
        .agg(F.max("_best").alias("_best"))
    )


def find_latest_active_interval(
    intervals: DataFrame, key: str, label: Column
) -> DataFrame:
    """Return the `label` of each key's latest active interval at every start or end time `at`.

    The latest interval has the greatest start, with ties broken by the greatest label. The label is
    null if no interval is active. Only keys with few intervals use a self-join. A null key produces
    rows only for its starts.
    """
    start = col("start") + MAX_END_MICROS
    end = col("end") + MAX_END_MICROS
    level = length(F.bin(start.bitwiseXOR(end))) - 1
    spans = intervals.filter(col("start") < col("end")).select(
        key,
        start.alias("start"),
        end.alias("end"),
        call_function("shiftleft", lit(1).cast("long"), level).alias("_width"),
        struct(col("start"), label.alias("label")).alias("_claim"),
    )
    key_stats = spans.groupBy(key).agg(
        bit_or("_width").alias("_widths"), count("*").alias("_size")
    )
    hot_keys = key_stats.filter(col("_size") > _SMALL_INTERVAL_COUNT).drop("_size")
    spans = materialize(lookup_join(spans, hot_keys, key, "left"))
    has_few_intervals = isnull("_widths") & isnotnull(key)
    return (
        _find_latest_pairwise(spans.filter(has_few_intervals), key)
        .unionByName(
            _find_latest_by_interval_tree(spans.filter(~has_few_intervals), key)
        )
        .select(key, (col("at") - MAX_END_MICROS).alias("at"), "_best.label")
    )
