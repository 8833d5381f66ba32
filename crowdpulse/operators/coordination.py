"""Coordination detection: ids controlled by one bot, and senders who repeat others' reactions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    unix_micros,
)

from crowdpulse.functions.times import SECOND, floor_to
from crowdpulse.operators.events import filter_not_null
from crowdpulse.primitives import graphs
from crowdpulse.primitives.joins import lookup_join
from crowdpulse.primitives.ranking import get_top_k_per_group
from crowdpulse.primitives.running import TIME_BLOCK
from crowdpulse.session import materialize

_COOCCURRENCE_KEYS = ["event_ts", "emoji_type"]


def find_lockstep_edges(
    reactions: DataFrame,
    max_senders: int = 20,
    min_shared: int = 3,
    min_percent: int = 1,
) -> DataFrame:
    """Find sender pairs (`source` < `target`) that repeatedly send the same emoji simultaneously.

    Reactions are matched on a co-occurrence key of timestamp and emoji. Keys with more than
    `max_senders` senders are ignored, as mass reactions are not evidence of coordination. A pair
    must share at least `min_shared` of the remaining keys, making up at least `min_percent` percent
    of each sender's keys, so that high-volume senders are not linked by chance. These thresholds
    also bound the pairs per key and the edges per sender.
    """
    events = (
        filter_not_null(reactions, "user_id", *_COOCCURRENCE_KEYS)
        .select(*_COOCCURRENCE_KEYS, "user_id")
        .distinct()
    )
    # Keeping `max_senders + 1` senders per key is enough to detect keys over the limit.
    candidates = (
        get_top_k_per_group(
            events, _COOCCURRENCE_KEYS, [col("user_id")], max_senders + 1
        )
        .withColumn(
            "senders", F.max("place").over(Window.partitionBy(*_COOCCURRENCE_KEYS))
        )
        .filter(col("senders").between(2, max_senders))
    )
    preceding_window = (
        Window.partitionBy(*_COOCCURRENCE_KEYS)
        .orderBy("user_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs = (
        candidates.withColumn(
            "partners", collect_list("user_id").over(preceding_window)
        )
        .select(explode("partners").alias("source"), col("user_id").alias("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= min_shared)
    )
    totals = events.groupBy("user_id").count()
    return (
        pairs.join(totals.toDF("source", "source_beats"), "source")
        .join(totals.toDF("target", "target_beats"), "target")
        .filter(
            col("shared") * 100
            >= greatest("source_beats", "target_beats") * min_percent
        )
        .select("source", "target")
    )


def find_lockstep_groups(reactions: DataFrame) -> DataFrame:
    """Group linked senders into the connected components of the lockstep graph.

    Each sender gets a `group_id` (the group's lowest user id), `group_size` and degree (`links`).
    """
    edges = materialize(find_lockstep_edges(reactions))
    members = materialize(
        graphs.connected_components(edges).toDF("user_id", "group_id")
    )
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    degrees = (
        graphs.symmetrize_edges(edges)
        .groupBy("source")
        .count()
        .toDF("user_id", "links")
    )
    return (
        lookup_join(members, sizes, "group_id")
        .join(degrees, "user_id")
        .select("user_id", "group_id", "group_size", "links")
    )


def hops_to_automation(reactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nearest known bot and `hops` to it for senders reachable via lockstep edges."""
    edges = materialize(find_lockstep_edges(reactions))
    known_bots = labels.filter("is_automated").select(col("user_id").alias("node"))
    return (
        graphs.find_nearest_seeds(edges, known_bots)
        .select(col("node").alias("user_id"), "hops", col("seed").alias("nearest_seed"))
        .join(labels.select("user_id", "is_automated"), "user_id", "left")
    )


def _min_max_ids_per_batch(events: DataFrame) -> DataFrame:
    """Keep the min and max id per emoji and timestamp in each Arrow batch (a map-side combine)."""

    def aggregate_min_max(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(["emoji_type", "at"], use_threads=False)
            yield from grouped.aggregate(
                [("user_id", "min"), ("user_id", "max")]
            ).to_batches()

    schema = "emoji_type string, at long, user_id_min string, user_id_max string"
    ids = explode(array_distinct(array("user_id_min", "user_id_max")))
    return events.mapInArrow(aggregate_min_max, schema).select(
        "emoji_type", "at", ids.alias("user_id")
    )


def echoes(reactions: DataFrame, max_gap: int = 2 * SECOND) -> DataFrame:
    """Count, as `weight`, how often each sender (`source`) echoed another (`target`).

    A sender echoes another by being the next to send the same emoji, within `max_gap`. Timestamp
    ties are ordered by id, so at each timestamp only the lowest id can echo and only the highest
    can be echoed, regardless of the number of senders. Events are shuffled once, into time blocks
    that each include a copy of the events just before the block's start.
    """
    events = filter_not_null(reactions, "user_id", *_COOCCURRENCE_KEYS).select(
        "emoji_type", unix_micros("event_ts").alias("at"), "user_id"
    )
    event_micros = col("at")
    block_width = max(10 * max_gap, TIME_BLOCK)
    primary_block = floor_to(event_micros, block_width)
    blocks = array_distinct(
        array(primary_block, floor_to(event_micros + max_gap, block_width))
    )
    block_window = Window.partitionBy("_block", "emoji_type").orderBy("at", "user_id")
    gap = event_micros - lag(event_micros).over(block_window)
    return (
        _min_max_ids_per_batch(events)
        .withColumn("_block", explode(blocks))
        .withColumns({"target": lag("user_id").over(block_window), "pause": gap})
        .filter((col("_block") == primary_block) & col("pause").between(1, max_gap))
        .filter(col("user_id") != col("target"))
        .groupBy(col("user_id").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )


def echo_rank(reactions: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each sender's incoming `echoes` count and PageRank `score` in the echo graph."""
    return graphs.page_rank(echoes(reactions), iterations).select(
        col("node").alias("user_id"), col("incoming").alias("echoes"), "score"
    )
