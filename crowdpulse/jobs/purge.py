"""Batch job that purges automated senders from stored reactions and their per-minute counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from crowdpulse.operators.counting import windowed_counts, with_scaled_count
from crowdpulse.primitives.joins import lookup_join
from crowdpulse.session import materialize
from crowdpulse.sources.tables import SCHEMAS
from crowdpulse.sources.versioned import VersionedTable

_WINDOW_KEYS = ["emoji_type", "window_start"]
_COUNTS_SCHEMA = (
    "emoji_type string, window_start timestamp, event_count long, scaled_count double"
)


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the reaction history table."""
    return VersionedTable(spark, f"{path}/reactions", SCHEMAS["reactions"])


def history_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the per-minute counts table, whose versions match those of the history table."""
    return VersionedTable(spark, f"{path}/counts", _COUNTS_SCHEMA)


def _recount_if_stale(spark: SparkSession, path: str) -> None:
    """Recompute the counts if they lag behind the history table.

    Reactions are written first, so an interrupted job can leave the counts stale.
    """
    history = history_table(spark, path)
    counts = history_counts_table(spark, path)
    if counts.next_version() < (next_version := history.next_version()):
        counts.replace(
            with_scaled_count(windowed_counts(history.read())), next_version - 1
        )


def store_history(reactions: DataFrame, path: str) -> None:
    """Store a snapshot of the reactions and their per-minute counts for the `purge` job."""
    history = history_table(reactions.sparkSession, path)
    history.replace(reactions, history.next_version())
    _recount_if_stale(reactions.sparkSession, path)


def purge_automated(labels: DataFrame, path: str) -> DataFrame:
    """Delete stored reactions from senders labelled automated and update the window counts.

    Windows whose count drops to zero are deleted. Returns `removed_count` for each affected window.
    The purge writes nothing if no stored reactions match. Purged rows remain in earlier table
    versions until the table's owner expires them.
    """
    spark = labels.sparkSession
    _recount_if_stale(spark, path)
    history = history_table(spark, path)
    counts = history_counts_table(spark, path)
    reactions = history.read()
    version = history.next_version()
    bot_ids = materialize(labels.filter("is_automated").select("user_id").distinct())
    bot_reactions = lookup_join(reactions, bot_ids, "user_id", "left_semi")
    removed_counts = materialize(
        windowed_counts(bot_reactions).select(
            *_WINDOW_KEYS, col("event_count").alias("removed_count")
        )
    )
    if not bot_reactions.isEmpty():
        remaining = col("event_count") - col("removed_count")
        updated_counts = join_removed_counts(removed_counts, counts.read()).withColumn(
            "event_count", remaining
        )
        history.replace(
            lookup_join(reactions, bot_ids, "user_id", "left_anti"), version
        )
        counts.replace(
            with_scaled_count(updated_counts.filter("event_count > 0")), version
        )
    return removed_counts


def join_removed_counts(removed_counts: DataFrame, counts: DataFrame) -> DataFrame:
    """Full outer join on the window keys, defaulting `removed_count` and `event_count` to 0."""
    # Union and group by so that null `emoji_type` keys match, which a plain join would miss.
    return (
        removed_counts.unionByName(counts, allowMissingColumns=True)
        .groupBy(*_WINDOW_KEYS)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("removed_count", "event_count")
            ),
            F.max("scaled_count").alias("scaled_count"),
        )
    )
