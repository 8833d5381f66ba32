"""Emoji palette validation, transition probabilities and co-occurrence metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    stack,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from crowdpulse.functions.times import SECOND
from crowdpulse.operators.events import filter_not_null
from crowdpulse.primitives.joins import collect_config_values
from crowdpulse.primitives.running import RunningAggregate, with_running_aggregates
from crowdpulse.session import materialize

# Spaces, the two variation selectors and the five skin tones, none of which changes the meaning.
_EMOJI_MODIFIERS = r"[ \x{FE0E}\x{FE0F}\x{1F3FB}-\x{1F3FF}]"


def filter_to_palette(reactions: DataFrame, palette: DataFrame) -> DataFrame:
    """Return the reactions whose emoji exactly matches a palette emoji."""
    return reactions.filter(
        col("emoji_type").isin(collect_config_values(palette, "emoji_type"))
    )


def _normalized_emoji() -> Column:
    return regexp_replace("emoji_type", _EMOJI_MODIFIERS, "").alias("bare_form")


def find_off_palette_emojis(reactions: DataFrame, palette: DataFrame) -> DataFrame:
    """Summarize emoji values outside the palette, with any palette match after normalization."""
    emoji = col("emoji_type")
    off_palette = (
        reactions.filter(
            emoji.isNotNull()
            & ~emoji.isin(collect_config_values(palette, "emoji_type"))
        )
        .groupBy("emoji_type")
        .agg(
            count("*").alias("event_count"), count_distinct("user_id").alias("senders")
        )
        .select("*", char_length(emoji).alias("code_points"), _normalized_emoji())
    )
    palette_lookup = palette.groupBy(_normalized_emoji()).agg(
        F.min(emoji).alias("palette_match")
    )
    return off_palette.join(palette_lookup, "bare_form", "left").drop("bare_form")


def transitions(reactions: DataFrame, max_gap: int = 20 * SECOND) -> DataFrame:
    """Compute emoji transition counts and probabilities.

    A transition is two consecutive reactions from one sender at most `max_gap` apart. Timestamp
    ties are ordered by code point, and duplicate rows count as self-transitions.
    """
    reaction_counts = (
        filter_not_null(reactions, "user_id", "emoji_type", "event_ts")
        .groupBy("user_id", unix_micros("event_ts").alias("at"), "emoji_type")
        .agg(count("*").alias("copies"))
    )
    previous = RunningAggregate(F.max, struct("at", "emoji_type"), "before")
    within_gap = when(col("at") - col("previous.at") <= max_gap, 1).cast("long")
    transition_rows = stack(
        lit(2),
        col("previous.emoji_type"),
        within_gap,
        col("emoji_type"),
        col("copies") - 1,
    )
    transition_counts = materialize(
        with_running_aggregates(
            reaction_counts, ["user_id"], ["at", "emoji_type"], previous=previous
        )
        .select(
            transition_rows.alias("from_emoji", "steps"),
            col("emoji_type").alias("to_emoji"),
        )
        .filter(col("steps") > 0)
        .groupBy("from_emoji", "to_emoji")
        .agg(F.sum("steps").alias("transitions"))
    )
    totals = transition_counts.groupBy("from_emoji").agg(
        F.sum("transitions").alias("total")
    )
    return (
        transition_counts.join(totals, "from_emoji")
        .withColumn("probability", col("transitions") / col("total"))
        .drop("total")
    )


def _tile_pairs(emoji_sets: DataFrame) -> DataFrame:
    """Pair each sender's emoji sets as `left` and `right`, once per unordered pair of tiles.

    Both joins use sender and tile as the join key, which spreads a sender with many tiles across
    tasks and limits skew.
    """
    user_tiles = emoji_sets.groupBy("user_id").agg(
        sort_array(collect_list("tile")).alias("tiles")
    )
    remaining_tiles = F.slice("tiles", col("place") + 1, size("tiles"))
    return (
        user_tiles.select("*", posexplode("tiles").alias("place", "tile"))
        .join(emoji_sets.hint("merge"), ["user_id", "tile"])
        .select(
            "user_id",
            col("emojis").alias("left"),
            explode(remaining_tiles).alias("tile"),
        )
        .join(
            emoji_sets.withColumnRenamed("emojis", "right").hint("merge"),
            ["user_id", "tile"],
        )
    )


def compute_affinity(reactions: DataFrame, tile_size: int = 256) -> DataFrame:
    """Compute exact `shared_users`, `jaccard` and `lift` for each emoji pair that shares a sender.

    Senders with the same emoji set are aggregated first, so pairs are generated per distinct set
    rather than per sender or reaction. Ingest accepts any text as an emoji, so the vocabulary is
    hashed into buckets (tiles) of about `tile_size` values to bound the array size in each row.
    """
    user_emojis = materialize(
        filter_not_null(reactions, "user_id", "emoji_type")
        .select("user_id", "emoji_type")
        .distinct()
    )
    user_count, vocab_size = user_emojis.agg(
        *map(count_distinct, user_emojis.columns)
    ).first()
    tile = pmod(xxhash64("emoji_type"), lit(math.ceil(vocab_size / tile_size) or 1))
    emoji_sets = user_emojis.groupBy("user_id", tile.alias("tile")).agg(
        sort_array(collect_list("emoji_type")).alias("emojis")
    )
    if vocab_size <= tile_size:
        tile_pairs = emoji_sets.select(
            col("emojis").alias("left"), col("emojis").alias("right")
        )
    else:
        tile_pairs = _tile_pairs(materialize(emoji_sets))
    left, right = col("left"), col("right")
    candidates = F.slice(
        right, when(left == right, col("place") + 2).otherwise(1), size(right)
    )
    cooccurrences = (
        tile_pairs.groupBy(left, right)
        .count()
        .select("*", posexplode(left).alias("place", "one"))
        .withColumn("other", explode(candidates))
        .withColumns(
            {"emoji_a": least("one", "other"), "emoji_b": greatest("one", "other")}
        )
        .groupBy("emoji_a", "emoji_b")
        .agg(F.sum("count").alias("shared_users"))
    )
    users_per_emoji = user_emojis.groupBy("emoji_type").agg(count("*").cast("double"))
    shared_users = col("shared_users")
    size_a = col("size_a")
    size_b = col("size_b")
    return (
        cooccurrences.join(users_per_emoji.toDF("emoji_a", "size_a"), "emoji_a")
        .join(users_per_emoji.toDF("emoji_b", "size_b"), "emoji_b")
        .select(
            "emoji_a",
            "emoji_b",
            shared_users,
            (shared_users / (size_a + size_b - shared_users)).alias("jaccard"),
            (shared_users * float(user_count) / (size_a * size_b)).alias("lift"),
        )
    )
