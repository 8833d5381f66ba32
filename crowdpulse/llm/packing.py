"""Sequence packing with the minimum bin slack heuristic (Gupta and Ho, 1999).

The goal is to fit pieces into as few sequences (bins) as possible. The plan depends only on the
histogram of piece lengths, whose size is bounded by the capacity rather than the corpus size. Spark
computes the histogram, the driver plans the bins, and Spark assigns each piece to its slot. The
whole corpus is packed as a single problem, so no space is wasted at shard boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from crowdpulse.llm.columns import unique_column_name, flatten_struct
from crowdpulse.primitives.joins import get_shuffle_partitions
from crowdpulse.session import materialize

_BUCKETS_PER_TASK = 64


def find_fullest_bin(histogram: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return piece counts by length for the fullest bin that contains the longest piece.

    `histogram` maps each length to the number of available pieces. Uses subset-sum dynamic
    programming over a bitset, where bit `s` is set if sum `s` is reachable. Long pieces are tried
    first, leaving short ones to fill gaps in later bins.
    """
    longest = max(histogram)
    slack = capacity - longest
    sums, mask, steps = 1, (2 << slack) - 1, []
    for length in (
        length for length in range(min(slack, longest), 0, -1) if length in histogram
    ):
        count = min(histogram[length] - (length == longest), slack // length)
        group_size = 1
        # Binary splitting: groups of 1, 2, 4, ... pieces can be combined to form any count.
        while count and not sums >> slack:
            group_size = min(group_size, count)
            steps.append((length, group_size, sums))
            sums = (sums | sums << length * group_size) & mask
            count = count - group_size
            group_size = 2 * group_size
        if sums >> slack:
            break

    pattern = Counter([longest])
    remaining = sums.bit_length() - 1
    for length, group_size, previous_sums in reversed(steps):
        if not previous_sums >> remaining & 1:
            pattern[length] += group_size
            remaining -= length * group_size
    return pattern


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern and the number of bins the remaining pieces can fill with it."""
    remaining = dict(histogram)
    while remaining:
        pattern = find_fullest_bin(remaining, capacity)
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, pieces per bin, first sequence and offset per pattern and length."""
    assigned, sequence_id = Counter(), 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, assigned[length], assigned[
                length
            ] + num_bins * count, count, sequence_id, offset
            assigned[length] += num_bins * count
            offset += length * count
        sequence_id += num_bins


def _broadcast_plan(
    spark: SparkSession, rows: list[tuple[int, ...]], *names: str
) -> DataFrame:
    """Build a broadcast DataFrame of integers. Its size depends on capacity, not corpus size."""
    columns = {
        name: pa.array([row[i] for row in rows], "int64")
        for i, name in enumerate(names)
    }
    return broadcast(spark.createDataFrame(pa.table(columns)))


def _with_rank(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based rank within each length, salting frequent lengths to avoid skew."""
    spark = pieces.sparkSession
    bucket_rows = (
        sum(histogram.values()) // (_BUCKETS_PER_TASK * get_shuffle_partitions(spark))
        + 1
    )
    bucket_counts = [
        (length, count // bucket_rows + 1) for length, count in histogram.items()
    ]
    salted = pieces.join(
        _broadcast_plan(spark, bucket_counts, "length", "buckets"), "length"
    )
    salted = salted.withColumn("bucket", pmod(xxhash64("number"), "buckets"))

    # The collect is bounded: one row per length plus a few per task, regardless of input size.
    base_ranks, next_rank = [], Counter()
    for length, bucket, size in sorted(
        salted.groupBy("length", "bucket").count().collect()
    ):
        base_ranks.append((length, bucket, next_rank[length]))
        next_rank[length] += size
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("number")
    )
    joined = salted.join(
        _broadcast_plan(spark, base_ranks, "length", "bucket", "base"),
        ["length", "bucket"],
    )
    return joined.select(
        "row", "length", (col("base") + rank_in_bucket - 1).alias("rank")
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a dense, zero-based `sequence_id` and a gapless `offset` in that sequence.

    Reads only `length` and raises `ValueError` if it is null or outside 1 to `capacity`. Treats
    duplicate rows as separate pieces, overwrites existing columns with the same names, and
    shuffles the rows once.
    """
    spark = pieces.sparkSession
    length = col("length").cast("long")
    row_id = monotonically_increasing_id().alias("number")
    materialized = materialize(pieces.select(struct("*").alias("row"), length, row_id))
    valid_length = when(length.between(1, capacity), length)
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have 1 to {capacity} tokens."
        )

    slot_columns = (
        "size",
        "first_rank",
        "end_rank",
        "copies",
        "first_sequence",
        "first_offset",
    )
    slots = _broadcast_plan(
        spark, list(_plan_slots(histogram, capacity)), *slot_columns
    )
    assigned = _with_rank(materialized, histogram).join(
        slots, expr("length = size AND rank >= first_rank AND rank < end_rank")
    )
    assignment = struct(
        expr("first_sequence + (rank - first_rank) DIV copies").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )
    temp_column = unique_column_name(pieces, "place")
    return flatten_struct(
        assigned.select("row.*", assignment.alias(temp_column)), temp_column
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`.

    Group sizes are bounded because a sequence cannot hold more pieces than its capacity.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
