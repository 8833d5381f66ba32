"""Skew-resistant running aggregates that never sort an entire hot key in one task.

A plain window sends every row of a key to one task. This module splits the ordering into blocks
and aggregates each block to one summary row. A small window over the summaries computes each
block's carry-in from the other blocks, which seeds a window over that block alone. A task
therefore holds one block of a key, or one row per block, however skewed the key is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    first,
    last,
    lit,
    max_by,
    when,
    zeroifnull,
)

from crowdpulse.functions.times import SECOND, floor_to
from crowdpulse.primitives.joins import repartition_by
from crowdpulse.session import materialize

# About the square root of a year in microseconds, which balances the two levels: a block has at
# most ten million distinct timestamps, and a year has three million blocks.
TIME_BLOCK = 10 * SECOND


class RunningAggregate(NamedTuple):
    """Applies `combine` (`F.sum`, `F.min`, `F.max` or `latest`) to non-null `value`s in a frame.

    The window frame covers the key's rows `before` the current row, up to and including it
    (`through`), from it `onwards`, or `all` of them.
    """

    combine: Callable[[Column], Column]
    value: Column
    frame: Literal["before", "through", "onwards", "all"] = "through"


def latest(value: Column) -> Column:
    """Return the last non-null value in a `before` or `through` frame.

    At most one row per position may have a non-null value.
    """
    return last(value, ignorenulls=True)


def _build_window_spec(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool, own: bool
) -> WindowSpec:
    position_col, *tiebreakers = order_by
    # Carry-in rows have a null position and must sort first in either direction.
    if backwards:
        window = Window.orderBy(desc_nulls_first(position_col), *map(desc, tiebreakers))
    else:
        window = Window.orderBy(position_col, *tiebreakers)
    return window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, 0 if own else -1
    )


def _compute_block_carry_ins(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row per key and `_block` with the carry-in values from the key's other blocks."""
    summaries, carry_ins = [], {}
    for name, (combine, value, frame) in aggregates.items():
        if combine is latest:
            summary = max_by(value, when(value.isNotNull(), col(position_col)))
        else:
            summary = combine(value)
        summaries.append(summary.alias(name))
        if frame == "all":
            window = Window.partitionBy(*keys)
        else:
            window = _build_window_spec(
                keys, ["_block"], backwards=frame == "onwards", own=False
            )
        carry_ins[name] = combine(col(name)).over(window)
    return df.groupBy("_block", *keys).agg(*summaries).withColumns(carry_ins)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: int = TIME_BLOCK,
    copies: str | None = None,
    is_hot: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed within each key in the given order.

    The first `order_by` column is a non-null integer position, and `block` is the block width in
    the same unit; further columns break ties. A frame with no values yields null. `df` is read
    twice, so materialize it if it is expensive to compute.

    Rows at the same position share a block, so they must be reduced if there can be many. If
    `copies` is set, identical rows are deduplicated and their count is stored in a column of that
    name for use in sums.

    `is_hot` is a predicate on the keys, such as one from `build_hot_key_predicate`. It limits block
    splitting and deduplication to hot keys. Other keys are shuffled once, unsplit, and have no
    carry-in rows.
    """
    partition_cols = ["_block", *keys]
    df = summary_input_df = df.withColumn("_block", floor_to(col(order_by[0]), block))
    if copies:
        summary_input_df = df.withColumn(copies, lit(1))
        df = df.groupBy(*df.columns).agg(count("*").alias(copies))
    if is_hot is not None:
        hot_df = df.filter(is_hot)
        cold_df = summary_input_df.filter(~is_hot).withColumn("_block", lit(0))
        summary_input_df = (
            materialize(repartition_by(hot_df, *hot_df.drop(copies).columns))
            if copies
            else hot_df
        )
        df = summary_input_df.unionByName(cold_df)
        # Sorting is fastest when the leading column has high cardinality.
        partition_cols = [*keys, "_block"]

    window_exprs = {}
    for name, (combine, _, frame) in aggregates.items():
        block_window = _build_window_spec(
            partition_cols, order_by, frame == "onwards", own=frame != "before"
        )
        window_exprs[name] = (first if frame == "all" else combine)(col(name)).over(
            block_window
        )
    df = df.withColumns(
        {name: aggregate.value for name, aggregate in aggregates.items()}
    )
    seeded_df = df.unionByName(
        _compute_block_carry_ins(summary_input_df, keys, order_by[0], aggregates),
        allowMissingColumns=True,
    )
    if is_hot is not None:
        seeded_df = repartition_by(seeded_df, *partition_cols)
    return (
        seeded_df.withColumns(window_exprs)
        .filter(col(order_by[0]).isNotNull())
        .drop("_block")
    )


def with_trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: str,
    lookback: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the per-key sum of `value` over `(position - lookback, position]`.

    The lookback is bounded, so no block summaries are needed: rows near the end of a block are
    replicated into the next one. The result is the difference of two running sums, because Spark
    recomputes a sliding frame for every row, which is quadratic for a dense key.
    """
    block_size = 10 * lookback
    source_block = floor_to(col(position_col), block_size)
    target_blocks = array_distinct(
        array(source_block, floor_to(col(position_col) + lookback, block_size))
    )
    window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    running_sum = F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, 0))
    expired_sum = F.sum(value).over(
        window.rangeBetween(Window.unboundedPreceding, -lookback)
    )
    return (
        df.withColumn("_block", explode(target_blocks))
        .withColumn(output_col, running_sum - zeroifnull(expired_sum))
        .filter(col("_block") == source_block)
        .drop("_block")
    )
