"""Keep a row only if a cooldown has elapsed since the key's last kept row.

Each decision depends on the previous kept row, so a continuously active key has no natural split
point. However, earlier rows affect a time block only through the point where the chain of kept rows
enters it, which is a row within the block's first cooldown period or the first row after it.

Each block therefore computes its exit for every possible entry. These entry-to-exit shortcuts form
a much shorter chain of the same kind, which is resolved recursively with wider blocks. Once its
actual entry is known, each block selects its rows independently.

Each step in a chain has an `entry`, the latest time at which it can be selected, and an `exit`, the
last timestamp kept if it is selected. For an input row, both equal the row's timestamp.

Only hot keys are split this way. Every other key is processed as a single block in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    explode,
    lit,
)

from crowdpulse.functions.times import floor_to
from crowdpulse.primitives.joins import repartition_by
from crowdpulse.session import materialize

# Block widths as multiples of the cooldown, from input blocks to the widest shortcut blocks.
BLOCK_FACTORS = (30, 3600)


def _follow_chains_per_block(
    steps: DataFrame, key: str, cooldown: int, shortcuts_of: int = 0
) -> DataFrame:
    """Select the first step per key and `block`, then each next step whose cooldown has elapsed.

    Returns the selected steps, each with the `weight` of the steps it skipped added to its own. If
    `shortcuts_of` is set to the block width, returns the blocks' shortcuts instead. The helpers are
    nested so they are serialized with the task and executors do not need this package installed.

    Steps with the same key and block must be contiguous in one partition and sorted by `entry`.
    """

    def find_block_starts(table: pa.Table | pa.RecordBatch) -> np.ndarray:
        keys, blocks = table[key], table["block"]
        changed = pc.or_(
            pc.not_equal(keys[1:], keys[:-1]), pc.not_equal(blocks[1:], blocks[:-1])
        )
        return np.flatnonzero(np.append(True, changed.to_numpy(zero_copy_only=False)))

    def iter_complete_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            split_index = int(find_block_starts(batch)[-1])
            if split_index:
                yield pa.Table.from_batches([*buffer, batch[:split_index]])
                buffer = []
            buffer.append(batch[split_index:])
        if buffer:
            yield pa.Table.from_batches(buffer)

    def find_successors(table: pa.Table, starts: np.ndarray) -> np.ndarray:
        """Return the index of each step's in-block successor, or -1, searching all blocks at once."""
        times = table["entry"].combine_chunks().to_numpy()
        # Use ranks because offsetting raw timestamps across many long blocks would overflow.
        entry_ranks, ready_ranks = np.searchsorted(
            np.sort(times), [times, table["exit"].to_numpy() + cooldown]
        )
        sizes = np.diff(starts, append=len(entry_ranks))
        offsets = np.repeat(starts * len(entry_ranks), sizes)
        successors = np.searchsorted(entry_ranks + offsets, ready_ranks + offsets)
        return np.where(successors < np.repeat(starts + sizes, sizes), successors, -1)

    def replace_column(table: pa.Table, name: str, values: np.ndarray) -> pa.Table:
        index = table.schema.get_field_index(name)
        return table.set_column(index, table.schema.field(index), pa.array(values))

    def select_steps(table: pa.Table) -> pa.Table:
        cursors = find_block_starts(table)
        successors = find_successors(table, cursors)
        is_selected = np.zeros(len(table), dtype=bool)
        while cursors.size:
            is_selected[cursors] = True
            cursors = successors[cursors]
            cursors = cursors[cursors >= 0]
        indices = np.flatnonzero(is_selected)
        return replace_column(
            table.take(indices),
            "weight",
            np.add.reduceat(table["weight"].to_numpy(), indices),
        )

    def build_shortcuts(table: pa.Table) -> pa.Table:
        starts = find_block_starts(table)
        successors = find_successors(table, starts)
        chain_ends = np.where(successors < 0, np.arange(len(table)), successors)
        while not np.array_equal(chain_ends[chain_ends], chain_ends):
            chain_ends = chain_ends[chain_ends]
        block = table["block"].to_numpy()
        exits = table["exit"].to_numpy()[chain_ends]

        is_first = np.zeros(len(table), dtype=bool)
        is_first[starts] = True
        in_cooldown = table["entry"].to_numpy() < block + cooldown
        prev_in_cooldown = np.roll(in_cooldown, 1) & ~is_first
        # A block needs no shortcut if no cooldown can carry over into it or out of it.
        needs_shortcut = (
            in_cooldown
            | prev_in_cooldown
            | (is_first & (exits + cooldown > block + shortcuts_of))
        )
        # Deduplicate entries that lead to the same exit, keeping the latest.
        is_redundant = np.roll(prev_in_cooldown, -1) & (np.roll(exits, -1) == exits)
        return replace_column(table, "exit", exits).filter(
            needs_shortcut & ~is_redundant
        )

    def iter_selected_steps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield selected steps, carrying only the last across batches regardless of block size."""
        carryover = []
        for batch in batches:
            selected = select_steps(pa.Table.from_batches([*carryover, batch]))
            yield from selected[:-1].to_batches()
            carryover = selected[-1:].to_batches()
        yield from carryover

    def iter_shortcuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_blocks(batches):
            yield from build_shortcuts(table).to_batches()

    return steps.mapInArrow(
        iter_shortcuts if shortcuts_of else iter_selected_steps, steps.schema
    )


def _resolve_chain(
    steps: DataFrame,
    key: str,
    cooldown: int,
    widths: Sequence[int],
    are_few: bool = False,
) -> DataFrame:
    def partition_and_sort(df: DataFrame) -> DataFrame:
        partitioned = (
            df.repartition(key, "block")
            if are_few
            else repartition_by(df, key, "block")
        )
        return partitioned.sortWithinPartitions("block", key, "entry")

    if not widths:
        single_block = steps.withColumn("block", lit(0).cast("long"))
        return _follow_chains_per_block(
            partition_and_sort(single_block), key, cooldown
        ).drop("block")

    width = widths[0]
    entry_block = floor_to(col("entry"), width)
    projected = steps.select(key, "entry", "exit", "weight", entry_block.alias("block"))
    shortcuts = materialize(
        _follow_chains_per_block(
            partition_and_sort(projected), key, cooldown, shortcuts_of=width
        )
    )

    # A cooldown that carries over into the next block becomes that block's first step.
    cooldown_end_block = floor_to(col("exit") + cooldown, width)
    carryovers = (
        _resolve_chain(shortcuts, key, cooldown, widths[1:], are_few=True)
        .filter(cooldown_end_block > col("exit"))
        .withColumns({"entry": col("exit"), "block": cooldown_end_block})
    )
    # Overlap each block with the next by one cooldown so its last kept row gets its full weight.
    target_blocks = array_distinct(
        array(entry_block, floor_to(col("entry") - cooldown, width))
    )
    blocks = steps.withColumn("block", explode(target_blocks))
    blocks = blocks.unionByName(carryovers, allowMissingColumns=True)
    selected = _follow_chains_per_block(partition_and_sort(blocks), key, cooldown)
    return selected.filter(col("block") == entry_block).drop("block")


def debounce(
    events: DataFrame,
    key: str,
    cooldown: int,
    block_factors: Sequence[int] = BLOCK_FACTORS,
    tie: str | None = None,
    is_hot: Column | None = None,
) -> DataFrame:
    """Keep each key's first row, then each row at least `cooldown` after the last kept one.

    Input rows must have a non-null `key` and `at`, and a `weight`. The weight of a dropped row is
    added to the preceding kept row. Other columns pass through. Each block factor must divide the
    next.

    Rows may share a key and timestamp only if `tie` names the single tiebreaker column, sorted
    nulls last. `is_hot` is a predicate on the key (see `build_hot_key_predicate`) that selects the
    keys to split into blocks and defaults to all keys. The remaining keys are shuffled once.
    """
    if cooldown <= 0:
        raise ValueError("The cooldown must be positive.")
    is_hot = lit(True) if is_hot is None else is_hot
    steps = events.withColumnRenamed("at", "entry")
    hot_steps = steps.filter(is_hot)
    sort_cols = [key, "entry"]
    if tie:
        group_cols = hot_steps.drop(tie, "weight").columns
        deduplicated = hot_steps.groupBy(group_cols).agg(
            F.min(tie).alias(tie), F.sum("weight").alias("weight")
        )
        hot_steps = materialize(repartition_by(deduplicated, *group_cols))
        sort_cols.append(asc_nulls_last(tie))

    cold_steps = repartition_by(steps.filter(~is_hot), key).sortWithinPartitions(
        sort_cols
    )
    single_block = cold_steps.withColumns({"exit": col("entry"), "block": lit(0)})
    widths = [cooldown * factor for factor in block_factors]
    return (
        _follow_chains_per_block(single_block, key, cooldown)
        .drop("block")
        .unionByName(
            _resolve_chain(
                hot_steps.withColumn("exit", col("entry")), key, cooldown, widths
            )
        )
        .drop("exit")
        .withColumnRenamed("entry", "at")
    )
