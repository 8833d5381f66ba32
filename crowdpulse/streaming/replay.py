"""Replay historical data through a streaming job in arrival order, one micro-batch per period."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from crowdpulse.functions.times import floor_div
from crowdpulse.session import new_work_dir
from crowdpulse.sources.files import Folder, escape_glob
from crowdpulse.streaming.runtime import Run, process_available_input


def replay(
    inputs: Sequence[tuple[DataFrame, str]],
    period_micros: int,
    start_job: Callable[..., StreamingQuery | list[StreamingQuery]],
) -> None:
    """Run `start_job(*streams, run=...)` over (DataFrame, arrival time column) pairs.

    Each non-empty period becomes exactly one micro-batch. Limiting batches to one file would need
    a single task to write each period, so the data is partitioned by period and the partitions are
    moved into the source directory one at a time. Like checkpointing, this requires atomic renames.
    """
    spark = inputs[0][0].sparkSession
    work_dir = Folder(spark, new_work_dir(spark, "replay"))
    work_dir.make_folder("played")
    streams = []
    for index, (df, arrival_column) in enumerate(inputs):
        partition_columns = {
            "period": floor_div(unix_micros(arrival_column), period_micros),
            "input": lit(index),
        }
        df.withColumns(partition_columns).write.mode("append").partitionBy(
            *partition_columns
        ).parquet(work_dir / "waiting")
        pattern = f"{escape_glob(work_dir.path)}/played/*/input={index}"
        streams.append(spark.readStream.schema(df.schema).parquet(pattern))
    period_ids = sorted(
        int(name.partition("=")[2]) for name in work_dir.find("waiting/period=*")
    )

    started = start_job(*streams, run=Run(work_dir / "checkpoint", refresh=0))
    first_query, *downstream_queries = queries = (
        started if isinstance(started, list) else [started]
    )
    try:
        for period_id in period_ids:
            work_dir.move(f"waiting/period={period_id}", f"played/{period_id}")
            process_available_input(first_query)
        for query in downstream_queries:
            process_available_input(query)
    finally:
        for query in queries:
            query.stop()
    work_dir.remove("played")
