"""Per-minute count tables, updated by daily incremental loads and backfilled after downtime."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, stack, zeroifnull

from crowdpulse.functions.scaling import scaled_count
from crowdpulse.functions.times import utc_date
from crowdpulse.operators.counting import windowed_counts, with_scaled_count
from crowdpulse.operators.events import decode_timestamped_events
from crowdpulse.primitives.intervals import (
    to_intervals,
    create_time_sentinels,
    interval_join,
)
from crowdpulse.session import materialize
from crowdpulse.sources.versioned import VersionedTable

_WINDOW_KEYS = ["emoji_type", "window_start"]
_LOADED_COUNTS_SCHEMA = """
    emoji_type string, window_start timestamp, event_count long, scaled_count double,
    loads long, first_load date, last_load date
"""
_REPAIRED_COUNTS_SCHEMA = """
    emoji_type string, window_start timestamp,
    seen_count long, missed_count long, scaled_count double
"""


def loaded_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table of `merge_loads`. Versions track the loads, so all are retained."""
    return VersionedTable(
        spark, path, _LOADED_COUNTS_SCHEMA, key=_WINDOW_KEYS, keep_versions=None
    )


def _merge_load(
    table: VersionedTable, counts: DataFrame, load_date: datetime.date
) -> None:
    new_counts = counts.select(
        *_WINDOW_KEYS,
        "event_count",
        lit(1).alias("loads"),
        lit(load_date).alias("first_load"),
        lit(load_date).alias("last_load"),
    )
    # Union and group by so that null `emoji_type` keys match, which a plain join would miss.
    upserts = (
        table.read()
        .unionByName(new_counts, allowMissingColumns=True)
        .groupBy(*_WINDOW_KEYS)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("loads").alias("loads"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        .filter(col("last_load") == load_date)
    )
    table.write(with_scaled_count(upserts), load_date.toordinal())


def merge_loads(
    reactions: DataFrame, path: str, through: datetime.date | None = None
) -> list[datetime.date]:
    """Merge one load per complete arrival date into the counts table and return the merged dates.

    Late-arriving reactions update the windows of earlier days. Each load commits atomically and
    loads that were already applied are skipped, so the job is safe to rerun after an interruption.
    A new load older than the table's latest is rejected.

    Each date is loaded only once, so it must be complete. Dates after `through` (default: yesterday
    in UTC) are left for a later run.
    """
    today = datetime.datetime.now(datetime.timezone.utc).date()
    through = through or today - datetime.timedelta(days=1)
    table = loaded_counts_table(reactions.sparkSession, path)
    applied_dates = [datetime.date.fromordinal(version) for version in table.versions()]
    pending = reactions.withColumn("day", utc_date("received_at"))
    pending = pending.filter(~col("day").isin(applied_dates) & (col("day") <= through))
    counts = materialize(windowed_counts(pending, ["day", "emoji_type"]))
    load_dates = sorted(row["day"] for row in counts.select("day").distinct().collect())
    for load_date in load_dates:
        _merge_load(table, counts.filter(col("day") == load_date), load_date)
    return load_dates


def repaired_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table populated by `store_seen_counts` and backfilled by `repair_downtime`."""
    return VersionedTable(spark, path, _REPAIRED_COUNTS_SCHEMA, key=_WINDOW_KEYS)


def _build_uptime_intervals(runs: DataFrame) -> DataFrame:
    """Split the full timeline at each run start and stop, flagging each interval with `is_up`.

    The result stays small because each restart adds only two rows.
    """
    deltas = stack(lit(2), "start", lit(1), "end", lit(-1)).alias("at", "step")
    window_spec = Window.orderBy("at")
    return (
        to_intervals(runs, "started_at", "stopped_at")
        .filter(col("start") < col("end"))
        .select(deltas)
        .unionByName(
            create_time_sentinels(runs.sparkSession).withColumn("step", lit(0))
        )
        .select(
            col("at").alias("start"),
            lead("at").over(window_spec).alias("end"),
            (F.sum("step").over(window_spec) > 0).alias("is_up"),
        )
    )


def _count_by_job_status(
    records: DataFrame, runs: DataFrame, is_up: bool, name: str
) -> DataFrame:
    """Count per minute the records published during uptime or downtime, decoding only those."""
    matched_records = interval_join(
        records,
        "record_ts",
        _build_uptime_intervals(runs).filter(col("is_up") == is_up),
    )
    return windowed_counts(
        decode_timestamped_events(matched_records)
    ).withColumnRenamed("event_count", name)


def _with_scaled_total(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "scaled_count", scaled_count(col("seen_count") + col("missed_count"))
    )


def store_seen_counts(records: DataFrame, runs: DataFrame, path: str) -> None:
    """Store counts of the records published while at least one counting job run was active."""
    table = repaired_counts_table(records.sparkSession, path)
    seen_counts = _count_by_job_status(records, runs, is_up=True, name="seen_count")
    seen_counts = seen_counts.withColumn("missed_count", lit(0))
    table.replace(_with_scaled_total(seen_counts), table.next_version())


def repair_downtime(records: DataFrame, runs: DataFrame, path: str) -> None:
    """Backfill counts for records published during downtime by upserting the affected windows.

    `missed_count` is overwritten rather than incremented, so the backfill is idempotent.
    """
    table = repaired_counts_table(records.sparkSession, path)
    missed_counts = _count_by_job_status(
        records, runs, is_up=False, name="missed_count"
    )
    upserts = (
        missed_counts.unionByName(
            table.read().select(*_WINDOW_KEYS, "seen_count"), allowMissingColumns=True
        )
        .groupBy(*_WINDOW_KEYS)
        .agg(
            zeroifnull(F.sum("seen_count")).alias("seen_count"),
            F.sum("missed_count").alias("missed_count"),
        )
        .filter(col("missed_count") > 0)
    )
    table.write(_with_scaled_total(upserts), table.next_version())
