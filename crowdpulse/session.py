"""Spark session defaults and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time to build a batch's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def build_session(
    app_name: str = "crowdpulse", config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results are the same with any session, in any time zone."""
    config = {**SESSION_DEFAULTS, **(config_overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A local session without one gets a temporary folder. On a cluster that would lose data together
    with a machine, so the setting is required there.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crowdpulse-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{get_shared_dir(spark)}/crowdpulse/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` once to the shared directory so that it survives executor loss."""
    if df in _materialized:
        return df
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    checkpointed_df = df.checkpoint()
    _materialized.add(checkpointed_df)
    return checkpointed_df
