"""Join helpers that broadcast tables measured to be small and otherwise salt hot keys."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    desc,
    explode,
    get,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from crowdpulse.session import materialize

SETTINGS_ROWS = 10_000

_FIELD_BYTES = 16
_MOST_LANES = 2048
# Tasks stay balanced with at least this many keys each, and keys with few rows do not cause skew.
_KEYS_PER_TASK = 64
_FEW_ROWS = 10_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns` across all shuffle partitions, unless already partitioned that way.

    Without an explicit count, Spark coalesces partitions by compressed size. That overloads tasks
    when rows compress well or are about to be exploded.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)


def collect_config_values(config_df: DataFrame, column: str) -> list[str]:
    """Collect the sorted, distinct, non-null values of a config table, such as clusters or palette.

    Using the values as literals avoids a join. Config tables do not grow with traffic, so one with
    more than `SETTINGS_ROWS` rows raises `ValueError` instead of being collected in full.
    """
    rows = config_df.select(column).take(SETTINGS_ROWS + 1)
    if len(rows) > SETTINGS_ROWS:
        raise ValueError(
            f"A table of {column} settings may have at most {SETTINGS_ROWS} rows."
        )
    return sorted({row[0] for row in rows if row[0] is not None})


def collect_config_array(config_df: DataFrame, column: str) -> Column:
    """Return the result of `collect_config_values` as an array literal."""
    return lit(collect_config_values(config_df, column)).cast("array<string>")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Build an expression that estimates each row's in-memory broadcast size in bytes."""
    row_bytes = lit(_FIELD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += zeroifnull(octet_length(to_json(field.name)))
    return row_bytes


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether its estimated size is within the broadcast threshold.

    Always false when automatic broadcast joins are disabled for the session.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        threshold >= 0
        and df.agg(zeroifnull(F.sum(estimate_row_bytes(df)))).first()[0] <= threshold
    )


def build_hot_key_predicate(df: DataFrame, key: str) -> Column:
    """Count rows per key in one pass and return a predicate that matches the hot keys.

    Every other key is a small fraction of a task's input. The predicate is never null and lists
    fewer than `_KEYS_PER_TASK` keys per task, regardless of the row count.
    """
    key_hash = xxhash64(key)
    max_keys = _KEYS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    key_counts = df.select(key_hash.alias("hash")).rollup("hash").count()
    top_counts = dict(
        key_counts.filter(col("count") > _FEW_ROWS)
        .orderBy(desc("count"))
        .take(max_keys)
    )
    total_rows = top_counts.pop(None, 0)
    return key_hash.isin(
        [h for h in sorted(top_counts) if top_counts[h] * max_keys > total_rows]
    )


def any_hot_key(key: str) -> Column:
    """Build an aggregate that checks whether any key has more than `_FEW_ROWS` rows.

    It can run in the same pass as other aggregates. The sketch has a fixed size and may miss a key
    with less than 1/2000 of the rows.
    """
    top_key = get(call_function("approx_top_k", xxhash64(key), lit(1)), 0)
    return zeroifnull(top_key["count"]) > _FEW_ROWS


@dataclass(frozen=True)
class SkewJoinSalter:
    """Salts hot join keys to spread them across tasks. Join on the key and the salt column `_lane`.

    Rows on the large side are salted by their source partition ID. This separates even duplicate
    rows and, unlike a random salt, is stable across task retries.
    """

    key: StructField
    hot_hashes: list[int]
    count: int
    rows: int

    @classmethod
    def measure(cls, fact_df: DataFrame, key: str) -> SkewJoinSalter:
        """Detect keys with over a quarter of one salt bucket's share of rows, in bounded memory.

        A frequent-items sketch finds candidates, then an exact count of only those candidates
        removes false positives.
        """
        num_salts = min(get_shuffle_partitions(fact_df.sparkSession), _MOST_LANES)
        hashes = fact_df.select(xxhash64(key).alias("hash"))
        min_support = 1 / (4 * num_salts)
        is_candidate = col("hash").isin(
            hashes.freqItems(["hash"], min_support).first()[0]
        )
        key_counts = dict(
            hashes.groupBy(when(is_candidate, col("hash"))).count().collect()
        )
        total_rows = sum(key_counts.values())
        key_counts.pop(None, None)
        hot_hashes = [
            h
            for h in sorted(key_counts)
            if key_counts[h] > max(min_support * total_rows, 1)
        ]
        return cls(fact_df.schema[key], hot_hashes, num_salts, total_rows)

    def split(self, fact_df: DataFrame) -> DataFrame:
        """Assign one salt value to each row of the large side."""
        return fact_df.withColumn("_lane", spark_partition_id() % self._lanes_of_key())

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row for every salt value that its key uses."""
        return lookup_df.withColumn(
            "_lane", explode(sequence(lit(0), self._lanes_of_key() - 1))
        )

    def _lanes_of_key(self) -> Column:
        # Equal int and long join keys hash differently, so cast both sides to the same type.
        key_hash = xxhash64(col(self.key.name).try_cast(self.key.dataType))
        return when(key_hash.isin(self.hot_hashes), self.count).otherwise(1)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    max_lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed table to a lookup with one row per key (inner or left joins).

    A small lookup is broadcast to avoid shuffling the fact table. Otherwise hot keys are salted.
    Adaptive query execution is not enough here, because it does not split a skewed join when a
    downstream aggregate on the same key relies on its partitioning. `max_lookup_bytes` is an upper
    bound on the lookup's size; if it is within the broadcast threshold, the size scan is skipped.
    """
    is_small = (
        max_lookup_bytes is not None
        and max_lookup_bytes <= get_broadcast_threshold(fact_df.sparkSession)
    )
    if is_small or fits_broadcast(lookup_df := materialize(lookup_df)):
        return fact_df.join(broadcast(lookup_df), key, how)
    salter = SkewJoinSalter.measure(fact_df, key)
    replicated_df = salter.copy(lookup_df).hint("merge")
    return salter.split(fact_df).join(replicated_df, [key, "_lane"], how).drop("_lane")
