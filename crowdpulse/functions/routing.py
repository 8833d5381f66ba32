"""Expressions that route connections and users to clusters (named groups of subscribers)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    format_string,
    get,
    lit,
    pmod,
    shiftright,
    substring_index,
    xxhash64,
)

# Fallback for connections whose path does not match a known cluster.
DEFAULT_CLUSTER = "cluster_0"


def first_segment(path: Column) -> Column:
    """Return the first non-empty path segment, e.g. `cluster_1` for `//cluster_1/live/`."""
    return substring_index(btrim(path, lit("/")), "/", 1)


def hashed_cluster(user_id: Column, cluster_ids: Sequence[str]) -> Column:
    """Distribute users evenly across clusters by hashing the id, so retries are deterministic."""
    clusters = lit(sorted(cluster_ids)).cast("array<string>")
    index = pmod(xxhash64(user_id), lit(max(len(cluster_ids), 1)))
    return get(clusters, index.cast("int"))


def client_id(cluster_id: Column, connection_id: Column) -> Column:
    """Build a subscriber's client id in the form `<cluster_id>_<8 hex digits>`.

    The suffix is the connection id's low 32 bits XORed with a hash of its high bits. Unlike a plain
    hash, this avoids collisions between sequential ids, even across hundreds of millions of them.
    """
    long_id = connection_id.cast("long")
    suffix = long_id.bitwiseXOR(xxhash64(shiftright(long_id, 32))).bitwiseAND(
        0xFFFFFFFF
    )
    return format_string("%s_%08x", cluster_id, suffix)
