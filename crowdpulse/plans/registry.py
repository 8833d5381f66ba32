"""Queries on the subscriber registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.jobs.subscriptions import apply_log, merged_table
from crowdpulse.operators import registry
from crowdpulse.plans.shared_sql import CHANGES_CTE, CONNECTIONS_CTE, stays
from crowdpulse.session import new_work_dir
from crowdpulse.sources.tables import read_table, read_tables


def route_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each connection to a cluster by URL path and assign its client ID."""
    routed = registry.route_connections(
        *read_tables(spark, data_dir, "subscriptions", "fanout_clusters")
    )
    with_client_ids = registry.with_client_id(routed)
    return with_client_ids.select(
        "connection_id", "cluster_id", "used_default", "client_id"
    )


def evict_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry, excluding connections with a failed send."""
    return registry.evict_failed_connections(
        *read_tables(spark, data_dir, "subscriptions", "connection_log")
    )


EVICT_SUBSCRIBERS_SQL = f"""
WITH {CONNECTIONS_CTE}
SELECT connection_id, recipient, url_path, connected_at, disconnected_at FROM connections
WHERE connection_id NOT IN (
    SELECT connection_id FROM connection_log WHERE change_kind = 'send_failed')
"""


def eviction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eviction rate, timeouts and mean time to eviction by cluster and connection date."""
    tables = read_tables(
        spark, data_dir, "subscriptions", "connection_log", "fanout_clusters"
    )
    return registry.compute_eviction_rates(*tables)


EVICTION_RATES_SQL = f"""
WITH {CONNECTIONS_CTE}, {CHANGES_CTE},
evictions AS (
    SELECT connection_id, logged_at, failure_reason FROM changes WHERE change_kind = 'send_failed'
    QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY logged_at, seq) = 1
)
SELECT cluster_id, connected_at::DATE AS connected_date, count(*) AS connections,
       count(logged_at) AS evicted, count(*) FILTER (failure_reason = 'timeout') AS timeouts,
       count(logged_at) / count(*) AS eviction_rate,
       sum(epoch_us(logged_at) - epoch_us(connected_at)) / count(logged_at) / 1e6
           AS mean_seconds_to_eviction
FROM connections LEFT JOIN evictions USING (connection_id) GROUP BY 1, 2
"""


def live_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connections that are live as of their latest log entry, computed in one batch."""
    tables = read_tables(spark, data_dir, "connection_log", "fanout_clusters")
    return registry.filter_live_connections(registry.get_latest_entries(*tables))


LIVE_SUBSCRIBERS_SQL = f"""
WITH {CHANGES_CTE}
SELECT connection_id, coalesce(cluster_id, 'cluster_0') AS cluster_id, recipient,
       logged_at AS connected_at
FROM changes LEFT JOIN fanout_clusters ON cluster_id = split_part(trim(url_path, '/'), '/', 1)
QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY logged_at DESC, seq DESC) = 1
    AND change_kind = 'connect'
"""


def merge_connection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the connection log into a stored copy of the subscriptions and return the result."""
    path = new_work_dir(spark, "subscriptions")
    apply_log(*read_tables(spark, data_dir, "subscriptions", "connection_log"), path)
    return merged_table(spark, path).read()


MERGE_CONNECTION_LOG_SQL = f"""
WITH {CONNECTIONS_CTE}, {CHANGES_CTE},
known AS (
    SELECT connection_id, recipient, url_path, connected_at, disconnected_at AS stored_end,
           false AS is_new
    FROM connections
    UNION ALL
    SELECT connection_id, recipient, url_path, logged_at, NULL, true
    FROM changes ANTI JOIN connections USING (connection_id) WHERE change_kind = 'connect'
    QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY logged_at, seq) = 1
),
ends AS (
    SELECT connection_id, min(logged_at) AS logged_end FROM changes
    WHERE change_kind IN ('disconnect', 'send_failed') GROUP BY connection_id
)
SELECT connection_id, recipient, url_path, connected_at,
       least(stored_end, logged_end) AS disconnected_at,
       CASE WHEN is_new THEN 'inserted' WHEN disconnected_at IS DISTINCT FROM stored_end
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM known LEFT JOIN ends USING (connection_id)
"""


def concurrent_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent connections, connects and disconnects per cluster and minute."""
    return registry.compute_concurrency(
        *read_tables(spark, data_dir, "subscriptions", "fanout_clusters")
    )


CONCURRENT_SUBSCRIBERS_SQL = f"""
WITH {CONNECTIONS_CTE},
steps AS (
    SELECT cluster_id, unnest([connected_at, disconnected_at]) AS tick, unnest([1, -1]) AS step
    FROM connections WHERE connected_at < until
),
levels AS (
    SELECT *, (sum(step) OVER (PARTITION BY cluster_id ORDER BY tick))::BIGINT AS live
    FROM (FROM steps UNION ALL SELECT cluster_id, date_trunc('minute', tick), 0 FROM steps)
    WHERE tick IS NOT NULL
)
SELECT cluster_id, date_trunc('minute', tick) AS minute_start,
       count(*) FILTER (step = 1) AS connects, count(*) FILTER (step = -1) AS disconnects,
       max(live) AS peak_live, arg_max(live, tick) AS live_at_end
FROM levels GROUP BY 1, 2
"""


def mass_disconnects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect mass disconnects per cluster and second, and count reconnects within a minute."""
    tables = read_tables(spark, data_dir, "subscriptions", "fanout_clusters")
    return registry.mass_disconnects(*tables)


MASS_DISCONNECTS_SQL = f"""
WITH {CONNECTIONS_CTE},
valid AS (FROM connections WHERE connected_at < until),
ended AS (
    SELECT cluster_id, date_trunc('second', disconnected_at) AS second_start,
           (SELECT epoch_us(min(again.connected_at)) FROM valid again
            WHERE again.recipient = lost.recipient AND again.connected_at >= lost.disconnected_at
              AND again.connected_at < lost.disconnected_at + INTERVAL 60 SECOND)
           - epoch_us(disconnected_at) AS wait
    FROM valid lost
),
seconds AS (
    SELECT cluster_id, second_start,
           (SELECT count(*) FROM valid WHERE valid.cluster_id = ended.cluster_id
            AND connected_at < second_start + INTERVAL 1 SECOND AND until >= second_start)
               AS connections,
           count(*) AS dropped, count(wait) AS returned,
           sum(wait) / count(wait) / 1e6 AS mean_seconds_to_return
    FROM ended WHERE second_start IS NOT NULL GROUP BY cluster_id, second_start
)
FROM seconds WHERE 4 * dropped >= connections
"""


def watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each viewer's watch time after merging overlapping connection intervals."""
    return registry.compute_watch_time(read_table(spark, data_dir, "subscriptions"))


WATCH_TIME_SQL = f"""
WITH {CONNECTIONS_CTE},
closed AS (
    SELECT recipient, connected_at,
           coalesce(disconnected_at, max(greatest(connected_at, disconnected_at)) OVER ()) AS until
    FROM connections
), {stays("closed")}
SELECT recipient, sum(parts)::BIGINT AS connections, count(*) AS stays,
       sum(epoch_us(until) - epoch_us(since))::BIGINT AS watched_us,
       max(epoch_us(until) - epoch_us(since)) AS longest_stay_us
FROM stays GROUP BY recipient
"""
