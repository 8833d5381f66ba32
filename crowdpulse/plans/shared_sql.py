"""Common table expressions (CTEs) shared by the DuckDB queries.

Timestamps are timezone-naive UTC, so the queries do not depend on DuckDB's time zone setting.
"""

CLICKS_CTE = """
clicks AS (
    SELECT user_id, emoji_type, timezone('UTC', event_ts) AS event_ts,
           timezone('UTC', received_at) AS received_at,
           date_trunc('minute', timezone('UTC', event_ts)) AS window_start
    FROM reactions
)"""

FEEDS_CTE = """
feeds AS (
    SELECT DISTINCT feed_id, coalesce(user_id, 'unknown_user') AS user_id, requested_cluster,
           timezone('UTC', opened_at) AS opened_at, timezone('UTC', closed_at) AS closed_at
    FROM feed_requests
),
first_feeds AS (
    SELECT * FROM feeds
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY opened_at, feed_id) = 1
),
notices AS (
    SELECT feed_id, 'connected' AS kind, user_id, opened_at AS notice_at,
           user_id || ' has connected to the system.' AS line
    FROM first_feeds
    UNION ALL
    SELECT feed_id, 'disconnected', user_id, closed_at,
           user_id || ' has disconnected from the system.'
    FROM feeds WHERE closed_at IS NOT NULL
)"""

CHANGES_CTE = """
changes AS (
    SELECT * REPLACE (timezone('UTC', logged_at) AS logged_at) FROM connection_log
)"""

RECORDS_CTE = """
records AS (
    SELECT record_partition, record_offset, topic, record_value,
           timezone('UTC', record_ts) AS record_ts, try(decode(record_value)) AS payload
    FROM topic_records
)"""

RUNS_CTE = """
runs AS (
    SELECT run_id, timezone('UTC', started_at) AS since,
           coalesce(timezone('UTC', stopped_at), 'infinity') AS until
    FROM consumer_runs
)"""


def build_scaled_count_expr(count_expr: str) -> str:
    """Build a SQL expression that scales a count for display."""
    return (
        f"CASE WHEN {count_expr} <= 1000 THEN 1.0::DOUBLE ELSE {count_expr} / 1000 END"
    )


def _build_connections_cte(table: str) -> str:
    return f"""
connections AS (
    SELECT connection_id, recipient, url_path, cluster_id IS NULL AS used_default,
           coalesce(cluster_id, 'cluster_0') AS cluster_id,
           timezone('UTC', connected_at) AS connected_at,
           timezone('UTC', disconnected_at) AS disconnected_at,
           coalesce(timezone('UTC', disconnected_at), 'infinity') AS until
    FROM {table} LEFT JOIN fanout_clusters ON cluster_id = split_part(trim(url_path, '/'), '/', 1)
)"""


def build_decoded_cte(source: str, name: str) -> str:
    """Build CTEs that parse the JSON `payload` column of `source`, exposing the result as `name`.

    DuckDB accepts trailing commas, NaN and infinity, so a regex rejects them outside JSON strings.
    """
    field_exprs = ", ".join(
        f"texts[-list_position(list_reverse(keys), '{key}')] AS {column}"
        for key, column in [
            ("user_id", "user_id"),
            ("emoji_type", "emoji_type"),
            ("timestamp", "timestamp_text"),
        ]
    )
    return rf"""
{name}_json AS (
    SELECT *, CASE WHEN json_valid(payload) AND NOT regexp_matches(
                  regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf')
              THEN payload END AS doc
    FROM {source}
),
{name}_fields AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN json_keys(doc) END AS keys,
           json_extract_string(doc, '$.*') AS texts
    FROM {name}_json
),
{name}_values AS (
    SELECT *, {field_exprs},
           list_filter(['user_id', 'emoji_type', 'timestamp'],
                       lambda key: NOT list_contains(keys, key)) AS lacking
    FROM {name}_fields
),
{name}_timed AS (
    SELECT *, regexp_matches(timestamp_text, '(Z|[+-]\d\d:\d\d)$') AS names_zone,
           CASE WHEN timestamp_text NOT LIKE '0000%' AND regexp_full_match(timestamp_text,
                    '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'
                    || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
                THEN timezone('UTC', try_cast(
                    timestamp_text || CASE WHEN names_zone THEN '' ELSE 'Z' END AS TIMESTAMPTZ))
           END AS event_ts
    FROM {name}_values
),
{name} AS (
    SELECT *, date_trunc('minute', event_ts) AS window_start,
           CASE WHEN keys IS NULL THEN 'malformed' WHEN len(lacking) > 0 THEN 'missing_fields'
                ELSE 'accepted' END AS status,
           json(doc)::VARCHAR NOT IN ('null', 'false', '""', '[]', '{{}}')
               AND try_cast(json(doc)::VARCHAR AS DOUBLE) IS DISTINCT FROM 0 AS is_forwarded
    FROM {name}_timed
)"""


CONNECTIONS_CTE = _build_connections_cte("subscriptions")
MONITOR_CONNECTIONS_CTE = _build_connections_cte("monitor_subscriptions")

TOPIC_EVENTS_CTE = f"{RECORDS_CTE}, {build_decoded_cte('records', 'topic_events')}"

REQUESTS_CTE = f"""
bodies AS (
    SELECT request_id, timezone('UTC', received_at) AS received_at, request_body AS payload
    FROM submissions
), {build_decoded_cte("bodies", "requests")}"""

# Left join accepted requests to topic records for the same event published in the next 60 seconds.
MATCHES_CTE = f"""{REQUESTS_CTE}, {TOPIC_EVENTS_CTE},
matched AS (
    SELECT request_id, received_at, count(record_ts) AS matches, min(record_ts) AS published_at
    FROM requests r LEFT JOIN (FROM topic_events WHERE status = 'accepted') t
      ON r.user_id IS NOT DISTINCT FROM t.user_id AND r.emoji_type IS NOT DISTINCT FROM t.emoji_type
     AND r.timestamp_text IS NOT DISTINCT FROM t.timestamp_text
     AND record_ts BETWEEN received_at AND received_at + INTERVAL 60 SECOND
    WHERE r.status = 'accepted' GROUP BY request_id, received_at
)"""


def stays(source: str) -> str:
    """Build CTEs that merge each recipient's overlapping or adjacent connection intervals.

    Reads `(recipient, connected_at, until)` rows from `source`. Each merged interval runs from
    `since` to `until`, and `parts` is the number of input intervals it contains.
    """
    return f"""
reaches AS (
    SELECT recipient, connected_at, until, max(until) OVER (
        PARTITION BY recipient ORDER BY connected_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS reach
    FROM {source} WHERE recipient IS NOT NULL AND connected_at < until
),
stays AS (
    SELECT recipient, since, max(until) AS until, count(*) AS parts
    FROM (SELECT *, max(CASE WHEN reach IS NULL OR reach < connected_at THEN connected_at END)
                    OVER (PARTITION BY recipient ORDER BY connected_at) AS since
          FROM reaches)
    GROUP BY recipient, since
)"""
