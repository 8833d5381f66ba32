"""Queries on the request log of the ingest API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.operators import ingest
from crowdpulse.plans.shared_sql import REQUESTS_CTE, build_decoded_cte
from crowdpulse.session import new_work_dir
from crowdpulse.sources.submission_files import (
    read_submission_files,
    write_submission_files,
)
from crowdpulse.sources.tables import read_payloads, read_table


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and missing required fields."""
    validated = ingest.validate_requests(read_payloads(spark, data_dir, "submissions"))
    return validated.select("request_id", "status", "missing_fields")


VALIDATE_SUBMISSIONS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, status, CASE WHEN keys IS NOT NULL THEN lacking END AS missing_fields
FROM requests
"""


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by validation status: accepted, missing fields or malformed."""
    return ingest.count_by_status(read_payloads(spark, data_dir, "submissions"))


INGEST_OUTCOMES_SQL = f"""
WITH {REQUESTS_CTE}
SELECT status, count(*) AS requests, count(*) / (SELECT count(*) FROM submissions) AS share
FROM requests GROUP BY status
"""


def submission_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the request log as daily JSON Lines files and summarize lines by date and status."""
    export_dir = new_work_dir(spark, "submission-files")
    write_submission_files(read_table(spark, data_dir, "submissions"), export_dir)
    return ingest.summarize_lines(read_submission_files(spark, export_dir))


SUBMISSION_FILE_SCAN_SQL = f"""
WITH exported AS (
    SELECT timezone('UTC', received_at)::DATE AS received_date,
           replace(replace(request_body, chr(13), ' '), chr(10), ' ') AS payload
    FROM submissions WHERE request_body IS NOT NULL
), {build_decoded_cte("exported", "lines")}
SELECT received_date, status, count(*) AS line_count,
       sum(strlen(payload))::BIGINT AS total_bytes, max(strlen(payload)) AS longest_bytes
FROM lines GROUP BY ALL
"""


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types observed in request payloads."""
    return ingest.profile_payload_keys(read_payloads(spark, data_dir, "submissions"))


PAYLOAD_KEY_PROFILE_SQL = f"""
WITH {REQUESTS_CTE},
entries AS (
    SELECT request_id, received_at, unnest(keys) AS json_key,
           unnest(json_type(doc, '$.*')) AS kind, generate_subscripts(keys, 1) AS place
    FROM requests WHERE keys IS NOT NULL
),
last_entries AS (
    SELECT request_id, received_at, json_key, arg_max(kind, place) AS kind FROM entries GROUP BY ALL
)
SELECT json_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS requests, count(*) / (SELECT count(keys) FROM requests) AS share,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM last_entries GROUP BY 1, 2
"""


def time_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile senders' timestamp formats and count the requests with large clock skew in each."""
    return ingest.profile_time_formats(read_payloads(spark, data_dir, "submissions"))


TIME_FORMAT_PROFILE_SQL = f"""
WITH {REQUESTS_CTE}
SELECT CASE WHEN event_ts IS NULL THEN NULL WHEN timestamp_text LIKE '%Z' THEN 'utc'
            WHEN names_zone THEN 'offset' ELSE 'none' END AS zone,
       CASE WHEN event_ts IS NOT NULL
            THEN length(regexp_extract(timestamp_text, '[.]([0-9]+)', 1))::INTEGER END
           AS fraction_digits,
       count(*) AS requests, count(DISTINCT user_id) AS senders,
       count(*) FILTER (abs(epoch_us(event_ts) - epoch_us(received_at)) > 900000000) AS far_off
FROM requests WHERE status = 'accepted' GROUP BY 1, 2
"""


def ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute API load, rejections, peak requests per second and longest idle gap."""
    return ingest.compute_health_metrics(read_payloads(spark, data_dir, "submissions"))


INGEST_HEALTH_SQL = f"""
WITH {REQUESTS_CTE},
paced AS (
    SELECT *, count(*) OVER (PARTITION BY date_trunc('second', received_at)) AS in_second,
           nullif(epoch_us(received_at) - epoch_us(lag(received_at) OVER (ORDER BY received_at)), 0)
               AS silence
    FROM requests
)
SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS requests,
       count(*) FILTER (status <> 'accepted') AS rejected,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS body_bytes,
       max(in_second) AS peak_per_second, max(silence) AS longest_silence_us
FROM paced GROUP BY 1
"""
