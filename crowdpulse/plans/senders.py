"""Queries on individual and coordinated sender activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.operators import coordination, senders
from crowdpulse.plans.shared_sql import CLICKS_CTE, CONNECTIONS_CTE
from crowdpulse.sources.tables import read_table, read_tables

_PRESSES_CTE = """
presses AS (
    SELECT DISTINCT user_id, emoji_type, epoch_us(event_ts) AS tick FROM reactions
    WHERE user_id IS NOT NULL AND emoji_type IS NOT NULL AND event_ts IS NOT NULL
)"""

_LINKS_CTE = f"""{_PRESSES_CTE},
small_beats AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS own FROM presses
    QUALIFY count(*) OVER (PARTITION BY emoji_type, tick) <= 20
),
links AS (
    SELECT a.user_id, b.user_id AS partner
    FROM small_beats a JOIN small_beats b USING (emoji_type, tick)
    WHERE a.user_id <> b.user_id GROUP BY a.user_id, b.user_id, a.own, b.own
    HAVING count(*) >= 3 AND 100 * count(*) >= greatest(a.own, b.own)
)"""


def sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sender's volume, distinct emojis, top emoji, active days and median gap."""
    return senders.build_sender_profiles(read_table(spark, data_dir, "reactions"))


SENDER_PROFILES_SQL = f"""
WITH {CLICKS_CTE},
paced AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, emoji_type) AS uses, epoch_us(received_at)
           - epoch_us(lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at)) AS gap
    FROM clicks WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS event_count, count(DISTINCT emoji_type) AS distinct_emojis,
       first(emoji_type ORDER BY uses DESC, emoji_type) FILTER (emoji_type IS NOT NULL)
           AS favourite_emoji,
       count(DISTINCT received_at::DATE) AS active_days,
       min(received_at) AS first_at, max(received_at) AS last_at,
       list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap_us
FROM paced GROUP BY user_id
"""


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten senders by event count for each palette emoji and day."""
    return senders.top_senders(
        *read_tables(spark, data_dir, "reactions", "emoji_palette")
    )


TOP_SENDERS_SQL = f"""
WITH {CLICKS_CTE},
counts AS (
    SELECT received_at::DATE AS received_date, emoji_type, user_id, count(*) AS event_count
    FROM clicks SEMI JOIN emoji_palette USING (emoji_type) WHERE user_id <> '' GROUP BY ALL
)
SELECT received_date, emoji_type, (row_number() OVER ranking)::INTEGER AS place, user_id,
       event_count, sum(event_count) OVER ranking
           / sum(event_count) OVER (PARTITION BY received_date, emoji_type)
           AS cumulative_share
FROM counts
WINDOW ranking AS (PARTITION BY received_date, emoji_type ORDER BY event_count DESC, user_id)
QUALIFY place <= 10
"""


def sender_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's peak rate and rate limit violations in a sliding one-second window."""
    return senders.compute_peak_rates(read_table(spark, data_dir, "reactions"))


SENDER_PEAK_RATES_SQL = f"""
WITH {CLICKS_CTE},
rated AS (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(received_at)
                             RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS rate
    FROM clicks WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS event_count, max(rate) AS peak_rate,
       first(received_at ORDER BY rate DESC, received_at) AS peak_at,
       count(*) FILTER (rate > 200) AS over_limit
FROM rated GROUP BY user_id
"""


def cooldown_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle reactions to at most one per second for each sender."""
    return senders.apply_cooldown(read_table(spark, data_dir, "reactions"))


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of senders grouped by first reaction date."""
    return senders.compute_daily_retention(read_table(spark, data_dir, "reactions"))


DAILY_RETENTION_SQL = f"""
WITH {CLICKS_CTE},
cohorts AS (
    SELECT user_id, min(received_at)::DATE AS cohort_date,
           count(*) OVER (PARTITION BY min(received_at)::DATE) AS cohort_size
    FROM clicks WHERE user_id <> '' GROUP BY user_id
)
SELECT cohort_date, (received_at::DATE - cohort_date)::INTEGER AS days_later,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM clicks JOIN cohorts USING (user_id) GROUP BY cohort_date, days_later, cohort_size
"""


def audience_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the new-user funnel (open a feed, connect, react) and the mean time to react."""
    tables = read_tables(spark, data_dir, "feed_requests", "subscriptions", "reactions")
    return senders.compute_funnel(*tables)


AUDIENCE_FUNNEL_SQL = f"""
WITH {CLICKS_CTE}, {CONNECTIONS_CTE},
opened AS (
    SELECT user_id AS person, timezone('UTC', min(opened_at)) AS opened
    FROM feed_requests WHERE user_id <> '' GROUP BY user_id
),
connected AS (
    SELECT person, opened, min(connected_at) AS connected
    FROM opened LEFT JOIN connections ON recipient = person AND connected_at >= opened GROUP BY ALL
),
reacted AS (
    SELECT person, opened, connected, min(received_at) AS reacted
    FROM connected LEFT JOIN clicks ON user_id = person AND received_at >= connected GROUP BY ALL
)
SELECT opened::DATE AS opened_date, count(*) AS opened_users, count(connected) AS connected_users,
       count(reacted) AS reacted_users,
       sum(epoch_us(reacted) - epoch_us(opened)) / count(reacted) / 1e6 AS mean_seconds_to_react
FROM reacted GROUP BY 1
"""


def lockstep_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of user IDs run by the same bot, based on reactions with identical timestamps."""
    return coordination.find_lockstep_groups(read_table(spark, data_dir, "reactions"))


LOCKSTEP_GROUPS_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
reachable AS (
    SELECT user_id, user_id AS other FROM links
    UNION
    SELECT reachable.user_id, partner FROM reachable JOIN links ON links.user_id = other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.user_id = reachable.user_id) AS links
FROM reachable GROUP BY user_id
"""


def hops_to_known_automation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users reachable from a known bot in the lockstep graph, with their hop counts."""
    return coordination.hops_to_automation(
        *read_tables(spark, data_dir, "reactions", "sender_labels")
    )


HOPS_TO_KNOWN_AUTOMATION_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
reached(user_id, hops, nearest_seed) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM sender_labels SEMI JOIN links USING (user_id) WHERE is_automated
    UNION ALL
    SELECT partner, min(hops) + 1, min(nearest_seed) FROM reached JOIN links USING (user_id)
    WHERE partner NOT IN (SELECT user_id FROM recurring.reached) GROUP BY partner
)
SELECT user_id, hops, nearest_seed, is_automated
FROM reached LEFT JOIN sender_labels USING (user_id)
"""


def echo_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score senders with PageRank over the graph of who repeats whose reactions."""
    return coordination.echo_rank(read_table(spark, data_dir, "reactions"))


ECHO_RANK_SQL = f"""
WITH RECURSIVE {_PRESSES_CTE},
echoed AS (
    SELECT user_id, lag(user_id) OVER same_emoji AS target FROM presses
    WINDOW same_emoji AS (PARTITION BY emoji_type ORDER BY tick, user_id)
    QUALIFY target <> user_id AND tick - lag(tick) OVER same_emoji BETWEEN 1 AND 2000000
),
nodes AS (
    SELECT user_id, sum(side) AS echoes, sum(1 - side) AS outgoing, count(*) OVER () AS n
    FROM (SELECT user_id, 0 AS side FROM echoed UNION ALL SELECT target, 1 FROM echoed)
    GROUP BY user_id
),
scores AS (
    SELECT 0 AS step, user_id, outgoing, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, user_id, nodes.outgoing, 0.15 / n + 0.85 * (coalesce(inflow, 0)
           + sum(CASE WHEN nodes.outgoing = 0 THEN score ELSE 0 END) OVER () / n)
    FROM scores JOIN nodes USING (user_id) LEFT JOIN (
        SELECT target AS user_id, sum(score / outgoing) AS inflow
        FROM echoed JOIN scores USING (user_id) GROUP BY target) USING (user_id)
    WHERE step < 10
)
SELECT user_id, echoes::BIGINT AS echoes, score
FROM scores JOIN nodes USING (user_id) WHERE step = 10
"""
