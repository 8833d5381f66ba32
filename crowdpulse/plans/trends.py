"""Queries on emoji usage trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.operators import emojis, trends
from crowdpulse.plans.shared_sql import CLICKS_CTE
from crowdpulse.sources.tables import read_table, read_tables

_RANKED_MINUTES_CTE = """
ranked AS (
    SELECT window_start, emoji_type, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY window_start) AS total,
           row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, emoji_type) AS place
    FROM clicks WHERE emoji_type IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY window_start, emoji_type
)"""


def top_emojis_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three emojis per minute, with their share of that minute's reactions."""
    return trends.get_top_emojis(read_table(spark, data_dir, "reactions"))


TOP_EMOJIS_PER_MINUTE_SQL = f"""
WITH {CLICKS_CTE}, {_RANKED_MINUTES_CTE}
SELECT window_start, place::INTEGER AS place, emoji_type, n AS event_count, n / total AS share
FROM ranked WHERE place <= 3
"""


def leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive minutes with the same top emoji."""
    return trends.find_leader_streaks(read_table(spark, data_dir, "reactions"))


LEADER_STREAKS_SQL = f"""
WITH {CLICKS_CTE}, {_RANKED_MINUTES_CTE},
leaders AS (
    SELECT *, lag((emoji_type, window_start + INTERVAL 1 MINUTE)) OVER (ORDER BY window_start)
              IS DISTINCT FROM (emoji_type, window_start) AS opens
    FROM ranked WHERE place = 1
),
streaks AS (
    SELECT *, max(window_start) FILTER (opens) OVER (ORDER BY window_start) AS streak_start
    FROM leaders
)
SELECT streak_start, emoji_type, count(*) AS minute_count,
       sum(n)::BIGINT AS leader_count, sum(total)::BIGINT AS total_count
FROM streaks GROUP BY ALL
"""


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense minute series per palette emoji with change, moving average and running total."""
    return trends.build_minute_series(
        *read_tables(spark, data_dir, "reactions", "emoji_palette")
    )


MINUTE_SERIES_SQL = f"""
WITH {CLICKS_CTE},
minutes AS (
    SELECT hour_start + to_minutes(unnest(range(60))) AS window_start
    FROM (SELECT DISTINCT date_trunc('hour', event_ts) AS hour_start
          FROM clicks WHERE event_ts IS NOT NULL)
),
counts AS (SELECT emoji_type AS emoji, window_start AS past, count(*) AS n FROM clicks GROUP BY ALL)
SELECT emoji_type, window_start,
       coalesce(sum(n) FILTER (past = window_start), 0)::BIGINT AS event_count,
       event_count - coalesce(sum(n) FILTER (past = window_start - INTERVAL 1 MINUTE), 0)::BIGINT
           AS count_change,
       coalesce(sum(n) FILTER (past > window_start - INTERVAL 5 MINUTE), 0) / 5 AS moving_average,
       coalesce(sum(n), 0)::BIGINT AS running_count
FROM minutes JOIN emoji_palette ON true
     LEFT JOIN counts ON emoji = emoji_type AND past <= window_start
GROUP BY emoji_type, window_start
"""


def trending_emojis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ten-second buckets in which an emoji spikes above its trailing baseline."""
    return trends.detect_trending_emojis(read_table(spark, data_dir, "reactions"))


TRENDING_EMOJIS_SQL = f"""
WITH {CLICKS_CTE},
buckets AS (
    SELECT emoji_type, time_bucket(INTERVAL 10 SECOND, event_ts) AS bucket_start,
           count(*) AS event_count
    FROM clicks WHERE emoji_type IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(sum(event_count) OVER (
           PARTITION BY emoji_type ORDER BY bucket_start
           RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 10 SECOND PRECEDING), 0)::BIGINT
           AS prior_count,
       30 * event_count / nullif(prior_count, 0) AS lift
FROM buckets QUALIFY event_count >= 20 AND 30 * event_count >= 4 * prior_count
"""


def highlight_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the periods of highest reaction volume, with the peak and top emoji of each."""
    return trends.detect_highlights(read_table(spark, data_dir, "reactions"))


HIGHLIGHT_MOMENTS_SQL = f"""
WITH {CLICKS_CTE},
seconds AS (
    SELECT date_trunc('second', event_ts) AS tick, count(*) AS n
    FROM clicks WHERE event_ts IS NOT NULL GROUP BY ALL
),
busy AS (
    SELECT *, coalesce(lag(tick) OVER (ORDER BY tick) < tick - INTERVAL 5 SECOND, true) AS opens
    FROM seconds WHERE n >= (SELECT list_sort(list(n))[(98 * count(*) + 99) // 100] FROM seconds)
),
moments AS (
    SELECT moment_start, max(tick) + INTERVAL 1 SECOND AS moment_end,
           first(tick ORDER BY n DESC, tick) AS peak_second, max(n) AS peak_count
    FROM (SELECT *, max(tick) FILTER (opens) OVER (ORDER BY tick) AS moment_start FROM busy)
    GROUP BY moment_start
),
mixes AS (
    SELECT moments.*, emoji_type, count(*) AS n
    FROM moments JOIN clicks ON event_ts >= moment_start AND event_ts < moment_end GROUP BY ALL
)
SELECT moment_start, moment_end, sum(n)::BIGINT AS event_count, peak_second, peak_count,
       first(emoji_type ORDER BY n DESC, emoji_type) FILTER (emoji_type IS NOT NULL) AS top_emoji
FROM mixes GROUP BY ALL
"""


def thinned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of one reaction per thousand for each emoji and minute."""
    return trends.sample_reactions(read_table(spark, data_dir, "reactions"))


def emoji_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute emoji-to-emoji transition counts and probabilities within user sessions."""
    return emojis.transitions(read_table(spark, data_dir, "reactions"))


EMOJI_TRANSITIONS_SQL = f"""
WITH {CLICKS_CTE},
steps AS (
    SELECT lag(emoji_type) OVER own AS from_emoji, emoji_type AS to_emoji
    FROM clicks WHERE user_id IS NOT NULL AND emoji_type IS NOT NULL AND event_ts IS NOT NULL
    WINDOW own AS (PARTITION BY user_id ORDER BY event_ts, emoji_type)
    QUALIFY lag(event_ts) OVER own >= event_ts - INTERVAL 20 SECOND
)
SELECT from_emoji, to_emoji, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_emoji) AS probability
FROM steps GROUP BY from_emoji, to_emoji
"""


def emoji_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the user overlap between emoji pairs with Jaccard similarity and lift."""
    return emojis.compute_affinity(read_table(spark, data_dir, "reactions"))


EMOJI_AFFINITY_SQL = """
WITH used AS (
    SELECT user_id, emoji_type, count(*) OVER (PARTITION BY emoji_type) AS audience
    FROM reactions WHERE user_id IS NOT NULL AND emoji_type IS NOT NULL
    GROUP BY user_id, emoji_type
)
SELECT a.emoji_type AS emoji_a, b.emoji_type AS emoji_b, count(*) AS shared_users,
       count(*) / (a.audience + b.audience - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT user_id) FROM used) / (a.audience * b.audience) AS lift
FROM used a JOIN used b ON a.user_id = b.user_id AND a.emoji_type < b.emoji_type
GROUP BY a.emoji_type, b.emoji_type, a.audience, b.audience
"""


def off_palette_emojis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emoji values outside the palette and match variants to their palette emoji."""
    return emojis.find_off_palette_emojis(
        *read_tables(spark, data_dir, "reactions", "emoji_palette")
    )


OFF_PALETTE_EMOJIS_SQL = r"""
SELECT emoji_type, count(*) AS event_count, count(DISTINCT user_id) AS senders,
       length(emoji_type)::INTEGER AS code_points,
       (SELECT min(p.emoji_type) FROM emoji_palette p
        WHERE regexp_replace(p.emoji_type, '[ \x{FE0E}\x{FE0F}\x{1F3FB}-\x{1F3FF}]', '', 'g')
            = regexp_replace(r.emoji_type, '[ \x{FE0E}\x{FE0F}\x{1F3FB}-\x{1F3FF}]', '', 'g'))
           AS palette_match
FROM reactions r ANTI JOIN emoji_palette USING (emoji_type)
WHERE emoji_type IS NOT NULL GROUP BY emoji_type
"""
