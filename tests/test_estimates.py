"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import duckdb
import pytest

from crowdpulse.plans import estimates
from crowdpulse.plans.shared_sql import CLICKS_CTE
from crowdpulse.sources.tables import get_table_path
from tests.compare import collect_rows, fetch_sql_rows
from tests.tables import write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write more distinct senders and delays than any sketch holds, with some events dated year 1."""
    data_dir = write_tables(tmp_path_factory.mktemp("crowded"))
    reactions_sql = """
        SELECT CASE WHEN n % 50 = 0 THEN ''
                    WHEN n % 2 = 0 THEN 'fan' || hash(n) % (1 + hash(-n) % 150)
                    ELSE 'user' || hash(n) % 150000 END AS user_id,
               CASE WHEN n % 7 > 0 THEN '👍' END AS emoji_type,
               CASE WHEN n % 40 = 0 THEN TIMESTAMPTZ '0001-01-01 00:00:00Z'
                    ELSE to_timestamp(1741030200 + n % 3 * 86400 - n % 100) END AS event_ts,
               make_timestamptz((1741030200 + n % 3 * 86400) * 1000000 + 7 * n) AS received_at
        FROM range(400000) numbers(n)
    """
    duckdb.connect().execute(
        f"COPY ({reactions_sql}) TO '{get_table_path(data_dir, 'reactions')}'"
    )
    return data_dir


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _query_exact_results(data_dir, select_sql):
    return fetch_sql_rows(data_dir, f"WITH {CLICKS_CTE} {select_sql}")


def test_approx_reach_is_within_error_bounds(spark, folder):
    exact_sql = """
        SELECT grain, CASE WHEN grain <> 'total' THEN date_trunc(grain, event_ts) END, emoji_type,
               count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['minute', 'hour', 'day', 'total']) AS grain FROM clicks)
        WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
    """
    expected = {row[:4]: row[4] for row in _query_exact_results(folder, exact_sql)}
    estimated = {
        row[:4]: row[4] for row in collect_rows(estimates.approx_reach(spark, folder))
    }
    assert estimated == pytest.approx(expected, rel=0.03)


def test_approx_delay_quantiles_are_within_error_bounds(spark, folder):
    exact_sql = """
        SELECT date_trunc('hour', received_at),
               list_sort(list(epoch_us(received_at) - epoch_us(event_ts)))
        FROM clicks WHERE event_ts IS NOT NULL GROUP BY ALL
    """
    delays = dict(_query_exact_results(folder, exact_sql))
    rows = sorted(collect_rows(estimates.approx_delay_quantiles(spark, folder)))
    assert [row[:2] for row in rows] == [
        (h, p) for h in sorted(delays) for p in (1, 50, 90, 95, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for hour, percentile, count, delay in rows:
        min_rank = bisect_left(delays[hour], delay) + 1
        max_rank = bisect_right(delays[hour], delay)
        assert count == len(delays[hour]) and min_rank <= max_rank
        assert (
            min_rank - count / 500 - 1
            <= count * percentile / 100
            <= max_rank + count / 500 + 1
        )


def test_approx_heavy_senders_are_within_error_bounds(spark, folder):
    exact_sql = """
        SELECT date_trunc('hour', received_at) AS hour_start, user_id, count(*),
               (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT
        FROM clicks WHERE user_id IS NOT NULL GROUP BY hour_start, user_id
    """
    exact_counts = {row[:2]: row[2:] for row in _query_exact_results(folder, exact_sql)}
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_heavy_senders(spark, folder))
    }
    assert {
        key
        for key, (sender_count, total) in exact_counts.items()
        if sender_count * 200 >= total
    } <= estimated.keys()
    for key, (estimate, hour_count) in estimated.items():
        sender_count, total = exact_counts[key]
        assert (
            hour_count == total
            and sender_count * 250 >= total
            and abs(estimate - sender_count) <= total / 1000
        )


def test_approx_audience_overlap_is_within_error_bounds(spark, folder):
    exact_sql = """
        SELECT received_at::DATE, list(user_id) FROM clicks WHERE user_id IS NOT NULL GROUP BY ALL
    """
    audiences = {
        day: set(users) for day, users in _query_exact_results(folder, exact_sql)
    }
    rows = sorted(collect_rows(estimates.approx_audience_overlap(spark, folder)))
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for day_a, day_b, approx_union, approx_intersection in rows:
        exact_union = len(audiences[day_a] | audiences[day_b])
        assert 0 <= approx_intersection <= approx_union
        assert approx_union == pytest.approx(exact_union, rel=0.03)
        assert approx_intersection == pytest.approx(
            len(audiences[day_a] & audiences[day_b]), abs=0.03 * exact_union
        )
