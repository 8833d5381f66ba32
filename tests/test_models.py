"""Test the models on holdout data, which must not leak into training."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, unix_micros

from crowdpulse.functions.times import MINUTE, bucket_start
from crowdpulse.models import behaviour, volume
from crowdpulse.models.holdout import split_latest_day
from crowdpulse.plans.shared_sql import CLICKS_CTE
from crowdpulse.sources.tables import read_tables
from tests.compare import assert_rows, collect_rows
from tests.tables import PALETTE, at, create_table_df, write_tables

DATED_CLICKS_CTE = f"""
WITH {CLICKS_CTE},
dated AS (SELECT *, received_at::DATE = max(received_at::DATE) OVER () AS is_latest FROM clicks)
"""


def _to_pandas(df):
    return df.toArrow().to_pandas()


def _compute_roc_auc(labels, scores):
    ranks = scores.rank()[labels]
    num_positives = labels.sum()
    return (ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def _create_palette_df(spark):
    return create_table_df(
        spark, "emoji_palette", [(emoji, "a button") for emoji in PALETTE]
    )


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write five days of data: single-emoji returning users, one-time visitors, bots and dirty rows."""
    rng = random.Random(13)
    rows = []
    for day in range(5):
        start = 86_400 * day - 3_600
        for user_index in range(30):
            for user in (f"regular{user_index}", f"visitor{day}-{user_index}"):
                timestamps = [at(start + rng.randrange(600)) for _ in range(8)]
                rows += [(user, PALETTE[user_index % 3], ts, ts) for ts in timestamps]
            timestamps = [at(start + user_index + 30.000001 * i) for i in range(19)]
            rows += [
                (f"program{user_index}", rng.choice(PALETTE), ts, ts)
                for ts in timestamps
            ]
        rows += [(None, None, None, at(start)), ("", "", at(-1.7e9), at(start))] * 2
        rows += [(None, "🔥", None, at(start + 250))] * 500
    labels = [
        (f"{sender_type}{n}", sender_type == "program")
        for sender_type in ("regular", "program")
        for n in range(30)
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        reactions=rows,
        sender_labels=[*labels, ("never seen", True)],
        emoji_palette=[(emoji, "a button") for emoji in PALETTE],
    )


def test_holdout_labels_do_not_leak_into_scores(spark, data_dir):
    reactions, labels = read_tables(spark, data_dir, "reactions", "sender_labels")
    flipped_labels = labels.withColumn(
        "is_automated", col("is_automated") != (md5("user_id") < "4")
    )
    baseline_scores, flipped_scores = (
        dict(
            collect_rows(
                behaviour.score_automation(reactions, labels_df).select(
                    "user_id", "score"
                )
            )
        )
        for labels_df in (labels, flipped_labels)
    )
    assert baseline_scores == pytest.approx(flipped_scores, abs=1e-6)


def test_injected_anomalies_are_flagged_with_expected_reason(spark, data_dir):
    (reactions,) = read_tables(spark, data_dir, "reactions")
    offsets = [n * n % 977 for n in range(400)]
    injected_rows = [
        ("flood", PALETTE[n % 3], at(n / 500), at(n / 500)) for n in range(400)
    ]
    injected_rows += [
        ("time-traveller", PALETTE[n % 3], at(n - 3e8), at(n)) for n in set(offsets)
    ]
    scores = _to_pandas(
        behaviour.score_anomalies(
            reactions.union(create_table_df(spark, "reactions", injected_rows))
        )
    )
    scores = scores.set_index("user_id")
    top_component = scores[["pace_score", "mix_score", "clock_score"]].idxmax(axis=1)
    assert scores.is_anomaly["flood"] and top_component["flood"] == "pace_score"
    assert (
        scores.is_anomaly["time-traveller"]
        and scores.reason["time-traveller"] == "clock_error"
    )
    assert scores.is_anomaly.mean() < 0.05


def test_forecast_has_no_leakage_from_current_or_future_minutes(spark, data_dir):
    reactions, palette = read_tables(spark, data_dir, "reactions", "emoji_palette")
    history, latest_day = split_latest_day(reactions)
    minute = unix_micros(bucket_start("received_at", MINUTE))
    cutoff = latest_day.agg(F.min(minute)).first()[0] + 30 * MINUTE
    baseline_forecast, perturbed_forecast = (
        volume.forecast_volume(history, holdout_df, palette)
        .where(unix_micros("minute_start") <= cutoff)
        .drop("actual")
        for holdout_df in (
            latest_day,
            latest_day.union(latest_day.where(minute >= cutoff)),
        )
    )
    assert_rows(baseline_forecast, collect_rows(perturbed_forecast))
