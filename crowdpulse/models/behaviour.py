"""Per-sender behavioural features, used for bot detection and anomaly detection."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    md5,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    substring,
    unix_micros,
    when,
)

from crowdpulse.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    bucket_start,
    elapsed_micros,
)
from crowdpulse.models.fitting import fit_probability
from crowdpulse.operators.events import filter_not_null
from crowdpulse.operators.senders import compute_sender_gaps
from crowdpulse.primitives.joins import lookup_join
from crowdpulse.session import materialize

log = logging.getLogger(__name__)

# The features from `build_sender_features`, grouped by the aspect of behaviour they describe.
FEATURE_GROUPS = {
    "pace": ["volume", "typical_gap", "gap_spread", "short_gap_spread", "rapid_share"],
    "mix": ["emoji_entropy", "crowd_agreement"],
    "clock": ["clock_error", "microsecond_share", "untimed_share"],
}
FEATURES = [feature for features in FEATURE_GROUPS.values() for feature in features]

_RAPID_GAP = 50 * MILLISECOND
_SHORT_GAP = MINUTE
_MIN_STDDEV = 0.01


def _emoji_log_shares(reactions: DataFrame, emoji_minute_key: Column) -> DataFrame:
    """Compute each emoji's log share of each minute's reactions, keyed by `moment`."""
    counts = (
        reactions.groupBy(emoji_minute_key)
        .count()
        .withColumn("minute", col("moment.minute"))
    )
    totals = counts.groupBy("minute").agg(F.sum("count").alias("total"))
    log_share = F.log(col("count") / col("total")).alias("agreement")
    return counts.join(totals, "minute").select("moment", log_share)


def _mix_and_clock_features(user_reactions: DataFrame) -> DataFrame:
    minute = bucket_start("received_at", MINUTE).alias("minute")
    emoji_minute_key = struct("emoji_type", minute).alias("moment")
    row_features = {
        "crowd_agreement": col("agreement"),
        "clock_error": log1p(F.abs(elapsed_micros("event_ts", "received_at")) / SECOND),
        "microsecond_share": (unix_micros("event_ts") % MILLISECOND != 0).cast("int"),
        "untimed_share": col("event_ts").isNull().cast("int"),
    }
    emoji_count, total = col("uses"), F.sum("uses")
    return (
        lookup_join(
            user_reactions.select("*", emoji_minute_key),
            _emoji_log_shares(user_reactions, emoji_minute_key),
            "moment",
        )
        .groupBy("user_id", "emoji_type")
        .agg(
            count("*").alias("uses"),
            *(F.sum(value).alias(name) for name, value in row_features.items()),
        )
        .groupBy("user_id")
        .agg(
            total.alias("event_count"),
            F.log(total).alias("volume"),
            (F.log(total) - F.sum(emoji_count * F.log(emoji_count)) / total).alias(
                "emoji_entropy"
            ),
            *((F.sum(name) / total).alias(name) for name in row_features),
        )
    )


def _pace_features(user_reactions: DataFrame) -> DataFrame:
    gap = col("gap")
    log_gap = F.log((gap + MILLISECOND) / SECOND)
    rapid_count = count_if(gap < _RAPID_GAP) + F.sum(col("events") - 1)
    return (
        compute_sender_gaps(user_reactions)
        .groupBy("user_id")
        .agg(
            avg(log_gap).alias("typical_gap"),
            stddev_pop(log_gap).alias("gap_spread"),
            stddev_pop(when(gap < _SHORT_GAP, log_gap)).alias("short_gap_spread"),
            (rapid_count / F.sum("events")).alias("rapid_share"),
        )
    )


def build_sender_features(reactions: DataFrame) -> DataFrame:
    """Compute `event_count` and `FEATURES` per sender. No feature is derived from the id's text.

    Humans react in irregular bursts, favour a few emoji and follow the show. Bots tend to react at
    regular intervals, pick emoji uniformly and independently of the audience, and send timestamps
    with microsecond precision, which browsers cannot produce.
    """
    user_reactions = filter_not_null(reactions, "user_id")
    return (
        _mix_and_clock_features(user_reactions)
        .join(_pace_features(user_reactions), "user_id")
        .fillna(0.0, FEATURES)
    )


def score_automation(reactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict each sender's probability of being a bot, as `score`.

    A quarter of the labelled senders are held out as the `test` split, based on a hash of the id.
    The model is fitted on the `train` split only, and its ROC AUC on the test split is logged.
    """
    is_holdout = substring(md5("user_id"), 1, 1).isin("0", "1", "2", "3")
    is_unlabelled = col("is_automated").isNull()
    split = (
        when(is_unlabelled, "unlabelled").when(is_holdout, "test").otherwise("train")
    )
    senders = materialize(
        build_sender_features(reactions)
        .join(labels, "user_id", "left")
        .withColumn("split", split)
    )
    score = fit_probability(
        senders.filter(col("split") == "train"), FEATURES, "is_automated"
    )
    scored = senders.withColumn("score", score)
    test_auc = area_under_roc(scored.filter(col("split") == "test"), "is_automated")
    log.info(
        "Automated sender model: area under the ROC curve on test senders is %s",
        test_auc,
    )
    return scored.select("user_id", "split", "event_count", "score").withMetadata(
        "score", {"test_area_under_roc": test_auc}
    )


def area_under_roc(scored: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC of `score` against `label_col`, or None if either class is missing."""
    scores_and_labels = scored.select(
        "score", col(label_col).cast("double").alias("label")
    )
    if tuple(scores_and_labels.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scores_and_labels
    )


def _standardize_features(senders: DataFrame) -> dict[str, Column]:
    """Return each feature's absolute deviation from its median, in standard deviations.

    A trait shared by many senders increases the standard deviation, so only rare ones score high.
    """
    medians, stddevs = senders.agg(
        array(*(percentile_approx(name, 0.5, 2000) for name in FEATURES)),
        array(*map(stddev_pop, FEATURES)),
    ).first()
    return {
        name: F.abs(col(name) - (median or 0.0)) / max(stddev or 0.0, _MIN_STDDEV)
        for name, median, stddev in zip(FEATURES, medians, stddevs, strict=True)
    }


def score_anomalies(
    reactions: DataFrame, threshold: float = 5.0, pseudocount: int = 10
) -> DataFrame:
    """Compute unsupervised anomaly scores from each sender's pace, emoji mix and clock features.

    Each feature group is scored by its largest deviation, and `score` is the L2 norm of the three
    group scores. All are scaled by `n / (n + pseudocount)` for a sender with `n` reactions, so that
    senders with only a few unusual reactions do not rank highest. `reason` names the feature with
    the largest deviation, and `is_anomaly` is true when `score` is at least `threshold`.
    """
    senders = materialize(build_sender_features(reactions))
    shrinkage_factor = col("event_count") / (col("event_count") + pseudocount)
    group_scores = {
        f"{group}_score": greatest(*features)
        for group, features in FEATURE_GROUPS.items()
    }
    feature_scores = [
        struct(col(name).alias("by"), lit(name).alias("name")) for name in FEATURES
    ]
    return (
        senders.withColumns(
            {
                name: value * shrinkage_factor
                for name, value in _standardize_features(senders).items()
            }
        )
        .withColumns({**group_scores, "reason": greatest(*feature_scores)["name"]})
        .withColumn("score", sqrt(sum(col(name) ** 2 for name in group_scores)))
        .select("user_id", "event_count", *group_scores, "score", "reason")
        .withColumn("is_anomaly", col("score") >= threshold)
    )
