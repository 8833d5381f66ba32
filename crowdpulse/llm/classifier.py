"""A text classifier that feeds the mean of hashed subword embeddings to a linear softmax layer.

Implements Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Spark collects a
bounded sample of labelled texts, NumPy fits the model on the driver, and tasks score the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from crowdpulse.llm.subwords import SubwordHasher
from crowdpulse.llm.text import sanitize_text
from crowdpulse.session import materialize

MAX_CLASSES = 1000

# Below this G statistic, a subword's class distribution is indistinguishable from chance.
_CHANCE_ASSOCIATION = 5.0
# The learning rates differ widely because a subword's weight in its text's mean is 1/1000 or less.
_EMBEDDING_LEARNING_RATE = 20_000.0
_OUTPUT_LEARNING_RATE = 0.01
_BIAS_LEARNING_RATE = 0.1
_MAX_LOGIT_STEP = 10.0


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated texts, `labels` that index `classes`, and per-class row counts before sampling."""

    texts: pa.Array
    labels: np.ndarray
    classes: list
    class_rows: np.ndarray


def collect_balanced_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Collect up to `max_rows` distinct whole texts within `max_bytes`, as class-balanced as possible.

    `labels` has `doc_id` and `label`; rows with a null are ignored. Texts larger than an eighth of
    `max_bytes` are skipped. Sampling is deterministic because it uses a hash of the id, and only
    the sampled ids are broadcast, so the corpus is not shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = dict(labels.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"A classifier may have at most {MAX_CLASSES} classes.")
    if not class_counts:
        return TrainingSample(
            pa.array([], pa.string()), np.zeros(0, int), [], np.zeros(0)
        )

    count_map = create_map(
        *(lit(part) for entry in class_counts.items() for part in entry)
    )
    # Approximate each row's random rank within its class, so rare classes are exhausted first.
    rank = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40 * count_map[col("label")]
    ranked_labels = labels.withColumn("place", rank).filter(
        col("place") <= 2 * max_rows
    )
    sampled_labels = (
        ranked_labels.distinct().orderBy("place", "doc_id", "label").limit(max_rows)
    )
    candidates = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("label", sanitize_text("text").alias("text"))
        .agg(F.min("place").alias("place"))
        .withColumns({"tie": xxhash64("label", "text"), "size": octet_length("text")})
        .filter(col("size") <= max_bytes // 8)
    )

    within_budget, remaining_bytes = lit(False), max_bytes
    size_rows = (
        candidates.select("place", "tie", "size").orderBy("place", "tie").take(max_rows)
    )
    if selected_rows := [
        row for row in size_rows if (remaining_bytes := remaining_bytes - row.size) >= 0
    ]:
        rank, tiebreaker, _ = selected_rows[-1]
        within_budget = (col("place") < rank) | (col("place") == rank) & (
            col("tie") <= tiebreaker
        )
    table = (
        candidates.filter(within_budget)
        .toArrow()
        .sort_by([("place", "ascending"), ("tie", "ascending")])
    )
    label_values = table["label"].to_pylist()
    classes = sorted(set(label_values))
    label_indices = np.array([classes.index(label) for label in label_values], int)
    class_totals = np.array([class_counts[label] for label in classes])
    return TrainingSample(
        table["text"].combine_chunks(), label_indices, classes, class_totals
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Classifier:
    """A fitted model. `embeddings[i]` is the vector for bucket `buckets[i]`; all others are zero."""

    subwords: SubwordHasher
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return a shard's logits, with one row per text and one column per class."""
        bucket_index = _build_bucket_index(self.subwords, self.buckets)
        # The output layer is linear, so applying it before averaging is equivalent and cheaper.
        vectors = np.vstack([self.embeddings @ self.output, np.zeros(len(self.bias))])
        return self.subwords.averages(texts, bucket_index, vectors) + self.bias


def _build_bucket_index(hasher: SubwordHasher, buckets: np.ndarray) -> np.ndarray:
    bucket_index = np.full(hasher.bucket_count, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _step_sizes(
    hasher: SubwordHasher, texts: pa.Array, labels: np.ndarray
) -> np.ndarray:
    """Compute each bucket's step size, from 0 to 1, based on its class association per occurrence.

    With uniform step sizes, the model would overfit the thousands of subwords that occur in only
    one or two texts before learning the few that generalise.
    """
    occurrences, log_likelihood = np.zeros((2, hasher.bucket_count))
    for label in np.unique(labels):
        class_occurrences = np.zeros(hasher.bucket_count)
        for bag in hasher.bags(texts.filter(labels == label)):
            class_occurrences[bag.buckets] += 1
        log_likelihood += _log_likelihoods(class_occurrences)
        occurrences += class_occurrences
    g_statistic = 2 * (log_likelihood - _log_likelihoods(occurrences))
    # Nothing is significant in a tiny sample, so lower the threshold to keep the strongest features.
    threshold = min(_CHANCE_ASSOCIATION, g_statistic.max() / 4)
    steps = (g_statistic - threshold).clip(0) / (occurrences + 2)
    return steps / (steps.max() or 1)


def _log_likelihoods(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(counts.clip(1) / max(counts.sum(), 1))


def fit_classifier(
    hasher: SubwordHasher,
    texts: pa.Array,
    labels: np.ndarray,
    class_count: int,
    learn_bias: bool = True,
    dimensions: int = 16,
    epochs: int = 10,
    seed: int = 0,
) -> Classifier:
    """Train embeddings and output layer together by stochastic gradient descent on cross-entropy.

    The learning rate decays linearly over the epochs, and steps are clipped to avoid overshooting.
    """
    step_sizes = _step_sizes(hasher, texts, labels).astype(np.float32)
    buckets = np.flatnonzero(step_sizes)
    bucket_index = _build_bucket_index(hasher, buckets)
    step_sizes = step_sizes[buckets]
    examples = []
    for bag in hasher.bags(texts):
        rows = bucket_index[bag.buckets]
        examples.append((rows[rows >= 0], bag.shares[rows >= 0]))

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((len(buckets), dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, class_count)).astype(
        np.float32
    )
    bias = np.zeros(class_count, np.float32)
    for epoch in range(epochs):
        decay = 1 - epoch / epochs
        for example_index in rng.permutation(len(examples)):
            rows, weights = examples[example_index]
            vectors = embeddings[rows]
            mean = weights @ vectors
            error = softmax(mean @ output + bias)
            error[labels[example_index]] -= 1

            steps = decay * _EMBEDDING_LEARNING_RATE * step_sizes[rows] * weights
            steps /= max(1, 2 * (steps @ weights) / _MAX_LOGIT_STEP)
            embeddings[rows] = vectors - np.outer(steps, output @ error)
            output -= (
                decay
                * _OUTPUT_LEARNING_RATE
                * np.outer(mean, error)
                / (1 + mean @ mean)
            )
            if learn_bias:
                bias -= decay * _BIAS_LEARNING_RATE * error
    return Classifier(hasher, buckets, embeddings, output, bias)
