"""Toxicity scoring with a bag-of-subwords model that handles misspelt and obfuscated abuse."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crowdpulse.llm.batches import map_shards
from crowdpulse.llm.classifier import (
    Classifier,
    fit_classifier,
    collect_balanced_sample,
    softmax,
)
from crowdpulse.llm.columns import with_struct_fields
from crowdpulse.llm.subwords import SubwordHasher
from crowdpulse.llm.text import ALPHANUMERIC_WORD, sanitize_text

SUBWORDS = SubwordHasher(ALPHANUMERIC_WORD, shortest=3, longest=6, padding=400)

# Prior pseudocounts for the non-toxic and toxic classes.
_PRIOR_PSEUDOCOUNTS = np.array([0.9, 0.1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 24 * 2**20,
    hasher: SubwordHasher = SUBWORDS,
) -> Classifier:
    """Fit a model to `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic` as 0 or 1).

    Training uses a balanced sample capped at `max_rows` texts and `max_bytes`. The bias is then
    corrected to match the class prior of the full label set. Null or invalid labels, and labels
    with no matching document, are ignored. Without labels, every text scores 0.1.
    """
    int_labels = labels.select("doc_id", col("toxic").try_cast("int").alias("label"))
    sample = collect_balanced_sample(
        docs, int_labels.filter(col("label").isin(0, 1)), max_rows, max_bytes
    )
    classes = np.array(sample.classes, int)
    model = fit_classifier(hasher, sample.texts, classes[sample.labels], class_count=2)
    label_counts = np.bincount(classes, sample.class_rows, 2) + _PRIOR_PSEUDOCOUNTS
    sample_counts = (
        np.bincount(classes[sample.labels], minlength=2) + _PRIOR_PSEUDOCOUNTS.mean()
    )
    return replace(model, bias=model.bias + np.log(label_counts / sample_counts))


def score_toxicity(
    docs: DataFrame, model: Classifier, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and `predicted` (0 or 1).

    Rows are scored independently, without a shuffle, and none are dropped. Null or empty text gets
    the baseline score of a text with no features. Existing columns with these names are replaced.
    """

    def score_shards(shards: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in shards:
            scores = softmax(model.logits(texts))[:, 1]
            yield scores, (scores >= threshold).astype(np.int32)

    return with_struct_fields(
        docs,
        map_shards(sanitize_text("text"), "score double, predicted int", score_shards),
    )
