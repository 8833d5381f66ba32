"""Language identification using hashed subwords, with calibrated low-confidence rejection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crowdpulse.llm.batches import SHARD_BYTES, map_shards, iter_shards
from crowdpulse.llm.classifier import (
    Classifier,
    fit_classifier,
    collect_balanced_sample,
    softmax,
)
from crowdpulse.llm.columns import nest_row_with_text, with_struct_fields
from crowdpulse.llm.subwords import SubwordHasher
from crowdpulse.llm.text import sanitize_text

UNDETERMINED = "und"

# Digits and ASCII punctuation carry little language signal, so treat them as word separators.
SUBWORDS = SubwordHasher(r"[^\x00-\x60\x7B-\x7F]+", shortest=1, longest=4, padding=200)

_CALIBRATION_STRIDE = 5
_MIN_MARGIN_OVER_CHANCE = 0.1
_NUM_EXCERPTS = 2
_EXCERPT_WORDS = (1, 2, 4, 8, 16)
_TEMPERATURES = np.geomspace(1 / 8, 8, 49)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with its calibration temperature and minimum accepted score."""

    languages: list[str]
    classifier: Classifier
    temperature: float
    threshold: float


def train_language_model(
    docs: DataFrame,
    max_error: float = 0.05,
    max_rows: int = 4000,
    max_bytes: int = 8 * 2**20,
    subwords: SubwordHasher = SUBWORDS,
) -> LanguageModel:
    """Fit a model to `docs` (`doc_id`, `text`, `lang`), ignoring rows with no ID or language.

    Training uses a balanced sample capped at `max_rows` texts and `max_bytes`. A fifth of each
    language is held out to fit the temperature and to find the lowest score threshold that keeps
    the error rate on accepted documents within `max_error`. Regardless of calibration, a
    prediction is rejected if its probability is below 0.5 or barely above chance.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = collect_balanced_sample(docs, labels, max_rows, max_bytes)
    languages = sample.classes or [UNDETERMINED]
    is_holdout = np.zeros(len(sample.labels), bool)
    for label in range(len(languages)):
        class_indices = np.flatnonzero(sample.labels == label)
        is_holdout[class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True

    texts, targets = _augment_with_excerpts(
        sample.texts.filter(~is_holdout), sample.labels[~is_holdout]
    )
    # With no bias term, a text of unseen subwords gets uniform probabilities and is rejected.
    classifier = fit_classifier(
        subwords, texts, targets, len(languages), learn_bias=False, epochs=5
    )

    temperature = 1.0
    threshold = float(np.clip(1 / len(languages) + _MIN_MARGIN_OVER_CHANCE, 0.5, 1))
    if is_holdout.any():
        texts, targets = _augment_with_excerpts(
            sample.texts.filter(is_holdout), sample.labels[is_holdout]
        )
        logits = np.vstack(
            [classifier.logits(shard) for shard in iter_shards(texts, SHARD_BYTES)]
        )
        temperature = _fit_temperature(logits, targets)
        full_rows = slice(None, None, 1 + _NUM_EXCERPTS)
        min_score = _find_score_threshold(
            logits[full_rows] / temperature, targets[full_rows], max_error
        )
        threshold = max(threshold, min_score)
    return LanguageModel(languages, classifier, temperature, threshold)


def _augment_with_excerpts(
    texts: pa.Array, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each full text followed by short random excerpts, with matching labels.

    Long texts alone are too easy to classify for the model to learn uncertainty.
    """
    rng, examples = np.random.default_rng(0), []
    for text in texts.to_pylist():
        words = text.split()
        examples.append(text)
        for size in rng.choice(_EXCERPT_WORDS, _NUM_EXCERPTS):
            start = rng.integers(max(len(words) - size, 0) + 1)
            examples.append(" ".join(words[start : start + size]))
    return pa.array(examples, pa.string()), np.repeat(labels, 1 + _NUM_EXCERPTS)


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    def loss(temperature: float) -> float:
        target_probs = softmax(logits / temperature)[np.arange(len(targets)), targets]
        # The regularization term prevents overconfidence on a small holdout with no errors.
        return -np.log(target_probs.clip(1e-9)).sum() + np.log(temperature) ** 2

    return float(min(_TEMPERATURES, key=loss))


def _find_score_threshold(
    logits: np.ndarray, targets: np.ndarray, max_error: float
) -> float:
    """Return the lowest threshold meeting `max_error`, or 0 if none is needed or none exists."""
    scores = softmax(logits).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    errors = np.cumsum((logits.argmax(axis=1) != targets)[order])
    within_limit = errors <= max_error * np.arange(1, len(order) + 1)
    if within_limit[-1] or not within_limit.any():
        return 0.0
    # Label noise causes errors at any score, so cap the threshold to accept confident predictions.
    return float(min(scores[order][within_limit][-1], 1 - max_error))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected` for the full `text`.

    Texts that are null or contain no letters are labelled `und` with score 0 and rejected, as are
    all texts if the model has no trained languages. Other texts get their most likely language
    even if rejected. Preserves all rows, requires no shuffle, and overwrites existing columns with
    the same names.
    """
    languages = np.array([*model.languages, UNDETERMINED], object)

    def predict(text_shards: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in text_shards:
            probs = softmax(model.classifier.logits(texts) / model.temperature)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
            language = languages[np.where(has_letter, probs.argmax(axis=1), -1)]
            score = np.where(language != UNDETERMINED, probs.max(axis=1), 0.0)
            yield language, score, score < model.threshold

    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(docs, map_shards(sanitize_text("text"), schema, predict))


def filter_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows accepted by `identify_language`, with their columns unchanged."""
    identified = identify_language(nest_row_with_text(docs), model)
    return identified.filter(~col("rejected")).select("row.*")
