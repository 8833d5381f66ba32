"""Test toxicity scoring. The insults and their misspellings are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from crowdpulse.llm.classifier import collect_balanced_sample
from crowdpulse.llm.queries import toxicity_scores
from crowdpulse.llm.toxicity import SUBWORDS, score_toxicity, train_toxicity
from tests.compare import collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    generate_text,
    stored,
    create_df,
)

INSULTS = ["blockhead", "dunderhead", "nincompoop", "worthless"]


def _generate_toxic_text(rng, insults):
    return " ".join(f"{generate_text(rng, 25)} {rng.choice(insults)}" for _ in range(3))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        _generate_toxic_text(rng, INSULTS) if n % 5 == 0 else generate_text(rng, 80)
        for n in range(300)
    ]
    labels = [(n, None, int(n % 5 == 0)) for n in range(300)]
    labels += [labels[0], (None, 1, 1), (1, 1, None), (2, 1, 7), (999, 1, 1)]
    return train_toxicity(documents(spark, texts), create_df(spark, "labels", labels))


def test_detects_unseen_misspellings(spark, model):
    rng = random.Random(2)
    misspellings = ["bl0ckhead", "DUNDERHEEAD", "nincompooop", "worthles"]
    texts = [_generate_toxic_text(rng, [word]) for word in misspellings] + [
        generate_text(rng, 80) for _ in range(20)
    ]
    scored_df = score_toxicity(documents(spark, texts), model).orderBy("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [1] * 4 + [0] * 20


def test_long_text_score_is_independent_of_toxic_content_position(spark, model):
    benign_text = generate_text(random.Random(3), 20_000)
    toxic_text = " ".join(INSULTS * 200)
    scored_df = score_toxicity(
        documents(
            spark, [f"{benign_text} {toxic_text}", f"{toxic_text} {benign_text}"]
        ),
        model,
    )
    first_score, second_score = (row.score for row in scored_df.collect())
    assert first_score == pytest.approx(second_score) and first_score > 0.5


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    scored_rows = score_toxicity(create_edge_case_documents(spark), model).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0 < row.score < 0.3 and row.predicted == 0 for row in scored_rows)
    assert (
        {row["_record"] for row in scored_rows}
        == {row["a.b"] for row in scored_rows}
        == {"own"}
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_scores_default_to_prior_without_labels(spark):
    docs_df = documents(spark, ["anything", None])
    untrained_model = train_toxicity(docs_df, create_df(spark, "labels", []))
    scores = [row.score for row in score_toxicity(docs_df, untrained_model).collect()]
    assert scores == pytest.approx([0.1, 0.1])


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [f"text number {n:04}" for n in range(2_000)] + ["long " * 999]
    )
    labels_df = create_df(
        spark, "doc_id long, label int", [(n, int(n % 20 == 0)) for n in range(2_001)]
    )
    row_limited = collect_balanced_sample(
        docs_df, labels_df, max_rows=100, max_bytes=10_000
    )
    byte_limited = collect_balanced_sample(
        docs_df.repartition(5), labels_df, max_rows=100, max_bytes=800
    )
    assert 99 <= len(row_limited.texts) <= 100 and 35 < row_limited.labels.sum() < 65
    assert row_limited.class_rows.tolist() == [1_900, 101]
    assert byte_limited.texts == row_limited.texts[:50]


def test_scoring_and_training_use_same_subword_features():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    embeddings = np.random.default_rng(0).normal(size=(SUBWORDS.bucket_count, 2))
    scoring_means = SUBWORDS.averages(
        texts, np.arange(SUBWORDS.bucket_count), embeddings
    )
    training_means = [
        bag.shares @ embeddings[bag.buckets] for bag in SUBWORDS.bags(texts)
    ]
    assert scoring_means == pytest.approx(np.array(training_means), abs=1e-6)
    # Expected character n-grams: <éa, éab, ab>, <éab, éab> and <éab>
    assert len(next(SUBWORDS.bags(pa.array(["Éab éAB!"]))).buckets) == 6


def test_accuracy_on_held_out_stored_documents(spark, data_dir):
    rows = collect_rows(toxicity_scores(spark, data_dir))
    labels = dict(stored(data_dir, "labels", "doc_id", "toxic"))
    assert sorted(row[:1] for row in rows) == sorted(
        stored(data_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert predicted == (score >= 0.3)
    holdout_results = [
        (labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels
    ]
    assert np.mean([predicted for toxic, predicted in holdout_results if toxic]) > 0.5
    assert (
        np.mean([predicted for toxic, predicted in holdout_results if not toxic]) < 0.05
    )
