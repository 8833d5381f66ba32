"""Tests for language identification using synthetic languages."""

import random
import zlib

import numpy as np
import pytest

from crowdpulse.llm.language import (
    identify_language,
    filter_identified,
    train_language_model,
)
from crowdpulse.llm.queries import language_predictions
from tests.compare import collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    create_edge_case_documents,
    generate_text,
    stored,
    create_df,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def _generate_corpus(seed, num_docs, num_words):
    rng = random.Random(seed)
    languages = [*SYLLABLES] * num_docs
    return [
        (i, generate_text(rng, num_words, languages[i]), languages[i])
        for i in range(num_docs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_df(spark, LABELLED_SCHEMA, _generate_corpus(1, 150, 60))
    )


def test_unseen_texts_are_identified_and_accepted(spark, model):
    rows = identify_language(
        create_df(spark, LABELLED_SCHEMA, _generate_corpus(2, 90, 12)), model
    ).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in rows)


def test_unknown_script_gets_prediction_but_is_rejected(spark, model):
    rows = identify_language(
        documents(spark, ["привет как дела", "今天天气很好"]), model
    ).collect()
    assert all(
        row.lang_pred in SYLLABLES and row.rejected and row.score < 0.5 for row in rows
    )


def test_documents_with_foreign_quotations_are_not_rejected(spark):
    rng = random.Random(4)
    docs_with_quotes = [
        (doc_id, f"{text} {generate_text(rng, 20, rng.choice([*SYLLABLES]))}", language)
        for doc_id, text, language in _generate_corpus(5, 300, 80)
    ]
    docs_df = create_df(
        spark, LABELLED_SCHEMA, docs_with_quotes + _generate_corpus(6, 30, 5)
    )
    assert filter_identified(docs_df, train_language_model(docs_df)).count() == 330


def test_scores_are_calibrated_for_overlapping_languages(spark):
    rng = random.Random(3)

    def generate_mixed_text(language, num_words):
        distinctive_lang = {"north": "gr", "south": "ou"}[language]
        return " ".join(
            generate_text(rng, 1, distinctive_lang if rng.random() < 0.2 else "ka")
            for _ in range(num_words)
        )

    def create_corpus(num_docs, num_words):
        labels = ["north", "south"] * num_docs
        rows = [
            (i, generate_mixed_text(labels[i], num_words), labels[i])
            for i in range(num_docs)
        ]
        return create_df(spark, LABELLED_SCHEMA, rows)

    rows = identify_language(
        create_corpus(1_000, 4), train_language_model(create_corpus(500, 40))
    ).collect()
    is_correct = np.array([row.lang_pred == row.lang for row in rows])
    is_accepted = np.array([not row.rejected for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(
        is_correct.mean(), abs=0.06
    )
    assert (
        is_correct[is_accepted].mean() > 0.95 > 0.75 > is_correct[~is_accepted].mean()
    )


def test_handles_edge_case_rows(spark, model):
    rows = identify_language(create_edge_case_documents(spark), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        is_undetermined = (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)
        assert is_undetermined == (row.doc_id in (1, 2, 3, 4))
    identified_df = filter_identified(create_edge_case_documents(spark), model)
    assert identified_df.columns == create_edge_case_documents(spark).columns
    assert (
        collect_rows(identified_df.filter("doc_id = 8").select("score", "rejected"))
        == [("own", "own")] * 4
    )
    assert identify_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0.0, True)),
        ([(1, "kaki", None)], ("und", 0.0, True)),
        ([(1, "kaki", "ka"), (2, None, "ka")], ("ka", 1.0, False)),
    ],
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    trained_model = train_language_model(create_df(spark, LABELLED_SCHEMA, rows))
    assert (
        identify_language(documents(spark, ["tona"]), trained_model).first()[2:]
        == expected
    )


def test_accuracy_on_held_out_stored_documents(spark, data_dir):
    rows = collect_rows(language_predictions(spark, data_dir))
    true_labels = dict(stored(data_dir, "documents", "doc_id", "lang"))
    assert sorted(row[0] for row in rows) == sorted(true_labels)
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 3 == 1) for row in rows)
    assert np.mean([row[2] == true_labels[row[0]] for row in rows if row[1]]) > 0.98
    assert np.mean([row[4] for row in rows]) < 0.02
