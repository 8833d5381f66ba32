"""Test the corpus pipeline with injected cases. The secret key and all texts are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from crowdpulse.llm.tokens import tokenizer_file
from crowdpulse.sources.tables import get_table_path
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    generate_text,
    create_df,
    with_conflicting_columns,
)

RNG = random.Random(5)
QUESTION = generate_text(RNG, 30)
BOOK = generate_text(RNG, 5_000)
NOTE = generate_text(RNG, 50)
CLEAN_DOCS = {
    100 + n: (generate_text(RNG, 80, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 20)
}
INJECTED_DOCS = {
    200: (BOOK, "ka"),
    201: (BOOK, "ka"),
    202: (f"{BOOK} kaki", "ka"),
    203: (f"{generate_text(RNG, 50)} {QUESTION}", "ka"),
    204: (f"{BOOK[:9_000]} [{QUESTION.rstrip('.,')}]", "ka"),
    205: (f"{NOTE} token=Zq8vLm2xP7kQw9", "ka"),
    206: ("неизвестный язык", None),
}


def _store(spark, base_dir, rows):
    with_conflicting_columns(create_df(spark, "documents", rows)).write.parquet(
        get_table_path(base_dir, "documents")
    )
    create_df(spark, "benchmark", [(1, QUESTION)]).write.parquet(
        get_table_path(base_dir, "benchmark")
    )
    return str(base_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the stages in order and return the input DataFrame followed by each stage's output."""
    rows = [
        (doc_id, text, lang, "web", len(text))
        for doc_id, (text, lang) in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    base_dir = _store(spark, tmp_path_factory.mktemp("corpus"), rows + EDGE_CASE_ROWS)
    results = [spark.read.parquet(get_table_path(base_dir, "documents"))]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], base_dir).write.parquet(f"{base_dir}/{name}")
        results.append(spark.read.parquet(f"{base_dir}/{name}"))
    return results


def test_stages_drop_expected_documents_and_preserve_schema(outputs):
    ids_by_stage = [
        {row.doc_id for row in df.select("doc_id").collect()} - {5, 7} for df in outputs
    ]
    dropped_ids = [
        before - after
        for before, after in zip(ids_by_stage, ids_by_stage[1:], strict=False)
    ]
    assert dropped_ids == [{1, 2, 3, 4, 206}, {201, 202}, {203}, set(), set()]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    assert outputs[-2].filter("n_chars <> length(text)").isEmpty()


def test_sequences_decode_to_cleaned_texts(outputs):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    tokens_by_doc = defaultdict(list)
    for row in outputs[-1].filter("doc_id >= 100").orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    expected = {doc_id: text for doc_id, (text, _) in CLEAN_DOCS.items()}
    expected |= {200: BOOK, 204: f"{BOOK[:9_000]} []", 205: f"{NOTE} token=[SECRET]"}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, _store(spark, tmp_path, []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
