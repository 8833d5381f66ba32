"""Tests for the FM-index and benchmark decontamination against brute-force search."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdpulse.llm.decontamination import decontaminate, find_contamination
from crowdpulse.llm.fm_index import FMIndex, build_suffix_array
from crowdpulse.llm.queries import benchmark_overlap
from tests.compare import assert_rows, collect_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    split_alphanumeric_words,
    stored,
    create_df,
)

SYMBOLS = st.lists(st.integers(1, 3), max_size=200) | st.lists(
    st.integers(1, 299), max_size=200
)
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def _find_contamination_brute_force(docs, items, window=13):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_alphanumeric_words(text)
        item_key = "" if item_id is None else str(item_id)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            ids_by_ngram[tuple(words[start : start + window])].add(item_key)
    ngram_sizes = {len(ngram) for ngram in ids_by_ngram}
    for doc_id, text, *_ in docs:
        words = split_alphanumeric_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := ids_by_ngram.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(SYMBOLS, st.integers(1, 4), st.integers(1, 9))
def test_fm_index_matches_linear_scan(symbols, repeats, sample_rate):
    text = symbols * repeats
    terminated = [*text, 0]
    expected_suffix_array = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert build_suffix_array(np.array(terminated)).tolist() == expected_suffix_array

    index = FMIndex(np.array(text, int), 300, sample_rate)
    query = [*text[:12], 2, 1, 1, 299]
    ends = np.arange(1, len(query) + 1)
    lengths = np.minimum(ends, ends % 5 + 1)
    for end, length, suffix_range in zip(
        ends, lengths, index.search(np.array(query), ends, lengths).T
    ):
        pattern = query[end - length : end]
        expected_positions = [
            i for i in range(len(text)) if text[i : i + length] == pattern
        ]
        assert sorted(index.locate(np.arange(*suffix_range))) == expected_positions


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 400, "shard_bytes": 300}])
def test_random_texts_match_brute_force_across_block_sizes(spark, sizes):
    rng = random.Random(1)

    def generate_random_text(word_limit):
        words = rng.choices(
            ["a", "B", "b", "é", "É", "7", "👍"], k=rng.randrange(word_limit)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    docs = list(
        enumerate(
            generate_random_text(70) + rng.choice(["", "other"]) for _ in range(200)
        )
    )
    items = [(rng.randrange(12), "a b " + generate_random_text(8)) for _ in range(25)]
    items += [(None, "7 7 7"), (3, None)]
    result_df = find_contamination(
        documents(spark, dict(docs).values()),
        create_df(spark, "benchmark", items),
        4,
        **sizes,
    )
    assert_rows(
        result_df.select(*RESULT_COLUMNS),
        _find_contamination_brute_force(docs, items, window=4),
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark, ["one two", "three", "one two x three", "on", "e two three"]
    )
    result_df = find_contamination(
        docs_df.coalesce(1), create_df(spark, "benchmark", [(1, "one two three")])
    )
    assert collect_rows(result_df.select("n_hit").distinct()) == [(0,)]


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_threshold(
    spark,
):
    benchmark_df = create_df(
        spark, "benchmark", [(1, "secret answer"), (2, "answer key")]
    )
    texts = [f"👍é {'x ' * count}Secret ANSWER, key! end" for count in (55, 56)]
    cleaned_df = decontaminate(documents(spark, texts), benchmark_df)
    assert collect_rows(cleaned_df) == [(1, f"👍é {'x ' * 56}! end")]


def test_handles_edge_case_rows(spark):
    items = [
        (9, LONG_TEXT[-400:]),
        (10, LONG_TEXT[-400:]),
        (10, "İstanbul"),
        (4, ""),
        (5, "?!"),
    ]
    docs_df = create_edge_case_documents(spark)
    benchmark_df = create_df(spark, "benchmark", items * 2)
    result_df = find_contamination(docs_df, benchmark_df)
    assert_rows(
        result_df.select(*RESULT_COLUMNS),
        _find_contamination_brute_force(EDGE_CASE_ROWS, items),
    )
    assert_rows(
        decontaminate(docs_df, create_df(spark, "benchmark", [])), collect_rows(docs_df)
    )
    assert decontaminate(documents(spark, []), benchmark_df).collect() == []


def test_benchmark_overlap_matches_brute_force_on_stored_documents(spark, data_dir):
    docs = stored(data_dir, "documents", "doc_id", "text")
    items = stored(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in _find_contamination_brute_force(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_overlap(spark, data_dir), expected)
