"""Test tokenization against the reference tokenizer and bin packing against brute force."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crowdpulse.llm import tokens
from crowdpulse.llm.packing import assemble_sequences, find_fullest_bin, pack, plan_bins
from crowdpulse.llm.queries import packed_pieces
from crowdpulse.llm.tokens import ByteLevelEncoder, tokenize_documents, tokenizer_file
from tests.compare import assert_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    stored,
    create_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_file()))


def _split_into_chunks(tokenizer, docs, chunk_size):
    for doc_id, text, *_ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -chunk_size))):
            start = max(end - chunk_size, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def _get_sequence_sizes(rows, capacity):
    sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    assert sorted(sizes) == list(range(len(sizes))) and max(sizes.values()) <= capacity
    return list(sizes.values())


@pytest.mark.parametrize("memory", [2**23, 50])
def test_chunked_encoding_matches_reference_tokenizer(tokenizer, monkeypatch, memory):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", memory)
    rng = random.Random(1)
    encoder = ByteLevelEncoder(tokenizer.to_str())
    parts = [
        *"    \n\n\t\r\x00\x1c\x85\u00a0\u1680\u2003\u3000.,'<|>é今👍9",
        "the",
        "s",
        "ll",
        "A1",
    ]
    parts += ["<|endoftext|>", "endoftext", "\u0301"]
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(500)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_incompatible_tokenizer_falls_back_to_full_text_encoding(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = ["Two  Words, and more", None]
    assert not ByteLevelEncoder.suits(path.read_text(encoding="utf-8"))
    expected = _split_into_chunks(Tokenizer.from_file(str(path)), enumerate(texts), 4)
    assert_rows(
        tokenize_documents(documents(spark, texts), path, max_tokens=4), expected
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_finds_fullest_bin_containing_longest_chunk(lengths):
    *others, longest = sorted(lengths)
    subsets = (
        subset for size in range(len(lengths)) for subset in combinations(others, size)
    )
    max_fill = max(
        total for subset in subsets if (total := longest + sum(subset)) <= 30
    )
    fullest_bin = find_fullest_bin(Counter(lengths), 30)
    assert fullest_bin <= Counter(lengths) and sum(fullest_bin.elements()) == max_fill


def test_plan_bins_outperforms_best_fit_decreasing_at_scale():
    # Best-fit decreasing would pair 51 with 40, wasting 9 tokens in each of those bins.
    plan = list(plan_bins({51: 10**12, 40: 10**12, 30: 3 * 10**12, 19: 10**12}, 100))
    assert plan == [({51: 1, 30: 1, 19: 1}, 10**12), ({40: 1, 30: 2}, 10**12)]


@pytest.mark.usefixtures("like_a_large_job")
def test_packs_equal_length_chunks_without_overlap(spark):
    lengths = [7] * 900 + random.Random(2).choices(range(1, 65), k=1_500)
    packed_rows = pack(
        with_conflicting_columns(create_df(spark, "length int", zip(lengths))),
        capacity=64,
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert {(row["rank"], row["row"], row["_place"]) for row in packed_rows} == {
        ("own",) * 3
    }
    assert len(_get_sequence_sizes(packed_rows, 64)) <= 1.02 * sum(lengths) / 64


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 to 64 tokens"):
        pack(create_df(spark, "length int", [(3,), (length,)]), capacity=64)


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer):
    boundary_rows = [
        (20 + count, " a" * count, None, None, None)
        for count in (2046, 2047, 2048, 4095)
    ]
    docs_df = create_edge_case_documents(spark).unionByName(
        create_df(spark, "documents", boundary_rows), True
    )
    packed_df = pack(tokenize_documents(docs_df, tokenizer_file()))
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    unpacked_rows = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_df.collect()
    ]
    assert_rows(
        unpacked_rows,
        _split_into_chunks(tokenizer, EDGE_CASE_ROWS + boundary_rows, 2048),
    )
    assert (
        pack(tokenize_documents(documents(spark, []), tokenizer_file())).collect() == []
    )


def test_stored_documents_pack_into_near_optimal_sequence_count(
    spark, data_dir, tokenizer
):
    rows = packed_pieces(spark, data_dir).collect()
    expected = _split_into_chunks(
        tokenizer, stored(data_dir, "documents", "doc_id", "text"), 2048
    )
    assert_rows(
        [row[:5] for row in rows], [(*row[:4], zlib.crc32(row[4])) for row in expected]
    )
    sizes = _get_sequence_sizes(rows, 2048)
    assert len(sizes) <= math.ceil(sum(sizes) / 2048) + 1
