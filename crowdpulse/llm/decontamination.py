"""Detect and remove benchmark passages in training documents.

Each task splits its documents into shards, builds an FM-index over each shard's words, runs a
backward search for all benchmark windows at once, and merges the matches into spans. Words are
compared as text, never by hash, and the corpus is not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from crowdpulse.llm.batches import (
    SHARD_BYTES,
    Words,
    sizes_to_offsets,
    strings_to_buffers,
    map_shards,
    concat_ranges,
    split_words,
)
from crowdpulse.llm.columns import (
    nest_row_with_text,
    unique_column_name,
    flatten_struct,
    total,
)
from crowdpulse.llm.fm_index import FMIndex
from crowdpulse.llm.text import ALPHANUMERIC_WORD, replace_spans, sanitize_text
from crowdpulse.primitives.columns import with_column_once
from crowdpulse.session import materialize

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, end_word: long>>"
_FINDINGS_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"

# Marks document boundaries and out-of-vocabulary words; vocabulary symbols are numbered after it.
_SEPARATOR_SYMBOL = 1


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A dictionary-encoded benchmark block. Each window is `symbols[end - length : end]`."""

    vocabulary: pa.Array
    symbols: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def of(cls, block: list[Row], window_words: int) -> _BenchmarkIndex:
        texts = pa.array([item.text for item in block], pa.string())
        words = split_words(pc.ascii_lower(texts), ALPHANUMERIC_WORD)
        encoded = words.values.dictionary_encode()
        word_counts = np.diff(words.bounds)
        lengths = word_counts.clip(max=window_words)
        window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        ids = np.array([item.item_id for item in block], object)
        item_ids, item_indices = np.unique(ids, return_inverse=True)
        return cls(
            vocabulary=encoded.dictionary,
            symbols=encoded.indices.to_numpy() + _SEPARATOR_SYMBOL + 1,
            ends=concat_ranges(words.bounds[:-1] + lengths, window_counts),
            lengths=np.repeat(lengths, window_counts),
            items=np.repeat(item_indices, window_counts),
            item_ids=item_ids,
        )

    def search(self, shards: Iterator[pa.Array]) -> Iterator[tuple]:
        """Yield the word counts, matched spans and matched item ids of each shard's documents."""
        for texts in shards:
            words = split_words(pc.ascii_lower(texts), ALPHANUMERIC_WORD)
            index, word_indices = self._index(words)
            first_row, end_row = index.search(self.symbols, self.ends, self.lengths)
            matched_windows = np.flatnonzero(first_row < end_row)
            # Identical windows share a row range, so deduplicate them to locate each phrase once.
            row_ranges = np.stack([first_row, end_row, self.lengths])[
                :, matched_windows
            ]
            (first_row, end_row, length), phrase_ids = np.unique(
                row_ranges, axis=1, return_inverse=True
            )
            starts = word_indices[
                index.locate(concat_ranges(first_row, end_row - first_row))
            ]
            phrases = np.repeat(np.arange(len(first_row)), end_row - first_row)

            sort_order = np.argsort(starts)
            starts, phrases = starts[sort_order], phrases[sort_order]
            spans = _spans_per_text(
                texts, words, *_merge_intervals(starts, starts + length[phrases])
            )
            text_phrases = [
                phrases[a:b] for a, b in pairwise(np.searchsorted(starts, words.bounds))
            ]
            yield np.diff(words.bounds), spans, self._items_of(
                text_phrases, matched_windows, phrase_ids.ravel()
            )

    def _index(self, words: Words) -> tuple[FMIndex, np.ndarray]:
        """Build the shard's FM-index and position-to-word mapping, collapsing runs of separators."""
        vocab_ids = (
            pc.index_in(words.values, value_set=self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        symbols = np.insert(
            vocab_ids + _SEPARATOR_SYMBOL + 1, words.bounds[1:], _SEPARATOR_SYMBOL
        )
        word_indices = np.insert(np.arange(len(vocab_ids)), words.bounds[1:], -1)
        positions = np.flatnonzero(
            (symbols != _SEPARATOR_SYMBOL) | (np.roll(symbols, 1) != _SEPARATOR_SYMBOL)
        )
        return (
            FMIndex(symbols[positions], len(self.vocabulary) + _SEPARATOR_SYMBOL + 1),
            word_indices[positions],
        )

    def _items_of(
        self,
        text_phrases: list[np.ndarray],
        windows: np.ndarray,
        phrase_ids: np.ndarray,
    ) -> list[list[str]]:
        """Return, for each text, the sorted ids of the benchmark items with a matching window."""
        items = self.items[windows[np.argsort(phrase_ids)]]
        sizes = np.bincount(phrase_ids)
        offsets = sizes_to_offsets(sizes)

        def get_item_ids(phrases: np.ndarray) -> list[str]:
            return self.item_ids[
                np.unique(items[concat_ranges(offsets[phrases], sizes[phrases])])
            ].tolist()

        return [
            get_item_ids(np.unique(phrases)) if len(phrases) else []
            for phrases in text_phrases
        ]


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(np.concatenate([[0], ends]))
    group_starts = np.flatnonzero(starts >= max_ends[:-1])
    return starts[group_starts], max_ends[np.append(group_starts, len(starts))[1:]]


def _spans_per_text(
    texts: pa.Array, words: Words, first: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Group a shard's word spans by text, with code point and word offsets relative to that text."""
    data, text_offsets = strings_to_buffers(texts)
    continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
    text_indices = np.searchsorted(words.bounds, first, side="right") - 1
    byte_offsets = np.stack(
        [text_offsets[text_indices], words.byte_starts[first], words.byte_ends[end - 1]]
    )
    origin, start, stop = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    spans = pa.StructArray.from_arrays(
        [
            start - origin,
            stop - origin,
            first - words.bounds[text_indices],
            end - words.bounds[text_indices],
        ],
        names=["start", "end", "first_word", "end_word"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first, words.bounds).astype(np.int32), spans
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield one or more blocks of at most `block_bytes`; an oversized item gets its own block."""
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text("text").alias("text")
    )
    items = items.withColumn(
        "bytes", octet_length("item_id") + octet_length("text") + 16
    )
    total_bytes = items.agg(zeroifnull(F.sum("bytes"))).first()[0]
    block, size = [], 0
    for item in items.repartition(total_bytes // block_bytes + 1).toLocalIterator():
        if block and size + item.bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item.bytes
    yield block


def _merge_findings(previous: Column, current: Column) -> Column:
    """Merge a document's findings from two benchmark blocks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = merged_span = try_element_at(acc, lit(-1))
        for field in ("end", "end_word"):
            merged_span = merged_span.withField(
                field, greatest(last_span[field], span[field])
            )
        extended = array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        overlaps = span["first_word"] < last_span["end_word"]
        return when(overlaps, extended).otherwise(array_append(acc, span))

    spans = sort_array(concat(previous["spans"], current["spans"]))
    return struct(
        current["n_words"].alias("n_words"),
        aggregate(spans, array().cast(_SPANS_TYPE), merge_span).alias("spans"),
        sort_array(array_union(previous["item_ids"], current["item_ids"])).alias(
            "item_ids"
        ),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    hit_percent: int = 5,
    block_bytes: int = 8 * 2**20,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns describing how each full `text` overlaps the benchmark items (`item_id`, `text`).

    Words are runs of letters and digits, with A to Z lower-cased. A window is `window_words`
    consecutive words of an item, or all words of a shorter one. The added columns replace any of
    the same name: `n_words`; `n_hit`, the number of words covered by a matching window; `spans`,
    the merged matches as code point and word offsets; the sorted `item_ids` of the matched items;
    and `contaminated`, true if there are hits and they cover at least `hit_percent` of the words.

    Null texts have no words, a null item id is treated as an empty string, duplicate items count
    once, and every document row is kept. The benchmark is sent to the tasks in blocks of at most
    `block_bytes`; each additional block costs another pass over the documents.
    """
    findings_col = unique_column_name(docs, "findings")
    block_col = unique_column_name(docs, "fresh")
    for block_index, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search = _BenchmarkIndex.of(block, window_words).search
        findings = map_shards(
            sanitize_text("text"), _FINDINGS_SCHEMA, search, shard_bytes
        )
        if block_index:
            docs = with_column_once(materialize(docs), block_col, findings)
            findings = _merge_findings(col(findings_col), col(block_col))
        docs = with_column_once(docs, findings_col, findings).drop(block_col)

    span_lengths = transform(
        "spans", lambda span: span["end_word"] - span["first_word"]
    )
    hits = col("n_hit")
    return (
        flatten_struct(docs, findings_col)
        .withColumn("n_hit", total(span_lengths))
        .withColumn(
            "contaminated", (hits > 0) & (100 * hits >= hit_percent * col("n_words"))
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop contaminated documents and remove matched benchmark spans from the `text` of the rest.

    `options` are passed to `find_contamination`. Rows without a hit, including null texts, and all
    other columns are unchanged.
    """
    annotated_docs = find_contamination(nest_row_with_text(docs), benchmark, **options)
    cleaned_row = col("row").withField(
        "text", replace_spans(col("text"), col("spans"), "")
    )
    return (
        annotated_docs.filter(~col("contaminated"))
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )
