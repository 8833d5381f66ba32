"""Hashed character n-gram features for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdpulse.llm.batches import (
    SHARD_BYTES,
    sizes_to_offsets,
    concat_ranges,
    iter_shards,
    split_words,
)

# The 64-bit golden ratio constant (Fibonacci hashing), which mixes its input into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SubwordBag(NamedTuple):
    """The distinct hash buckets of a text's subwords and their relative frequencies."""

    buckets: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class SubwordHasher:
    """Splits each lowercased `<word>` into code point n-grams and hashes them into buckets.

    An out-of-vocabulary word still shares most of its n-grams with similar words. `padding` is
    added to each text's subword count as smoothing, so short texts give a weaker signal.
    """

    word_pattern: str
    shortest: int
    longest: int
    padding: int
    bucket_bits: int = 21

    @property
    def bucket_count(self) -> int:
        return 1 << self.bucket_bits

    def bags(self, texts: pa.Array) -> Iterator[SubwordBag]:
        """Yield one `SubwordBag` per text."""
        for shard in iter_shards(texts, SHARD_BYTES):
            words = split_words(pc.utf8_lower(shard), self.word_pattern)
            word_ids, buckets, offsets = self._of_distinct(words.values)
            for start, end in pairwise(words.bounds):
                ids = word_ids[start:end]
                text_buckets = buckets[
                    concat_ranges(offsets[ids], offsets[ids + 1] - offsets[ids])
                ]
                unique_buckets, counts = np.unique(text_buckets, return_counts=True)
                yield SubwordBag(
                    unique_buckets,
                    (counts / (len(text_buckets) + self.padding)).astype(np.float32),
                )

    def averages(
        self, texts: pa.Array, bucket_to_row: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        """Average `vectors[bucket_to_row[bucket]]` over each text's subwords (zero if it has none).

        Each distinct word in the shard is split and summed only once.
        """
        words = split_words(pc.utf8_lower(texts), self.word_pattern)
        word_ids, buckets, offsets = self._of_distinct(words.values)
        text_indices = words.owners()
        vector_rows = bucket_to_row[buckets]
        counts = (
            np.bincount(text_indices, np.diff(offsets)[word_ids], len(texts))
            + self.padding
        )
        means = np.empty((len(texts), vectors.shape[1]))
        for dim, component in enumerate(vectors.T):
            word_sums = np.add.reduceat(component[vector_rows], offsets[:-1])
            means[:, dim] = np.bincount(
                text_indices, word_sums[word_ids], len(texts)
            ) / counts.clip(1)
        return means

    def _of_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash each distinct word; return dictionary indices, flattened buckets and offsets."""
        encoded = words.dictionary_encode()
        delimited = "".join(f"<{word}>" for word in encoded.dictionary.to_numpy(False))
        code_points = np.frombuffer(
            (delimited + " " * self.longest).encode("utf-32-le"), np.uint32
        )
        sizes = pc.utf8_length(encoded.dictionary).to_numpy() + 2
        remaining_chars = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(delimited))

        lengths = np.arange(self.shortest, self.longest + 1)
        buckets = np.empty((len(delimited), len(lengths)), np.int32)
        hashes = np.zeros(len(delimited), np.uint64)
        for length in range(1, self.longest + 1):
            hashes = (
                hashes + code_points[length - 1 : length - 1 + len(delimited)]
            ) * _HASH_MULTIPLIER
            if length >= self.shortest:
                buckets[:, length - self.shortest] = hashes >> np.uint64(
                    64 - self.bucket_bits
                )
        ngram_counts = (sizes[:, None] - lengths + 1).clip(0).sum(axis=1)
        return (
            encoded.indices.to_numpy(),
            buckets[remaining_chars[:, None] >= lengths],
            sizes_to_offsets(ngram_counts),
        )
