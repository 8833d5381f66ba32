"""An FM-index (Ferragina and Manzini, 2000) over one shard, with batched phrase queries.

Methods are vectorized over rows or symbols, so one step for all phrases is a few NumPy operations.
"""

from __future__ import annotations

import numpy as np

from crowdpulse.llm.batches import sizes_to_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start of every suffix in sorted order. The text must end with a unique 0 sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]

    order = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = order[tied][key_order]
        order[tied] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = rank[order[tied]] * size + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where a stable partition puts zeros before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A wavelet tree that stores each level in one bit vector, least significant bit first.

    This keeps the leaves sorted, so a descent ends at the number of smaller symbols plus the
    symbol's rank, which is the LF mapping that the FM-index needs.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the count of smaller symbols plus each symbol's occurrences before its position."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.descend(positions, symbols >> level & 1)
        return positions

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the `sorted_rank` of the symbol stored at each position."""
        for bit_vector in self._levels:
            positions = bit_vector.descend(positions, bit_vector.at(positions))
        return positions


class FMIndex:
    """An FM-index over a text of symbols from 1 to `alphabet_size - 1`.

    Stores the Burrows-Wheeler transform as a wavelet tree, along with a suffix array sampled at
    every `sample_rate`-th text position.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int, sample_rate: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the half-open row range of each phrase `symbols[end - length : end]` by backward search."""
        rows = np.tile([[0], [self._size]], len(ends))
        active, step = np.flatnonzero(lengths), 1
        while len(active):
            narrowed = self._transform.sorted_rank(
                symbols[ends[active] - step], rows[:, active]
            )
            rows[:, active] = narrowed
            active = active[(narrowed[0] < narrowed[1]) & (lengths[active] > step)]
            step += 1
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
            steps += 1
        return positions
