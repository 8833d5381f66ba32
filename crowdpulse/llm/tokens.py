"""Tokenize documents and split them into pieces that fit a model's context window.

Token ids are stored as packed little-endian uint32 binary values, the format that trainers read.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer
from tokenizers import Tokenizer

from crowdpulse.llm.batches import (
    sizes_to_offsets,
    strings_to_buffers,
    map_shards,
    iter_shards,
    buffers_to_strings,
)
from crowdpulse.llm.text import sanitize_text

ID_TYPE = np.dtype("<u4")

_SHARD_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 8 * 2**20
# The tokenizer uses about 100 bytes of memory per input byte in a single call.
_CALL_BYTES = 2**16
_CHUNKS_PER_STRING = 32

_BYTES = np.arange(256)
_ALPHANUMERIC = np.isin(_BYTES, list((string.ascii_letters + string.digits).encode()))
# Bytes that never start a whitespace character in UTF-8.
_NEVER_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_file(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files."
        )
    return Path(directory, name)


class Encoder:
    """Encodes full texts as token ids, given the JSON definition of a `tokenizers` tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, sizes = [np.zeros(0, ID_TYPE)], []
        for batch in iter_shards(texts, _CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
                )
            )
            sizes += map(len, encodings)
        return np.concatenate(ids), sizes_to_offsets(sizes)


class ByteLevelEncoder(Encoder):
    """Produces the same ids as `Encoder` several times faster by caching repeated words.

    Byte-level BPE never merges across the space before a word, or between a word and trailing
    punctuation. Texts are split into chunks at those boundaries, and only uncached chunks are
    tokenized.
    """

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        """Return whether the tokenizer is standard byte-level BPE with no extra processing."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and config["model"]["type"] == "BPE"
            and not config["model"]["dropout"]
            and not config["model"]["continuing_subword_prefix"]
            and not config["model"]["end_of_word_suffix"]
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["lstrip"] or token["rstrip"] or " " in token["content"]
                for token in config["added_tokens"]
            )
        )

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._ends_word = (_BYTES < 0x80) & ~_ALPHANUMERIC
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            self._ends_word[list(added_token.content.encode())] = False
        self._chunks = pa.array([], pa.large_string())
        self._chunk_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = strings_to_buffers(texts)
        split_mask = _word_start_mask(data)
        split_mask[1:-1] |= (
            _lookup_byte_flags(_ALPHANUMERIC, data)[:-1]
            & _lookup_byte_flags(self._ends_word, data)[1:]
        )
        split_mask[text_offsets] = True
        chunk_offsets = np.flatnonzero(split_mask)
        num_cached = len(self._chunks)

        dict_encoded = pa.concat_arrays(
            [self._chunks, buffers_to_strings(data, chunk_offsets)]
        ).dictionary_encode()
        chunk_ids = pa.concat_arrays(
            [self._chunk_ids, self._ids_of(dict_encoded.dictionary[num_cached:])]
        )
        ids, offsets = strings_to_buffers(
            chunk_ids.take(dict_encoded.indices[num_cached:])
        )
        # Frequent chunks tend to appear first, so a full cache stops growing instead of evicting.
        cache_size = (
            np.searchsorted(
                strings_to_buffers(dict_encoded.dictionary)[1],
                _REMEMBERED_BYTES,
                "right",
            )
            - 1
        )
        self._chunks, self._chunk_ids = (
            dict_encoded.dictionary[:cache_size],
            chunk_ids[:cache_size],
        )
        offsets = offsets[np.searchsorted(chunk_offsets, text_offsets)]
        return ids.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk.

        Chunks that start a word are batched into one string, since the tokenizer splits them again.
        """
        data, offsets = strings_to_buffers(chunks)
        split_mask = ~_word_start_mask(data)[offsets]
        split_mask[:-1] |= np.diff(offsets) == 1
        split_mask[::_CHUNKS_PER_STRING] = True
        ids, _ = super().encode(buffers_to_strings(data, offsets[split_mask]))
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return buffers_to_strings(ids, id_offsets * ID_TYPE.itemsize).view(
            pa.large_binary()
        )


def _lookup_byte_flags(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces followed by non-whitespace, with one entry per byte plus one for the end."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == 0x20) & _lookup_byte_flags(_NEVER_SPACE, data)[1:]
    return mask


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece`, `start` (token offset), `length` and `ids`.

    Each `text` is tokenized in full and followed by `eos_token_id`; null text is treated as empty.
    Only documents longer than `max_tokens` are split: the first piece holds the remainder and the
    rest are full length. Every input row is a separate document, regardless of its id. The
    tokenizer file is read on the driver and sent to the tasks.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_class = (
        ByteLevelEncoder if ByteLevelEncoder.suits(tokenizer_json) else Encoder
    )

    def tokenize_shards(text_shards: Iterator[pa.Array]) -> Iterator[tuple]:
        # A task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = encoder_class(tokenizer_json)
        for texts in text_shards:
            ids, offsets = encoder.encode(texts)
            yield (
                _split_into_pieces(
                    np.insert(ids, offsets[1:], eos_token_id),
                    np.diff(offsets) + 1,
                    max_tokens,
                ),
            )

    schema = "pieces array<struct<start: long, length: long, ids: binary>>"
    pieces = map_shards(sanitize_text("text"), schema, tokenize_shards, _SHARD_BYTES)[
        "pieces"
    ]
    exploded_df = docs.select("doc_id", posexplode_outer(pieces).alias("piece", "part"))
    return exploded_df.select("doc_id", "piece", "part.*")


def _split_into_pieces(
    ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.Array:
    piece_counts = -(-doc_lengths // max_tokens)
    piece_offsets = sizes_to_offsets(piece_counts)
    lengths = np.full(piece_offsets[-1], max_tokens)
    lengths[piece_offsets[:-1]] = doc_lengths - (piece_counts - 1) * max_tokens
    token_offsets = sizes_to_offsets(lengths)
    starts = token_offsets[:-1] - np.repeat(
        token_offsets[piece_offsets[:-1]], piece_counts
    )
    packed_ids = buffers_to_strings(ids, token_offsets * ID_TYPE.itemsize).view(
        pa.large_binary()
    )
    pieces = pa.StructArray.from_arrays(
        [starts, lengths, packed_ids], names=["start", "length", "ids"]
    )
    return pa.ListArray.from_arrays(piece_offsets.astype(np.int32), pieces)
