"""Apply NumPy functions to Arrow batches of whole texts, with bounded memory and no shuffle."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SHARD_BYTES = 2 * 2**20

ShardFunction = Callable[[Iterator[pa.Array]], Iterable[Sequence]]


def map_shards(
    text: Column, schema: str, func: ShardFunction, shard_bytes: int = SHARD_BYTES
) -> Column:
    """Apply `func` to shards of the non-null `text` column and return a struct column.

    `func` receives a task's shards and yields, for each, one array or list per field of `schema`.
    Only the text is sent to the Python worker; the other columns stay in the JVM.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in func(
            shard for batch in batches for shard in iter_shards(batch, shard_bytes)
        ):
            arrays = [
                _to_arrow_array(column, field)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Workers are reused across tasks, and their pools would otherwise retain peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return arrow_udf(run, return_type)(text)


def _to_arrow_array(column: Sequence, field: pa.Field) -> pa.Array:
    return (
        column.cast(field.type)
        if isinstance(column, pa.Array)
        else pa.array(column, field.type)
    )


def iter_shards(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`; an oversized text gets its own shard."""
    _, offsets = strings_to_buffers(texts)
    start = 0
    while start < len(texts):
        end = max(
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1,
            start + 1,
        )
        yield texts.slice(start, end - start)
        start = end


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of `strings_to_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending at the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


class Words(NamedTuple):
    """A shard's words as a flat array. Text `i` has the words from `bounds[i]` to `bounds[i + 1]`."""

    values: pa.Array
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array, pattern: str) -> Words:
    """Tokenize texts with a `[...]+` pattern, whose class must include all non-ASCII characters."""
    data, text_offsets = strings_to_buffers(texts)
    byte_lookup = bytes(bool(re.match(pattern, chr(byte))) for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(byte_lookup), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    values = buffers_to_strings(data[in_word], sizes_to_offsets(ends - starts))
    return Words(values, np.searchsorted(starts, text_offsets), starts, ends)
