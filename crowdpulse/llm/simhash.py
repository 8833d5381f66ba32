"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonring (Qin and Xiao, 2018).

Fingerprints are deduplicated before the search. The distinct fingerprints are shuffled twice per
segment, each task reduces its edges to a spanning forest, and the forests are merged into
connected components. No step materializes all pairs within a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from crowdpulse.llm.batches import map_shards
from crowdpulse.llm.columns import index_range, unique_column_name
from crowdpulse.llm.text import sanitize_text
from crowdpulse.primitives.graphs import connected_components
from crowdpulse.primitives.joins import lookup_join, get_shuffle_partitions
from crowdpulse.session import materialize

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_shards(shards: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in shards:
            yield (
                [
                    _fingerprint(text_bytes, shingle_words)
                    for text_bytes in texts.to_pylist()
                ],
            )

    return map_shards(text.cast("binary"), "bits long", fingerprint_shards)["bits"]


def _bit_mask(start: int, end: int) -> int:
    return (1 << end) - (1 << start)


@dataclass(frozen=True)
class SegmentRing:
    """Partitions the bits of a fingerprint into a ring of `max_distance + 1` segments.

    By the pigeonring principle, two fingerprints within that Hamming distance have a start segment
    from which every chain of consecutive segments differs by at most its proportional share of the
    distance: 0 bits for one segment, 1 bit for two, and so on.
    """

    max_distance: int
    chain_length: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _BITS // 2 or self.chain_length < 1:
            raise ValueError(
                "The distance must be 0 to 31 bits, and a chain 1 segment or more."
            )

    @property
    def segments(self) -> list[tuple[int, int]]:
        num_segments = self.max_distance + 1
        return list(
            pairwise(_BITS * i // num_segments for i in range(num_segments + 1))
        )

    def chain(self, start: int) -> list[tuple[int, int]]:
        """Return up to `chain_length` consecutive segments from `start`, wrapping around."""
        return (self.segments[start:] + self.segments[:start])[: self.chain_length]

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of `length` segments."""
        return length * self.max_distance // (self.max_distance + 1)

    def prefixes(self, start: int) -> list[tuple[np.uint64, int]]:
        """Return the mask and distance budget of each chain prefix with at least two segments."""
        masks = [_bit_mask(*segment) for segment in self.chain(start)]
        return [
            (np.uint64(sum(masks[:n])), self.budget(n))
            for n in range(2, len(masks) + 1)
        ]

    def key_masks(self, start: int) -> Iterator[np.uint64]:
        """Yield blocking key masks; a pair with a valid chain from `start` matches on at least one.

        Each mask excludes one combination of half segments that may differ within the budgets. The
        keys are much longer than a segment, so unrelated fingerprints rarely collide.
        """
        chain = self.chain(start)
        halves = [
            (length, _bit_mask(*half))
            for length, (start_bit, end_bit) in enumerate(chain, 1)
            for half in pairwise([start_bit, (start_bit + end_bit) // 2, end_bit])
        ]
        chain_mask = sum(mask for _, mask in halves)
        for excluded in combinations(halves, self.budget(len(chain))):
            if all(
                count <= self.budget(length)
                for count, (length, _) in enumerate(excluded, 1)
            ):
                yield np.uint64(chain_mask - sum(mask for _, mask in excluded))

    def buckets(self) -> list[tuple[int, np.uint64]]:
        """Return the `(start, mask)` shuffle buckets, keyed on each chain's first two segments."""
        prefix_ring = replace(self, chain_length=min(self.chain_length, 2))
        starts = range(len(self.segments))
        return [
            (start, mask) for start in starts for mask in prefix_ring.key_masks(start)
        ]

    def roots(
        self, fingerprints: np.ndarray, start: int, bucket_mask: np.uint64
    ) -> np.ndarray:
        """Return the lowest index in each fingerprint's component, using this bucket's edges."""
        roots = np.arange(len(fingerprints))
        prefixes = self.prefixes(start)
        for key_mask in self.key_masks(start):
            if bucket_mask & ~key_mask:
                continue
            for left, right in _unconnected_pairs(fingerprints & key_mask, roots):
                diff_bits = fingerprints[left] ^ fingerprints[right]
                candidates = np.arange(len(left))
                for mask, budget in prefixes:
                    candidates = candidates[
                        np.bitwise_count(diff_bits[candidates] & mask) <= budget
                    ]
                matches = candidates[
                    np.bitwise_count(diff_bits[candidates]) <= self.max_distance
                ]
                roots = _union_components(roots, left[matches], right[matches])
        return roots


def _unconnected_pairs(
    keys: np.ndarray, roots: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield all index pairs with equal keys and different roots, one per left row in each batch."""
    order = np.lexsort([roots, keys])
    keys, roots = keys[order], roots[order]
    run_ids = np.cumsum(
        np.append(0, (keys[1:] != keys[:-1]) | (roots[1:] != roots[:-1]))
    )
    cursors = np.searchsorted(run_ids, run_ids, "right")
    ends = np.searchsorted(keys, keys, "right")
    rows = order
    while (active := cursors < ends).any():
        rows = rows[active]
        cursors = cursors[active]
        ends = ends[active]
        yield rows, order[cursors]
        cursors = cursors + 1


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while not np.array_equal(roots[left], roots[right]):
        min_roots, max_roots = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, max_roots, min_roots)
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def find_spanning_edges(
    fingerprints: DataFrame, ring: SegmentRing, block_rows: int = 2**19
) -> DataFrame:
    """Return `source`, `target` edges spanning each near-duplicate group of distinct fingerprints.

    Buckets are hash-partitioned into cells. A cell with more than `block_rows` rows, such as one
    skewed by a large near-duplicate cluster, is split into blocks, and each pair of blocks is
    processed as one group. Materialize `fingerprints` first, since it is read several times.
    """
    num_cells = (
        max(
            get_shuffle_partitions(fingerprints.sparkSession) // 2,
            2 * fingerprints.count() // block_rows,
        )
        + 1
    )
    buckets = ring.buckets()
    keys = array(
        *(col("fingerprint").bitwiseAND(int(m.view(np.int64))) for _, m in buckets)
    )
    cell = col("bucket").cast("long") * num_cells + pmod(
        xxhash64("key"), lit(num_cells)
    )
    entries = fingerprints.select(
        "fingerprint", posexplode(keys).alias("bucket", "key")
    )
    entries = entries.select("fingerprint", cell.alias("cell"))

    block_counts = entries.groupBy("cell").agg(
        ceil(F.count("*") / block_rows).alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(1))
    other_block = col("other")
    block = pmod(xxhash64("fingerprint"), num_blocks)
    tiles = (
        lookup_join(entries, block_counts.filter("blocks > 1"), "cell", "left")
        .withColumn("other", explode(index_range(num_blocks)))
        .filter((block != other_block) | (num_blocks == 1))
        .withColumn(
            "tile",
            least(block, other_block) * num_blocks + greatest(block, other_block),
        )
        .select("cell", "tile", "fingerprint")
    )

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        nodes = tile["fingerprint"].to_numpy()
        bucket = buckets[tile["cell"][0].as_py() // num_cells]
        roots = nodes[ring.roots(nodes.view(np.uint64), *bucket)]
        return pa.table(
            {"source": nodes[roots != nodes], "target": roots[roots != nodes]}
        )

    return tiles.groupBy("cell", "tile").applyInArrow(
        build_spanning_forest, "source long, target long"
    )


def _document_key() -> Column:
    """Return a composite key that identifies a document and sorts by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id, xxhash64("text").alias("digest")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and `leader` (its group's minimum identity)."""
    fingerprint_col = fingerprint(sanitize_text("text"), shingle_words).alias(
        "fingerprint"
    )
    hashed_docs = materialize(
        docs.select(_document_key().alias("identity"), fingerprint_col)
    )
    aggregates = F.min("identity").alias("first"), F.count("*").alias("rows")
    fingerprints = materialize(hashed_docs.groupBy("fingerprint").agg(*aggregates))
    components = connected_components(
        materialize(find_spanning_edges(fingerprints, SegmentRing(max_distance)))
    )
    duplicates = materialize(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = duplicates.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    representative_lookup = lookup_join(
        duplicates, representatives, "component"
    ).select("fingerprint", "leader")
    joined_df = lookup_join(hashed_docs, representative_lookup, "fingerprint", "left")
    return joined_df.withColumn("leader", coalesce("leader", "identity"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the minimum id in the connected component. Null and empty texts have fingerprint 0 and are
    matched normally. Rows with a null id are also matched, but never supply the component id. Only
    `doc_id` and `text` are read.
    """
    return _with_representatives(docs, shingle_words, max_distance).select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the minimum id in each group from `find_near_duplicate_groups`.

    Ties between equal ids, or in groups with only null ids, are broken deterministically.
    """
    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "place")
    members = _with_representatives(docs, shingle_words, max_distance)
    representatives = (
        members.filter("identity = leader")
        .select(col("leader").alias(key_col))
        .distinct()
    )
    metadata_json = to_json(struct("*").dropFields("text"))
    # Spark also applies the one-row limit before the shuffle, so duplicate rows do not cause skew.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    return (
        docs.withColumns({key_col: _document_key(), rank_col: xxhash64(metadata_json)})
        .withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .join(representatives, key_col, "left_semi")
        .drop(key_col, rank_col)
    )
