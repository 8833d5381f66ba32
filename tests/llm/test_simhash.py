"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from crowdpulse.llm import simhash
from crowdpulse.llm.queries import simhash_groups
from crowdpulse.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    split_on_whitespace,
    stored,
    create_df,
)


def _compute_fingerprint(text):
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxhash.xxh64(b" ".join(words[start : start + 4]), seed=42).intdigest()
        for start in shingle_starts
    ]
    hash_array = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hash_array >> bit & 1).sum() > len(hashes)
    )


def _find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[left] | component_by_node[right], merged
            )
    return component_by_node


def _cluster_brute_force(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]
    return _find_connected_components(fingerprints, edges)


def _compute_expected_rows(docs):
    fingerprints = [_compute_fingerprint(row[1]) for row in docs]
    ids_by_fingerprint = defaultdict(list)
    for row, fingerprint in zip(docs, fingerprints, strict=True):
        ids_by_fingerprint[fingerprint] += [] if row[0] is None else [row[0]]
    groups = _cluster_brute_force(set(fingerprints))
    for row, fingerprint in zip(docs, fingerprints, strict=True):
        yield row[0], fingerprint, min(
            (
                doc_id
                for member in groups[fingerprint]
                for doc_id in ids_by_fingerprint[member]
            ),
            default=None,
        )


def _generate_similar_fingerprints(rng, count, max_bit_flips):
    fingerprints = [rng.getrandbits(64) for _ in range(8)] + [0, 2**64 - 1]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, max_bit_flips))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize(
    ("distance", "chain"), [(0, 4), (1, 4), (3, 1), (4, 2), (4, 4), (7, 5)]
)
def test_ring_filter_preserves_connected_components(distance, chain):
    fingerprints = _generate_similar_fingerprints(
        random.Random(distance), 900, distance + 2
    )
    ring = SegmentRing(distance, chain)
    fingerprint_array = np.array(fingerprints, np.uint64)
    edges = [
        edge
        for bucket in ring.buckets()
        for edge in zip(
            fingerprints,
            fingerprint_array[ring.roots(fingerprint_array, *bucket)].tolist(),
            strict=True,
        )
    ]
    assert _find_connected_components(fingerprints, edges) == _cluster_brute_force(
        fingerprints, distance
    )


def test_prunes_chain_over_distance_threshold_despite_matching_first_segment():
    # Both differing bits are in the second segment, so the chain starting at the first is pruned.
    pair = np.array([0, 0b11 << 12], np.uint64)
    start_segments = {
        bucket[0]
        for bucket in SegmentRing(4).buckets()
        if SegmentRing(4).roots(pair, *bucket)[1] == 0
    }
    assert start_segments == {2, 3, 4}


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = _generate_similar_fingerprints(random.Random(1), 400, 5)
    signed_df = create_df(
        spark, "fingerprint long", zip(np.array(fingerprints, np.uint64).view(np.int64))
    )
    edges = collect_rows(
        simhash.find_spanning_edges(signed_df, SegmentRing(4), block_rows=16)
    )
    assert _find_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == _cluster_brute_force(fingerprints)


@pytest.mark.usefixtures("like_a_large_job")
def test_groups_edits_transitively_with_duplicates_and_edge_case_rows(spark):
    rng = random.Random(2)
    words = generate_text(rng, 1_500).split()
    versions = []
    for i in range(60):
        words[rng.randrange(len(words))] = "edit"
        versions.append((200 - i, " ".join(words), None, None, None))
    duplicates = [
        (doc_id, "Same  OLD\ttext", None, None, None) for doc_id in range(300, 340)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *versions,
        *duplicates,
        (299, "same old text", None, None, None),
    ]
    actual = collect_rows(
        find_near_duplicate_groups(create_df(spark, "documents", rows))
    )
    assert_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        _compute_expected_rows(rows),
    )
    assert (
        len({fingerprint for _, fingerprint, group_id in actual if group_id == 141})
        > 10
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_edge_case_documents(spark)
    input_rows = collect_rows(docs_df)
    expected = {row for row in input_rows if row[0] not in (2, 3)}
    assert_rows(drop_near_duplicates(docs_df), expected)
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_groups_on_stored_documents(spark, data_dir):
    expected = _compute_expected_rows(stored(data_dir, "documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert_rows(simhash_groups(spark, data_dir), expected_hex)
