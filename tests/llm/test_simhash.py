"""Tests for SimHash fingerprints and pigeonhole search against an all-pairs reference."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import make_documents, sort_rows, generate_text
from tests.support import make_df, values
from tickerloom.llm import pigeonhole
from tickerloom.llm.queries import simhash_components
from tickerloom.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def expected_groups(rows):
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints)
    )
    for doc_id, fp in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, f"{fp:016x}", min(ids, default=None)


def test_sample_groups_match_reference(spark, small_dir, sample_rows):
    actual = simhash_components(spark, small_dir).collect()
    assert sort_rows(actual) == sort_rows(expected_groups(sample_rows))


def test_edge_case_groups_match_reference(odd_docs, odd_rows):
    actual = values(near_duplicate_groups(odd_docs), "doc_id", "component_id")
    assert sort_rows(actual) == sort_rows(
        (row[0], row[2]) for row in expected_groups(odd_rows)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 8_000)
    rows = [
        (5, long_text),
        (3, f"{long_text} end"),
        (None, long_text),
        (7, "a"),
        (7, "a"),
    ]
    rows += [(7, "b"), (None, "c"), (9, None), (8, "")]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert values(deduplicated_df, "doc_id") == [3, 7, 7, 8, None]


@pytest.mark.parametrize(
    ("parts", "tile_rows"), [(2, 10_000), (3, 10_000), (3, 150), (5, 10_000)]
)
def test_search_preserves_connectivity_in_dense_clusters_and_chains(
    spark, as_on_a_cluster, parts, tile_rows
):
    rng = random.Random(parts)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [flip_random_bits(12345, rng.randint(1, 6)) for _ in range(700)]
    for _ in range(150):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(3):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], rng.choice([4, 4, 5]))
            )
    fingerprints = {fp - 2**63 for fp in fingerprints}
    fingerprints_df = make_df(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    edges = pigeonhole.link_fingerprints(fingerprints_df, 4, parts, tile_rows).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_threshold_allocation_minimizes_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    actual = pigeonhole.allocate_thresholds(costs) + 1
    candidates = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for query in range(50):
        expected = min(
            candidates, key=lambda allocation: costs[range(3), allocation, query].sum()
        )
        assert tuple(actual[:, query]) == expected


def test_correlated_bits_are_grouped_into_one_unprobed_part(spark):
    rng = random.Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = [
        rng.getrandbits(63) & ~correlated_mask | correlated_mask * rng.randint(0, 1)
        for _ in range(3_000)
    ]
    index = pigeonhole.build_index(
        make_df(spark, "fingerprint long", zip(fingerprints)), 4, parts=3
    )
    assert sorted(index.parts[0]) == list(range(0, 63, 3))
    thresholds = pigeonhole.allocate_thresholds(
        index.costs(np.array(fingerprints, np.uint64))
    )
    assert set(thresholds[0]) == {-1}
