"""Tests for SimHash near-duplicate removal and the underlying Hamming distance search."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from adstrata.llm import queries
from adstrata.llm.hamming import (
    allocate_thresholds,
    choose_part_count,
    group_correlated_bits,
    find_hamming_edges,
)
from adstrata.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_texts,
    split,
    write_documents,
)
from tests.support import collect_multiset, collect_tuples


def brute_force_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(values: Iterable[int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def assert_equals_brute_force(result: dict, texts: dict) -> None:
    fingerprints = {
        doc_id: brute_force_fingerprint(text) for doc_id, text in texts.items()
    }
    components = find_connected_components(
        fingerprints.values(), find_close_pairs(set(fingerprints.values()), 3)
    )
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        assert row["fingerprint"] == f"{fingerprints[doc_id]:016x}"
        assert row["component_id"] == min(
            min_doc_ids[value] for value in components[fingerprints[doc_id]]
        )


def make_clustered_fingerprints() -> list[int]:
    """Generate a dense cluster, a group with a shared 44-bit prefix, a chain, and pairs 0-6 bits apart."""
    rng = Random(1)

    def flip_bits(value: int, count: int, bits: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bits), count))

    centre = rng.getrandbits(64)
    prefix_base = rng.getrandbits(64)
    chain = [2**63]
    for _ in range(40):
        chain.append(flip_bits(chain[-1], 3))
    pair_bases = [rng.getrandbits(64) for _ in range(240)]
    values = {
        0,
        2**64 - 1,
        *chain,
        *pair_bases,
        *(flip_bits(v, i % 7) for i, v in enumerate(pair_bases)),
    }
    values |= {flip_bits(centre, rng.randrange(5), bits=14) for _ in range(400)}
    return sorted(values | {prefix_base ^ rng.getrandbits(20) for _ in range(300)})


@pytest.mark.parametrize(
    ("distance", "n_parts"), [(3, 2), (3, 3), (3, 4), (1, 5), (5, 3)]
)
def test_edges_yield_same_components_as_all_pairs_search(cramped, distance, n_parts):
    values = make_clustered_fingerprints()
    table = pa.table({"fingerprint": np.array(values, np.uint64).view(np.int64)})
    edges_df = find_hamming_edges(
        cramped.createDataFrame(table).coalesce(2), distance, n_parts, 64
    )
    edges = [(a % 2**64, b % 2**64) for a, b in collect_tuples(edges_df)]
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_close_pairs(values, distance)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    # Each of these 2,048 values is within Hamming distance 3 of 231 others.
    edges_df = find_hamming_edges(
        spark.range(2_048).toDF("fingerprint"), 3, block_size=4_096
    )
    assert edges_df.count() < 5 * 2_048


def test_threshold_allocation_minimises_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).exponential(size=(3, 5, 200)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    assert set(thresholds.sum(axis=0)) == {3 - 3 + 1}
    for query, query_thresholds in enumerate(thresholds.T):
        valid_allocations = (
            allocation
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        )
        cheapest = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, query].sum(),
        )
        assert tuple(query_thresholds + 1) == cheapest


def test_groups_correlated_bits_into_same_part():
    bits = np.random.default_rng(1).choice([-1, 1], (500, 4))[:, np.arange(64) % 4]
    assert [
        len({bit % 4 for bit in part})
        for part in group_correlated_bits(bits.T @ bits, 4)
    ] == [1] * 4


def test_part_count_decreases_with_table_size():
    assert [choose_part_count(n, 3) for n in (0, 10**6, 10**8, 10**10)] == [4, 4, 3, 2]


def test_edge_case_and_edited_texts_match_brute_force(spark, tmp_path):
    original = generate_text(1, 2_000)
    edited_texts = [
        original.replace(split(original)[n], "edited", 1) for n in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A B C D",
        original.upper(),
        *edited_texts,
        generate_text(2, 50_000),
    ]
    result = collect_by_id(
        queries.near_copies(spark, write_documents(tmp_path, enumerate(texts)))
    )
    assert_equals_brute_force(result, dict(enumerate(texts)))


def test_sample_data_matches_brute_force(spark, data):
    result = collect_by_id(queries.near_copies(spark, str(data / "sf0.01")))
    assert_equals_brute_force(result, read_sample_texts(data / "sf0.01"))


def test_drop_near_duplicates_handles_duplicate_rows_and_ids(cramped):
    a, b, c = (generate_text(seed, 3_000) for seed in range(3))
    rows = [
        (2, a),
        (2, a),
        (3, f"{a} more"),
        (None, a),
        (3, b),
        (None, c),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(cramped, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(2, a), (3, b), (None, c), (4, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []
