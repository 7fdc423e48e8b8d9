"""Tests for mixing sources to target weights."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random
from statistics import mean

import pytest

from adstrata.llm import queries
from adstrata.llm.mixing import (
    mix_sources,
    apply_pivotal_step,
    plan_mix,
    assign_round_robin_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_texts,
    split,
)
from tests.support import collect_multiset, collect_tuples


def brute_force_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, capping sources and redistributing until none overflows."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle((5, 2, 1)))), {}
    while weights:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        targets |= capped or shares
        weights = {source: w for source, w in weights.items() if source not in targets}
    return targets


def assert_on_target(plan: dict, texts: dict) -> None:
    assert {i: row["size"] for i, row in plan.items()} == {
        i: len(split(texts[i])) for i in texts
    }
    rows_by_source = defaultdict(list)
    for row in plan.values():
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in brute_force_targets(sizes).items():
        rows = rows_by_source[source]
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )
        for row in rows:
            assert (row["source_size"], row["target"]) == pytest.approx(
                (sizes[source], target)
            )
            assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
            assert not row["size"] or abs(row["copies"] - target / sizes[source]) < 1


def make_skewed_rows() -> list[tuple]:
    rng = Random(1)
    sources = ("hot", "hot", "hot", "hot", "b", "B", "", None, "\uffff", "🌿")
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 300_000,
        *("w " * rng.randrange(300) for _ in range(3_000)),
    ]
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]
    return [*rows, (-1, None, "no words"), (-2, "a single document", "single")]


def test_deep_tree_meets_targets_regardless_of_partitioning(spark, cramped):
    rows = make_skewed_rows()

    def collect_plan(
        session, input_rows: list[tuple], partitions: int, seed: int = 0
    ) -> dict:
        docs = documents(session, input_rows, partitions)
        return collect_by_id(
            plan_mix(
                docs, assign_round_robin_weights(docs, (5, 2, 1)), seed=seed, fan_in=8
            )
        )

    baseline = collect_plan(cramped, rows, 5)
    assert_on_target(baseline, {doc_id: text for doc_id, text, _ in rows})
    assert (
        baseline
        == collect_plan(spark, rows[::-1], 2)
        != collect_plan(spark, rows, 2, seed=1)
    )


def test_weights_and_targets_for_thousands_of_sources_are_computed_in_parallel(spark):
    session, rng = spark.newSession(), Random(3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    sources = [None, "", "\uffff", "🌿", *(f"site{n}" for n in range(3_000))]
    rows = [
        (n, "w " * int(2 ** rng.uniform(0, 9)), source)
        for n, source in enumerate(sources)
    ]
    docs = documents(session, rows)
    weights = assign_round_robin_weights(docs, (5, 2, 1))
    assert len(weights.inputFiles()) > 1
    assert_on_target(
        collect_by_id(plan_mix(docs, weights)),
        {doc_id: text for doc_id, text, _ in rows},
    )


def test_pivotal_step_resolves_one_document_and_preserves_size_and_probabilities():
    rng = Random(2)
    draws = [(n + 0.5) / 1_000 for n in range(1_000)]
    for _ in range(100):
        a, b = rng.random(), rng.random()
        size_a, size_b = rng.randint(1, 999), rng.randint(1, 999)
        outcomes = [apply_pivotal_step(a, size_a, b, size_b, draw) for draw in draws]
        for new_a, new_b in set(outcomes):
            assert {new_a, new_b} & {0, 1} and 0 <= new_a <= 1 and 0 <= new_b <= 1
            assert new_a * size_a + new_b * size_b == pytest.approx(
                a * size_a + b * size_b
            )
        assert tuple(map(mean, zip(*outcomes))) == pytest.approx((a, b), abs=1e-3)


def test_inclusion_probability_is_independent_of_document_length(spark):
    docs = documents(
        spark, [(n, "w " * (3, 20, 200)[n % 3], "a") for n in range(6_000)]
    )
    plan = plan_mix(docs, assign_round_robin_weights(docs, [1]), budget=0.3, fan_in=16)
    sampling_rates = dict(collect_tuples(plan.groupBy("size").avg("copies")))
    assert sampling_rates == pytest.approx({3: 0.3, 20: 0.3, 200: 0.3}, abs=0.04)


def test_mix_sources_handles_duplicate_rows_and_invalid_weights(cramped):
    rows = [
        (1, "x", "a"),
        (1, "x", "a"),
        (1, "x", "b"),
        (None, "y", None),
        (2, "z", "c"),
    ]
    docs = documents(cramped, [*rows, (3, "", "a")])
    weight_rows = [
        ("a", 1.0),
        ("a", 1.0),
        (None, 1.0),
        ("b", None),
        ("c", -1.0),
        ("absent", 9.0),
    ]
    weight_rows += [("b", math.nan), ("c", math.inf)]
    mixed_df = mix_sources(
        docs, cramped.createDataFrame(weight_rows, "source string, weight double")
    )
    assert mixed_df.columns == docs.columns
    assert collect_multiset(mixed_df, "doc_id", "text", "source") == Counter(
        {rows[0]: 4, rows[3]: 2}
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_corpus_without_words(spark, rows):
    docs = documents(spark, rows)
    plan = plan_mix(docs, assign_round_robin_weights(docs, [1]))
    assert collect_tuples(plan, "target", "taken") == [(0.0, 0)] * len(rows)


def test_query_meets_targets_on_sample_data(spark, data):
    plan = collect_by_id(queries.source_mix(spark, str(data / "sf0.01")))
    assert_on_target(plan, read_sample_texts(data / "sf0.01"))
