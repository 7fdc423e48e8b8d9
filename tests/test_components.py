"""Tests for grouping members into connected components by shared items."""

from __future__ import annotations

import re
from random import Random

import pytest

from adstrata.operators.components import connected_components, group_by_shared_items
from tests.support import collect_tuples


def brute_force_groups(edges: list[tuple]) -> dict[str, str]:
    groups = {member: {member} for member, _ in edges}
    for item in {item for _, item in edges} - {None}:
        merged = set().union(
            *(groups[member] for member, member_item in edges if member_item == item)
        )
        groups |= dict.fromkeys(merged, merged)
    return {member: min(group) for member, group in groups.items()}


RANDOM = Random(17)
GRAPHS = {
    "no links": [(1, None), (2, None), (3, 1), (3, 1)],
    "long chain": [(member, member + step) for member in range(300) for step in (0, 1)],
    "one popular item": [(member, 0) for member in range(300)],
    "random": [(RANDOM.randrange(200), RANDOM.randrange(200)) for _ in range(220)],
}


def test_plan_size_estimates_do_not_grow_across_iterations(spark, capsys):
    labels_df = connected_components(
        spark.range(2_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert labels_df.select("component").distinct().count() == 1
    labels_df.explain("cost")
    assert not re.search(r"E\+\d{3}", capsys.readouterr().out)


@pytest.mark.parametrize("graph", GRAPHS)
def test_groups_match_brute_force(spark, graph):
    edges = [(str(member), item) for member, item in GRAPHS[graph]]
    edges_df = spark.createDataFrame(edges, "member string, item int")
    actual = collect_tuples(
        group_by_shared_items(edges_df, "member", "item", "family"), "member", "family"
    )
    assert len(actual) == len(edges)
    assert set(actual) == set(brute_force_groups(edges).items())
