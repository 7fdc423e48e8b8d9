"""Tests for exact deduplication."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from adstrata.llm import queries, statements
from adstrata.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split
from tests.support import assert_same_rows, collect_multiset, run_sql, collect_tuples


def brute_force_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split(text))].append((-len(text or ""), doc_id))
    return Counter(
        (sort_key[1], min(group)[1], len(group), sort_key == min(group), digest)
        for text, group in groups.items()
        for digest in [hashlib.sha256(text.encode()).hexdigest()]
        for sort_key in group
    )


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 16), (11, 2), (21, 4)])
def test_matches_brute_force_for_any_merge_tree(
    cramped, plan_nodes, partitions, fan_in
):
    rng = Random(1)
    long_text = generate_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} ",
        f"{long_text}.",
        *["hot text"] * 300,
    ]
    texts += ["".join(rng.choices("ab \n\u00a0🌿", k=5)) for _ in range(600)]
    rows = list(enumerate(rng.sample(texts, len(texts)), start=-5))
    result = find_exact_duplicates(documents(cramped, rows, partitions), fan_in)
    assert collect_multiset(result.drop("content")) == brute_force_dedup(rows)
    assert not re.search(
        "Python|Arrow|Pandas|Window|Broadcast", " ".join(plan_nodes(result))
    )


def test_short_digest_collisions_are_not_merged(spark):
    entries = [(run, 7, bytes([run % 2]), run) for run in range(9)]
    df = spark.createDataFrame(
        entries, "run int, digest long, sha256 binary, claim int"
    )
    assert collect_multiset(merge_runs(df, fan_in=2), "winner", "group_size") == {
        (0, 5): 1,
        (1, 4): 1,
    }


def test_each_merge_round_shuffles_once(spark, capsys):
    df = spark.range(64).selectExpr(
        "int(id) run", "id digest", "X'00' sha256", "id claim"
    )
    merge_runs(df, fan_in=4).explain()
    assert capsys.readouterr().out.count("Exchange") == 3


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_drop_exact_duplicates_handles_duplicate_rows_and_ids(request, session):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b "), (3, None)]
    rows += [(None, "a"), (None, "c"), (None, "c")]
    docs = documents(request.getfixturevalue(session), rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(1, "a"), (2, "b "), (None, "c"), (3, None)]
    )


def test_handles_empty_input(spark):
    assert collect_tuples(drop_exact_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, data):
    sf_dir = data / "sf0.01"
    expected = run_sql(statements.EXACT_COPIES_SQL, sf_dir)
    assert_same_rows(queries.exact_copies(spark, str(sf_dir)).toArrow(), expected)
