"""Tests for substring deduplication, which removes passages repeated across documents."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from adstrata.llm import queries, statements, substring_dedup
from adstrata.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split
from tests.support import assert_same_rows, run_sql, collect_tuples


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, split(text))
        for doc_id, text in rows
    ]
    first_rank_by_ngram, expected = {}, Counter()
    for rank, doc_id, words in sorted(ranked_docs, key=lambda row: row[0]):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                first_rank_by_ngram.setdefault(
                    tuple(words[start : start + window]), rank
                )
                < rank
            ):
                removed_positions.update(range(start, start + window))
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return expected


def assert_equals_brute_force(spark, rows: list[tuple], window: int, **options) -> None:
    result = remove_repeated_passages(documents(spark, rows), window, **options)
    actual = collect_tuples(result, "doc_id", "n_words", "n_removed", "text")
    assert Counter(
        (*id_and_counts, tuple(split(text))) for *id_and_counts, text in actual
    ) == brute_force_dedup(rows, window)


def make_small_alphabet_rows() -> list[tuple]:
    rng = Random(1)
    texts = [" ".join(rng.choices("abcé", k=rng.randrange(40))) for _ in range(200)]
    edge_case_id_rows = [
        (None, texts[3]),
        (None, texts[3]),
        (7, texts[150]),
        (-1, texts[9]),
        (-1, texts[9]),
    ]
    return [
        *enumerate([*EDGE_CASE_TEXTS, *texts, "a " * 500, "a " * 400, "a b " * 300]),
        *edge_case_id_rows,
    ]


@pytest.mark.parametrize(
    ("window", "minimiser", "bucket_size"), [(6, 2, 16), (1, 16, 1_024)]
)
def test_oversized_buckets_and_edge_case_rows_match_brute_force(
    cramped, window, minimiser, bucket_size
):
    options = {"minimiser": minimiser, "bucket_size": bucket_size}
    assert_equals_brute_force(cramped, make_small_alphabet_rows(), window, **options)


def test_passages_near_window_length_and_long_text_match_brute_force(spark):
    passage = split(generate_text(0, 80))
    long_text = generate_text(1, 100_000)
    texts = [
        " ".join([generate_text(n, n % 60), *passage[: 45 + n % 36], generate_text(-n)])
        for n in range(300)
    ]
    rows = list(enumerate([*texts, long_text, f"new {long_text[5_000:]} end"]))
    assert_equals_brute_force(spark, rows, window=50, bucket_size=32)


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    original_hash_all = substring_dedup.hash_all
    monkeypatch.setattr(
        substring_dedup,
        "hash_all",
        lambda words, seed: original_hash_all(words, seed) * 0,
    )
    assert_equals_brute_force(
        spark, make_small_alphabet_rows(), window=6, bucket_size=10**6
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c d"), (2, " é\n\na  b\tc d\ny\r\nb c d")]
    result = remove_repeated_passages(documents(spark, rows), window=3).where(
        "doc_id = 2"
    )
    assert collect_tuples(result, "removed", "text") == [
        ([[1, 5], [6, 9]], " é\n\ny\r\n")
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    expected = [(1, 0, 0, [], "")] * len(rows)
    assert collect_tuples(remove_repeated_passages(documents(spark, rows))) == expected


def test_query_matches_reference_sql(spark, data):
    source_dir = data / "sf0.01"
    expected = run_sql(statements.REPEATED_PASSAGES_SQL, source_dir)
    assert_same_rows(
        queries.repeated_passages(spark, str(source_dir)).toArrow(), expected
    )
