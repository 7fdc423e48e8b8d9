"""Tests for the corpus pipeline."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from adstrata.session import checkpoint_to_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_documents
from tests.support import collect_multiset, collect_tuples

CLEAN_ROWS = [(n, generate_text(n, 3_000), ("a", "b", None)[n % 3]) for n in range(30)]
ROWS = [
    *CLEAN_ROWS,
    *(
        (100 + n, text, "a")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "again " * 100_000])
    ),
    (200, CLEAN_ROWS[0][1].replace("\n", " "), "b"),
    (None, CLEAN_ROWS[1][1], "b"),
    CLEAN_ROWS[2],
    (300, f"{CLEAN_ROWS[3][1]} postscript", "b"),
]


def test_each_stage_processes_output_of_previous_stage(spark):
    docs = documents(spark, ROWS)
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = checkpoint_to_parquet(stage(spark, docs, ""))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_tuples(docs, "doc_id")
        )
    assert ids_by_stage["quality_rules"] == Counter([*range(30), 200, None, 2, 300])
    assert ids_by_stage["exact_dedup"] == Counter([*range(30), 300])
    assert ids_by_stage["simhash_near_dedup"] == Counter(range(30))
    # The budget is 45 documents: source `a` is capped at 20 and the others split 25 in a 2:1 ratio.
    assert Counter(
        doc_id % 3 for doc_id in ids_by_stage["source_mixing"].elements()
    ) == {0: 20, 1: 17, 2: 8}
    assert ids_by_stage["byte_bpe"] == ids_by_stage["source_mixing"]


def test_run_outputs_tokens_that_decode_to_clean_texts(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_documents(tmp_path, ROWS))
    actual = collect_multiset(
        result.where("size(token_ids) = n_tokens"), "doc_id", "decoded_sha256"
    )
    assert actual.total() == 45
    assert set(actual) <= {
        (n, hashlib.sha256(text.encode()).hexdigest()) for n, text, _ in CLEAN_ROWS
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input_and_all_null_rows(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        collect_tuples(stage(spark, checkpoint_to_parquet(documents(spark, [])), ""))
        == []
    )
    expected_count = {"exact_dedup": 1, "simhash_near_dedup": 1, "byte_bpe": 2}.get(
        name, 0
    )
    assert (
        len(
            collect_tuples(stage(spark, documents(spark, [(None, None, None)] * 2), ""))
        )
        == expected_count
    )
