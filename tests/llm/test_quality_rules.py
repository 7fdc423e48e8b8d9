"""Tests for the rule-based quality filters. The low-quality texts are synthetic."""

from __future__ import annotations

import base64
from collections import Counter
from random import Random

import pyarrow.parquet as pq

from adstrata.llm import queries
from adstrata.llm.quality_rules import QualityRules, drop_low_quality, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_texts,
    split,
)
from tests.support import collect_multiset, collect_tuples


def brute_force_metrics(text: str | None) -> dict:
    words = split(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(
            count - 1 for line, count in Counter(lines).items() if split(line)
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def assert_quality_metrics(result: dict, texts: dict) -> None:
    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        assert brute_force_metrics(texts[doc_id]).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def make_base64_blob(n_bytes: int) -> str:
    return base64.encodebytes(Random(1).randbytes(n_bytes)).decode()


def make_templated_text(n_lines: int) -> str:
    return "".join(
        f"<row status='unavailable'> item {n} </row>\n" for n in range(n_lines)
    )


def test_metrics_match_brute_force(cramped):
    rng, parts = Random(2), ("a ", "a ", "a ", "b\n", "\n", " \n", "é#\r\n", "<|> ")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        "a " * 8,
        "a " * 9,
        generate_text(2, 19),
        generate_text(2, 20),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(300)]
    result = collect_by_id(evaluate_quality(documents(cramped, enumerate(texts))))
    assert_quality_metrics(result, dict(enumerate(texts)))
    assert (result[0]["reason"], result[0]["ratio"]) == ("short", None)


def test_allows_exactly_thirty_percent_repeated_words(spark):
    passage = " ".join(f"w{n}" for n in range(15))
    texts = [
        f"{passage} {generate_text(1, n_filler_words)} {passage}"
        for n_filler_words in (70, 69)
    ]
    result = evaluate_quality(documents(spark, enumerate(texts)))
    assert sorted(collect_tuples(result, "doc_id", "reason")) == [
        (0, None),
        (1, "repeats"),
    ]


def test_compression_bands_reject_low_quality_text_and_keep_prose_of_any_length(spark):
    expected_reasons = {
        make_templated_text(400): "compressible",
        make_base64_blob(6_000): "incompressible",
        make_templated_text(200) + make_base64_blob(6_000): "chunks",
        generate_text(1, 6_000) + make_base64_blob(1_500): None,
        **{generate_text(n, n): None for n in (20, 50, 200, 1_000, 5_000, 100_000)},
    }
    result = collect_by_id(
        evaluate_quality(documents(spark, enumerate(expected_reasons)))
    )
    assert [
        result[doc_id]["reason"] for doc_id in range(len(expected_reasons))
    ] == list(expected_reasons.values())


def test_compression_thresholds_depend_on_text_length():
    rules = QualityRules(bands=((100, 0.6, 1.0), (10_000, 0.2, 0.6)))
    assert [rules.band(size) for size in (0, 10**9)] == [(0.6, 1.0), (0.2, 0.6)]
    assert [round(limit, 9) for limit in rules.band(1_000)] == [0.4, 0.8]


def test_drop_low_quality_preserves_passing_rows_without_shuffle(
    spark, plan_nodes, tmp_path
):
    good_text = generate_text(1)
    rows = [(1, good_text), (1, good_text), (1, "short"), (None, good_text), (2, None)]
    documents(spark, rows).write.save(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and "Exchange" not in plan_nodes(
        filtered_df
    )
    assert collect_multiset(filtered_df, "doc_id", "kept") == {
        (1, "extra"): 2,
        (None, "extra"): 1,
    }
    assert collect_tuples(evaluate_quality(documents(spark, []))) == []


def test_compression_bands_keep_high_quality_sample_documents(spark, data):
    result = collect_by_id(queries.quality_verdicts(spark, str(data / "sf0.01")))
    assert_quality_metrics(result, read_sample_texts(data / "sf0.01"))
    labels = pq.read_table(data / "sf0.01" / "labels.parquet").to_pylist()
    high_quality_rows = [
        result[label["doc_id"]] for label in labels if label["quality"] == 1
    ]
    assert all(row["kept"] for row in high_quality_rows if not row["base_failed"])
