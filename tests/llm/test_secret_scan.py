"""Tests for secret scanning. All keys and passwords in this file are fake."""

from __future__ import annotations

import hashlib
import math
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from adstrata.llm import queries
from adstrata.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    combined_p_value,
    infer_encoding,
)
from adstrata.llm.secret_scan import SecretPattern, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_texts,
    write_documents,
)
from tests.support import collect_multiset, collect_tuples

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
NON_SECRET_STRINGS = (
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameAndAttribute",
    "src/main/java/org/example/Application",
    "123e4567-e89b-12d3-a456-426614174000",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "a1a1a1a1a1a1a1a1a1a1a1a1",
    "Donaudampfschifffahrtsgesellschaft",
    "MAX_CONNECTION_RETRY_COUNT_2",
    "internationalizationfriendly",
    "31415926535897932384626433",
)


def brute_force_base_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, end, kind in matches]


def assert_base_spans(result: dict, texts: dict) -> None:
    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        expected = brute_force_base_spans(texts[doc_id])
        assert [
            s for s in row["spans"].split(",") if s and not s.startswith("random")
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind, *_ in SECRET_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def generate_fake_keys(count: int) -> list[str]:
    rng = Random(1)
    alphabets = list(ALPHABETS.values())
    return ["".join(rng.choices(alphabets[i % 8], k=24 + i % 60)) for i in range(count)]


def test_pattern_spans_match_python_regex(spark, tmp_path):
    rng = Random(2)
    parts = (
        *"token Token API_KEY apikey passwd ſecret toKen = : ' \" AKIA short longer.value".split(),
        *(" ", "  ", "\n", "🌿", "é", "0123456789abcdef", "ABCDEFGH1234"),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghij",
        f"🌿 {'ab12' * 8}\n" * 20_000,
    ]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    result = collect_by_id(
        queries.secret_spans(spark, write_documents(tmp_path, enumerate(texts)))
    )
    assert_base_spans(result, dict(enumerate(texts)))


def test_random_spans_occur_only_in_sample_documents_with_pattern_matches(spark, data):
    result = collect_by_id(queries.secret_spans(spark, str(data / "sf0.01")))
    assert_base_spans(result, read_sample_texts(data / "sf0.01"))
    flagged = [row for row in result.values() if row["n_random"]]
    assert flagged and all(
        row["n_assign"] + row["n_access"] + row["n_hex"] for row in flagged
    )


def test_detects_random_keys_and_ignores_non_secrets(spark, plan_nodes):
    keys = generate_fake_keys(400)
    texts = [f"é {token} end" for token in (*keys, *NON_SECRET_STRINGS * 40)] + [
        generate_text(1, 5_000)
    ]
    result = scan_secrets(documents(spark, enumerate(texts)), patterns=())
    spans_by_id = {
        doc_id: row["spans"]
        for doc_id, row in collect_by_id(result).items()
        if row["spans"]
    }
    assert max(spans_by_id) < len(keys) and len(spans_by_id) >= 0.96 * len(keys)
    for doc_id, spans in spans_by_id.items():
        assert spans == [{"kind": "random", "start": 2, "end": 2 + len(keys[doc_id])}]
    assert not re.search("Python|Arrow|Pandas", " ".join(plan_nodes(result)))


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = {
        "symbols": "0a0a00aa0aa00a0a" * 3,
        "classes": "abcdef" * 8 + "1",
        "runs": "08192a3b4c5d6e7f" * 3,
        "serial": "0123456789abcdeffedcba9876543210" * 2,
    }
    docs = documents(spark, enumerate(tokens.values()))
    result = collect_by_id(
        docs.select(
            "doc_id", run_randomness_tests(F.col("text"), F.lit("hex")).alias("p")
        )
    )
    for doc_id, test_name in enumerate(tokens):
        assert result[doc_id]["p"][test_name] < 1e-6
    assert result[2]["p"]["symbols"] > 0.99 and result[3]["p"]["symbols"] > 0.99


def test_rejections_match_benjamini_hochberg_procedure(spark):
    rng, fdr = Random(3), 0.3
    tokens = [
        "1a" + "".join(rng.choices("0123456789abcdef01", k=18 + i)) for i in range(300)
    ]
    docs = documents(spark, enumerate(tokens))
    token = F.col("text")
    p_value = combined_p_value(token, infer_encoding(token))
    p_values = dict(collect_tuples(docs.select("doc_id", p_value)))
    expected = set()
    for length_class in range(4):
        family = [
            i for i, text in enumerate(tokens) if len(text) // 20 >> length_class == 1
        ]
        rounded = {
            i: 10 ** (math.ceil(10 * math.log10(p_values[i])) / 10) for i in family
        }
        step = fdr / 2**length_class / len(family)
        significant = [
            p for k, p in enumerate(sorted(rounded.values()), 1) if p <= k * step
        ]
        expected |= {i for i in family if rounded[i] > max(significant, default=0)}
    result = collect_by_id(scan_secrets(docs, patterns=(), false_discovery_rate=fdr))
    assert {i for i, row in result.items() if row["spans"]} == expected
    assert 20 < len(expected) < 280


def test_handles_duplicate_rows_null_ids_and_custom_patterns(spark):
    rows = [(1, "pin 1234"), (1, "pin 1234"), (None, "a pin 99999"), (None, None)]
    result = scan_secrets(
        documents(spark, rows), (SecretPattern("pin", r"pin (\d+)", 1, 4),)
    )
    starts = result.select("doc_id", F.get("spans.start", 0))
    assert collect_multiset(starts) == {(1, 0): 2, (None, 2): 1, (None, None): 1}


@pytest.mark.parametrize("rows", [[], [(1, "nothing to test")]])
def test_handles_corpus_without_candidates(spark, rows):
    assert collect_tuples(scan_secrets(documents(spark, rows))) == [(1, [])] * len(rows)
