"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import hashlib
import struct
import sys
from collections import Counter
from itertools import chain, combinations_with_replacement
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from adstrata.llm import queries
from adstrata.llm.byte_bpe import (
    SPLIT_PATTERN,
    BpeEncoder,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from adstrata.llm.merges import BpeMerger
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_texts,
)
from tests.support import collect_tuples


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(ranks: dict[bytes, int], texts: list[str | None]) -> None:
    encoding = build_tiktoken_encoding(ranks)
    actual = BpeEncoder(ranks).encode_batch(pa.array(texts, pa.string())).to_pylist()
    assert [
        t for t, ids in zip(texts, actual) if ids != encoding.encode_ordinary(t or "")
    ] == []


@pytest.fixture(scope="module")
def ranks(tokenizer_dir) -> dict[bytes, int]:
    return read_ranks(Path(tokenizer_dir) / queries.VOCABULARY_FILE)


@pytest.mark.parametrize(
    "file", [queries.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_mixed_scripts_whitespace_and_long_runs_match_tiktoken(tokenizer_dir, file):
    rng = Random(1)
    parts = (
        *"  \n\t\r\x1c\x85\u00a0\u2003'''sa1é予🌿!.٣",
        "ll",
        "re",
        "the",
        "<|endoftext|>",
    )
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5_000)]
    long_runs = [
        "a" * 20_001,
        " " * 5_000,
        "予約" * 3_000,
        "=" * 4_097,
        "0123456789" * 900,
    ]
    unspaced_text = "".join(generate_text(1, 4_000).split())
    assert_matches_tiktoken(
        read_ranks(Path(tokenizer_dir) / file),
        [*EDGE_CASE_TEXTS, *texts, *long_runs, unspaced_text],
    )


def test_pretokenization_matches_tiktoken_for_every_code_point():
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    # The apostrophe groups with a preceding symbol, but forms "'s" after a letter or digit.
    words = [f"{chr(code_point)}'s" for code_point in code_points]
    texts = [" ".join(words[start : start + 64]) for start in range(0, len(words), 64)]
    assert_matches_tiktoken(
        {**{bytes([byte]): byte for byte in range(256)}, b"'s": 256}, texts
    )


def test_trailing_whitespace_is_encoded_independently_of_next_text():
    tokens = [*(bytes([byte]) for byte in range(256)), b"  ", b"\n ", b"    "]
    rng = Random(2)
    texts = ["".join(rng.choices("   \na.", k=rng.randrange(7))) for _ in range(2_000)]
    assert_matches_tiktoken(
        {token: rank for rank, token in enumerate(tokens)}, ["a  ", "b", *texts]
    )


@pytest.mark.parametrize("seed", range(8))
def test_joins_match_tiktoken_for_any_rank_order(seed):
    rng = Random(seed)
    tokens = {bytes(rng.choices(b"ab", k=rng.randint(2, 7))) for _ in range(60)}
    ranked_tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(sorted(tokens), len(tokens)),
    ]
    texts = ["".join(rng.choices("ab", k=rng.randrange(300))) for _ in range(200)]
    assert_matches_tiktoken(
        {token: rank for rank, token in enumerate(ranked_tokens)}, texts
    )


def test_join_is_associative_with_empty_encoding_as_identity(ranks):
    encoder = BpeEncoder(ranks)
    merger = BpeMerger(ranks)
    word = b"counterrevolutionaries"
    split_points = list(combinations_with_replacement(range(len(word) + 1), 2))

    def encode(strings: list[bytes]) -> list[tuple[bytes, list[int]]]:
        return list(
            zip(
                strings, merger.encode(pa.array(strings, pa.large_binary())).to_pylist()
            )
        )

    def join(lefts: list[tuple], rights: list[tuple]) -> list[tuple]:
        strings, token_ids = zip(*chain.from_iterable(zip(lefts, rights)))
        data = np.frombuffer(b"".join(strings), np.uint8)
        joined = encoder.join(
            pa.array(token_ids, pa.list_(pa.int32())), data
        ).to_pylist()
        return list(zip(map(bytes.__add__, strings[::2], strings[1::2]), joined))

    a, b, c = map(
        encode, zip(*((word[:i], word[i:j], word[j:]) for i, j in split_points))
    )
    assert (
        join(join(a, b), c) == join(a, join(b, c)) == encode([word] * len(split_points))
    )


@pytest.mark.parametrize(
    "texts", [[], [None], ["", ""], ["a"], [" a"], ["a", " ", "b"]]
)
def test_small_batches_match_tiktoken(ranks, texts):
    assert_matches_tiktoken(ranks, texts)


def test_round_trip_preserves_rows_and_columns(cramped, ranks):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(2, 300_000)]),
        (None, "x"),
        (1, "twice"),
        (1, "twice"),
    ]
    docs = documents(cramped, rows)
    result = decode_tokens(encode_texts(docs, ranks), ranks)
    assert result.columns == docs.columns
    expected = Counter((doc_id, (text or "").encode()) for doc_id, text in rows)
    assert Counter(collect_tuples(result, "doc_id", "decoded")) == expected
    assert (
        collect_tuples(
            decode_tokens(encode_texts(documents(cramped, []), ranks), ranks)
        )
        == []
    )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_ids = [None, [], [ranks[b"\xc3"]], [1, None], [-1], [len(ranks)]]
    df = spark.createDataFrame(
        pa.table({"token_ids": pa.array(token_ids, pa.list_(pa.int32()))})
    )
    decoded = decode_tokens(df, ranks).toArrow()["decoded"].to_pylist()
    assert decoded == [b"", b"", b"\xc3", None, None, None]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        encode_texts(documents(spark, []), {b"a": 0})


def test_query_digests_match_tiktoken(spark, data, ranks):
    result = collect_by_id(queries.token_round_trip(spark, str(data / "sf0.01")))
    encoding = build_tiktoken_encoding(ranks)
    for doc_id, text in read_sample_texts(data / "sf0.01").items():
        ids = encoding.encode_ordinary(text)
        assert result[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
