"""Queries that apply the corpus operators to a directory of tables, with production parameters.

Results contain counts and SHA-256 digests instead of long texts, so that runs are easy to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.llm.byte_bpe import encode_and_decode, read_ranks
from adstrata.llm.columns import split_words
from adstrata.llm.exact_dedup import find_exact_duplicates
from adstrata.llm.mixing import plan_mix, assign_round_robin_weights
from adstrata.llm.quality_classifier import fit_quality_model, score_quality
from adstrata.llm.quality_rules import evaluate_quality
from adstrata.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, scan_secrets
from adstrata.llm.simhash import find_near_duplicates
from adstrata.llm.substring_dedup import remove_repeated_passages
from adstrata.llm.url_filter import apply_url_rules

# Verdict, host and path of each URL rule.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
HOLDOUT_MODULUS = 5
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets in each document and list their spans as `kind:start:end`."""

    def count_spans(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest matching rule in `URL_RULES`."""
    rule_rows = F.stack(
        F.lit(len(URL_RULES)), *(F.lit(value) for rule in URL_RULES for value in rule)
    )
    rules = spark.range(0, 1, numPartitions=1).select(
        rule_rows.alias("verdict", "host", "path")
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode `docs`, returning doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids.

    `tokenizer_dir` must contain `VOCABULARY_FILE` and defaults to the TOKENIZER_DIR environment
    variable. Token ids are hashed as little-endian 32-bit integers.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {VOCABULARY_FILE}, or set TOKENIZER_DIR"
        )
    ranks = read_ranks(Path(tokenizer_dir) / VOCABULARY_FILE)
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return tokenize(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and report which copy of each document is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "content"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and compression metrics, and whether it is kept."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum doc_id of its near-duplicates."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", fingerprint_hex, "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with `SOURCE_WEIGHTS` assigned round-robin."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).drop(
        "content"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    kept_digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256).alias(
        "kept_sha256"
    )
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS == 0
    )
    labels = read_table(spark, data_dir, "labels").where(~is_holdout)
    model = fit_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))
    return score_quality(docs, model).select(
        "doc_id",
        F.coalesce(is_holdout, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )
