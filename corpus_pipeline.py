"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return rows of `docs` with every column unchanged, regardless of its name. A null text is
treated as empty, a null source is a separate source, and a null doc_id sorts last in tie-breaks.
Both deduplication stages collapse duplicate rows into one. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstrata.llm.exact_dedup import drop_exact_duplicates
from adstrata.llm.mixing import mix_sources, assign_round_robin_weights
from adstrata.llm.quality_rules import drop_low_quality
from adstrata.llm.queries import SOURCE_WEIGHTS, read_table, tokenize
from adstrata.llm.simhash import drop_near_duplicates
from adstrata.session import checkpoint_to_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or have a compression ratio unlike prose."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest doc_id."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their doc_id."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, returning token ids and digests of the ids and the decoded text."""
    return tokenize(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
