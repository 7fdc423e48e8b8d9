"""Find exact duplicate documents, ignoring whitespace, by merging sorted runs of digests.

Each input partition starts as one run. In every round, entries are shuffled within groups of runs
so that each run receives one range of its group's digests and merges it in sorted order. Groups
grow and ranges shrink by the same factor, as in a binomial reduce-scatter, so no round has fewer
tasks than the first. Even millions of duplicates reduce to one entry per group after one round.

Runs are sorted and partitioned by a 64-bit digest. That alone would collide in a large corpus, so
at every level entries are merged only if their SHA-256 also matches. Text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.llm.columns import WHITESPACE_PATTERN, content_hash, text_or_empty
from adstrata.llm.selection import filter_kept_documents
from adstrata.operators.joins import join_lookup
from adstrata.session import checkpoint_to_parquet

FAN_IN = 16


def find_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and content for every row of `docs`.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest doc_id
    (nulls last). `text_sha256` hashes the text with whitespace removed, and `content` hashes the
    original text. Null, empty and blank texts are all duplicates of each other. Identical rows
    each count towards `group_size` and get the same result. `fan_in` is the number of runs merged
    at a time and must be a power of two.
    """
    normalized = docs.select(
        (-F.length(text_or_empty())).alias("shortness"),
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        content_hash().alias("content"),
        F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "").alias("squeezed"),
    )
    entries = checkpoint_to_parquet(
        normalized.select(
            F.spark_partition_id().alias("run"),
            F.xxhash64("squeezed").alias("digest"),
            F.unhex(F.sha2("squeezed", 256)).alias("sha256"),
            F.struct("shortness", "lacks_id", "doc_id", "content").alias("claim"),
        )
    )
    duplicate_groups = merge_runs(entries, fan_in).where("group_size > 1")
    canonical = F.coalesce("winner", "claim")
    return join_lookup(entries, duplicate_groups, "digest", "sha256").select(
        "claim.doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical == F.col("claim")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "claim.content",
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, unchanged, with one copy of identical rows."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, fan_in))


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Aggregate `entries` (run, digest, sha256, claim) to the minimum `claim` and count per text."""
    if fan_in < 2 or fan_in & (fan_in - 1):
        raise ValueError(f"fan_in must be a power of two from 2, not {fan_in}")
    run_bits = (entries.agg(F.max("run")).first()[0] or 1).bit_length()
    bits_per_round = fan_in.bit_length() - 1
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    runs = entries.selectExpr(
        "run", "digest", "sha256", "claim AS winner", "1L AS group_size"
    )
    for merged_bits in range(0, run_bits, bits_per_round):
        group_bits = min(merged_bits + bits_per_round, run_bits)
        group_start = F.shiftleft(F.shiftright("run", group_bits), group_bits)
        digest_prefix = F.shiftrightunsigned("digest", 64 - group_bits).cast("int")
        shuffled = runs.withColumn("run", group_start + digest_prefix)
        shuffled = shuffled.repartitionById(min(num_partitions, 1 << run_bits), "run")
        sorted_runs = shuffled.sortWithinPartitions("run", "digest", "sha256")
        runs = sorted_runs.groupBy("run", "digest", "sha256").agg(
            F.min("winner").alias("winner"), F.sum("group_size").alias("group_size")
        )
    return runs.drop("run")
