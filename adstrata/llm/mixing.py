"""Resample documents so that the mix of sources matches target weights.

If a source must supply 1.3 times its word count, every document is included once, and again with
probability 0.3. Independent draws would miss the target by a random amount. Pivotal sampling pairs
undecided documents and randomly shifts expected words between them until one is selected or
rejected, preserving each document's inclusion probability and the pair's expected word count. Each
node of the reduction tree therefore leaves at most one document undecided, which is paired with
those of its sibling nodes at the next level. See Deville and Tillé,
"Unequal probability sampling without replacement through a splitting method", 1998.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstrata.llm.batches import map_groups, group_start_mask
from adstrata.llm.columns import content_hash, text_or_empty, split_words
from adstrata.llm.selection import replicate_documents
from adstrata.operators.joins import broadcast_if_small, join_lookup
from adstrata.operators.schema import union_all
from adstrata.session import checkpoint_to_parquet

BUDGET = 1.5
MAX_COPIES = 2
FAN_IN = 256

_NODE_KEYS = ("source_number", "node")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute a copy count per row of `docs` (doc_id, text, source) from `weights` (source, weight).

    Returns doc_id, size (word count), source_size, target, taken, copies, source and content (a
    hash of text and source). `budget` times the total word count is allocated to the sources by
    weight. Each target is capped at `max_copies` times the source's size, and the excess is
    redistributed to the other sources by weight. A source's sampled word count is within half a
    document of its target. The result depends on `seed`, but not on row order or partitioning.

    Null is treated as a regular source. Sources without a finite, positive weight are not sampled,
    and multiple weights for one source are summed. Documents with no words are never sampled. Rows
    with a duplicate or null doc_id are sampled individually.
    """
    if not 0 <= budget < math.inf or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "budget must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    content = content_hash("source").alias("content")
    doc_sizes = checkpoint_to_parquet(
        docs.select("doc_id", content, _null_safe_source_key(), size)
    )
    source_id = F.monotonically_increasing_id()
    sources = checkpoint_to_parquet(
        _aggregate_sources(doc_sizes, weights).withColumn("source_number", source_id)
    )
    n_sources, max_docs = sources.agg(F.count("*"), F.max("n_docs")).first()
    sources = sources.withColumn(
        "target", _compute_target_size(sources, budget, max_copies)
    ).drop("weight")

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    leaf_id = F.pmod(
        F.xxhash64("doc_id", "content", F.lit(seed)), F.ceil(F.col("n_docs") / fan_in)
    )
    leaves = join_lookup(
        doc_sizes, broadcast_if_small(sources, n_sources), "key"
    ).withColumns(
        {"sure": F.floor(rate), "chance": rate - F.floor(rate), "node": leaf_id}
    )
    rounded = _round_probabilities(
        leaves, math.ceil((max_docs or 1) / fan_in), seed, fan_in
    )
    copies = F.col("sure") + (F.col("chance") >= 0.5).cast("long")
    return rounded.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "key.source",
        "content",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, replicated by their copy counts from `plan_mix`."""
    plan = plan_mix(docs, weights, budget, max_copies, seed)
    return replicate_documents(docs, plan, content_hash("source"), F.sum("copies"))


def assign_round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to sources sorted by code point, nulls last.

    Sources are range-partitioned and numbered within each partition. Only one count per partition
    is collected to the driver, so this scales to as many sources as there are documents.
    """
    if not pattern:
        raise ValueError("pattern needs at least one weight")
    order = F.asc_nulls_last("source")
    sorted_sources = docs.select("source").distinct().orderBy(order)
    sources = checkpoint_to_parquet(
        sorted_sources.withColumn("range", F.spark_partition_id())
    )
    counts = dict(sources.groupBy("range").count().collect())
    sizes = (
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    )
    offsets = F.lit([offset % len(pattern) for offset in accumulate(sizes, initial=0)])
    row_index = F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    weight_index = (offsets[F.col("range")] + row_index) % len(pattern)
    return sources.select("source", F.lit(list(pattern))[weight_index].alias("weight"))


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct so that nulls match when it is used as a join key."""
    return F.struct("source").alias("key")


def _aggregate_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per source with its `source_size`, `n_docs` and `weight`, which may be 0."""
    totals = F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    weight = F.sum("weight").cast("double").alias("weight")
    is_valid = (F.col("weight") > 0) & (F.col("weight") < math.inf)
    weights = weights.where(is_valid).groupBy(_null_safe_source_key()).agg(weight)
    return (
        doc_sizes.groupBy("key")
        .agg(*totals)
        .join(weights, "key", "left")
        .fillna({"weight": 0.0})
    )


def _compute_target_size(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Compute each source's target word count, redistributing the excess from capped sources.

    Each iteration aggregates the sources and raises the words per unit of weight to what the
    uncapped sources must supply. This is Newton's method, so it converges in a few iterations.
    """
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        target = F.least(cap, weight * words_per_weight)
        is_uncapped = (weight > 0) & (target < cap)
        remaining_words = budget * F.sum("source_size") - F.sum(
            F.when(is_uncapped, 0.0).otherwise(target)
        )
        next_estimate = sources.agg(
            remaining_words / F.sum(F.when(is_uncapped, weight))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return target
        words_per_weight = next_estimate


def _round_probabilities(
    df: DataFrame, n_nodes: int, seed: int, fan_in: int
) -> DataFrame:
    """Round each `chance` to 0 or 1 by tree reduction, leaving at most one per source unrounded."""
    decided_dfs = []
    for level in count():
        row_hash = F.xxhash64("doc_id", "content", F.lit(seed), F.lit(level))
        df = df.withColumn("draw", F.shiftrightunsigned(row_hash, 11) / 2**53)
        # Process long documents first so that the one left undecided tends to be short.
        order = [F.desc("size"), "doc_id", "content", "chance"]
        df = map_groups(
            df, _NODE_KEYS, _pivotal_sample_batch, df.schema.toNullable().toDDL(), order
        )
        if n_nodes <= 1:
            return union_all([*decided_dfs, df])
        df = checkpoint_to_parquet(df)
        decided_dfs.append(df.where("chance IN (0, 1)"))
        parent = F.floor(F.col("node") / fan_in)
        df = df.where("chance NOT IN (0, 1)").withColumn("node", parent)
        n_nodes = math.ceil(n_nodes / fan_in)


def _pivotal_sample_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    probs, sizes, draws = (
        batch[name].to_pylist() for name in ("chance", "size", "draw")
    )
    pending = []
    for row, is_group_start in enumerate(group_start_mask(batch, _NODE_KEYS)):
        pair = [
            i for i in ([] if is_group_start else pending) + [row] if 0 < probs[i] < 1
        ]
        if len(pair) == 2:
            a, b = pair
            probs[a], probs[b] = apply_pivotal_step(
                probs[a], sizes[a], probs[b], sizes[b], draws[b]
            )
        pending = pair
    column_index = batch.schema.get_field_index("chance")
    return batch.set_column(column_index, "chance", pa.array(probs, pa.float64()))


def apply_pivotal_step(
    prob_a: float, size_a: int, prob_b: float, size_b: int, draw: float
) -> tuple[float, float]:
    """Shift as many expected words as possible to one document, chosen at random without bias."""
    words_a = prob_a * size_a
    total_words = words_a + prob_b * size_b
    max_a = min(total_words, size_a)
    max_b = min(total_words, size_b)
    min_a = total_words - max_b
    if draw * (max_a - min_a) < words_a - min_a:
        return max_a / size_a, min((total_words - max_a) / size_b, 1.0)
    return min(min_a / size_a, 1.0), max_b / size_b
