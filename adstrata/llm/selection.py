"""Filter or replicate full documents using decisions computed on a narrow projection."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.llm.columns import content_hash
from adstrata.operators.joins import broadcast_if_small
from adstrata.session import checkpoint_to_parquet


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked kept in `decisions` (doc_id, content, kept), deduplicated."""
    return replicate_documents(
        docs, decisions, content_hash(), F.max("kept").cast("int")
    )


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, content_key: Column, n_copies: Column
) -> DataFrame:
    """Return each document `n_copies` times, with all its columns unchanged.

    `decisions` has one row per row of `docs`, with its doc_id and `content` hash. Rows that match
    on both count as one document, and `n_copies` is an aggregate over their decisions. Only
    documents that are duplicated or need a copy count other than 1 are joined, so the text is not
    shuffled when that set is small enough to broadcast.
    """
    copy_counts = decisions.groupBy("doc_id", "content")
    copy_counts = copy_counts.agg(
        n_copies.cast("int").alias("copies"), F.count("*").alias("n_rows")
    )
    overrides = checkpoint_to_parquet(copy_counts.where("copies != 1 OR n_rows > 1"))
    n_overrides, n_duplicated = overrides.selectExpr(
        "count(*)", "count_if(n_rows > 1)"
    ).first()

    temp_col_name = f"decision_{uuid.uuid4().hex}"
    decision = F.col(temp_col_name)
    lookup = broadcast_if_small(
        overrides.select(F.struct("*").alias(temp_col_name)), n_overrides
    )
    join_condition = F.col("doc_id").eqNullSafe(decision["doc_id"]) & (
        content_key == decision["content"]
    )
    joined = docs.join(lookup, join_condition, "left")
    if n_duplicated:
        is_duplicate = F.coalesce(decision["n_rows"], F.lit(1)) > 1
        joined = joined.where(~is_duplicate).union(
            joined.where(is_duplicate).dropDuplicates([temp_col_name])
        )
    copy_array = F.array_repeat(F.lit(True), F.coalesce(decision["copies"], F.lit(1)))
    return joined.withColumn(temp_col_name, F.explode(copy_array)).drop(temp_col_name)
