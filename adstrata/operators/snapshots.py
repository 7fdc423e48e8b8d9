"""Deduplicate and upsert entity snapshots to keep one current row per entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest row per key by `order`, with nulls lowest, plus any `extra` aggregates.

    Ties go to the greatest row, comparing the remaining columns from left to right, so the result
    is deterministic. Passing the required `columns` prunes the columns to their right, which could
    only break ties between rows that are identical in every required column.

    This uses an aggregate rather than a window: duplicates of a hot key are reduced before the
    shuffle, and Spark knows the keys are unique, so it can eliminate a left join whose columns are
    unused.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    while columns is not None and value_cols and value_cols[-1] not in columns:
        value_cols.pop()
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("_latest"), *extra
    )
    return latest_df.select("*", "_latest.*").drop("_latest")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace target rows that match an update on `keys` and insert new keys, without deletes."""
    return target_df.join(
        updates_df.select(*keys), list(keys), "left_anti"
    ).unionByName(updates_df)
