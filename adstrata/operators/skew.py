"""Single-shuffle aggregations that tolerate data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.functions.metrics import sum_columns

# Config key and default for the row count above which a key is considered hot.
HOT_KEY_ROWS_SETTING = "spark.adstrata.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000
# Any key beyond this limit accounts for at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Config key and default for the target rows per task, for tasks that widen their input rows.
TASK_ROWS_SETTING = "spark.adstrata.taskRows"
DEFAULT_TASK_ROWS = 200_000


def hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return the hashes of the `key` values, including null, that exceed the hot key threshold."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    hot_keys_df = df.groupBy(F.xxhash64(key)).count().where(F.col("count") > threshold)
    return [
        key_hash
        for key_hash, _ in hot_keys_df.orderBy(F.desc("count")).head(MAX_HOT_KEYS)
    ]


def repartition_by_row_count(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by `key`, deriving the partition count from `row_count` rather than byte size.

    AQE sizes partitions by compressed bytes, which makes them far too large for narrow rows that a
    join then widens. It does not coalesce an explicit partition count. Repartition both sides of
    that join with the same `row_count`, or one of them is shuffled again.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if num_partitions < 2:
        return df.repartition(key)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), key
    )


def sum_partitioned_by_key(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str],
    metric_cols: Sequence[str],
    hot_key_hashes: Sequence[int],
    row_count: int = 0,
) -> DataFrame:
    """Sum `metric_cols` by `group_cols` and `key`, leaving the result partitioned by `key` only.

    A subsequent join on `key` needs no extra shuffle. Spark cannot partially aggregate before this
    repartition, so hot keys are pre-aggregated separately. `hot_key_hashes` affects performance
    only, not the result. If given, `row_count` sizes partitions as in `repartition_by_row_count`.
    """

    def sum_metrics(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*group_cols, key).agg(*sum_columns(*metric_cols))

    df = df.select(*group_cols, key, *metric_cols)
    if hot_key_hashes:
        is_hot = F.xxhash64(key).isin(list(hot_key_hashes))
        df = df.where(~is_hot).union(sum_metrics(df.where(is_hot)))
    return sum_metrics(repartition_by_row_count(df, key, row_count))
