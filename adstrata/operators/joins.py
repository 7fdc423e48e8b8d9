"""Join helpers for skewed keys and for inputs that may be too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Config key and default for the broadcast row limit. The broadcast tables have only a few key
# and date columns, so the default corresponds to a hash table of about 200 MB.
BROADCAST_ROWS_SETTING = "spark.adstrata.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether a narrow DataFrame with `row_count` rows is within the broadcast limit."""
    return row_count <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a narrow DataFrame for broadcast if `max_rows`, a guaranteed upper bound, allows it."""
    return F.broadcast(df) if can_broadcast(df.sparkSession, max_rows) else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join `df`, whose join keys may be heavily skewed, to a lookup table with one row per key.

    Spark broadcasts the lookup table if it is small. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if both sides come directly from a shuffle, which is not the
    case for a table just grouped by the join key. Adding the key's hash to the join keys forces a
    shuffle on each side, and speeds up sorting for long ids that share a prefix.
    """
    key_hash = F.xxhash64(*keys)
    left_df, right_df = (
        side.withColumn("_key_hash", key_hash) for side in (df, lookup_df)
    )
    return left_df.join(right_df, ["_key_hash", *keys], how).drop("_key_hash")
