"""Hash-partition entity tables by id, so that a load rewrites only the affected buckets.

Each bucket name includes the total bucket count. Partitions written with a different count, or
before bucketing was introduced, are therefore treated as affected and rebucketed by the next load.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.parsing import as_column
from adstrata.sources.tables import Partitioning

BUCKETS_SETTING = "spark.adstrata.entityBuckets"
DEFAULT_BUCKETS = 8


def _get_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))


def bucket_of(spark: SparkSession, key: Column | str = "id") -> Column:
    """Return the bucket name for `key`, such as `3of8`."""
    bucket_id = F.pmod(F.xxhash64(as_column(key)), F.lit(_get_bucket_count(spark)))
    return F.concat(bucket_id.cast("string"), F.lit(f"of{_get_bucket_count(spark)}"))


def get_affected_partitions(
    spark: SparkSession, partitions: Iterable[str], buckets: Collection[str]
) -> list[str]:
    """Return the partitions that may contain keys from the given buckets."""
    suffix = f"of{_get_bucket_count(spark)}"
    return [
        p
        for p in partitions
        if not p.endswith(suffix) or p.rpartition("-")[2] in buckets
    ]


BY_BUCKET = Partitioning("bucket", bucket_of)
