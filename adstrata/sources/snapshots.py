"""Run detection, deduplication and versioning for entity snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.functions.dates import utc_date
from adstrata.operators.runs import EXTRACTED_AT, RunIndex
from adstrata.operators.schema import union_all
from adstrata.operators.snapshots import get_latest_per_key
from adstrata.operators.versions import build_scd2_versions
from adstrata.sources.raw import EntityTable

# Image snapshots have their own `run_id` (the extractor's job id); run updates rename it to this.
EXTRACTOR_JOB = "extractor_job"


def _with_feed_columns(snapshots_df: DataFrame) -> DataFrame:
    return snapshots_df.withColumns(
        {"feed": F.lit(""), "date": F.lit(None).cast("date")}
    )


def detect_snapshot_runs(snapshots_df: DataFrame) -> RunIndex:
    """Detect the extraction runs in an entity table."""
    return RunIndex.of_rows(_with_feed_columns(snapshots_df))


def get_run_updates(
    snapshots_df: DataFrame,
    runs: RunIndex | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest snapshot per id in each run (all by default), as updates to a history.

    The extraction time is renamed to `effective_from`. Pass `columns` to select a subset.
    """
    runs = detect_snapshot_runs(snapshots_df) if runs is None else runs
    tagged_df = runs.tag(
        _with_feed_columns(snapshots_df.withColumnRenamed("run_id", EXTRACTOR_JOB))
    )
    latest_df = get_latest_per_key(
        tagged_df.drop("feed", "date"), ["id", "run_id"], [EXTRACTED_AT], columns
    )
    return latest_df.withColumnRenamed(EXTRACTED_AT, "effective_from")


def get_latest_snapshots(snapshots_df: DataFrame, table: EntityTable) -> DataFrame:
    """Return the union of the latest snapshots per key under each of the table's rankings."""
    columns = table.schema.names
    return union_all(
        get_latest_per_key(
            snapshots_df.select(*columns, key().alias("_key")), ["_key"], order
        )
        for key, order in table.rankings
    ).select(*columns)


def build_daily_versions(
    snapshots_df: DataFrame, key: str, attribute: str
) -> DataFrame:
    """Build the SCD2 history of an attribute's end-of-day (UTC) value, with `key` renamed to `id`.

    Only days on which the value changed are kept, regardless of the number of snapshots.
    """
    dated_df = snapshots_df.withColumn("effective_from", utc_date(EXTRACTED_AT))
    daily_df = get_latest_per_key(
        dated_df, [key, "effective_from"], [EXTRACTED_AT], [attribute]
    )
    timeline_df = daily_df.select(F.col(key).alias("id"), "effective_from", attribute)
    return build_scd2_versions(timeline_df, [attribute])
