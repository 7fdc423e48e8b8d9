"""Jobs that each load and return one dimension or history table.

Like the fact jobs, each runs a backfill and then merges an increment into the stored table. The
load is skipped if the source is missing. Rejected snapshots are written to `<source>_rejects`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.defaults import BACKFILL_END
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.schema import names, union_all
from adstrata.operators.versions import with_recency_rank
from adstrata.plans import dimension_models as models
from adstrata.plans.dimension_load import load_dimension, load_history
from adstrata.plans.dimension_models import (
    VALIDITY_TYPES,
    DimensionModel,
    HistoryModel,
    MergeRule,
)
from adstrata.plans.newest import load_newest
from adstrata.session import run_concurrently
from adstrata.sources.reading import find_raw
from adstrata.sources.snapshots import detect_snapshot_runs
from adstrata.sources.tables import Warehouse


def _load(
    model: DimensionModel | HistoryModel,
    source: str,
    warehouse: Warehouse,
    merge_fn: Callable[[DataFrame], None],
) -> DataFrame:
    """Merge any source snapshots, store the latest ones separately, and read the model's table."""
    snapshots_df = find_raw(warehouse.spark, source, model.source)
    if snapshots_df is not None:
        load_latest_snapshots = partial(
            load_newest, snapshots_df, model.source, warehouse
        )
        run_concurrently(
            warehouse.spark, [partial(merge_fn, snapshots_df), load_latest_snapshots]
        )
    return warehouse.open(model.table).read().select(*model.columns)


def _load_dimension(
    model: DimensionModel, source: str, warehouse: Warehouse, cutoff: datetime
) -> DataFrame:
    """Backfill a new dimension with snapshots extracted before `cutoff`, then load the rest."""

    def merge_snapshots(snapshots_df: DataFrame) -> None:
        if not warehouse.has(model.name):
            load_dimension(
                snapshots_df.where(F.col(EXTRACTED_AT) < cutoff), model, warehouse
            )
        load_dimension(snapshots_df, model, warehouse)

    return _load(model, source, warehouse, merge_snapshots)


def _history(
    model: HistoryModel, source: str, warehouse: Warehouse, at_once: bool = False
) -> DataFrame:
    """Backfill a new history with earlier runs, then merge the latest; `at_once` uses one load."""

    def merge_snapshots(snapshots_df: DataFrame) -> None:
        runs = detect_snapshot_runs(snapshots_df)
        if not (at_once or warehouse.has(model.name)):
            load_history(snapshots_df, model, warehouse, runs.before_newest())
        load_history(snapshots_df, model, warehouse, runs)

    return _load(model, source, warehouse, merge_snapshots)


def account_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = BACKFILL_END,
) -> DataFrame:
    """Load one row per account, from the most recently extracted snapshot."""
    return _load_dimension(
        models.ACCOUNT_HISTORY, source, Warehouse(spark, target), cutoff
    )


def campaign_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = BACKFILL_END,
) -> DataFrame:
    """Load one row per campaign, from the most recently updated snapshot in its latest load."""
    return _load_dimension(
        models.CAMPAIGN_HISTORY, source, Warehouse(spark, target), cutoff
    )


def ad_set_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = BACKFILL_END,
) -> DataFrame:
    """Load one row per ad set, with IDs cast to integers."""
    return _load_dimension(
        models.AD_SET_HISTORY, source, Warehouse(spark, target), cutoff
    )


def ad_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = BACKFILL_END,
) -> DataFrame:
    """Load one row per ad, including its creative ID, with IDs cast to integers."""
    return _load_dimension(models.AD_HISTORY, source, Warehouse(spark, target), cutoff)


def creative_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the SCD Type 2 creative history. Attributes missing from the source are null."""
    return _history(models.CREATIVE_HISTORY, source, Warehouse(spark, target))


def ad_image_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the SCD Type 2 image history. The extractor's job ID is stored but not versioned."""
    return _history(models.IMAGE_HISTORY, source, Warehouse(spark, target))


def custom_conversions_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the SCD Type 2 custom conversion history. A tenant-only change creates no version."""
    return _history(models.CONVERSION_HISTORY, source, Warehouse(spark, target))


def image_history_close_always(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the image history using the legacy `CLOSE_ALWAYS` merge rule.

    The rule closes every matched row without inserting a new version. Use it to reconcile with
    tables built that way.
    """
    model = models.IMAGE_HISTORY.under(MergeRule.CLOSE_ALWAYS)
    output_columns = "id account_id name status creatives updated_time permalink_url url_128 run_id tenant"
    history_df = _history(model, source, Warehouse(spark, target), at_once=True)
    return history_df.select(*names(output_columns), *VALIDITY_TYPES)


def conversion_history_close_on_change(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the custom conversion history using the legacy `CLOSE_ON_CHANGE` merge rule.

    The rule inserts each new version one load late. Use it to reconcile with tables built that way.
    """
    model = models.CONVERSION_HISTORY.under(MergeRule.CLOSE_ON_CHANGE)
    history_df = _history(model, source, Warehouse(spark, target), at_once=True)
    return history_df.select(*model.source.columns, *VALIDITY_TYPES)


def hierarchy_version_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load every version of each account, campaign, ad set and ad; `recency` 1 is the latest.

    Each entity type is stored in a separate table with all of its tracked columns.
    """
    warehouse = Warehouse(spark, target)

    def load_versions(model: HistoryModel) -> DataFrame:
        history_df = with_recency_rank(_history(model, source, warehouse, at_once=True))
        entity_col = F.lit(model.source.name).alias("entity")
        return history_df.select(
            entity_col, *names("id recency name account_id tenant"), *VALIDITY_TYPES
        )

    tasks = [partial(load_versions, model) for model in models.HIERARCHY_VERSIONS]
    return union_all(run_concurrently(spark, tasks))
