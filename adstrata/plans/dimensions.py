"""Read entities for reports and analyses, from a warehouse or directly from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstrata.operators.schema import union_all
from adstrata.operators.versions import build_scd2_versions
from adstrata.plans.dimension_models import ENTITY_MODELS, DimensionModel, HistoryModel
from adstrata.sources.raw import EntityTable
from adstrata.sources.reading import MissingTableError, find_raw, is_catalog
from adstrata.sources.snapshots import get_run_updates
from adstrata.sources.tables import TableSpec, Warehouse


def _read_if_exists(
    spark: SparkSession, source: str, spec: TableSpec
) -> DataFrame | None:
    if is_catalog(source):
        return None
    table = Warehouse(spark, source).open(spec)
    return table.read() if table.exists else None


def read_timeline(
    spark: SparkSession, source: str, model: HistoryModel, *columns: str
) -> DataFrame:
    """Read entity states, timestamped by `effective_from`, that capture every change.

    Uses stored versions if available, otherwise per-run updates from the raw table. Pass `columns`
    if only some of the tracked columns are needed.
    """
    if (versions_df := _read_if_exists(spark, source, model.table)) is not None:
        return versions_df
    if (snapshots_df := find_raw(spark, source, model.source)) is None:
        raise MissingTableError(source, model.source.name, model.name)
    return get_run_updates(snapshots_df, columns=columns or None)


def read_history(spark: SparkSession, source: str, model: HistoryModel) -> DataFrame:
    """Read all versions of each entity, building them from the raw table if none are stored."""
    timeline_df = read_timeline(spark, source, model)
    is_stored = "is_current" in timeline_df.columns
    return (
        timeline_df
        if is_stored
        else model.rows(build_scd2_versions(timeline_df, model.tracked))
    )


def find_snapshots(
    spark: SparkSession, source: str, table: EntityTable
) -> DataFrame | None:
    """Return snapshots that include the latest under each of the table's orderings, or None.

    A warehouse stores exactly these snapshots alongside its dimensions. The dimensions are not an
    equivalent source: they reject some snapshots, merge IDs that differ as strings, and ignore
    changes to untracked columns.
    """
    snapshots_df = _read_if_exists(spark, source, table.newest)
    snapshots_df = (
        find_raw(spark, source, table) if snapshots_df is None else snapshots_df
    )
    return (
        find_dimension_snapshots(spark, source, table)
        if snapshots_df is None
        else snapshots_df
    )


def read_snapshots(spark: SparkSession, source: str, table: EntityTable) -> DataFrame:
    """Like `find_snapshots`, but raise `MissingTableError` if there are none."""
    if (snapshots_df := find_snapshots(spark, source, table)) is None:
        raise MissingTableError(source, table.name, table.newest.name)
    return snapshots_df


def find_dimension_snapshots(
    spark: SparkSession, source: str, table: EntityTable
) -> DataFrame | None:
    """Recover snapshots from a migrated dimension and its rejected rows, or return None."""
    model = ENTITY_MODELS.get(table.name)
    stored_df = (
        _read_if_exists(spark, source, model.table)
        if isinstance(model, DimensionModel)
        else None
    )
    if stored_df is None:
        return None
    rejected_df = Warehouse(spark, source).open(table.rejects).read().drop("reason")
    return union_all([model.snapshots(stored_df), rejected_df])
