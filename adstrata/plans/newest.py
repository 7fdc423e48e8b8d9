"""Store the latest raw snapshots of each entity for reports and analyses.

Readers deduplicate on read, so stale or duplicate snapshots are harmless. Each load therefore
appends only the latest snapshots in its batch, and the table is compacted periodically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adstrata.plans.dimensions import find_dimension_snapshots
from adstrata.plans.ledger import SnapshotDelta
from adstrata.sources.raw import EntityTable
from adstrata.sources.snapshots import get_latest_snapshots
from adstrata.sources.tables import Warehouse

LOADS_PER_REWRITE = 16


def load_newest(
    snapshots: DataFrame, source: EntityTable, warehouse: Warehouse
) -> None:
    """Load new snapshots from the full source. If any arrived late, re-rank all snapshots."""
    table = warehouse.open(source.newest)
    delta = SnapshotDelta.of(snapshots, table)
    if delta.any or not table.exists:
        batch_df = (
            snapshots if delta.late else snapshots.where(SnapshotDelta.is_new(table))
        )
        add_newest(batch_df, source, warehouse, **delta.progress)


def add_newest(
    offered: DataFrame,
    source: EntityTable,
    warehouse: Warehouse,
    **progress: int | None,
) -> None:
    """Add a batch of snapshots. A new table is seeded from the warehouse's dimension table."""
    spark = warehouse.spark
    table = warehouse.open(source.newest)
    if 0 < len(table.folders()) < LOADS_PER_REWRITE:
        table.append(get_latest_snapshots(offered, source), **progress)
        return
    existing_df = (
        table.read()
        if table.exists
        else find_dimension_snapshots(spark, warehouse.path, source)
    )
    combined_df = offered if existing_df is None else existing_df.unionByName(offered)
    table.replace(get_latest_snapshots(combined_df, source), **progress)
