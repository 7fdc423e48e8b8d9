"""Track extraction runs incrementally as rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adstrata.operators.schema import names
from adstrata.sources.calendars import build_runs_spec, merge_into_runs
from adstrata.sources.insights import with_keys
from adstrata.sources.raw import InsightTable
from adstrata.sources.tables import Table, TableSpec, Warehouse
from adstrata.streaming.landing import Landing, is_batch_pending


def merge_batch(
    runs: Table, batch: DataFrame, batch_id: int, table: InsightTable
) -> None:
    """Merge a micro-batch into the runs table, skipping it if it is already committed.

    The batch is pre-aggregated per time slot in parallel, so no single task processes a whole feed,
    as it would with a streaming session window.
    """
    if is_batch_pending(runs, batch_id):
        runs.replace(merge_into_runs(runs, with_keys(batch, table)), batch_id=batch_id)


def _landed_runs_spec(table: InsightTable) -> TableSpec:
    return build_runs_spec(f"{table.name}_landed")


def stream_runs(
    landing: Landing, table: InsightTable, warehouse: Warehouse
) -> StreamingQuery:
    """Start a stream that keeps `<table>_landed_runs` up to date."""
    spec = _landed_runs_spec(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(warehouse.open(spec), batch_df, batch_id, table)

    return landing.start(
        landing.parquet(warehouse, table), process_batch, warehouse, spec.name
    )


def read_detected_runs(table: InsightTable, warehouse: Warehouse) -> DataFrame:
    """Return the runs detected so far, each with the date range it will restate."""
    return (
        warehouse.open(_landed_runs_spec(table))
        .read()
        .withColumn("bad_dates", F.col("row_count") - F.col("valid_rows"))
        .select(
            *names("feed started_at ended_at row_count bad_dates min_date max_date")
        )
    )
