"""Update dimensions and SCD2 histories incrementally as snapshots land.

Warehouse tables are the only state, and merging a micro-batch is idempotent. Only the ids in a
micro-batch are recomputed, and only their buckets are rewritten. The streams write the same tables
as the scheduled refresh, so reports and analyses read them as usual.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adstrata.functions.dates import timestamp_literal_from_micros, datetime_from_micros
from adstrata.operators.joins import join_lookup
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.schema import union_all
from adstrata.operators.snapshots import get_latest_per_key
from adstrata.operators.versions import build_scd2_from_snapshots
from adstrata.plans.buckets import bucket_of, get_affected_partitions
from adstrata.plans.dimension_load import is_closed_before, get_closed_partitions_since
from adstrata.plans.dimension_models import (
    DimensionModel,
    HistoryModel,
    get_current_partitions,
)
from adstrata.plans.newest import add_newest
from adstrata.session import run_concurrently
from adstrata.sources.raw import EntityTable
from adstrata.sources.tables import Warehouse
from adstrata.streaming.landing import Landing, append_once


def stream_settings(
    landing: Landing, table: EntityTable, warehouse: Warehouse
) -> StreamingQuery:
    """Maintain the latest snapshots of a table that has no dimension, such as campaign budgets."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        add_newest(batch_df, table, warehouse)

    return landing.start(
        landing.parquet(warehouse, table), process_batch, warehouse, table.newest.name
    )


def stream_dimension(
    landing: Landing, model: DimensionModel, warehouse: Warehouse
) -> StreamingQuery:
    """Upsert each entity's latest snapshot into a dimension, handling out-of-order arrivals."""
    spark = warehouse.spark

    def upsert(batch_df: DataFrame) -> None:
        table = warehouse.open(model.table)
        keyed_df = batch_df.withColumn("id", model.key())
        (buckets,) = keyed_df.agg(F.collect_set(bucket_of(spark))).first()
        partitions = get_affected_partitions(spark, table.partitions, buckets)
        matched_df, unmatched_df = _split_by_batch_ids(table.read(partitions), keyed_df)
        latest_df = model.rows(model.snapshots(matched_df).unionByName(batch_df))
        table.replace(unmatched_df.unionByName(latest_df), partitions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejects_table = warehouse.open(model.source.rejects)
        steps = [
            partial(upsert, batch_df),
            partial(append_once, rejects_table, model.rejected(batch_df), batch_id),
            partial(add_newest, batch_df, model.source, warehouse),
        ]
        run_concurrently(spark, steps)

    return landing.start(
        landing.parquet(warehouse, model.source), process_batch, warehouse, model.name
    )


def stream_history(
    landing: Landing, model: HistoryModel, warehouse: Warehouse
) -> StreamingQuery:
    """Maintain the SCD2 history of each entity, placing late snapshots in extraction order.

    The scheduled load uses one snapshot per run, but this stream uses every snapshot. A late one
    can split a version, so a snapshot that was previously a no-op may now open a new version. All
    snapshots are therefore logged, and the history is rebuilt from the micro-batch's earliest
    timestamp. When snapshots arrive in order, this only affects the current versions.
    """
    spark = warehouse.spark

    def merge_history(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.open(model.table)
        log_table = warehouse.open(model.source.log)
        extracted_micros = F.unix_micros(EXTRACTED_AT)
        stats_df = batch_df.agg(
            F.min(extracted_micros),
            F.max(extracted_micros),
            F.collect_set(bucket_of(spark)),
        )
        start, end, buckets = stats_df.first()
        if start is None:
            table.create()
            return
        append_once(log_table, batch_df, batch_id)
        log_df = log_table.read(
            log_table.weeks_since(datetime_from_micros(start).date())
        )
        partitions = get_affected_partitions(
            spark, get_current_partitions(table), buckets
        ) + get_closed_partitions_since(table, start)
        history_df = table.read(partitions)
        matched_df, unmatched_df = _split_by_batch_ids(
            history_df.where(~is_closed_before(start)), batch_df
        )
        snapshots_df, _ = _split_by_batch_ids(
            log_df.where(F.col(EXTRACTED_AT) >= timestamp_literal_from_micros(start)),
            batch_df,
        )
        rebuilt_df = _rebuild_versions(matched_df, snapshots_df, model)
        table.replace(
            union_all(
                [history_df.where(is_closed_before(start)), unmatched_df, rebuilt_df]
            ),
            partitions,
            through=max(end, table.progress.get("through", end)),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_latest = partial(add_newest, batch_df, model.source, warehouse)
        run_concurrently(
            spark, [partial(merge_history, batch_df, batch_id), update_latest]
        )

    return landing.start(
        landing.parquet(warehouse, model.source), process_batch, warehouse, model.name
    )


def _split_by_batch_ids(
    df: DataFrame, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `id` is in the batch and rows whose `id` is not."""
    ids_df = batch_df.select("id").distinct()
    return join_lookup(df, ids_df, "id", how="left_semi"), join_lookup(
        df, ids_df, "id", how="left_anti"
    )


def _rebuild_versions(
    versions_df: DataFrame, snapshots_df: DataFrame, model: HistoryModel
) -> DataFrame:
    """Rebuild SCD2 versions from each existing version's first snapshot plus `snapshots_df`."""
    initial_snapshots_df = versions_df.withColumnRenamed("effective_from", EXTRACTED_AT)
    combined_df = union_all([snapshots_df, initial_snapshots_df]).select(
        snapshots_df.columns
    )
    timeline_df = get_latest_per_key(combined_df, ["id", EXTRACTED_AT], order=[])
    timeline_df = timeline_df.withColumnRenamed(EXTRACTED_AT, "effective_from")
    return model.rows(build_scd2_from_snapshots(timeline_df, model.tracked))
