"""Merge entity snapshots into dimension and history tables.

Load progress is committed atomically with the merged data, so snapshots are marked as processed
only if the merge succeeds, and are not merged again. The raw tables are never modified.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.functions.dates import (
    timestamp_literal_from_micros,
    get_week_start_date,
    datetime_from_micros,
)
from adstrata.operators import versions
from adstrata.operators.runs import EXTRACTED_AT, RunIndex
from adstrata.operators.schema import add_missing_columns, conform_to_schema, union_all
from adstrata.operators.snapshots import get_latest_per_key, upsert
from adstrata.plans.buckets import bucket_of, get_affected_partitions
from adstrata.plans.dimension_models import (
    CLOSED,
    DimensionModel,
    HistoryModel,
    MergeRule,
    get_current_partitions,
)
from adstrata.plans.ledger import SnapshotDelta, RunLedger
from adstrata.session import checkpoint, run_concurrently
from adstrata.sources.snapshots import (
    EXTRACTOR_JOB,
    get_run_updates,
    detect_snapshot_runs,
)
from adstrata.sources.tables import Table, Warehouse


def load_dimension(
    snapshots: DataFrame, model: DimensionModel, warehouse: Warehouse
) -> None:
    """Upsert the latest unprocessed snapshot of each entity.

    Unprocessed snapshots are those extracted since the previous load, unless the count of older
    snapshots has grown. Only then is the receipts table read to identify late-arriving snapshots.
    """
    spark = warehouse.spark
    table = warehouse.open(model.table)
    snapshots = conform_to_schema(
        add_missing_columns(snapshots, model.source.schema), model.source.schema
    )
    bucket = bucket_of(spark, model.key())
    bucket_if_new = F.when(SnapshotDelta.is_new(table), bucket)
    delta = SnapshotDelta.of(
        snapshots, table, F.collect_set(bucket_if_new), F.count(model.rejection())
    )
    new_buckets, rejected_count = delta.extra

    def merge() -> None:
        if not delta.any:
            table.create()
            return
        receipts = warehouse.open(model.receipts)
        load_count = table.progress.get("loads", 0)
        digest = F.xxhash64(F.to_json(F.struct(*model.source.columns)))
        hashed_df = snapshots.withColumn("digest", digest)
        updates_df = hashed_df.where(SnapshotDelta.is_new(table))
        buckets = new_buckets
        if delta.late:
            # Receipts are written before the merge commits, so ignore those from a failed load.
            processed_df = receipts.read().where(F.col("load") <= load_count)
            updates_df = checkpoint(
                hashed_df.join(processed_df, [EXTRACTED_AT, "digest"], "left_anti")
            )
            (buckets,) = updates_df.agg(F.collect_set(bucket)).first()
        receipts.append(updates_df.withColumn("load", F.lit(load_count + 1)))
        partitions = get_affected_partitions(spark, table.partitions, buckets)
        merged_df = upsert(table.read(partitions), model.rows(updates_df), ["id"])
        table.replace(merged_df, partitions, loads=load_count + 1, **delta.progress)

    quarantine = partial(
        _quarantine_snapshots, snapshots, rejected_count, model, warehouse
    )
    run_concurrently(spark, [merge, quarantine] if model.integers else [merge])


def _quarantine_snapshots(
    snapshots: DataFrame, count: int, model: DimensionModel, warehouse: Warehouse
) -> None:
    """Overwrite the quarantine table with the rejected snapshots if their `count` has changed."""
    table = warehouse.open(model.source.rejects)
    if count != table.progress.get("snapshots", 0):
        table.replace(model.rejected(snapshots), snapshots=count)
    table.create()


def load_history(
    snapshots: DataFrame,
    model: HistoryModel,
    warehouse: Warehouse,
    runs: RunIndex | None = None,
) -> None:
    """Merge any unprocessed `runs` (default: all) into the history, treating each as one load.

    Old versions are closed and new versions inserted in a single commit. If an already merged run
    has gained rows, the history is first rolled back to that run's start. For current versions,
    only the buckets that the runs can affect are rewritten.
    """
    table = warehouse.open(model.table)
    snapshots = conform_to_schema(
        add_missing_columns(snapshots, model.source.schema), model.source.schema
    )
    runs = detect_snapshot_runs(snapshots) if runs is None else runs
    ledger = RunLedger(table)
    pending_runs = ledger.pending(runs)
    if not pending_runs:
        table.create()
        return
    if model.rule is MergeRule.CLOSE_ON_CHANGE and not ledger.precedes(pending_runs):
        # This rule opens versions from earlier runs' snapshots, so `effective_from` does not
        # identify the load that added them. Partial rollback is impossible, so rebuild in full.
        pending_runs = runs
    start_micros = pending_runs.started_at
    partitions = _get_affected_current_partitions(
        table, snapshots, model, pending_runs
    ) + get_closed_partitions_since(table, start_micros)
    existing_df = table.read(partitions).where(
        F.col("effective_from") < timestamp_literal_from_micros(start_micros)
    )
    merged_df = _apply_merge_rule(
        existing_df.where(~is_closed_before(start_micros)),
        snapshots,
        model,
        runs,
        pending_runs,
    )
    table.replace(
        existing_df.where(is_closed_before(start_micros)).unionByName(
            model.rows(merged_df)
        ),
        partitions,
        runs=ledger.after(pending_runs),
        through=pending_runs.ended_at,
    )


def _get_affected_current_partitions(
    history_table: Table,
    snapshots: DataFrame,
    model: HistoryModel,
    pending_runs: RunIndex,
) -> list[str]:
    """Return the current-version partitions that may contain an id from the pending runs.

    All are affected if the load rolls back later runs, or if its rule reapplies earlier runs' ids.
    """
    spark = snapshots.sparkSession
    current_partitions = get_current_partitions(history_table)
    rolls_back_later_runs = pending_runs.ended_at < history_table.progress.get(
        "through", pending_runs.ended_at
    )
    if (
        not current_partitions
        or rolls_back_later_runs
        or model.rule is MergeRule.CLOSE_ON_CHANGE
    ):
        return current_partitions
    in_pending_range = F.col(EXTRACTED_AT).between(
        timestamp_literal_from_micros(pending_runs.started_at),
        timestamp_literal_from_micros(pending_runs.ended_at),
    )
    (buckets,) = (
        snapshots.where(in_pending_range).agg(F.collect_set(bucket_of(spark))).first()
    )
    return get_affected_partitions(spark, current_partitions, buckets)


def get_closed_partitions_since(history_table: Table, start_micros: int) -> list[str]:
    """Return the closed-version partitions that late snapshots from `start_micros` on can affect."""
    if start_micros > history_table.progress.get("through", start_micros - 1):
        return []
    first_partition = (
        f"{CLOSED}-{get_week_start_date(datetime_from_micros(start_micros).date())}"
    )
    closed_partitions = [
        partition
        for partition in history_table.partitions
        if partition.startswith(CLOSED)
    ]
    return [
        partition
        for partition in closed_partitions
        if partition >= first_partition or partition == CLOSED
    ]


def is_closed_before(start_micros: int) -> Column:
    """Return whether a version closed before `start_micros`, so later snapshots cannot affect it."""
    return (
        F.col("effective_to") < timestamp_literal_from_micros(start_micros)
    ).eqNullSafe(True)


def _apply_merge_rule(
    current_df: DataFrame,
    snapshots: DataFrame,
    model: HistoryModel,
    runs: RunIndex,
    pending_runs: RunIndex,
) -> DataFrame:
    """Apply the model's merge rule to the current versions followed by the pending updates."""
    run_ids = [run.run_id for run in pending_runs]
    existing_df = (
        current_df.drop("effective_to", "is_current", "row_hash")
        .withColumnRenamed("run_id", EXTRACTOR_JOB)
        .withColumn("run_id", F.lit(run_ids[0] - 1))
    )
    match model.rule:
        case MergeRule.OPEN_ON_CHANGE:
            combined_df = union_all(
                [existing_df, get_run_updates(snapshots, pending_runs)]
            )
            merged_df = versions.build_scd2_versions(combined_df, model.tracked)
        case MergeRule.CLOSE_ALWAYS:
            merged_df = versions.build_versions_close_always(
                union_all([existing_df, get_run_updates(snapshots, pending_runs)])
            )
        case MergeRule.CLOSE_ON_CHANGE:
            combined_df = union_all(
                [existing_df, _get_updates_with_backlog(snapshots, runs, run_ids[0])]
            )
            merged_df = versions.build_versions_close_on_change(
                combined_df, model.tracked, run_ids[-1]
            )
    return merged_df.drop("run_id").withColumnRenamed(EXTRACTOR_JOB, "run_id")


def _get_updates_with_backlog(
    snapshots: DataFrame, runs: RunIndex, first_run_id: int
) -> DataFrame:
    """Return updates from `first_run_id` on, carrying ids from earlier runs forward into that run."""
    updates_df = get_run_updates(snapshots, runs).withColumn(
        "run_id", F.greatest("run_id", F.lit(first_run_id))
    )
    return get_latest_per_key(updates_df, ["id", "run_id"], ["effective_from"])
