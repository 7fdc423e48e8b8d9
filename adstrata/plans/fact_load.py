"""Incrementally load extraction runs into stored fact tables.

Each table's commit records the runs it contains. A load processes all runs missing from a table and
rewrites only the weekly partitions they cover. Loads are therefore idempotent, a failed load can
simply be retried, and a partially landed run is reloaded once more of its rows arrive.
Runs later than a reloaded run are not reloaded. Where they overlap it, their accounts and dates
are read so that they still supersede its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.functions.dates import week_start
from adstrata.operators.restatement import RestatementScopes
from adstrata.operators.runs import RunIndex
from adstrata.operators.schema import union_all
from adstrata.plans.fact_models import FactModel
from adstrata.plans.ledger import RunLedger
from adstrata.session import run_concurrently
from adstrata.sources.insights import Insights
from adstrata.sources.tables import MAX_OPEN_FILES, Table, Warehouse


class _TableLoad(NamedTuple):
    """The load plan for one table.

    `runs` holds the runs to load; `pending` holds the first of them and every later run.
    """

    model: FactModel
    table: Table
    runs: RunIndex
    pending: RunIndex

    @property
    def involved(self) -> RunIndex:
        """The runs to load, plus already loaded runs that may supersede some of their rows."""
        missing_run_ids = {run.run_id for run in self.runs}
        return self.pending.where(
            lambda run: run.run_id in missing_run_ids
            or any(
                other.run_id < run.run_id and other.overlaps(run) for other in self.runs
            )
        )

    @property
    def weeks(self) -> set[date]:
        """The existing weekly partitions covered by the runs to load."""
        stored_weeks = [date.fromisoformat(week) for week in self.table.partitions]
        return {week for run in self.runs for week in run.covered(stored_weeks)}


def _plan_loads(
    runs: RunIndex, models: Sequence[FactModel], warehouse: Warehouse
) -> list[_TableLoad]:
    def plan_load(model: FactModel) -> _TableLoad:
        table = warehouse.open(model.table)
        ledger = RunLedger(table)
        pending_runs = ledger.pending(runs.of_feeds(model.feed))
        return _TableLoad(
            model,
            table,
            ledger.changed(pending_runs, "run_id" in model.columns),
            pending_runs,
        )

    return [
        plan_load(target) for model in models for target in (model, *model.side_models)
    ]


def get_pending_runs(
    runs: RunIndex, models: Sequence[FactModel], warehouse: Warehouse
) -> RunIndex:
    """Return the runs `load_facts` may need to read, from the first one missing from any table."""
    runs = runs.of_feeds(*(model.feed for model in models))
    unvalidated_runs = RunLedger(warehouse.open(models[0].source.rejects)).pending(runs)
    loads = _plan_loads(runs, models, warehouse)
    return RunIndex(chain(unvalidated_runs, *(load.pending for load in loads)))


def load_facts(
    insights: Insights, models: Sequence[FactModel], warehouse: Warehouse, now: datetime
) -> None:
    """Load the pending runs of `insights` into the fact tables and quarantine rejected rows.

    A feed with no rows in a multi-feed source is treated as absent, and its tables are not created.
    """
    insights = insights.only(insights.runs.of_feeds(*(model.feed for model in models)))
    loads = _plan_loads(insights.runs, models, warehouse)
    steps = [
        partial(_load_tables, insights, [load for load in loads if load.runs], now),
        partial(_quarantine_rejected_rows, insights, warehouse),
    ]
    run_concurrently(warehouse.spark, steps)
    for load in loads:
        if not load.model.feed:
            load.table.create()


def _load_tables(
    insights: Insights, loads: Sequence[_TableLoad], now: datetime
) -> None:
    """Load all feeds from one shared plan, computing the restatement scopes once.

    Each table's filter is pushed down to the scan, so its job reads only its own feed, runs and
    columns.
    """
    if not loads:
        return
    pending = insights.only(RunIndex(run for load in loads for run in load.involved))
    scopes = pending.scopes(
        {week for load in loads for week in load.weeks}, reused=len(loads) > 1
    )
    current_df = _repartition_for_write(pending.standing(scopes), pending.runs, scopes)
    content_dfs = {
        content: content.rows(current_df, now)
        for content in {load.model.content for load in loads}
    }
    steps = [
        partial(_restate_partitions, load, content_dfs[load.model.content], scopes)
        for load in loads
    ]
    run_concurrently(current_df.sparkSession, steps)


def _repartition_for_write(
    df: DataFrame, runs: RunIndex, scopes: RestatementScopes | None
) -> DataFrame:
    """Rebalance rows by week if needed, before flattening increases the row count.

    After the scan, each task's rows span only a few weeks. A shuffle mixes them, so a load covering
    many weeks must be rebalanced, or every task would write a small file for each week.
    """
    if len(runs.weeks) > MAX_OPEN_FILES and scopes and scopes.need_shuffle:
        return df.withColumn("week", week_start("date")).hint("rebalance", "week")
    return df


def _restate_partitions(
    load: _TableLoad, content: DataFrame, scopes: RestatementScopes | None
) -> None:
    """Overwrite the affected weekly partitions with their retained and new rows in one commit."""
    model, table, runs, pending_runs = load
    weeks = {week.isoformat() for week in load.weeks}
    in_run_period = runs.period()
    output_df = model.rows(content.where(in_run_period))
    if weeks:
        scope_keys = {
            "feed": F.lit(model.feed),
            "account_key": F.col("account_id").cast("string"),
        }
        other_runs_df = table.read(weeks).withColumns(scope_keys).where(~in_run_period)
        output_df = (
            scopes.survivors(other_runs_df).drop(*scope_keys).unionByName(output_df)
        )
    table.replace(output_df, weeks, runs=RunLedger(table).after(pending_runs))


def _quarantine_rejected_rows(insights: Insights, warehouse: Warehouse) -> None:
    """Write the rejected rows of all feeds to the raw table's rejects table.

    Rows from new runs are appended. The table is rewritten only if a previously loaded run has
    received more rows.
    """
    table = warehouse.open(insights.table.rejects)
    ledger = RunLedger(table)
    runs = ledger.pending(insights.runs)
    if not runs:
        return
    if runs.valid_rows == runs.row_count:
        table.record(runs=ledger.after(runs))
    elif ledger.precedes(runs):
        table.append(insights.only(runs).rejected(), runs=ledger.after(runs))
    else:
        retained_df = (
            table.read().withColumn("feed", insights.table.feed).where(~runs.period())
        )
        table.replace(
            union_all([retained_df, insights.only(runs).rejected()]),
            runs=ledger.after(runs),
        )
