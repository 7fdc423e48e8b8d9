"""Restate fact tables incrementally as extracts land.

Micro-batches do not align with extraction runs. A run may span several, and a late row may extend
an old run or merge two runs, which restores previously superseded rows. The stream therefore logs
every landed row, tracks the runs in a small table, and uses the batch loader to reprocess the runs
that changed. Only their weekly partitions are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adstrata.functions.dates import datetime_from_micros
from adstrata.operators.runs import RunIndex
from adstrata.plans.fact_load import load_facts, get_pending_runs
from adstrata.plans.fact_models import FactModel
from adstrata.session import run_concurrently
from adstrata.sources.calendars import build_runs_spec
from adstrata.sources.insights import Insights, with_keys
from adstrata.sources.tables import Warehouse
from adstrata.streaming.landing import Landing, append_once
from adstrata.streaming.runs import merge_batch


def stream_facts(
    landing: Landing, models: Sequence[FactModel], warehouse: Warehouse
) -> StreamingQuery:
    """Keep fact tables that share one raw table in sync with its landing directory."""
    table, *variants = dict.fromkeys(model.source for model in models)
    if any(variant.name != table.name for variant in variants):
        raise ValueError("One stream can only serve the fact tables of one raw table")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_table = warehouse.open(table.log)
        runs_tables = {
            t: warehouse.open(build_runs_spec(f"{t.label}_log"))
            for t in (table, *variants)
        }
        steps = [
            partial(merge_batch, runs_table, batch_df, batch_id, t)
            for t, runs_table in runs_tables.items()
        ]
        run_concurrently(
            warehouse.spark,
            [partial(append_once, log_table, batch_df, batch_id), *steps],
        )
        for source, runs_table in runs_tables.items():
            source_models = [model for model in models if model.source == source]
            pending_runs = get_pending_runs(
                RunIndex.of_spans(runs_table.read()), source_models, warehouse
            )
            log_df = log_table.read(
                log_table.weeks_since(
                    datetime_from_micros(pending_runs.started_at).date()
                )
                if pending_runs
                else ()
            )
            insights = Insights(source, with_keys(log_df, source), pending_runs)
            load_facts(insights, source_models, warehouse, datetime.now(timezone.utc))

    return landing.start(
        landing.parquet(warehouse, table), process_batch, warehouse, table.log.name
    )
