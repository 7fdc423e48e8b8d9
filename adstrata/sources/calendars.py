"""Persist a raw table's run index so that new runs can be detected from only the new rows."""

from __future__ import annotations

from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, TimestampType

from adstrata.functions.dates import timestamp_literal_from_micros
from adstrata.operators.runs import EXTRACTED_AT, RunIndex, merge_spans, summarize_slots
from adstrata.operators.schema import build_schema
from adstrata.sources.tables import Table, TableSpec

_SPAN_TYPES = {
    "started_at": TimestampType(),
    "ended_at": TimestampType(),
    "row_count": LongType(),
    "valid_rows": LongType(),
    "min_date": DateType(),
    "max_date": DateType(),
    "weeks": ArrayType(DateType()),
}


def build_runs_spec(table_name: str) -> TableSpec:
    """Build the spec for a runs table, with one row per feed and run."""
    return TableSpec(
        f"{table_name}_runs", build_schema(("feed", *_SPAN_TYPES), _SPAN_TYPES)
    )


def merge_into_runs(runs_table: Table, keyed_df: DataFrame) -> DataFrame:
    """Return the stored runs combined with new rows, which may extend, merge or add runs."""
    return merge_spans(runs_table.read().unionByName(summarize_slots(keyed_df)))


def update_run_index(runs_table: Table, keyed_df: DataFrame) -> RunIndex:
    """Update the stored runs from the full raw table and return the run index.

    Only rows extracted since the last update are read. If the stored and new row counts do not add
    up to the table's row count, which comes from Parquet footers, some rows arrived late.
    """
    stored_runs = RunIndex.of_spans(runs_table.read())
    new_rows = (
        keyed_df.where(
            F.col(EXTRACTED_AT) > timestamp_literal_from_micros(stored_runs.ended_at)
        )
        if stored_runs
        else keyed_df
    )
    if stored_runs and stored_runs.row_count + new_rows.count() != keyed_df.count():
        runs_table.replace(_reconcile_runs(runs_table, stored_runs, keyed_df))
    elif not stored_runs or not new_rows.isEmpty():
        runs_table.replace(merge_into_runs(runs_table, new_rows))
    return RunIndex.of_spans(runs_table.read())


def _reconcile_runs(
    runs_table: Table, stored_runs: RunIndex, keyed_df: DataFrame
) -> DataFrame:
    """Recount runs from extraction timestamps alone, then read dates only for the changed runs."""
    get_signature = attrgetter("feed", "started_at", "ended_at", "row_count")
    stored_signatures = set(map(get_signature, stored_runs))
    current_runs = RunIndex.of_rows(
        keyed_df.withColumn("date", F.lit(None).cast("date"))
    )
    unchanged_runs = current_runs.where(
        lambda run: get_signature(run) in stored_signatures
    )
    changed_runs = current_runs.where(
        lambda run: get_signature(run) not in stored_signatures
    )
    unchanged_df = (
        runs_table.read()
        .withColumn(EXTRACTED_AT, F.col("started_at"))
        .where(unchanged_runs.period())
    )
    recomputed_df = merge_spans(summarize_slots(keyed_df.where(changed_runs.period())))
    return unchanged_df.drop(EXTRACTED_AT).unionByName(recomputed_df)
