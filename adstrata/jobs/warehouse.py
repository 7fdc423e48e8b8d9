"""Scheduled refresh of the entire warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.defaults import NOW
from adstrata.functions.metrics import sum_columns, sum_columns_or_zero
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.schema import create_small_df, union_all
from adstrata.plans.dimension_load import load_dimension, load_history
from adstrata.plans.dimension_models import (
    ENTITY_MODELS,
    HIERARCHY_VERSIONS,
    DimensionModel,
    HistoryModel,
    get_current_partitions,
)
from adstrata.plans.fact_load import load_facts
from adstrata.plans.fact_models import FACT_MODELS, FactModel
from adstrata.plans.facts import account_id_as_integer
from adstrata.plans.hierarchy import Hierarchy
from adstrata.plans.newest import load_newest
from adstrata.reports.config import ReportConfig
from adstrata.reports.incremental import extend_ad_report
from adstrata.reports.publish import has_stored_facts, publish_report
from adstrata.session import checkpoint, run_concurrently
from adstrata.sources.calendars import build_runs_spec, update_run_index
from adstrata.sources.insights import Insights, with_keys
from adstrata.sources.raw import (
    ENTITY_TABLES,
    SETTING_TABLES,
    EntityTable,
    InsightTable,
    RawTable,
)
from adstrata.sources.reading import find_raw
from adstrata.sources.tables import Warehouse

STANDARD_REPORTS = ("ad_performance_report", "campaign_performance_report")
_DAILY_KEY_COLUMNS = ("source", "feed", "model", "date")


def warehouse_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    reports: str | None = None,
    now: datetime = NOW,
    catch_up: bool = False,
    configs: Sequence[ReportConfig] | None = None,
    keep_versions: bool = False,
) -> DataFrame:
    """Refresh all fact and dimension tables, then the reports, and return a manifest.

    Fact tables load the latest run of their feed, or every unloaded run if `catch_up` is set.
    `keep_versions` also builds full histories for accounts, campaigns, ad sets and ads, which all
    later refreshes maintain. Models with a missing source are skipped. `configs` overrides the two
    standard configured reports; the incremental ad report is always updated. Reports are written
    to the `reports` directory, which defaults to the warehouse path.
    """
    warehouse = Warehouse(spark, target)
    tasks = [
        partial(
            refresh_facts, source, list(FACT_MODELS.values()), warehouse, now, catch_up
        ),
        partial(
            refresh_entities,
            source,
            ENTITY_TABLES + SETTING_TABLES,
            warehouse,
            keep_versions,
        ),
    ]
    run_concurrently(spark, tasks)
    if configs is None:
        configs = [ReportConfig.bundled(name) for name in STANDARD_REPORTS]
    _publish_reports(
        warehouse, configs, Warehouse(spark, reports or warehouse.path), now
    )
    return build_manifest(warehouse)


def refresh_facts(
    source: str,
    models: Sequence[FactModel],
    warehouse: Warehouse,
    now: datetime,
    catch_up: bool,
    until: datetime | None = None,
) -> None:
    """Load fact tables, detecting each raw table's runs once for all of its downstream models.

    `until` limits a backfill to the rows extracted before that time.
    """

    def refresh_table(table: InsightTable) -> None:
        if (
            raw_df := _read_extracted_before(warehouse.spark, source, table, until)
        ) is not None:
            keyed_df = with_keys(raw_df, table)
            runs = update_run_index(
                warehouse.open(build_runs_spec(table.label)), keyed_df
            )
            insights = Insights(table, keyed_df, runs if catch_up else runs.newest())
            load_facts(
                insights,
                [model for model in models if model.source == table],
                warehouse,
                now,
            )

    tables = dict.fromkeys(model.source for model in models)
    run_concurrently(
        warehouse.spark, [partial(refresh_table, table) for table in tables]
    )


def refresh_entities(
    source: str,
    tables: Sequence[EntityTable],
    warehouse: Warehouse,
    keep_versions: bool,
    until: datetime | None = None,
) -> None:
    """Load the latest snapshots, dimensions and histories derived from the given entity tables."""
    versioned_models = [
        m for m in HIERARCHY_VERSIONS if keep_versions or warehouse.has(m.name)
    ]
    tasks = []
    for table in tables:
        if (
            snapshots_df := _read_extracted_before(
                warehouse.spark, source, table, until
            )
        ) is None:
            continue
        tasks.append(partial(load_newest, snapshots_df, table, warehouse))
        for model in (*ENTITY_MODELS.values(), *versioned_models):
            if model.source == table:
                load_fn = (
                    load_history if isinstance(model, HistoryModel) else load_dimension
                )
                tasks.insert(0, partial(load_fn, snapshots_df, model, warehouse))
    run_concurrently(warehouse.spark, tasks)


def _read_extracted_before(
    spark: SparkSession, source: str, table: RawTable, until: datetime | None
) -> DataFrame | None:
    raw_df = find_raw(spark, source, table)
    return (
        raw_df
        if raw_df is None or until is None
        else raw_df.where(F.col(EXTRACTED_AT) < until)
    )


def _publish_reports(
    warehouse: Warehouse,
    configs: Sequence[ReportConfig],
    report_warehouse: Warehouse,
    now: datetime,
) -> None:
    hierarchy = Hierarchy(warehouse.spark, warehouse.path, optional=True)
    tasks = [
        partial(
            publish_report, warehouse.path, config, report_warehouse, now, hierarchy
        )
        for config in configs
        if not config.active or has_stored_facts(warehouse, config)
    ]
    tasks.append(partial(extend_ad_report, warehouse, hierarchy, report_warehouse))
    run_concurrently(warehouse.spark, tasks)


def build_manifest(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each stored fact table and the entity count of each dimension.

    Account-level tables count only rows with an integer account ID, so the daily table, which also
    stores non-integer IDs, is comparable to the weekly and monthly ones. All other counts need only
    the Parquet footers.
    """

    def build_manifest_row(
        model: FactModel | DimensionModel | HistoryModel,
    ) -> tuple[str, str, str, int]:
        table = warehouse.open(model.table)
        df = table.read(
            get_current_partitions(table) if isinstance(model, HistoryModel) else None
        )
        if not isinstance(model, FactModel):
            return model.source.name, "", "history", df.count()
        if model.source.keyed_by_account and not model.has_integer_account:
            df = df.where(account_id_as_integer().isNotNull())
        return model.source.name, model.feed, model.kind, df.count()

    stored_models = [
        m
        for m in (*FACT_MODELS.values(), *ENTITY_MODELS.values())
        if warehouse.has(m.name)
    ]
    manifest_rows = run_concurrently(
        warehouse.spark, [partial(build_manifest_row, model) for model in stored_models]
    )
    label_types = dict.fromkeys(("source", "feed", "model"), pa.string())
    return create_small_df(
        warehouse.spark, manifest_rows, **label_types, row_count=pa.int64()
    )


def build_fact_inventory(
    warehouse: Warehouse, models: Sequence[FactModel]
) -> DataFrame:
    """Report whether each fact table exists and, if so, its row count and date range."""

    def describe_table(model: FactModel) -> DataFrame:
        table = warehouse.open(model.table)
        return table.read().select(
            F.lit(model.name).alias("table_name"),
            F.lit(table.exists).alias("created"),
            F.when(F.lit(table.exists), F.count("*")).alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )

    return union_all(describe_table(model) for model in models)


def compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total amount of each fact table per date.

    The result is checkpointed so that later loads do not affect it.
    """
    facts_df = union_all(
        warehouse.open(model.table)
        .read()
        .select(
            F.lit(model.source.name).alias("source"),
            F.lit(model.feed).alias("feed"),
            F.lit(model.kind).alias("model"),
            "date",
            F.col(model.amount).cast("double").alias("amount"),
        )
        for model in FACT_MODELS.values()
    )
    return checkpoint(
        facts_df.groupBy(*_DAILY_KEY_COLUMNS).agg(
            F.count("*").alias("rows"), *sum_columns("amount")
        )
    )


def compare_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two `compute_daily_totals` results side by side to show what a refresh changed."""
    combined_df = union_all(
        totals_df.toDF(*_DAILY_KEY_COLUMNS, f"rows_{suffix}", f"amount_{suffix}")
        for suffix, totals_df in (("before", before_df), ("after", after_df))
    )
    count_aggs = sum_columns_or_zero("rows_before", "rows_after")
    return combined_df.groupBy(*_DAILY_KEY_COLUMNS).agg(
        *count_aggs, *sum_columns("amount_before", "amount_after")
    )
