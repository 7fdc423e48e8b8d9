"""Build a configured report and overwrite its stored table."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.operators.filters import filter_accounts, filter_pattern
from adstrata.plans.facts import StoredFacts, open_facts
from adstrata.plans.hierarchy import Hierarchy
from adstrata.reports.config import Field, ReportConfig, ReportConfigError
from adstrata.reports.subjects import SUBJECTS
from adstrata.sources.tables import TableSpec, Warehouse


def _cast_to_field(field: Field, value: Column | None = None) -> Column:
    value = F.expr(field.expression) if value is None else value
    metadata = {"comment": f"[db_field_name = {field.name}]"}
    return value.cast(field.spark_type).alias(field.name, metadata=metadata)


def aggregate_metrics(df: DataFrame, config: ReportConfig) -> DataFrame:
    """Filter a subject's rows and aggregate the metrics by dimension, or globally if there are none."""
    df = filter_accounts(df, config.account_ids)
    for rule in config.regexp_filters:
        df = filter_pattern(df, F.expr(rule.dimension), rule.expression, rule.result)
    dimensions = [_cast_to_field(field) for field in config.chosen_dimensions]
    metrics = [_cast_to_field(field) for field in config.chosen_metrics]
    if not metrics:
        return df.select(dimensions).distinct()
    return df.groupBy(*dimensions).agg(*metrics)


def build_report(
    spark: SparkSession,
    source: str,
    config: ReportConfig,
    now: datetime,
    hierarchy: Hierarchy | None = None,
) -> DataFrame:
    """Build a report DataFrame from a warehouse or raw tables, or raise `ReportConfigError`.

    An inactive report reads no data and returns an empty DataFrame with the full schema, so that
    downstream dashboards keep working.
    """
    try:
        if not config.active:
            return spark.range(0).select(
                [_cast_to_field(field, F.lit(None)) for field in config.fields]
            )
        table, build_subject_df = SUBJECTS[config.subject]
        facts = open_facts(spark, source, table, now=now)
        hierarchy = hierarchy or Hierarchy(spark, source)
        return aggregate_metrics(
            build_subject_df(facts, hierarchy, config, now), config
        )
    except AnalysisException as error:
        reason, *_ = str(error).strip().splitlines()
        raise ReportConfigError(f"Report {config.name}: {reason}") from error


def publish_report(
    source: str,
    config: ReportConfig,
    reports: Warehouse,
    now: datetime,
    hierarchy: Hierarchy | None = None,
) -> DataFrame:
    """Overwrite the stored report and return it.

    The existing report is left unchanged if the configured query fails analysis or execution.
    """
    report_df = build_report(reports.spark, source, config, now, hierarchy)
    table = reports.open(TableSpec(config.name, report_df.schema.toNullable()))
    if table.exists and "published_at" not in table.progress:
        raise ReportConfigError(
            f"Report {config.name}: a table of another kind has that name"
        )
    table.replace(report_df, published_at=now.isoformat())
    return table.read()


def has_stored_facts(warehouse: Warehouse, config: ReportConfig) -> bool:
    """Return whether the warehouse contains the fact table for the report's subject."""
    table, _ = SUBJECTS[config.subject]
    return bool(StoredFacts(warehouse, table).feeds)
