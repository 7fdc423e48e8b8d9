"""Jobs that each publish and return one report. Configs are in `adstrata/reports/configs`."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.defaults import BACKFILL_END, NOW
from adstrata.jobs.warehouse import refresh_entities, refresh_facts
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.plans.dimension_models import HIERARCHY_VERSIONS
from adstrata.plans.fact_load import load_facts
from adstrata.plans.fact_models import AD_REPORT
from adstrata.plans.hierarchy import Hierarchy
from adstrata.reports.config import ReportConfig
from adstrata.reports.incremental import INCREMENTAL_AD_REPORT, extend_ad_report
from adstrata.reports.point_in_time import ad_days_as_they_were
from adstrata.reports.publish import publish_report
from adstrata.session import run_concurrently
from adstrata.sources.insights import Insights
from adstrata.sources.raw import INSIGHTS_AD
from adstrata.sources.reading import find_raw
from adstrata.sources.tables import Warehouse


def user_defined_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = NOW,
    config: ReportConfig | None = None,
) -> DataFrame:
    """Publish the report defined by `config`.

    Defaults to an example report of weekly orders and revenue by link campaign.
    """
    config = config or ReportConfig.bundled("weekly_link_report")
    return publish_report(source, config, Warehouse(spark, target), now)


def ad_performance_report(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Publish daily ad metrics with hierarchy, name categories, post, image, purchases, leads."""
    config = ReportConfig.bundled("ad_performance_report")
    return user_defined_report(spark, source, target, now, config)


def campaign_performance_report(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Publish monthly campaign metrics with the current name, reach, purchases and leads."""
    config = ReportConfig.bundled("campaign_performance_report")
    return user_defined_report(spark, source, target, now, config)


def taxonomy_report(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Publish monthly cost, purchases and return on ad spend by market, objective and audience.

    These dimensions are parsed from entity names.
    """
    config = ReportConfig.bundled("taxonomy_report")
    return user_defined_report(spark, source, target, now, config)


def filtered_ad_report(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Publish daily metrics for selected accounts' sales and lead campaigns, excluding test ads."""
    config = ReportConfig.bundled("filtered_ad_report")
    return user_defined_report(spark, source, target, now, config)


def incremental_ad_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = NOW,
    cutoff: datetime = BACKFILL_END,
) -> DataFrame:
    """Load the ad facts and append missing dates to the daily ad report.

    A new report is first backfilled as of `cutoff`.
    """
    warehouse = Warehouse(spark, target)
    hierarchy = Hierarchy(spark, source, optional=True)

    def load_increment(df: DataFrame, as_of: datetime) -> None:
        load_facts(Insights.scan(df, INSIGHTS_AD), [AD_REPORT], warehouse, as_of)
        extend_ad_report(warehouse, hierarchy, warehouse)

    raw_df = find_raw(spark, source, INSIGHTS_AD)
    if raw_df is not None:
        if not warehouse.has("ad_report"):
            load_increment(raw_df.where(F.col(EXTRACTED_AT) < cutoff), cutoff)
        load_increment(raw_df, now)
    return warehouse.open(INCREMENTAL_AD_REPORT).read()


def point_in_time_ad_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = NOW,
    cutoff: datetime = BACKFILL_END,
) -> DataFrame:
    """Refresh the ad facts and hierarchy versions, and return their point-in-time join by date.

    A new warehouse is first backfilled with the rows extracted before `cutoff`.
    """
    warehouse = Warehouse(spark, target)
    entity_tables = [model.source for model in HIERARCHY_VERSIONS]
    for until in [None] if warehouse.has(AD_REPORT.name) else [cutoff, None]:
        tasks = [
            partial(
                refresh_facts,
                source,
                [AD_REPORT],
                warehouse,
                now,
                catch_up=True,
                until=until,
            ),
            partial(
                refresh_entities,
                source,
                entity_tables,
                warehouse,
                keep_versions=True,
                until=until,
            ),
        ]
        run_concurrently(spark, tasks)
    return ad_days_as_they_were(spark, warehouse.path)
