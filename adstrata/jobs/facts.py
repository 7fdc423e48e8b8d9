"""Jobs that each load and return one type of fact table.

Each job backfills all runs before the latest, then loads the latest run incrementally, as a
scheduled refresh would. If `target` is already populated, both steps load only new data. A missing
source creates no table and returns no rows. Rejected rows are written to `<source>_rejects`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adstrata.defaults import NOW
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.plans.fact_load import load_facts
from adstrata.plans.fact_models import FactGrain, get_sibling_models
from adstrata.plans.facts import StoredFacts
from adstrata.sources.insights import Insights
from adstrata.sources.raw import (
    INSIGHTS_ACCOUNT,
    INSIGHTS_AD,
    INSIGHTS_BREAKDOWN,
    INSIGHTS_BREAKDOWN_MONTHLY,
    INSIGHTS_CAMPAIGN,
    InsightTable,
)
from adstrata.sources.reading import find_raw
from adstrata.sources.tables import Warehouse


class _FactLoader:
    """Loads the fact tables for a given grain and source column across all feeds of a source."""

    def __init__(
        self, spark: SparkSession, source: str, target: str | None, now: datetime
    ):
        self._source = source
        self._warehouse = Warehouse(spark, target)
        self._now = now

    def base(self, table: InsightTable) -> DataFrame:
        return self._load(table, FactGrain.BASE, None)

    def actions(self, table: InsightTable, column: str) -> DataFrame:
        return self._load(table, FactGrain.ACTIONS, column)

    def pairs(self, table: InsightTable, column: str) -> DataFrame:
        return self._load(table, FactGrain.PAIRS, column)

    def _load(
        self, table: InsightTable, grain: FactGrain, column: str | None
    ) -> DataFrame:
        warehouse = self._warehouse
        models = get_sibling_models(table, grain, column)
        raw_df = find_raw(warehouse.spark, self._source, table)
        if raw_df is not None:
            insights = Insights.scan(raw_df, models[0].source)
            load_facts(
                insights.only(insights.runs.before_newest()),
                models,
                warehouse,
                self._now,
            )
            load_facts(insights, models, warehouse, self._now)
        if len(models) == 1:
            return warehouse.open(models[0].table).read().drop(EXTRACTED_AT)
        return StoredFacts(warehouse, table).stacked(grain, column)


def ad_report(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load clicks, impressions and spend per ad and day."""
    return _FactLoader(spark, source, target, now).base(INSIGHTS_AD)


def ad_report_actions(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load action counts per ad, day and type, by attribution window."""
    return _FactLoader(spark, source, target, now).actions(INSIGHTS_AD, "actions")


def ad_report_action_values(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load action values per ad, day and type, by attribution window."""
    return _FactLoader(spark, source, target, now).actions(INSIGHTS_AD, "action_values")


def ad_report_conversions(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load conversion counts per ad, day and type, by attribution window."""
    return _FactLoader(spark, source, target, now).actions(INSIGHTS_AD, "conversions")


def ad_report_conversion_values(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load conversion values per ad, day and type, by attribution window."""
    return _FactLoader(spark, source, target, now).actions(
        INSIGHTS_AD, "conversion_values"
    )


def monthly_campaign_report(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load delivery metrics, reach and frequency per campaign and month."""
    return _FactLoader(spark, source, target, now).base(INSIGHTS_CAMPAIGN)


def monthly_campaign_report_actions(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load action counts per campaign, month and type, by attribution window."""
    return _FactLoader(spark, source, target, now).actions(INSIGHTS_CAMPAIGN, "actions")


def monthly_campaign_report_action_values(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load action values per campaign, month and type, by attribution window."""
    return _FactLoader(spark, source, target, now).actions(
        INSIGHTS_CAMPAIGN, "action_values"
    )


def account_platform_reports(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load daily, weekly and monthly delivery metrics per account and publisher platform.

    Reach is non-additive, so each period has its own feed and table. The daily table accepts any
    account ID and stores it as a string; the other two require an integer.
    """
    return _FactLoader(spark, source, target, now).base(INSIGHTS_ACCOUNT)


def account_platform_report_actions(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load daily, weekly and monthly action counts per account, publisher platform and type."""
    return _FactLoader(spark, source, target, now).actions(INSIGHTS_ACCOUNT, "actions")


def breakdown_reports(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load daily ad delivery metrics by age, gender, device, platform, media market and region."""
    return _FactLoader(spark, source, target, now).base(INSIGHTS_BREAKDOWN)


def breakdown_report_actions(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load daily action counts per ad and segment into one table per breakdown."""
    return _FactLoader(spark, source, target, now).actions(
        INSIGHTS_BREAKDOWN, "actions"
    )


def breakdown_report_action_values(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load daily action values per ad and segment into one table per breakdown."""
    return _FactLoader(spark, source, target, now).actions(
        INSIGHTS_BREAKDOWN, "action_values"
    )


def breakdown_report_conversions(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load daily conversion counts per ad and segment for every breakdown except region."""
    return _FactLoader(spark, source, target, now).actions(
        INSIGHTS_BREAKDOWN, "conversions"
    )


def breakdown_report_conversion_values(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load daily conversion values per ad and segment for every breakdown except region."""
    return _FactLoader(spark, source, target, now).actions(
        INSIGHTS_BREAKDOWN, "conversion_values"
    )


def region_report_conversions(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load daily conversion counts per ad and region.

    Entries without a colon delimiter are written to a separate table.
    """
    return _FactLoader(spark, source, target, now).pairs(
        INSIGHTS_BREAKDOWN, "conversions"
    )


def region_report_conversion_values(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load daily conversion values per ad and region.

    Entries without a colon delimiter are written to a separate table.
    """
    return _FactLoader(spark, source, target, now).pairs(
        INSIGHTS_BREAKDOWN, "conversion_values"
    )


def monthly_breakdown_reports(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load monthly ad delivery metrics by breakdown.

    The breakdowns are age, gender, country, region, device, impression device and platform.
    """
    return _FactLoader(spark, source, target, now).base(INSIGHTS_BREAKDOWN_MONTHLY)


def monthly_breakdown_report_actions(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load monthly action counts per ad and segment into one table per breakdown."""
    return _FactLoader(spark, source, target, now).actions(
        INSIGHTS_BREAKDOWN_MONTHLY, "actions"
    )
