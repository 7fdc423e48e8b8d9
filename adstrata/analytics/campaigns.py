"""Monthly campaign cost and delivery metrics, over a lookback period from `as_of`.

Campaigns and accounts are grouped by the names on the monthly rows, so entities that share a name
are merged and a renamed campaign is split into separate groups.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.defaults import AS_OF
from adstrata.functions.dates import month_label, month_start
from adstrata.functions.metrics import compute_efficiency_metrics, sum_columns
from adstrata.operators.filters import lookback_start
from adstrata.operators.schema import names
from adstrata.plans.facts import Facts, open_facts
from adstrata.sources.raw import INSIGHTS_CAMPAIGN


def recent_campaign_facts(
    spark: SparkSession, source: str, as_of: date, months: int
) -> Facts:
    """Return monthly campaign facts dated no earlier than `months` months before `as_of`."""
    return open_facts(
        spark, source, INSIGHTS_CAMPAIGN, since=lookback_start(as_of, months)
    )


def _sum_delivery_totals() -> list[Column]:
    return sum_columns(
        total_cost="spend", total_clicks="clicks", total_impressions="impressions"
    )


def monthly_campaign_performance(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Return each campaign's monthly metrics, sorted by month and then cost, both descending."""
    return (
        recent_campaign_facts(spark, source, as_of, months)
        .base()
        .withColumnRenamed("spend", "cost")
        .select(*names("date campaign_name cost clicks impressions reach frequency"))
        .orderBy(F.desc("date"), F.desc("cost"))
    )


def performance_by_account(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 6
) -> DataFrame:
    """Sum delivery by account and campaign, highest cost first. Frequency is an unweighted mean."""
    return (
        recent_campaign_facts(spark, source, as_of, months)
        .base()
        .groupBy("account_name", "campaign_name")
        .agg(*_sum_delivery_totals(), F.avg("frequency").alias("avg_frequency"))
        .orderBy(F.desc("total_cost"))
    )


def monthly_trends(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 24
) -> DataFrame:
    """Sum delivery metrics by month. Audiences overlap, so the summed reach is an upper bound."""
    return (
        recent_campaign_facts(spark, source, as_of, months)
        .base()
        .groupBy(month_start("date").alias("month"))
        .agg(
            *_sum_delivery_totals(),
            *sum_columns(total_reach="reach"),
            F.avg("frequency").alias("avg_frequency"),
        )
        .withColumn("month", month_label("month"))
        .orderBy("month")
    )


def campaign_efficiency(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 3
) -> DataFrame:
    """Compute CPC, CPM and CTR for campaigns with positive spend, highest cost first."""
    return (
        recent_campaign_facts(spark, source, as_of, months)
        .base()
        .groupBy("campaign_name")
        .agg(*_sum_delivery_totals())
        .where(F.col("total_cost") > 0)
        .withColumns(
            compute_efficiency_metrics(
                "total_cost", "total_clicks", "total_impressions"
            )
        )
        .orderBy(F.desc("total_cost"))
    )
