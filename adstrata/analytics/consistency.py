"""Cross-source data quality checks: metric reconciliation and referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.dates import month_start
from adstrata.functions.metrics import sum_columns, sum_columns_or_zero
from adstrata.operators.schema import union_all
from adstrata.operators.snapshots import get_latest_per_key
from adstrata.plans.dimension_models import creative_id
from adstrata.plans.dimensions import read_snapshots
from adstrata.plans.facts import DELIVERY_METRICS, open_facts
from adstrata.plans.hierarchy import Hierarchy
from adstrata.session import checkpoint
from adstrata.sources import raw
from adstrata.sources.raw import EntityTable, InsightTable

# Sources round spend to the cent, so totals that differ by one cent are treated as equal.
SPEND_TOLERANCE = 0.015


def _spend_differs(left_col: str, right_col: str) -> Column:
    return F.abs(F.col(left_col) - F.col(right_col)) > SPEND_TOLERANCE


def breakdown_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find ads and dates where a feed's segment totals do not match the ad-level totals."""

    def aggregate_metrics(table: InsightTable, prefix: str, *keys: str) -> DataFrame:
        metric_sums = sum_columns_or_zero(
            **{f"{prefix}_{name}": name for name in DELIVERY_METRICS}
        )
        return open_facts(spark, source, table).base().groupBy(*keys).agg(*metric_sums)

    is_mismatch = (
        _spend_differs("breakdown_spend", "ad_spend")
        | (F.col("breakdown_clicks") != F.col("ad_clicks"))
        | (F.col("breakdown_impressions") != F.col("ad_impressions"))
    )
    problem = F.when(F.isnull("ad_spend"), "no_ad_row").when(is_mismatch, "differs")
    metric_cols = [
        f"{prefix}_{name}"
        for name in DELIVERY_METRICS
        for prefix in ("breakdown", "ad")
    ]
    return (
        aggregate_metrics(raw.INSIGHTS_BREAKDOWN, "breakdown", "feed", "ad_id", "date")
        .join(
            aggregate_metrics(raw.INSIGHTS_AD, "ad", "ad_id", "date"),
            ["ad_id", "date"],
            "left",
        )
        .select("feed", "ad_id", "date", problem.alias("problem"), *metric_cols)
        .where(F.isnotnull("problem"))
    )


def campaign_month_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile monthly campaign facts against daily ad facts, for months with daily data."""
    month = month_start("date").alias("month")
    ad_facts_df = open_facts(spark, source, raw.INSIGHTS_AD).base()
    daily_df = checkpoint(
        Hierarchy(spark, source)
        .attach(
            ad_facts_df.groupBy("ad_id", month).agg(*sum_columns("spend", "clicks")),
            "campaign_id",
        )
        .groupBy("campaign_id", "month")
        .agg(*sum_columns_or_zero(daily_spend="spend", daily_clicks="clicks"))
    )
    monthly_df = (
        open_facts(spark, source, raw.INSIGHTS_CAMPAIGN)
        .base()
        .select("campaign_id", month, "spend", "clicks")
        # Safe to broadcast: four-digit years allow at most 120,000 distinct months.
        .join(F.broadcast(daily_df.select("month").distinct()), "month", "left_semi")
        .groupBy("campaign_id", "month")
        .agg(*sum_columns_or_zero(monthly_spend="spend", monthly_clicks="clicks"))
    )
    is_mismatch = _spend_differs("monthly_spend", "daily_spend") | (
        F.col("monthly_clicks") != F.col("daily_clicks")
    )
    status = (
        F.when(F.isnull("daily_spend"), "monthly_only")
        .when(F.isnull("monthly_spend"), "daily_only")
        .when(is_mismatch, "differs")
        .otherwise("match")
    )
    metric_cols = ("monthly_spend", "daily_spend", "monthly_clicks", "daily_clicks")
    joined_df = monthly_df.join(
        daily_df.dropna(subset="campaign_id"), ["campaign_id", "month"], "full"
    )
    return joined_df.select(
        "campaign_id", "month", status.alias("status"), *metric_cols
    )


def broken_reference_audit(spark: SparkSession, source: str) -> DataFrame:
    """List orphaned foreign keys, from facts up to accounts, with their referencing row counts.

    Rows are aggregated by key before the join, so each distinct key is checked only once.
    """

    def read_latest(table: EntityTable, *columns: str) -> DataFrame:
        snapshots_df = read_snapshots(spark, source, table)
        return get_latest_per_key(snapshots_df, ["id"], table.newest_by, columns)

    def find_orphans(
        link: str, child_df: DataFrame, parent: EntityTable, key: str = "id"
    ) -> DataFrame:
        parent_keys_df = (
            read_snapshots(spark, source, parent)
            .select(key)
            .toDF("missing_key")
            .distinct()
        )
        return (
            child_df.toDF("missing_key")
            .groupBy("missing_key")
            .agg(F.count("*").alias("referrers"))
            .join(
                parent_keys_df.withColumn("found", F.lit(True)), "missing_key", "left"
            )
            .where(F.isnull("found"))
            .select(F.lit(link).alias("link"), "missing_key", "referrers")
        )

    facts_df = open_facts(spark, source, raw.INSIGHTS_AD).base()
    ads_df = read_latest(raw.ADS, "adset_id", "creative")
    ad_sets_df = read_latest(raw.AD_SETS, "campaign_id")
    campaigns_df = read_latest(raw.CAMPAIGNS, "account_id")
    return union_all(
        [
            find_orphans("insight_ad", facts_df.select("ad_id"), raw.ADS),
            find_orphans("ad_adset", ads_df.select("adset_id"), raw.AD_SETS),
            find_orphans("ad_creative", ads_df.select(creative_id()), raw.CREATIVES),
            find_orphans(
                "adset_campaign", ad_sets_df.select("campaign_id"), raw.CAMPAIGNS
            ),
            find_orphans(
                "campaign_account",
                campaigns_df.select("account_id"),
                raw.ACCOUNTS,
                "account_id",
            ),
        ]
    )
