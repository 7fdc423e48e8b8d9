"""Roll up daily ad facts through the ad hierarchy.

Where possible, facts are pre-aggregated by ad before joining the hierarchy, so the join processes
one row per ad rather than one per ad and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.metrics import (
    sum_delivery_metrics,
    compute_efficiency_metrics,
    ratio,
    sum_columns,
)
from adstrata.operators.versions import join_as_of
from adstrata.plans.facts import DELIVERY_METRICS, account_id_as_integer, open_facts
from adstrata.plans.hierarchy import Hierarchy
from adstrata.session import checkpoint
from adstrata.sources.raw import ADS, INSIGHTS_AD
from adstrata.sources.reading import read_raw
from adstrata.sources.snapshots import build_daily_versions

# Rollup levels from top to bottom, mapped to the grouping key each one adds.
LEVEL_KEYS = {level: f"{level}_id" for level in ("account", "campaign", "ad_set", "ad")}

# Stddev floor as a fraction of mean cost, so tiny changes to a steady budget are not anomalies.
MIN_COST_VARIATION = 0.1


def newest_run_campaign_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute cost, CPC, CPM and CTR per campaign from the latest extraction run only.

    Ads with no matching campaign are grouped into one row, so costs sum to the run's total spend.
    """
    latest_run_df = open_facts(spark, source, INSIGHTS_AD).of_newest_run()
    ad_totals_df = latest_run_df.groupBy("ad_id").agg(*sum_columns(*DELIVERY_METRICS))
    return (
        Hierarchy(spark, source)
        .attach_to_totals(ad_totals_df, "campaign_id", "campaign_name")
        .groupBy("campaign_id", "campaign_name")
        .agg(*sum_delivery_metrics())
        .withColumns(compute_efficiency_metrics())
    )


def hierarchy_kpi_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Compute cost, CPC, CPM and CTR per ad, with subtotals per hierarchy level and a grand total.

    `level` distinguishes null keys in subtotal rows from nulls caused by missing parent records.
    """
    keys = list(LEVEL_KEYS.values())
    ad_totals_df = open_facts(spark, source, INSIGHTS_AD).totals(
        ["ad_id"], DELIVERY_METRICS, {}
    )
    level_names = F.lit([*reversed(LEVEL_KEYS), "total"])
    return (
        Hierarchy(spark, source)
        .attach_to_totals(ad_totals_df, *keys[:-1])
        .rollup(*keys)
        .agg(
            F.get(level_names, F.bit_count(F.grouping_id())).alias("level"),
            *sum_delivery_metrics(),
        )
        .select("level", *keys, "cost", "clicks", "impressions")
        .withColumns(compute_efficiency_metrics())
    )


def read_daily_campaign_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Return daily `cost`, `clicks` and `impressions` per campaign, excluding unmatched ads."""
    return (
        Hierarchy(spark, source)
        .attach(open_facts(spark, source, INSIGHTS_AD).base(), "campaign_id")
        .where(F.isnotnull("campaign_id"))
        .groupBy("campaign_id", "date")
        .agg(*sum_delivery_metrics())
    )


def rolling_campaign_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily cost, rolling 7-calendar-day CTR and CPC, and month-to-date cost per campaign.

    The window functions process one row per campaign and day, regardless of campaign size.
    """
    window_7d = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-6, 0)
    )
    month_to_date_window = Window.partitionBy(
        "campaign_id", F.trunc("date", "month")
    ).orderBy("date")
    return (
        read_daily_campaign_metrics(spark, source)
        .select(
            "campaign_id",
            "date",
            "cost",
            F.sum("cost").over(window_7d).alias("cost_7d"),
            F.sum("clicks").over(window_7d).alias("clicks_7d"),
            F.sum("impressions").over(window_7d).alias("impressions_7d"),
            F.count("*").over(window_7d).alias("days_7d"),
        )
        .withColumns(
            {
                "ctr_7d": ratio("clicks_7d", "impressions_7d", 100),
                "cpc_7d": ratio("cost_7d", "clicks_7d"),
                "cost_month_to_date": F.sum("cost").over(month_to_date_window),
            }
        )
    )


def campaign_cost_anomalies(
    spark: SparkSession,
    source: str,
    days: int = 14,
    threshold: float = 3.0,
    least_variation: float = 1.0,
) -> DataFrame:
    """Find dates where a campaign's cost is an outlier relative to the preceding `days` days.

    `deviations` is the z-score against that baseline. The standard deviation is floored at both
    `least_variation` (in currency units) and `MIN_COST_VARIATION` times the mean. At least half
    of the baseline days must have a cost. Dates on which only other campaigns have rows are
    filled with a cost of 0, so stalled delivery is detected as well as overspend.
    """
    baseline_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-days, -1)
    )
    mean_cost = F.avg("cost").over(baseline_window)
    stddev_floors = mean_cost * MIN_COST_VARIATION, F.lit(least_variation)
    cost_stddev = F.greatest(
        F.stddev_samp("cost").over(baseline_window), *stddev_floors
    )
    return (
        _fill_missing_days(read_daily_campaign_metrics(spark, source), days)
        .select(
            "campaign_id",
            "date",
            "cost",
            mean_cost.alias("usual_cost"),
            ratio(F.col("cost") - mean_cost, cost_stddev).alias("deviations"),
            F.count("cost").over(baseline_window).alias("days_known"),
        )
        .where((F.col("days_known") >= days / 2) & (F.abs("deviations") > threshold))
        .drop("days_known")
    )


def _fill_missing_days(costs_df: DataFrame, window_days: int) -> DataFrame:
    """Zero-fill cost for missing dates after a campaign's first, where other campaigns have data.

    Only dates within `window_days` of one of the campaign's rows can affect anomaly detection, so
    only those are filled. This bounds the rows generated by a long gap or a mistyped year.
    """
    costs_df = checkpoint(costs_df.select("campaign_id", "date", "cost"))
    next_date = F.lead("date").over(Window.partitionBy("campaign_id").orderBy("date"))
    gap_days = F.coalesce(F.date_diff(next_date, "date") - 1, F.lit(window_days))
    gap_start_offsets = F.sequence(F.lit(0), F.least("pause", F.lit(window_days)))
    gap_end_offsets = F.sequence(
        F.greatest(F.col("pause") - window_days, F.lit(0)), "pause"
    )
    offset = F.explode(F.array_union(gap_start_offsets, gap_end_offsets))
    exploded_df = costs_df.withColumn("pause", gap_days).withColumn("offset", offset)
    # Safe to broadcast: four-digit years allow fewer than four million distinct dates.
    covered_dates_df = F.broadcast(costs_df.select("date").distinct())
    return exploded_df.select(
        "campaign_id",
        F.date_add("date", "offset").alias("date"),
        F.when(F.col("offset") == 0, F.col("cost")).otherwise(0.0).alias("cost"),
    ).join(covered_dates_df, "date", "left_semi")


def spend_by_historic_status(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each day's spend to the ad's status as of the end of that UTC day.

    `known` is false for dates before the ad was first extracted. Snapshots are first reduced to
    the dates on which the status changed, which keeps the as-of join small regardless of the
    number of snapshots.
    """
    status_history_df = build_daily_versions(
        read_raw(spark, source, ADS), "id", "effective_status"
    )
    facts_df = open_facts(spark, source, INSIGHTS_AD).base()
    daily_spend_df = facts_df.select(
        "ad_id", "date", account_id_as_integer(), "spend", "clicks"
    )
    return (
        join_as_of(
            daily_spend_df,
            status_history_df,
            "ad_id",
            "date",
            ["true AS known", "effective_status"],
        )
        .groupBy("account_id", F.isnotnull("known").alias("known"), "effective_status")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ad_id").alias("ad_count"),
            *sum_columns(cost="spend", clicks="clicks"),
        )
    )
