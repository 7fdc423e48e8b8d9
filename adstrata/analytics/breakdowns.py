"""Audience segment metrics. Feeds cover the same delivery, so summing them would double count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.dates import month_label, month_start
from adstrata.functions.metrics import (
    sum_delivery_metrics,
    compute_efficiency_metrics,
    ratio,
    percent_of_total,
    sum_columns,
)
from adstrata.operators.flatten import PURCHASES, ActionEvent
from adstrata.plans.fact_models import LIST_COLUMNS
from adstrata.plans.facts import DELIVERY_METRICS, account_id_as_integer, open_facts
from adstrata.sources.raw import INSIGHTS_BREAKDOWN, INSIGHTS_BREAKDOWN_MONTHLY

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14

# Approximate quantiles have a relative rank error of at most 1/10,000.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def breakdown_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute CPC, CPM and CTR by feed, account and segment."""
    return (
        open_facts(spark, source, INSIGHTS_BREAKDOWN)
        .base()
        .groupBy("feed", account_id_as_integer(), "segment")
        .agg(*sum_delivery_metrics())
        .withColumns(compute_efficiency_metrics())
    )


def breakdown_with_actions(spark: SparkSession, source: str) -> DataFrame:
    """Sum delivery metrics, link clicks, leads and purchases by feed, ad, date and segment."""
    events = {
        "link_clicks": ActionEvent("actions", "link_click"),
        "leads": ActionEvent("actions", "lead"),
    }
    facts = open_facts(spark, source, INSIGHTS_BREAKDOWN)
    return facts.totals(
        ["feed", "ad_id", "date", "segment"], DELIVERY_METRICS, {**events, **PURCHASES}
    )


def breakdown_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Sum each segment's actions, conversions and their values per attribution window."""
    attribution_sums = sum_columns(
        total="value",
        inline_total="inline",
        click_attributed="_7_d_click",
        view_attributed="_1_d_view",
    )
    return (
        open_facts(spark, source, INSIGHTS_BREAKDOWN)
        .elements(*LIST_COLUMNS)
        .groupBy("feed", "segment", "measure", "action_type")
        .agg(*attribution_sums, F.avg("value").alias("mean_value"))
    )


def regional_conversion_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute total and mean conversion counts and values by region and conversion type."""
    return (
        open_facts(spark, source, INSIGHTS_BREAKDOWN)
        .pairs()
        .groupBy(F.col("segment").alias("region"), "conversion_type")
        .agg(
            F.sum("conversion_count").alias("total_count"),
            F.avg("conversion_count").alias("mean_count"),
            F.sum("conversion_value").alias("total_value"),
            F.avg("conversion_value").alias("mean_value"),
        )
    )


def segment_trends(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly cost share, purchases and efficiency metrics for each feed and segment.

    Reads the monthly feeds, the only ones with country and impression device breakdowns.
    """
    facts = open_facts(spark, source, INSIGHTS_BREAKDOWN_MONTHLY)
    segments_df = (
        facts.totals(
            ["feed", "date", "segment"],
            DELIVERY_METRICS,
            {"purchases": PURCHASES["purchases"]},
        )
        .groupBy("feed", month_start("date").alias("month"), "segment")
        .agg(*sum_delivery_metrics(), *sum_columns("purchases"))
    )
    kpi_cols = {
        **compute_efficiency_metrics(),
        "cost_per_purchase": ratio("cost", "purchases"),
    }
    return segments_df.withColumns(
        {"cost_share": percent_of_total("cost", "feed", "month"), **kpi_cols}
    )


def approx_active_ads(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct ads with impressions per segment, by month and overall (period `all`).

    Only fixed-size HyperLogLog sketches are shuffled, and the overall estimate comes from the union
    of the monthly sketches. IDs are hashed first because sketches ignore empty strings.
    """
    monthly_df = (
        open_facts(spark, source, INSIGHTS_BREAKDOWN_MONTHLY)
        .base()
        .where(F.col("impressions") > 0)
        .groupBy("feed", "segment", month_start("date").alias("month"))
        .agg(
            *sum_columns("impressions"),
            F.hll_sketch_agg(F.xxhash64("ad_id"), SKETCH_PRECISION).alias("ads"),
        )
    )
    return (
        monthly_df.withColumn(
            "period", F.explode(F.array(month_label("month"), F.lit("all")))
        )
        .groupBy("feed", "segment", "period")
        .agg(
            *sum_columns("impressions"),
            F.hll_sketch_estimate(F.hll_union_agg("ads")).alias("active_ads"),
        )
    )


def approx_cpc_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate CPC quantiles per segment, for use as benchmarks for individual ads."""
    cpc_quantiles = F.percentile_approx(
        ratio("spend", "clicks"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        open_facts(spark, source, INSIGHTS_BREAKDOWN)
        .base()
        .where((F.col("clicks") > 0) & F.isnotnull("spend"))
        .groupBy("feed", "segment")
        .agg(F.count("*").alias("value_count"), cpc_quantiles.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )
