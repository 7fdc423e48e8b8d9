"""Audit the daily ad extracts for restatements, duplicates and late-arriving corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.dates import utc_date
from adstrata.functions.hashing import row_hash
from adstrata.functions.metrics import ratio, sum_columns, sum_columns_or_zero
from adstrata.operators.flatten import PURCHASES, with_event_totals
from adstrata.operators.restatement import build_run_scopes
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.snapshots import get_latest_per_key
from adstrata.plans.fact_models import AD_REPORT
from adstrata.sources.insights import Insights
from adstrata.sources.raw import INSIGHTS_AD


def restatement_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the rows added, deleted and deleted without replacement, per run and account.

    A row is deleted by the next run whose scope covers its account and date. It counts toward
    `rows_vanished` unless that run is also the next to contain a row for its ad and date.
    """
    insights = Insights.read(spark, source, INSIGHTS_AD)
    account_day_keys = ["account_key", "date"]

    def next_run_id(*keys: str) -> Column:
        return F.lead("run_id").over(Window.partitionBy(*keys).orderBy("run_id"))

    deletions_df = (
        build_run_scopes(insights.valid, insights.runs)
        .withColumn("date", F.explode(F.sequence("first_date", "last_date")))
        .select(
            *account_day_keys,
            "run_id",
            next_run_id(*account_day_keys).alias("deleted_by"),
        )
    )
    restatements_df = (
        insights.valid.groupBy(*account_day_keys, "ad_id", "run_id")
        .agg(F.count("*").alias("rows"), *sum_columns("spend"))
        .withColumn("replaced_by", next_run_id(*account_day_keys, "ad_id"))
        .groupBy(*account_day_keys, "run_id", "replaced_by")
        .agg(*sum_columns("rows", "spend"))
        .join(deletions_df, [*account_day_keys, "run_id"], "left")
    )
    is_added = F.col("event") == 0
    is_deleted = F.col("event") == 1
    is_unreplaced = is_deleted & ~F.equal_null("replaced_by", "deleted_by")
    rows = F.col("rows")
    spend = F.col("spend")
    account_id = F.col("account_key").cast("bigint")
    return (
        restatements_df.select(
            "*", F.posexplode(F.array("run_id", "deleted_by")).alias("event", "by_run")
        )
        .where(F.isnotnull("by_run"))
        .groupBy(F.col("by_run").alias("run_id"), account_id.alias("account_id"))
        .agg(
            *sum_columns_or_zero(
                rows_added=F.when(is_added, rows),
                rows_deleted=F.when(is_deleted, rows),
                rows_vanished=F.when(is_unreplaced, rows),
            ),
            *sum_columns(
                spend_added=F.when(is_added, spend),
                spend_deleted=F.when(is_deleted, spend),
            ),
        )
    )


def deduplicated_ad_report(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the daily ad facts by `row_hash` and count the copies of each row.

    Keeps the most recently extracted row, breaking ties by highest spend, impressions and clicks.
    """
    grain = AD_REPORT.content.grain
    deduplicated_df = get_latest_per_key(
        Insights.read(spark, source, INSIGHTS_AD).standing(),
        grain,
        order=[EXTRACTED_AT, "spend", "impressions", "clicks"],
        columns=[],
        extra=[F.count("*").alias("copies")],
    )
    return deduplicated_df.select(
        row_hash(grain).alias("row_hash"),
        *grain,
        "clicks",
        "impressions",
        "spend",
        F.col(EXTRACTED_AT).alias("synced_at"),
        "copies",
    )


def late_correction_profile(spark: SparkSession, source: str) -> DataFrame:
    """Measure the completeness of spend and purchases by days since the reporting date.

    Each earlier observation of an ad and date is compared with the latest one. The age at which
    both metrics are nearly complete is the lookback window that extracts need.
    """
    valid_df = Insights.read(spark, source, INSIGHTS_AD).valid
    latest_first_window = Window.partitionBy("ad_id", "date").orderBy(F.desc("run_id"))
    observations_df = (
        with_event_totals(valid_df, {"purchases": PURCHASES["purchases"]})
        .groupBy("ad_id", "date", "run_id")
        .agg(
            *sum_columns_or_zero("spend", "purchases"),
            F.date_diff(utc_date(F.max(EXTRACTED_AT)), "date").alias("age_days"),
        )
        .withColumn(
            "final",
            F.first(F.struct("run_id", "spend", "purchases")).over(latest_first_window),
        )
    )
    totals = sum_columns(
        spend_then="spend",
        spend_final="final.spend",
        purchases_then="purchases",
        purchases_final="final.purchases",
    )
    return (
        observations_df.where(F.col("run_id") < F.col("final.run_id"))
        .groupBy("age_days")
        .agg(F.count("*").alias("observations"), *totals)
        .withColumn("spend_completeness", ratio("spend_then", "spend_final"))
        .withColumn("purchase_completeness", ratio("purchases_then", "purchases_final"))
    )
