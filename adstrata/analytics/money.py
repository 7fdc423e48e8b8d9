"""Budget pacing and tenant billing. Amounts are never converted between currencies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.analytics.delivery import read_daily_campaign_metrics
from adstrata.defaults import NOW
from adstrata.functions.dates import local_date, month_start, zone_or_utc
from adstrata.functions.metrics import ratio, sum_columns
from adstrata.functions.parsing import read_number, parse_timestamp
from adstrata.operators.flatten import PURCHASES
from adstrata.operators.joins import join_lookup
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.snapshots import get_latest_per_key
from adstrata.operators.versions import join_as_of
from adstrata.plans.dimensions import read_snapshots
from adstrata.plans.facts import account_id_as_integer, open_facts
from adstrata.sources.raw import (
    ACCOUNT_SETTINGS,
    ACCOUNTS,
    CAMPAIGN_BUDGETS,
    INSIGHTS_AD,
)
from adstrata.sources.reading import read_raw
from adstrata.sources.snapshots import build_daily_versions


def _read_latest_account_settings(spark: SparkSession, source: str) -> DataFrame:
    snapshots_df = read_snapshots(spark, source, ACCOUNT_SETTINGS)
    return get_latest_per_key(snapshots_df, ["account_id"], [EXTRACTED_AT]).drop(
        EXTRACTED_AT
    )


def _positive_or_null(number: Column) -> Column:
    return F.when(number > 0, number)


def _read_campaign_budgets(
    spark: SparkSession, source: str, now: datetime
) -> DataFrame:
    """Return each campaign's date range and budget, with dates in its account's time zone."""
    snapshots_df = read_snapshots(spark, source, CAMPAIGN_BUDGETS)
    budgets_df = get_latest_per_key(snapshots_df, ["campaign_id"], [EXTRACTED_AT])
    with_zone_df = join_lookup(
        budgets_df, _read_latest_account_settings(spark, source), "account_id"
    )
    with_zone_df = with_zone_df.withColumn("zone", zone_or_utc(F.col("timezone_name")))
    timestamps = {
        "first_day": parse_timestamp("start_time"),
        "last_day": parse_timestamp("stop_time"),
        "today": F.lit(now),
    }
    with_dates_df = with_zone_df.withColumns(
        {name: local_date(ts, F.col("zone")) for name, ts in timestamps.items()}
    )

    total_days = _positive_or_null(
        F.date_diff("last_day", "first_day").cast("bigint") + 1
    )
    days_since_start = F.greatest(F.date_diff("today", "first_day"), F.lit(0))
    days_elapsed = F.when(total_days.isNotNull(), F.least(days_since_start, total_days))
    lifetime_budget, daily_budget = (
        _positive_or_null(read_number(f"{k}_budget")) for k in ("lifetime", "daily")
    )
    return with_dates_df.select(
        "campaign_id",
        "account_id",
        "currency",
        *timestamps,
        days_elapsed.alias("days_elapsed"),
        (total_days - days_elapsed).alias("days_remaining"),
        F.when(
            total_days.isNotNull(),
            F.coalesce(lifetime_budget, daily_budget * total_days),
        ).alias("budget"),
    )


def budget_pacing(spark: SparkSession, source: str, now: datetime = NOW) -> DataFrame:
    """Compare each campaign's cost through yesterday with its budget and remaining days.

    A lifetime budget takes precedence over a daily one. `daily_allowance` is the remaining budget
    per remaining day, and a `pace` above 1 means the campaign will overspend at its rate so far.
    Metrics are null for a campaign whose date range is unparseable or ends before it starts.
    """
    budgets_df = _read_campaign_budgets(spark, source, now)
    day_offset = F.date_diff("date", "first_day")
    spend_to_date = F.sum(
        F.when((day_offset >= 0) & (day_offset < F.col("days_elapsed")), F.col("cost"))
    )
    cost = F.when(F.isnotnull("days_elapsed"), F.coalesce(spend_to_date, F.lit(0.0)))
    total_days = F.col("days_elapsed") + F.col("days_remaining")
    return (
        join_lookup(
            budgets_df, read_daily_campaign_metrics(spark, source), "campaign_id"
        )
        .groupBy(*budgets_df.columns)
        .agg(cost.alias("cost"))
        .withColumn("remaining_budget", F.round(F.col("budget") - F.col("cost"), 4))
        .withColumn("daily_allowance", ratio("remaining_budget", "days_remaining"))
        .withColumn("projected_cost", ratio("cost", "days_elapsed") * total_days)
        .withColumn("pace", ratio("projected_cost", "budget"))
    )


def tenant_spend_statement(spark: SparkSession, source: str) -> DataFrame:
    """Report each tenant's monthly cost, purchase value and ROAS, per currency.

    Each day is billed to the tenant that owned the account at the end of that UTC day, so a
    reassigned account is split between tenants. Days before an account was first extracted have a
    null tenant.
    """
    value_events = {"purchase_value": PURCHASES["purchase_value"]}
    daily_df = open_facts(spark, source, INSIGHTS_AD).totals(
        ["account_id", "date"], ["spend"], value_events
    )
    daily_df = daily_df.withColumn("account_id", account_id_as_integer().cast("string"))
    tenant_history_df = build_daily_versions(
        read_raw(spark, source, ACCOUNTS), "account_id", "tenant"
    )
    monthly_df = (
        join_as_of(daily_df, tenant_history_df, "account_id", "date", ["tenant"])
        .groupBy("account_id", "tenant", month_start("date").alias("month"))
        .agg(*sum_columns("spend", *value_events))
    )
    return (
        join_lookup(
            monthly_df, _read_latest_account_settings(spark, source), "account_id"
        )
        .groupBy("tenant", "currency", "month")
        .agg(
            F.count("account_id").alias("accounts"),
            *sum_columns(cost="spend"),
            *sum_columns(*value_events),
        )
        .withColumn("roas", ratio("purchase_value", "cost"))
    )
