"""Build one wide DataFrame per subject, with the fields available to report expressions.

Unused fields cost nothing: Spark prunes them, along with the joins and JSON parsing that would
produce them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstrata.functions.dates import to_local_timestamp
from adstrata.operators.filters import filter_accounts, filter_pattern
from adstrata.operators.joins import broadcast_if_small
from adstrata.operators.skew import repartition_by_row_count, sum_partitioned_by_key
from adstrata.plans.facts import DELIVERY_METRICS, Facts, Freshness
from adstrata.plans.hierarchy import Hierarchy, parse_name_categories
from adstrata.reports.config import ReportConfig
from adstrata.session import checkpoint
from adstrata.sources import raw


def _build_constant_columns(
    config: ReportConfig, freshness: Freshness, *missing_metrics: str
) -> dict[str, Column]:
    """Build the literal columns. `missing_metrics` are absent from the source and set to zero."""
    return {
        **dict.fromkeys(missing_metrics, F.lit(0).cast("bigint")),
        "has_actions": F.lit(config.actions),
        "has_action_values": F.lit(config.action_values),
        "last_synced_at": to_local_timestamp(freshness.loaded_at, config.timezone),
        "last_data_date": F.lit(freshness.last_date).cast("date"),
    }


def ad_days(
    facts: Facts, hierarchy: Hierarchy, config: ReportConfig, now: datetime
) -> DataFrame:
    """Return one row per date and ad, with its hierarchy, name categories, post, image and events.

    Ad-level fields are computed once per ad, and filters on them are pushed down to the facts
    before parsing or shuffling. Current facts have about one row per ad and day, so they are
    shuffled only once, by ad. The aggregation, the join and any report grouped by ad reuse that
    partitioning. Skewed ads with too many rows for one task are pre-aggregated to one row per day.
    The partition count scales with the facts, because each task holds its daily rows together with
    all the ads' text columns.
    """
    constants = _build_constant_columns(
        config, facts.freshness(), "frequency", "reach", "conversions"
    )
    ads = hierarchy.ads_with_creatives.withColumns(
        {
            **parse_name_categories(config.campaign_delimiter, config.ad_set_delimiter),
            "post_url": F.concat(F.lit(config.post_url_prefix), "post_id"),
        }
    )
    df = _apply_ad_filters(facts, ads, config).addends(
        ["date", "ad_id"], DELIVERY_METRICS, config.events
    )
    hot_keys = facts.hot_keys("ad_id")
    row_count = facts.at_most()
    daily_totals = sum_partitioned_by_key(
        df, "ad_id", ["date"], [*DELIVERY_METRICS, *config.events], hot_keys, row_count
    )
    enriched_df = daily_totals.join(
        repartition_by_row_count(ads, "ad_id", row_count), "ad_id", "left"
    )
    return enriched_df.withColumnRenamed("spend", "cost").withColumns(constants)


def _apply_ad_filters(facts: Facts, ads: DataFrame, config: ReportConfig) -> Facts:
    """Push down filters that directly reference an ad column, which unknown ads can never pass."""
    ad_columns = set(ads.columns) - {"ad_id"}
    rules = [rule for rule in config.regexp_filters if rule.dimension in ad_columns]
    if not (rules or config.account_ids):
        return facts
    filtered_ads = filter_accounts(ads, config.account_ids)
    for rule in rules:
        filtered_ads = filter_pattern(
            filtered_ads, F.col(rule.dimension), rule.expression, rule.result
        )
    ad_ids = checkpoint(filtered_ads.select("ad_id"))
    return facts.among(broadcast_if_small(ad_ids, ad_ids.count()))


def campaign_months(
    facts: Facts, hierarchy: Hierarchy, config: ReportConfig, now: datetime
) -> DataFrame:
    """Return one row per month, campaign and account, with current names and event totals.

    Events are summed per month and campaign across all accounts. `account_id` comes from the
    facts, but `account_name` comes from the campaign's account. `now` is used as the sync time.
    """
    metrics = [*DELIVERY_METRICS, "reach", "frequency"]
    row_count = facts.at_most()
    df = facts.totals(["date", "campaign_id", "account_id"], metrics, config.events)
    month_window = Window.partitionBy("campaign_id", "date")
    event_totals = {name: F.sum(name).over(month_window) for name in config.events}
    df = repartition_by_row_count(df, "campaign_id", row_count)
    df = df.withColumns(event_totals).withColumnRenamed("spend", "cost")
    campaigns = hierarchy.campaigns.select(
        "campaign_id", "campaign_name", "account_name"
    )
    freshness = facts.freshness()._replace(loaded_at=now)
    enriched_df = df.join(
        repartition_by_row_count(campaigns, "campaign_id", row_count),
        "campaign_id",
        "left",
    )
    return enriched_df.withColumns(
        _build_constant_columns(config, freshness, "conversions")
    )


SUBJECTS = {
    "ad": (raw.INSIGHTS_AD, ad_days),
    "campaign": (raw.INSIGHTS_CAMPAIGN, campaign_months),
}
