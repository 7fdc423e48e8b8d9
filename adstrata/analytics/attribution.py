"""Campaign results by action type and attribution window, over a lookback period from `as_of`.

`actions` holds counts and `action_values` holds monetary values; most queries exist for both. An
element's attribution windows (inline, 7-day click, 1-day view) can overlap, so they may not sum
to its value.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.analytics.campaigns import recent_campaign_facts
from adstrata.defaults import AS_OF
from adstrata.functions.dates import month_label, month_start
from adstrata.functions.json_text import ACTION_METRIC_FIELDS
from adstrata.functions.metrics import ratio, sum_columns
from adstrata.plans.facts import Facts


class ActionMetric(NamedTuple):
    """An array column and the output column names for its total and attribution window sums."""

    column: str
    total: str
    inline: str
    click: str
    view: str

    def window_sums(self) -> list[Column]:
        aliases = (self.total, self.inline, self.click, self.view)
        return sum_columns(**dict(zip(aliases, ACTION_METRIC_FIELDS.values())))


ACTION_COUNTS = ActionMetric(
    column="actions",
    total="total_actions",
    inline="inline_actions",
    click="click_attributed",
    view="view_attributed",
)
ACTION_VALUES = ActionMetric(
    column="action_values",
    total="total_value",
    inline="inline_value",
    click="click_attributed_value",
    view="view_attributed_value",
)

# Output column name -> action type to sum.
ENGAGEMENT_TYPES = {
    "link_clicks": "link_click",
    "post_engagements": "post_engagement",
    "page_engagements": "page_engagement",
    "video_views": "video_view",
}
REVENUE_TYPES = {
    "purchase_value": "purchase",
    "cart_value": "add_to_cart",
    "lead_value": "lead",
}


def _summarize_by_campaign(facts: Facts, metric: ActionMetric) -> DataFrame:
    return (
        facts.elements(metric.column)
        .groupBy("campaign_id", "action_type")
        .agg(*metric.window_sums())
        .orderBy(F.desc(metric.total))
    )


def _compute_window_shares(facts: Facts, metric: ActionMetric) -> DataFrame:
    share_cols = {
        "inline_percentage": ratio(metric.inline, metric.total, 100),
        "click_attribution_percentage": ratio(metric.click, metric.total, 100),
        "view_attribution_percentage": ratio(metric.view, metric.total, 100),
    }
    return (
        facts.elements(metric.column)
        .groupBy("action_type")
        .agg(*metric.window_sums())
        .where(F.col(metric.total) > 0)
        .withColumns(share_cols)
        .orderBy(F.desc(metric.total))
    )


def _compute_monthly_trend(facts: Facts, metric: ActionMetric) -> DataFrame:
    return (
        facts.elements(metric.column)
        .groupBy(month_start("date").alias("month"), "action_type")
        .agg(F.sum("value").alias(metric.total))
        .withColumn("month", month_label("month"))
        .orderBy("month", F.desc(metric.total))
    )


def _pivot_action_totals(action_types: Mapping[str, str]) -> list[Column]:
    """Build one conditional sum per action type. A missing type sums to 0 rather than null."""
    return [
        F.sum(
            F.when(F.col("action_type") == action_type, F.col("value")).otherwise(0)
        ).alias(name)
        for name, action_type in action_types.items()
    ]


def action_summary(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 6
) -> DataFrame:
    """Sum action counts by campaign, action type and attribution window, highest total first."""
    return _summarize_by_campaign(
        recent_campaign_facts(spark, source, as_of, months), ACTION_COUNTS
    )


def value_summary(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 6
) -> DataFrame:
    """Sum action values by campaign, action type and attribution window, highest total first."""
    return _summarize_by_campaign(
        recent_campaign_facts(spark, source, as_of, months), ACTION_VALUES
    )


def action_attribution(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Compute the percentage of each action type's count in each attribution window."""
    return _compute_window_shares(
        recent_campaign_facts(spark, source, as_of, months), ACTION_COUNTS
    )


def value_attribution(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Compute the percentage of each action type's value in each attribution window."""
    return _compute_window_shares(
        recent_campaign_facts(spark, source, as_of, months), ACTION_VALUES
    )


def action_trends(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 24
) -> DataFrame:
    """Sum action counts by month and action type."""
    return _compute_monthly_trend(
        recent_campaign_facts(spark, source, as_of, months), ACTION_COUNTS
    )


def value_trends(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 24
) -> DataFrame:
    """Sum action values by month and action type."""
    return _compute_monthly_trend(
        recent_campaign_facts(spark, source, as_of, months), ACTION_VALUES
    )


def top_action_per_campaign(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 3
) -> DataFrame:
    """Return each campaign's most frequent action type, breaking ties lexicographically."""
    rank_window = Window.partitionBy("campaign_id").orderBy(
        F.desc(ACTION_COUNTS.total), "action_type"
    )
    return (
        recent_campaign_facts(spark, source, as_of, months)
        .elements(ACTION_COUNTS.column)
        .groupBy("campaign_id", "action_type")
        .agg(F.sum("value").alias(ACTION_COUNTS.total))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") == 1)
        .drop("place")
        .orderBy(F.desc(ACTION_COUNTS.total))
    )


def top_value_actions(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 3
) -> DataFrame:
    """Rank all action types by total value, with the distinct campaign count for each."""
    return (
        recent_campaign_facts(spark, source, as_of, months)
        .elements(ACTION_VALUES.column)
        .groupBy("action_type")
        .agg(
            F.sum("value").alias(ACTION_VALUES.total),
            F.count_distinct("campaign_id").alias("campaign_count"),
        )
        .orderBy(F.desc(ACTION_VALUES.total))
    )


def campaign_engagement(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 3
) -> DataFrame:
    """Pivot link clicks, post and page engagements and video views into columns per campaign."""
    return (
        recent_campaign_facts(spark, source, as_of, months)
        .elements(ACTION_COUNTS.column)
        .groupBy("campaign_id")
        .agg(*_pivot_action_totals(ENGAGEMENT_TYPES))
        .orderBy(F.desc("link_clicks"))
    )


def campaign_revenue(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 3
) -> DataFrame:
    """Pivot purchase, cart and lead values into columns per campaign, with the overall total."""
    return (
        recent_campaign_facts(spark, source, as_of, months)
        .elements(ACTION_VALUES.column)
        .groupBy("campaign_id")
        .agg(
            *_pivot_action_totals(REVENUE_TYPES),
            F.sum("value").alias(ACTION_VALUES.total),
        )
        .orderBy(F.desc(ACTION_VALUES.total))
    )


def roas_by_attribution(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 3
) -> DataFrame:
    """Rank campaigns by return on ad spend (ROAS), overall and per attribution window.

    Includes values from all action types. Campaigns with no action values or no spend are
    excluded. Spend is counted once per fact row, regardless of the number of array elements.
    """
    roas_cols = {
        "overall_roas": ratio(ACTION_VALUES.total, "total_spend"),
        "inline_roas": ratio(ACTION_VALUES.inline, "total_spend"),
        "click_roas": ratio(ACTION_VALUES.click, "total_spend"),
        "view_roas": ratio(ACTION_VALUES.view, "total_spend"),
    }
    return (
        recent_campaign_facts(spark, source, as_of, months)
        .with_elements(["campaign_id"], ACTION_VALUES.column)
        .groupBy("campaign_id")
        .agg(
            *sum_columns(total_spend="spend"),
            *ACTION_VALUES.window_sums(),
            F.count("measure").alias("values"),
        )
        .where((F.col("total_spend") > 0) & (F.col("values") > 0))
        .drop("values")
        .withColumns(roas_cols)
        .orderBy(F.desc("overall_roas"))
    )
