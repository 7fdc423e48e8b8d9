"""Roll up ad-level attribution and audience segment metrics to creative, campaign and account.

Facts are aggregated per ad first. Each aggregate then counts once at every level, so all levels
have the same totals; an ad with a broken hierarchy reference is grouped under a null entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.json_text import ACTION_METRIC_FIELDS
from adstrata.functions.metrics import sum_delivery_metrics, ratio, sum_columns
from adstrata.operators.flatten import PURCHASES
from adstrata.operators.schema import names, union_all
from adstrata.plans.fact_models import LIST_COLUMNS
from adstrata.plans.facts import DELIVERY_METRICS, open_facts
from adstrata.plans.hierarchy import Hierarchy
from adstrata.sources import raw

ENTITY_COLUMNS = names("level entity_id entity_name")

# Output column names for the sums of an action element's value and its three attribution windows.
WINDOW_SUM_COLUMNS = names("total inline_total click_attributed view_attributed")
WINDOW_SHARE_COLUMNS = names(
    "inline_percentage click_attribution_percentage view_attribution_percentage"
)


def _explode_hierarchy_levels(
    per_ad_df: DataFrame, hierarchy: Hierarchy, *levels: str
) -> DataFrame:
    """Expand each ad row into one row per hierarchy level, with that level's entity ID and name."""
    stack_args = [
        arg
        for level in levels
        for arg in (F.lit(level), f"{level}_id", f"{level}_name")
    ]
    enriched_df = per_ad_df.join(hierarchy.ads_with_creatives, "ad_id", "left")
    return enriched_df.select(
        *per_ad_df.columns,
        F.stack(F.lit(len(levels)), *stack_args).alias(*ENTITY_COLUMNS),
    )


def hierarchy_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Break down actions, conversions and values by attribution window at each hierarchy level.

    The levels are creative, campaign and account. `cost` is the entity's total spend, repeated on
    each of its rows for comparison.
    """
    action_keys = ["measure", "action_type"]
    per_ad_df = (
        open_facts(spark, source, raw.INSIGHTS_AD)
        .with_elements(["ad_id"], *LIST_COLUMNS)
        .groupBy("ad_id", *action_keys)
        .agg(
            *sum_columns(
                "spend", **dict(zip(WINDOW_SUM_COLUMNS, ACTION_METRIC_FIELDS.values()))
            )
        )
    )
    total_column, *window_columns = WINDOW_SUM_COLUMNS
    return (
        _explode_hierarchy_levels(
            per_ad_df, Hierarchy(spark, source), "creative", "campaign", "account"
        )
        .groupBy(*ENTITY_COLUMNS, *action_keys)
        .agg(*sum_columns(*WINDOW_SUM_COLUMNS, cost="spend"))
        .withColumn(
            "cost", F.sum("cost").over(Window.partitionBy("level", "entity_id"))
        )
        .where(F.isnotnull("measure"))
        .withColumns(
            {
                name: ratio(column, total_column, 100)
                for name, column in zip(WINDOW_SHARE_COLUMNS, window_columns)
            }
        )
    )


def hierarchy_breakdown_report(spark: SparkSession, source: str) -> DataFrame:
    """Report delivery and purchase metrics for each breakdown segment, per campaign and creative.

    `cost_share` is a fraction of the entity's cost in that feed. The monthly feeds have no
    purchase values.
    """

    def aggregate_per_ad(table: raw.InsightTable) -> DataFrame:
        events = {
            name: event
            for name, event in PURCHASES.items()
            if event.column in table.columns
        }
        facts = open_facts(spark, source, table)
        totals_df = facts.totals(["ad_id", "feed", "segment"], DELIVERY_METRICS, events)
        return totals_df.withColumn("source", F.lit(table.name))

    per_ad_df = union_all(
        map(aggregate_per_ad, (raw.INSIGHTS_BREAKDOWN, raw.INSIGHTS_BREAKDOWN_MONTHLY))
    )
    entity_feed_window = Window.partitionBy("source", "feed", "level", "entity_id")
    derived_metrics = {
        "ctr": ratio("clicks", "impressions", 100),
        "cost_per_purchase": ratio("cost", "purchases"),
        "cost_share": ratio("cost", F.sum("cost").over(entity_feed_window)),
    }
    return (
        _explode_hierarchy_levels(
            per_ad_df, Hierarchy(spark, source), "campaign", "creative"
        )
        .groupBy("source", "feed", *ENTITY_COLUMNS, "segment")
        .agg(*sum_delivery_metrics(), *sum_columns(*PURCHASES))
        .withColumns(derived_metrics)
    )
