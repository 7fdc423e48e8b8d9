"""Conversion funnel, custom conversion and top creative analyses on the daily ad facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.metrics import ratio, sum_columns, sum_columns_or_zero
from adstrata.operators.flatten import PURCHASES, ActionEvent
from adstrata.operators.joins import join_lookup
from adstrata.operators.schema import names
from adstrata.plans.facts import account_id_as_integer, open_facts
from adstrata.plans.hierarchy import Hierarchy
from adstrata.sources.raw import INSIGHTS_AD

# Ordered funnel stages with their action types, and the conversion rates between adjacent stages.
FUNNEL_STEPS = {
    "link_clicks": "link_click",
    "content_views": "view_content",
    "carts": "add_to_cart",
    "checkouts": "initiate_checkout",
    "purchases": "purchase",
}
FUNNEL_RATES = ("view_rate", "cart_rate", "checkout_rate", "purchase_rate")

# In the facts, a custom conversion's action type is this prefix followed by its ID.
CUSTOM_CONVERSION_PREFIX = "offsite_conversion.custom."


def conversion_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute each campaign's funnel counts and conversion rates, from link click to purchase.

    Users can enter the funnel at any stage, so a rate may exceed 1.
    """
    stages = list(FUNNEL_STEPS)
    events = {
        stage: ActionEvent("actions", action_type)
        for stage, action_type in FUNNEL_STEPS.items()
    }
    ad_totals_df = open_facts(spark, source, INSIGHTS_AD).totals(
        ["ad_id"], ["spend"], events
    )
    rate_cols = {
        rate: ratio(stage, prev_stage)
        for rate, prev_stage, stage in zip(FUNNEL_RATES, stages, stages[1:])
    }
    return (
        Hierarchy(spark, source)
        .attach_to_totals(ad_totals_df, "campaign_id")
        .groupBy("campaign_id")
        .agg(*sum_columns(cost="spend"), *sum_columns_or_zero(*stages))
        .withColumns({**rate_cols, "cost_per_purchase": ratio("cost", "purchases")})
    )


def custom_conversion_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return the name and totals of each custom conversion, including unused and undefined ones."""
    measures = {"conversions": "conversions", "conversion_value": "conversion_values"}
    measure, value = F.col("measure"), F.col("value")
    usage_df = (
        open_facts(spark, source, INSIGHTS_AD)
        .elements(*measures.values(), prefix=CUSTOM_CONVERSION_PREFIX)
        .groupBy(
            F.substr("action_type", F.lit(len(CUSTOM_CONVERSION_PREFIX) + 1)).alias(
                "conversion_id"
            )
        )
        .agg(
            *sum_columns(
                **{
                    name: F.when(measure == column, value)
                    for name, column in measures.items()
                }
            ),
            F.count_distinct("ad_id").alias("ads"),
            F.max("date").alias("last_date"),
        )
    )
    definitions_df = Hierarchy(spark, source).custom_conversions.withColumn(
        "defined", F.lit(True)
    )
    return definitions_df.join(usage_df, "conversion_id", "full").select(
        "conversion_id",
        F.isnotnull("defined").alias("is_defined"),
        "name",
        "account_id",
        *measures,
        F.coalesce("ads", F.lit(0)).alias("ad_count"),
        "last_date",
    )


def top_creatives_per_account(
    spark: SparkSession, source: str, places: int = 5
) -> DataFrame:
    """Return each account's top `places` creatives by purchases, then clicks, with cost and ROAS.

    Spark keeps only the top rows of each partition before the final ranking, so large accounts
    cost no more to rank than small ones.
    """
    hierarchy = Hierarchy(spark, source)
    facts = open_facts(spark, source, INSIGHTS_AD)
    ad_totals_df = facts.totals(["account_id", "ad_id"], ["spend", "clicks"], PURCHASES)
    rank_window = Window.partitionBy("account_id").orderBy(
        F.desc("purchases"), F.desc("clicks"), "creative_id"
    )
    top_creatives_df = (
        hierarchy.attach(
            ad_totals_df.withColumn("account_id", account_id_as_integer()),
            "creative_id",
        )
        .dropna(subset=["account_id", "creative_id"])
        .groupBy("account_id", "creative_id")
        .agg(*sum_columns_or_zero(*PURCHASES, "clicks", cost="spend"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
    )
    return join_lookup(top_creatives_df, hierarchy.creatives, "creative_id").select(
        *names("account_id place creative_id creative_name object_type"),
        *names("purchases purchase_value cost clicks"),
        ratio("purchase_value", "cost").alias("roas"),
    )
