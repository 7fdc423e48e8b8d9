"""Score recent daily ad records with models trained on earlier dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.defaults import SCORING_START_DATE
from adstrata.functions.metrics import sum_columns
from adstrata.learning.rates import estimate_rates
from adstrata.operators.schema import union_all
from adstrata.plans.facts import DELIVERY_METRICS, open_facts
from adstrata.plans.hierarchy import Hierarchy, parse_name_categories
from adstrata.sources.raw import INSIGHTS_AD

# Features available before an ad is served, including categories parsed from entity names.
NAME_CATEGORIES = {
    "market": "campaign_pos_1",
    "objective": "campaign_pos_2",
    "stage": "campaign_pos_3",
    "audience": "ad_set_pos_1",
}
ATTRIBUTE_COLUMNS = (*NAME_CATEGORIES, "object_type", "call_to_action_type")
FEATURE_COLUMNS = (*ATTRIBUTE_COLUMNS, "weekday", "age")
GROUP_COLUMNS = ("campaign_id", "ad_id")


def _safe_log1p(col: Column) -> Column:
    return F.when(col >= 0, F.log1p(col))


def _build_examples(
    daily_df: DataFrame, hierarchy: Hierarchy, first_scored: date
) -> DataFrame:
    """Add the feature columns. `age` is the ad's age in log2 buckets, to capture ad fatigue."""
    position_cols = parse_name_categories()
    category_cols = {
        name: F.lower(position_cols[position])
        for name, position in NAME_CATEGORIES.items()
    }
    ads_df = hierarchy.ads_with_creatives.withColumns(category_cols)
    enriched_df = daily_df.join(
        ads_df.select(*GROUP_COLUMNS, *ATTRIBUTE_COLUMNS, "ad_created_date"),
        "ad_id",
        "left",
    )
    date_cols = {
        "weekday": F.dayofweek("date").cast("string"),
        "age": F.floor(F.log2(F.date_diff("date", "ad_created_date") + 1)).cast(
            "string"
        ),
        "is_training": F.col("date") < first_scored,
    }
    return enriched_df.withColumns(date_cols).fillna("unknown", list(FEATURE_COLUMNS))


def click_rate_model(
    spark: SparkSession, source: str, first_scored: date = SCORING_START_DATE
) -> DataFrame:
    """Predict CTR per ad and day from `first_scored` onward, alongside the overall baseline CTR.

    Predictions use the ad's creative, name categories, age, past performance and the weekday, but
    no metrics from the scoring period. Ads far below their predicted CTR are worth investigating.
    Rows with more clicks than impressions are dropped as invalid.
    """
    clicks = F.col("clicks")
    impressions = F.col("impressions")
    daily_df = (
        open_facts(spark, source, INSIGHTS_AD)
        .base()
        .where((impressions > 0) & clicks.between(0, impressions))
        .groupBy("ad_id", "date")
        .agg(*sum_columns(successes="clicks", trials="impressions"))
    )
    examples_df = _build_examples(daily_df, Hierarchy(spark, source), first_scored)
    return estimate_rates(examples_df, FEATURE_COLUMNS, GROUP_COLUMNS).selectExpr(
        "ad_id",
        "date",
        "successes AS clicks",
        "trials AS impressions",
        "baseline AS baseline_ctr",
        "rate AS predicted_ctr",
    )


def purchase_propensity_model(
    spark: SparkSession, source: str, first_scored: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the probability of a purchase per ad and day from `first_scored` onward.

    Delivery metrics are available immediately while purchases can arrive days late, so the model
    uses the day's clicks, impressions and spend as features, but never its actions. `purchased`
    reflects the purchases reported so far.
    """
    facts = open_facts(spark, source, INSIGHTS_AD)
    purchases_df = (
        facts.elements("actions", prefix="purchase")
        .where((F.col("action_type") == "purchase") & (F.col("value") > 0))
        .select("ad_id", "date", "value")
    )
    daily_df = (
        union_all(
            [facts.base().select("ad_id", "date", *DELIVERY_METRICS), purchases_df]
        )
        .groupBy("ad_id", "date")
        .agg(*sum_columns(*DELIVERY_METRICS), (F.count("value") > 0).alias("purchased"))
        .withColumns({"successes": F.col("purchased").cast("int"), "trials": F.lit(1)})
    )
    delivery_features = {
        f"log_{name}": _safe_log1p(F.col(name)) for name in DELIVERY_METRICS
    }
    delivery_features |= {f"no_{name}": F.isnull(name) for name in DELIVERY_METRICS}
    examples_df = _build_examples(
        daily_df.withColumns(delivery_features), Hierarchy(spark, source), first_scored
    )
    scored_df = estimate_rates(
        examples_df, (*FEATURE_COLUMNS, *delivery_features), GROUP_COLUMNS
    )
    return scored_df.selectExpr("ad_id", "date", "purchased", "rate AS probability")
