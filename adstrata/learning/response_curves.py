"""Fit response curves that model impressions as a function of spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.plans.facts import open_facts
from adstrata.plans.hierarchy import Hierarchy
from adstrata.sources.raw import INSIGHTS_AD


def spend_response_curves(
    spark: SparkSession, source: str, min_points: int = 10
) -> DataFrame:
    """Fit `impressions = exp(intercept) * spend ** elasticity` to each campaign's daily ad rows.

    An elasticity below 1 means diminishing returns; `doubling_gain` is the factor by which
    impressions grow when spend doubles. The log-log least squares fit is computed as an
    aggregation, so a campaign's data points never need to be collected into a single task.
    """
    facts = open_facts(spark, source, INSIGHTS_AD).base()
    points = facts.where((F.col("spend") > 0) & (F.col("impressions") > 0))
    x, y = F.log("spend"), F.log("impressions")
    return (
        Hierarchy(spark, source)
        .attach(points, "campaign_id")
        .where(F.isnotnull("campaign_id"))
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("points"),
            F.regr_slope(y, x).alias("elasticity"),
            F.regr_intercept(y, x).alias("intercept"),
            (F.min("spend") < F.max("spend")).alias("spend_varies"),
        )
        .where((F.col("points") >= min_points) & F.col("spend_varies"))
        .drop("spend_varies")
        .withColumn("doubling_gain", F.pow(2.0, "elasticity"))
    )
