"""Compare the publisher platforms on which each account's ads ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstrata.functions.metrics import (
    sum_delivery_metrics,
    compute_efficiency_metrics,
    ratio,
    percent_of_total,
    sum_columns,
)
from adstrata.plans.facts import open_facts, account_id_as_stored
from adstrata.sources.raw import ACCOUNT_DELIVERY


def platform_mix(spark: SparkSession, source: str) -> DataFrame:
    """Break down each account's daily, weekly and monthly cost and delivery metrics by platform.

    `cost_per_mille_reached` is the cost per thousand people reached rather than per thousand
    impressions. Reach is not additive over time, so each time grain comes from its own feed.
    """
    period_keys = ["feed", "account_id", "date"]
    return (
        open_facts(spark, source, ACCOUNT_DELIVERY)
        .base()
        .withColumn("account_id", account_id_as_stored(ACCOUNT_DELIVERY))
        .groupBy(*period_keys, "publisher_platform")
        .agg(*sum_delivery_metrics(), *sum_columns("reach"))
        .withColumns(
            {
                "cost_share": percent_of_total("cost", *period_keys),
                **compute_efficiency_metrics(),
            }
        )
        .withColumn("cost_per_mille_reached", ratio("cost", "reach", 1000))
    )
