"""Report daily ad metrics with the names, status and tenant as of the end of each UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.dates import utc_date
from adstrata.operators.schema import names
from adstrata.operators.snapshots import get_latest_per_key
from adstrata.operators.versions import join_as_of, build_scd2_versions
from adstrata.plans.dimension_models import HIERARCHY_VERSIONS
from adstrata.plans.dimensions import read_history
from adstrata.plans.facts import DELIVERY_METRICS, open_facts
from adstrata.sources.raw import INSIGHTS_AD

OUTPUT_COLUMNS = names(
    "date ad_id ad_name effective_status ad_effective_from ad_set_id ad_set_name campaign_id"
    " campaign_name account_id account_name tenant cost clicks impressions"
)


def ad_days_as_they_were(spark: SparkSession, source: str) -> DataFrame:
    """Join daily ad delivery metrics to the hierarchy versions in effect on each date.

    Renaming a campaign or transferring an account therefore does not change historical rows. If a
    level had no version yet, that level and all levels above it are null. If `source` is a
    warehouse, it must store version history.
    """
    accounts, campaigns, ad_sets, ads = (
        _to_daily_validity(read_history(spark, source, model))
        for model in HIERARCHY_VERSIONS
    )
    levels = (
        (ads, "name AS ad_name", "effective_status", "opened_at", "adset_id AS up"),
        (ad_sets, "id AS ad_set_id", "name AS ad_set_name", "campaign_id AS up"),
        (campaigns, "id AS campaign_id", "name AS campaign_name", "account_id AS up"),
        (
            _rekey_by_account_id(accounts),
            "id AS account_id",
            "name AS account_name",
            "tenant",
        ),
    )
    df = open_facts(spark, source, INSIGHTS_AD).totals(
        ["date", "ad_id"], DELIVERY_METRICS, {}
    )
    df = df.withColumn("up", F.col("ad_id"))
    for versions, *columns in levels:
        df = join_as_of(
            df.withColumnRenamed("up", "key"), versions, "key", "date", columns
        )
        df = df.drop("key")
    df = df.withColumnsRenamed({"spend": "cost", "opened_at": "ad_effective_from"})
    return df.select(*OUTPUT_COLUMNS)


def _to_daily_validity(history: DataFrame) -> DataFrame:
    """Convert validity bounds to UTC dates, keeping the original start timestamp in `opened_at`."""
    date_bounds = {
        bound: utc_date(bound) for bound in ("effective_from", "effective_to")
    }
    return history.withColumns({"opened_at": F.col("effective_from"), **date_bounds})


def _rekey_by_account_id(accounts: DataFrame) -> DataFrame:
    """Rebuild the history with `account_id` as its `id`. Overlaps resolve to the highest source ID."""
    boundary = F.explode(F.array("effective_from", "effective_to")).alias(
        "effective_from"
    )
    change_dates = accounts.select("account_id", boundary).dropna().distinct()
    versions = accounts.withColumns(
        {"claimant": F.col("id"), "id": F.col("account_id")}
    )
    tracked_columns = ["claimant", "name", "tenant"]
    candidates = join_as_of(
        change_dates, versions, "account_id", "effective_from", tracked_columns
    )
    deduplicated_df = get_latest_per_key(
        candidates, ["account_id", "effective_from"], ["claimant"]
    )
    rekeyed_df = deduplicated_df.withColumnRenamed("account_id", "id")
    return build_scd2_versions(rekeyed_df, tracked_columns).dropna(subset="claimant")
