"""Current state, point-in-time state and change history of ads, creatives and other entities."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.defaults import POINT_IN_TIME
from adstrata.operators.schema import names, union_all
from adstrata.operators.versions import (
    get_attribute_changes,
    get_current_versions,
    get_state_as_of,
    get_entity_versions,
)
from adstrata.plans.dimension_models import (
    CONVERSION_HISTORY,
    CREATIVE_HISTORY,
    HIERARCHY_VERSIONS,
    HISTORY_MODELS,
)
from adstrata.plans.dimensions import read_history, read_timeline
from adstrata.plans.hierarchy import (
    AD_SET_DELIMITER,
    CAMPAIGN_DELIMITER,
    Hierarchy,
    PointInTimeHierarchy,
    parse_name_categories,
)
from adstrata.sources.raw import ADS, CUSTOM_CONVERSIONS

HIERARCHY_COLUMNS = names(
    "ad_set_id ad_set_name campaign_id campaign_name account_id account_name"
)
HISTORY_MODELS_BY_SOURCE = {
    model.source.name: model for model in (*HIERARCHY_VERSIONS, *HISTORY_MODELS)
}


def ad_taxonomy(
    spark: SparkSession,
    source: str,
    campaign_delimiter: str = CAMPAIGN_DELIMITER,
    ad_set_delimiter: str = AD_SET_DELIMITER,
) -> DataFrame:
    """Return each ad with its hierarchy, categories parsed from names, and UTC campaign dates."""
    category_cols = parse_name_categories(campaign_delimiter, ad_set_delimiter)
    return (
        Hierarchy(spark, source)
        .ads.withColumns(category_cols)
        .select(
            "ad_id",
            "ad_name",
            *HIERARCHY_COLUMNS,
            *category_cols,
            "campaign_start_date",
            "campaign_end_date",
        )
    )


def hierarchy_as_of(
    spark: SparkSession, source: str, instant: datetime = POINT_IN_TIME
) -> DataFrame:
    """Return each ad with its ad set, campaign and account as known at `instant`."""
    ads_df = PointInTimeHierarchy(spark, source, instant).ads
    return ads_df.select(
        "ad_id", "ad_name", "effective_status", "seen_at", *HIERARCHY_COLUMNS
    )


def creatives_as_of(
    spark: SparkSession, source: str, instant: datetime = POINT_IN_TIME
) -> DataFrame:
    """Return each creative's content as of `instant`, for complaints and policy reviews."""
    content_cols = names(
        "account_id name status title body call_to_action_type link_url image_hash"
    )
    return get_state_as_of(
        read_history(spark, source, CREATIVE_HISTORY), instant
    ).select(
        F.col("id").alias("creative_id"),
        *content_cols,
        "effective_from",
        "effective_to",
    )


def entity_versions(
    spark: SparkSession, source: str, entity: str, entity_id: str
) -> DataFrame:
    """Return all versions of one entity, latest first. `entity` is the name of its raw table."""
    if entity not in HISTORY_MODELS_BY_SOURCE:
        raise ValueError(
            f"The entity must be one of {', '.join(HISTORY_MODELS_BY_SOURCE)}"
        )
    return get_entity_versions(
        read_history(spark, source, HISTORY_MODELS_BY_SOURCE[entity]), entity_id
    )


def _read_attribute_changes(spark: SparkSession, source: str, entity: str) -> DataFrame:
    model = HISTORY_MODELS_BY_SOURCE[entity]
    attributes = [name for name in model.tracked if name != "id"]
    return get_attribute_changes(read_timeline(spark, source, model), attributes)


def ad_version_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return ad attribute changes between runs, with the old value, new value and change time."""
    return _read_attribute_changes(spark, source, ADS.name).withColumnRenamed(
        "id", "ad_id"
    )


def entity_change_log(spark: SparkSession, source: str) -> DataFrame:
    """List changes to accounts, campaigns, ad sets, creatives, images and custom conversions.

    `entity` is the raw table name. Each row is an attribute change that created a new version.
    """
    return union_all(
        _read_attribute_changes(spark, source, entity).select(
            F.lit(entity).alias("entity"), "*"
        )
        for entity in HISTORY_MODELS_BY_SOURCE
        if entity != ADS.name
    )


def current_custom_conversions(spark: SparkSession, source: str) -> DataFrame:
    """Return each custom conversion's current version, with `effective_from` and version count."""
    history_df = read_history(spark, source, CONVERSION_HISTORY)
    with_counts_df = history_df.withColumn(
        "version_count", F.count("*").over(Window.partitionBy("id"))
    )
    columns = (*CUSTOM_CONVERSIONS.columns, "effective_from", "version_count")
    return get_current_versions(with_counts_df).select(*columns)
