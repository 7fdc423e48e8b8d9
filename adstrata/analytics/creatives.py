"""Creative analyses: UTM tags, shared images and creative fatigue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.json_text import id_list
from adstrata.functions.metrics import (
    sum_delivery_metrics,
    compute_efficiency_metrics,
    ratio,
    sum_columns,
)
from adstrata.operators.components import group_by_shared_items
from adstrata.operators.flatten import PURCHASES
from adstrata.operators.joins import join_lookup
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.schema import names
from adstrata.operators.snapshots import get_latest_per_key
from adstrata.operators.versions import build_membership_periods
from adstrata.plans.dimension_models import IMAGE_HISTORY
from adstrata.plans.dimensions import read_snapshots, read_timeline
from adstrata.plans.facts import DELIVERY_METRICS, open_facts
from adstrata.plans.hierarchy import Hierarchy
from adstrata.sources.raw import CREATIVES, IMAGES, INSIGHTS_AD, EntityTable, image_hash


def creative_utm(spark: SparkSession, source: str) -> DataFrame:
    """Return each creative with the decoded `utm_campaign` parameter of its first URL."""
    return Hierarchy(spark, source).creatives.select(
        "creative_id", "website_url", "utm_campaign"
    )


def creative_images(spark: SparkSession, source: str) -> DataFrame:
    """Return each creative with the URLs of the latest image matching its hash, in any account."""
    columns = names("creative_id image_hash image_id image_permalink_url image_url_128")
    return Hierarchy(spark, source).creatives.select(*columns)


def image_creative_links(spark: SparkSession, source: str) -> DataFrame:
    """Return the history of image-to-creative links, with the validity period of each."""
    images_df = read_timeline(spark, source, IMAGE_HISTORY, "creatives")
    parsed_df = images_df.withColumn("creatives", id_list("creatives"))
    return build_membership_periods(parsed_df, "creatives").selectExpr(
        "id AS image_id",
        "member AS creative_id",
        "effective_from AS linked_from",
        "effective_to AS linked_to",
        "is_current",
    )


def _read_creative_images(spark: SparkSession, source: str) -> DataFrame:
    """Pair each creative with its own nullable `image_hash` and those of images that list it."""

    def read_latest(table: EntityTable, column: str) -> DataFrame:
        return get_latest_per_key(
            read_snapshots(spark, source, table), ["id"], [EXTRACTED_AT], [column]
        )

    creatives_df = read_latest(CREATIVES, "image_hash").selectExpr(
        "id AS creative_id", "image_hash"
    )
    image_links_df = read_latest(IMAGES, "creatives").select(
        F.explode(id_list("creatives")).alias("creative_id"),
        image_hash().alias("image_hash"),
    )
    matched_links_df = join_lookup(
        image_links_df,
        creatives_df.select("creative_id"),
        "creative_id",
        how="left_semi",
    )
    return creatives_df.unionByName(matched_links_df).withColumn(
        "image_hash", F.nullif("image_hash", F.lit(""))
    )


def creative_asset_families(spark: SparkSession, source: str) -> DataFrame:
    """Group creatives that share images, directly or transitively, to evaluate them together.

    Each family is a connected component, identified by its minimum creative ID.
    """
    components_df = group_by_shared_items(
        _read_creative_images(spark, source), "creative_id", "image_hash", "family_id"
    )
    families_df = components_df.groupBy("family_id").agg(
        F.count_distinct("creative_id").alias("family_size"),
        F.count_distinct("image_hash").alias("image_count"),
    )
    members_df = components_df.select("creative_id", "family_id").distinct()
    return join_lookup(members_df, families_df, "family_id").select(
        "creative_id", *families_df.columns
    )


def asset_family_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute delivery metrics, purchases and ROAS per family of creatives that share images.

    A reused image spans many creatives, each with too few purchases to evaluate on its own.
    Ads without a known creative are grouped into one row, so costs sum to the total spend.
    """
    ad_totals_df = open_facts(spark, source, INSIGHTS_AD).totals(
        ["ad_id"], DELIVERY_METRICS, PURCHASES
    )
    ads_df = Hierarchy(spark, source).attach_to_totals(ad_totals_df, "creative_id")
    return (
        join_lookup(ads_df, creative_asset_families(spark, source), "creative_id")
        .groupBy("family_id", "family_size")
        .agg(
            F.count("*").alias("ad_count"),
            *sum_delivery_metrics(),
            *sum_columns(*PURCHASES),
        )
        .withColumns(
            {**compute_efficiency_metrics(), "roas": ratio("purchase_value", "cost")}
        )
    )


def creative_fatigue(spark: SparkSession, source: str) -> DataFrame:
    """Compute each creative's CTR by week since its first impression.

    `ctr_retained` is the week's CTR as a percentage of week 1's. A decline suggests the audience
    has seen the creative too often. Facts are aggregated to one row per creative and day before
    the window functions run, regardless of how many ads share the creative.
    """
    delivered_df = (
        open_facts(spark, source, INSIGHTS_AD).base().where(F.col("impressions") > 0)
    )
    creative_window = Window.partitionBy("creative_id")
    age_days = F.date_diff("date", F.min("date").over(creative_window))
    return (
        Hierarchy(spark, source)
        .attach(delivered_df, "creative_id")
        .where(F.isnotnull("creative_id"))
        .groupBy("creative_id", "date")
        .agg(*sum_columns(*DELIVERY_METRICS))
        .withColumn("week_live", F.floor(age_days / 7) + 1)
        .groupBy("creative_id", "week_live")
        .agg(*sum_delivery_metrics())
        .withColumn("ctr", ratio("clicks", "impressions", 100))
        .withColumn(
            "first_ctr", F.first("ctr").over(creative_window.orderBy("week_live"))
        )
        .withColumn("ctr_retained", ratio("ctr", "first_ctr", 100))
        .drop("first_ctr")
    )
