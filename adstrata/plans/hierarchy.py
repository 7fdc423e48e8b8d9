"""Current entity state and the ad -> ad set -> campaign -> account hierarchy.

Each level joins to its parent on the child's foreign key, compared as a string. If a parent is
missing, that level and all levels above it are null, including their IDs. The levels are joined to
each other first, smallest to largest, so the facts need only one join. Levels that a query does
not use are never read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.dates import utc_date
from adstrata.functions.json_text import get_first_entry_string
from adstrata.functions.parsing import parse_timestamp
from adstrata.functions.text import extract_category, extract_url_parameter
from adstrata.operators.joins import join_lookup
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.schema import create_failing_df, names, create_empty_df
from adstrata.operators.snapshots import get_latest_per_key
from adstrata.plans.dimension_models import creative_id
from adstrata.plans.dimensions import find_snapshots
from adstrata.sources import raw
from adstrata.sources.raw import EntityTable, image_hash
from adstrata.sources.reading import MissingTableError, read_raw

CAMPAIGN_DELIMITER = "|"
AD_SET_DELIMITER = "_"
NAME_POSITIONS = 5


def parse_name_categories(
    campaign_delimiter: str = CAMPAIGN_DELIMITER,
    ad_set_delimiter: str = AD_SET_DELIMITER,
) -> dict[str, Column]:
    """Parse campaign and ad set names into category columns, `campaign_pos_1` to `ad_set_pos_5`."""
    return {
        f"{level}_pos_{position}": extract_category(
            f"{level}_name", delimiter, position
        )
        for level, delimiter in (
            ("campaign", campaign_delimiter),
            ("ad_set", ad_set_delimiter),
        )
        for position in range(1, NAME_POSITIONS + 1)
    }


class Hierarchy:
    """The latest snapshot of each entity, read from a warehouse or from the raw tables.

    Every DataFrame has one row per key. A job that uses a level missing from `source` fails with
    the table's name, unless `optional` is set, e.g. after a refresh that skipped missing sources.
    """

    def __init__(self, spark: SparkSession, source: str, optional: bool = False):
        self._spark = spark
        self._source = source
        self._optional = optional

    def _snapshots(self, table: EntityTable) -> DataFrame:
        if (snapshots := find_snapshots(self._spark, self._source, table)) is not None:
            return snapshots
        if self._optional:
            return create_empty_df(self._spark, table.schema)
        error = MissingTableError(self._source, table.name, table.newest.name)
        return create_failing_df(self._spark, table.schema, str(error))

    def _order(self, table: EntityTable) -> Sequence[str]:
        return table.newest_by

    def _states(self, table: EntityTable, key: str, columns: str) -> DataFrame:
        return get_latest_per_key(
            self._snapshots(table), [key], self._order(table), names(columns)
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """Accounts keyed by `account_id` rather than `id`, because campaigns join on it."""
        accounts = self._states(raw.ACCOUNTS, "account_id", "name")
        return accounts.selectExpr("account_id", "name AS account_name")

    @cached_property
    def campaigns(self) -> DataFrame:
        """Campaigns with their start and end dates, joined to their account."""
        columns = "name account_id start_time stop_time"
        campaigns = self._states(raw.CAMPAIGNS, "id", columns).select(
            F.col("id").alias("campaign_id"),
            F.col("name").alias("campaign_name"),
            utc_date(parse_timestamp("start_time")).alias("campaign_start_date"),
            utc_date(parse_timestamp("stop_time")).alias("campaign_end_date"),
            F.col("account_id").alias("_parent"),
        )
        return _join_parent(campaigns, self.accounts, "account_id")

    @cached_property
    def ad_sets(self) -> DataFrame:
        """Ad sets joined to their campaign and account."""
        ad_sets = self._states(raw.AD_SETS, "id", "name campaign_id").selectExpr(
            "id AS ad_set_id", "name AS ad_set_name", "campaign_id AS _parent"
        )
        return _join_parent(ad_sets, self.campaigns, "campaign_id")

    @cached_property
    def ads(self) -> DataFrame:
        """Ads with their `creative_id`, joined to their ad set, campaign and account."""
        columns = "adset_id name effective_status created_time creative"
        ads = self._states(raw.ADS, "id", columns).select(
            F.col("id").alias("ad_id"),
            F.col("name").alias("ad_name"),
            "effective_status",
            F.col(EXTRACTED_AT).alias("seen_at"),
            utc_date(parse_timestamp("created_time")).alias("ad_created_date"),
            creative_id().alias("creative_id"),
            F.col("adset_id").alias("_parent"),
        )
        return _join_parent(ads, self.ad_sets, "ad_set_id")

    @cached_property
    def images(self) -> DataFrame:
        """The most recently updated image for each hash, across all accounts."""
        snapshots = self._snapshots(raw.IMAGES).withColumn("image_hash", image_hash())
        columns = names("id permalink_url url_128")
        images = get_latest_per_key(
            snapshots, ["image_hash"], raw.IMAGES.alias.order, columns
        )
        return images.selectExpr(
            "image_hash",
            "id AS image_id",
            "permalink_url AS image_permalink_url",
            "url_128 AS image_url_128",
        )

    @cached_property
    def creatives(self) -> DataFrame:
        """Creatives with their post, first link URL and image."""
        columns = (
            "asset_feed_spec_link_urls body call_to_action_type effective_object_story_id"
            " image_hash image_url name object_type"
        )
        creatives = self._states(raw.CREATIVES, "id", columns).select(
            F.col("id").alias("creative_id"),
            F.col("name").alias("creative_name"),
            F.col("effective_object_story_id").alias("post_id"),
            F.col("body").alias("post_body"),
            get_first_entry_string("asset_feed_spec_link_urls", "website_url").alias(
                "website_url"
            ),
            *names("object_type call_to_action_type image_hash image_url"),
        )
        with_utm = creatives.withColumn(
            "utm_campaign", extract_url_parameter("website_url", "utm_campaign")
        )
        return join_lookup(with_utm, self.images, "image_hash")

    @cached_property
    def ads_with_creatives(self) -> DataFrame:
        """Ads with their full hierarchy and all creative columns."""
        return join_lookup(self.ads, self.creatives, "creative_id")

    @cached_property
    def custom_conversions(self) -> DataFrame:
        """Custom conversion events defined by each account."""
        conversions = self._states(raw.CUSTOM_CONVERSIONS, "id", "account_id name")
        return conversions.selectExpr("id AS conversion_id", "name", "account_id")

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join the given ad columns on `ad_id`, keeping rows with no matching ad."""
        return join_lookup(df, self.ads.select("ad_id", *columns), "ad_id")

    def attach_to_totals(self, ad_totals: DataFrame, *columns: str) -> DataFrame:
        """Like `attach`, for rows just grouped by ad: no key skew, and no extra shuffle needed."""
        return ad_totals.join(self.ads.select("ad_id", *columns), "ad_id", "left")


class PointInTimeHierarchy(Hierarchy):
    """Entity state as of `instant`, using the latest snapshot extracted at or before it."""

    def __init__(self, spark: SparkSession, source: str, instant: datetime):
        super().__init__(spark, source)
        self._instant = instant

    def _snapshots(self, table: EntityTable) -> DataFrame:
        return read_raw(self._spark, self._source, table).where(
            F.col(EXTRACTED_AT) <= self._instant
        )

    def _order(self, table: EntityTable) -> Sequence[str]:
        return (EXTRACTED_AT,)


def _join_parent(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Join children to parents on `_parent`. `key` comes from the parent, so it is null for orphans."""
    return join_lookup(
        child_df, parent_df.withColumn("_parent", F.col(key)), "_parent"
    ).drop("_parent")
