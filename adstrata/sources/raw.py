"""Definitions of the raw tables written by the extractor."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType, TimestampType

from adstrata.functions.dates import utc_date, week_start
from adstrata.functions.text import piece
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.schema import build_schema, names
from adstrata.sources.tables import Partitioning, TableSpec

# All other raw columns are strings, including ids and metrics.
RAW_TYPES = {
    EXTRACTED_AT: TimestampType(),
    "enable_direct_install": BooleanType(),
    "use_page_actor_override": BooleanType(),
    "is_associated_creatives_in_adgroups": BooleanType(),
    "height": LongType(),
    "width": LongType(),
    "original_height": LongType(),
    "original_width": LongType(),
    "run_id": LongType(),
}

# The platform's breakdown column names, where they differ from the feed name.
SEGMENT_COLUMNS = {"device": "device_platform", "platform": "publisher_platform"}

BY_EXTRACTION_WEEK = Partitioning(
    "extraction_week", lambda _: week_start(utc_date(EXTRACTED_AT))
)


def get_segment_column(feed: str) -> str:
    """Return the name of the `segment` column in a single-breakdown table."""
    return SEGMENT_COLUMNS.get(feed, feed)


def rename_segment_column(columns: Iterable[str], feed: str) -> list[str]:
    """Return `columns` with `segment` replaced by the feed's breakdown column name."""
    return [get_segment_column(feed) if name == "segment" else name for name in columns]


@dataclass(frozen=True)
class RawTable:
    """A raw table. Its last column, `_time_extracted`, and its `required` ones are never null."""

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return build_schema((*self.columns, EXTRACTED_AT), RAW_TYPES)

    @property
    def table(self) -> TableSpec:
        """The spec used when this library stores the raw table itself."""
        return TableSpec(self.name, self.schema, BY_EXTRACTION_WEEK)

    @property
    def log(self) -> TableSpec:
        """The spec of the log table holding every row a stream has ingested."""
        return self.table._replace(name=f"{self.name}_log")

    @property
    def label(self) -> str:
        """The name prefix for side tables that depend on this table's validation rules."""
        return self.name

    @property
    def rejects(self) -> TableSpec:
        """The spec of the side table for rejected rows and their rejection `reason`."""
        return TableSpec(
            f"{self.label}_rejects", self.schema.add("reason", "string"), sparse=True
        )


@dataclass(frozen=True, kw_only=True)
class InsightTable(RawTable):
    """A raw table of per-period metrics, re-extracted as the platform restates them.

    `feeds` are independent sources. They land either unioned in one table or each in its own
    `feed_table`; a table without feeds is treated as the single feed `""`. Account ids are compared
    as integers, or as strings in `text_account_feeds`. With `keyed_by_account`, a valid row needs
    a valid account id and a publisher platform. When fact tables apply different validation rules
    to the same raw table, each additional rule set is a `variant` with its own side tables.
    """

    feed_table: str
    feeds: tuple[str, ...] = ("",)
    text_account_feeds: tuple[str, ...] = ()
    keyed_by_account: bool = False
    variant: str = ""

    @property
    def label(self) -> str:
        return f"{self.name}_{self.variant}" if self.variant else self.name

    @property
    def feed(self) -> Column:
        return F.col("feed") if "feed" in self.columns else F.lit("")


class Ranking(NamedTuple):
    """A deduplication rule: for each `key`, keep the snapshot that ranks highest by `order`."""

    key: Callable[[], Column]
    order: tuple[str, ...]


@dataclass(frozen=True)
class EntityTable(RawTable):
    """A raw table of repeated entity snapshots, keyed by its required column.

    `newest_by` determines the latest snapshot. `alias` is an alternate key for other tables to use.
    """

    required: tuple[str, ...] = ("id",)
    newest_by: tuple[str, ...] = (EXTRACTED_AT,)
    alias: Ranking | None = None

    @property
    def rankings(self) -> list[Ranking]:
        """The rankings that select the latest snapshot: by primary key and by alias, if any."""
        primary_ranking = Ranking(lambda: F.col(self.required[0]), self.newest_by)
        return [primary_ranking, self.alias] if self.alias else [primary_ranking]

    @property
    def newest(self) -> TableSpec:
        """The spec of the warehouse table that stores the latest snapshots unmodified."""
        return TableSpec(f"{self.name}_newest", self.schema)


def image_hash() -> Column:
    """Extract the hash from an image snapshot's id, formatted as `<account_id>:<hash>`."""
    return piece("id", ":", 2)


INSIGHTS_AD = InsightTable(
    "insights_ad",
    names(
        "ad_id account_id date_start clicks impressions spend"
        " actions action_values conversions conversion_values"
    ),
    required=names("ad_id date_start"),
    feed_table="adsinsights_default",
)
INSIGHTS_BREAKDOWN = InsightTable(
    "insights_breakdown",
    names(
        "ad_id account_id date_start feed segment clicks impressions spend"
        " actions action_values conversions conversion_values tenant"
    ),
    required=names("ad_id date_start feed"),
    feed_table="adsinsights_{feed}_report",
    feeds=names("age gender device platform dma region"),
    text_account_feeds=("platform", "region"),
)
INSIGHTS_BREAKDOWN_MONTHLY = InsightTable(
    "insights_breakdown_monthly",
    names(
        "ad_id account_id date_start feed segment clicks impressions spend actions tenant"
    ),
    required=names("ad_id date_start feed"),
    feed_table="adsinsights_monthly_{feed}_report_ad_level",
    feeds=names("age gender country region device impression_device platform"),
)
INSIGHTS_CAMPAIGN = InsightTable(
    "insights_campaign",
    names(
        "campaign_id account_id date_start campaign_name account_name"
        " clicks impressions spend reach frequency actions action_values"
    ),
    required=names("campaign_id date_start"),
    feed_table="adsinsights_monthly_campaign_insights",
    text_account_feeds=("",),
)
INSIGHTS_ACCOUNT = InsightTable(
    "insights_account",
    names(
        "account_id date_start feed publisher_platform account_name"
        " clicks impressions spend reach frequency actions"
    ),
    required=names("date_start feed"),
    feed_table="adsinsights_{feed}_publisher_platform_account_insights",
    feeds=names("daily weekly monthly"),
    keyed_by_account=True,
)
# Unlike the daily actions, the daily delivery metrics accept any account id, as a string.
ACCOUNT_DELIVERY = replace(
    INSIGHTS_ACCOUNT, text_account_feeds=("daily",), variant="delivery"
)

_UPDATE_ORDER = ("updated_time", EXTRACTED_AT)

ACCOUNTS = EntityTable(
    "adaccounts",
    names("id account_id created_time name tenant"),
    alias=Ranking(lambda: F.col("account_id"), (EXTRACTED_AT,)),
)
CAMPAIGNS = EntityTable(
    "campaigns",
    names("id name account_id updated_time created_time start_time stop_time tenant"),
    newest_by=_UPDATE_ORDER,
)
AD_SETS = EntityTable(
    "adsets",
    names("id name account_id campaign_id updated_time created_time tenant"),
    newest_by=_UPDATE_ORDER,
)
ADS = EntityTable(
    "ads",
    names(
        "id account_id campaign_id adset_id name effective_status"
        " updated_time created_time creative tenant"
    ),
    newest_by=_UPDATE_ORDER,
)
# The platform's creative fields. An extract may contain any subset of them.
CREATIVES = EntityTable(
    "creatives",
    names(
        "id account_id actor_id asset_feed_spec asset_feed_spec_link_urls authorization_category"
        " body call_to_action_type degrees_of_freedom_spec effective_authorization_category"
        " effective_instagram_media_id effective_object_story_id enable_direct_install image_hash"
        " image_url instagram_permalink_url link_og_id link_url name object_id object_story_id"
        " object_story_spec object_type status thumbnail_id thumbnail_url title"
        " use_page_actor_override video_id tenant"
    ),
)
# The platform's image fields, plus the extractor's job id (`run_id`).
IMAGES = EntityTable(
    "adimages",
    names(
        "id account_id created_time creatives hash height is_associated_creatives_in_adgroups"
        " name original_height original_width permalink_url status updated_time url url_128"
        " width run_id tenant"
    ),
    alias=Ranking(image_hash, _UPDATE_ORDER),
)
CUSTOM_CONVERSIONS = EntityTable(
    "customconversions",
    names("id account_id name creation_time last_fired_time tenant"),
)
ACCOUNT_SETTINGS = EntityTable(
    "account_settings",
    names("account_id currency timezone_name"),
    required=("account_id",),
)
CAMPAIGN_BUDGETS = EntityTable(
    "campaign_budgets",
    names("campaign_id account_id daily_budget lifetime_budget start_time stop_time"),
    required=("campaign_id",),
)

INSIGHT_TABLES = (
    INSIGHTS_AD,
    INSIGHTS_BREAKDOWN,
    INSIGHTS_BREAKDOWN_MONTHLY,
    INSIGHTS_CAMPAIGN,
    INSIGHTS_ACCOUNT,
)
ENTITY_TABLES = (
    ACCOUNTS,
    CAMPAIGNS,
    AD_SETS,
    ADS,
    CREATIVES,
    IMAGES,
    CUSTOM_CONVERSIONS,
)
SETTING_TABLES = (ACCOUNT_SETTINGS, CAMPAIGN_BUDGETS)
RAW_TABLES = {
    table.name: table for table in (*INSIGHT_TABLES, *ENTITY_TABLES, *SETTING_TABLES)
}
