"""Declarative models for the 58 fact tables, each at one of three grains: base, actions, pairs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampType

from adstrata.functions.dates import week_start
from adstrata.functions.hashing import row_hash
from adstrata.functions.json_text import ACTION_METRIC_FIELDS
from adstrata.functions.parsing import read_integer, read_number
from adstrata.operators.flatten import (
    find_malformed_pairs,
    explode_actions,
    explode_pairs,
)
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.schema import build_schema, names
from adstrata.sources import raw
from adstrata.sources.raw import InsightTable, rename_segment_column
from adstrata.sources.tables import Partitioning, TableSpec

LIST_COLUMNS = names("actions action_values conversions conversion_values")
ACTION_COLUMNS = ("action_type", *ACTION_METRIC_FIELDS.values())

# Fact columns are strings, except for these and, in most feeds, `account_id`.
FACT_TYPES = {
    "date": DateType(),
    **dict.fromkeys(("synced_at", "loaded_at", EXTRACTED_AT), TimestampType()),
    **dict.fromkeys(
        names("clicks impressions reach run_id conversion_count"), LongType()
    ),
    **dict.fromkeys(names("spend frequency conversion_value"), DoubleType()),
    **dict.fromkeys(ACTION_METRIC_FIELDS.values(), DoubleType()),
}

# This daily feed sends conversions as `type:value` strings rather than JSON. `PAIR_METRICS` maps
# each such list column to its output metric column and parser.
PAIR_FEED = "region"
PAIR_METRICS = {
    "conversions": ("conversion_count", read_integer),
    "conversion_values": ("conversion_value", read_number),
}

# This feed's tables have no `synced_at` column.
UNSYNCED_FEED = "dma"

# A run has a lookback window of several days, so weekly partitions keep write amplification low.
# Monthly rows are dated the first of the month, which gives one partition per month.
BY_WEEK = Partitioning("week", lambda _: week_start("date"))


class FactGrain(Enum):
    """What one row of a fact table represents."""

    BASE = auto()
    ACTIONS = auto()
    PAIRS = auto()
    BROKEN_PAIRS = auto()


class FactContent(NamedTuple):
    """The row definition shared by equivalent tables across feeds. `grain` lists hashed columns."""

    shape: FactGrain
    grain: tuple[str, ...]
    list_column: str | None = None

    def rows(self, insights_df: DataFrame, now: datetime) -> DataFrame:
        """Flatten valid insight rows and add audit timestamps and a row hash.

        The hash uses the raw account ID.
        """
        audit_columns = {"synced_at": F.col(EXTRACTED_AT), "loaded_at": F.lit(now)}
        return self._flatten(insights_df).withColumns(
            {"row_hash": row_hash(self.grain), **audit_columns}
        )

    def _flatten(self, insights_df: DataFrame) -> DataFrame:
        """Explode the list column, if any.

        Rows with a null list are filtered out at the scan, before any restatement or shuffle.
        """
        if self.list_column:
            insights_df = insights_df.where(F.isnotnull(self.list_column))
        match self.shape:
            case FactGrain.ACTIONS:
                return explode_actions(insights_df, self.list_column)
            case FactGrain.PAIRS:
                metric_column, parse = PAIR_METRICS[self.list_column]
                return explode_pairs(insights_df, self.list_column).withColumn(
                    metric_column, parse("figure")
                )
            case FactGrain.BROKEN_PAIRS:
                return find_malformed_pairs(insights_df, self.list_column)
        return insights_df


@dataclass(frozen=True)
class FactModel:
    """A fact table and its source feed.

    The `segment` entry in `columns` is stored under the name of the breakdown.
    """

    name: str
    source: InsightTable
    feed: str
    content: FactContent
    columns: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def has_integer_account(self) -> bool:
        return self.feed not in self.source.text_account_feeds

    @property
    def kind(self) -> str:
        """The name of the list column that the table flattens, or `base` if there is none."""
        return self.content.list_column or "base"

    @property
    def amount(self) -> str:
        """The name of the primary metric column."""
        if self.content.shape is FactGrain.PAIRS:
            return PAIR_METRICS[self.kind][0]
        return "spend" if self.content.shape is FactGrain.BASE else "value"

    @property
    def table(self) -> TableSpec:
        """The table spec. Includes `_time_extracted` so runs with late rows can be reloaded."""
        types = (
            {**FACT_TYPES, "account_id": LongType()}
            if self.has_integer_account
            else FACT_TYPES
        )
        columns = rename_segment_column((*self.columns, EXTRACTED_AT), self.feed)
        is_sparse = self.content.shape is FactGrain.BROKEN_PAIRS
        return TableSpec(
            self.name, build_schema(columns, types, self.required), BY_WEEK, is_sparse
        )

    @property
    def side_models(self) -> tuple[FactModel, ...]:
        """The rejects model for a pair table's malformed entries; empty for other tables."""
        if self.content.shape is not FactGrain.PAIRS:
            return ()
        keys = names("ad_id date account_id segment piece")
        rejects_content = FactContent(
            FactGrain.BROKEN_PAIRS, keys, self.content.list_column
        )
        return (
            replace(
                self, name=f"{self.name}_rejects", content=rejects_content, columns=keys
            ),
        )

    def rows(self, content_df: DataFrame) -> DataFrame:
        """Project this feed's content rows onto the table's schema."""
        if self.has_integer_account:
            content_df = content_df.withColumn(
                "account_id", F.col("account_key").cast("bigint")
            )
        return content_df.selectExpr(*self.columns, EXTRACTED_AT).toDF(
            *self.table.schema.names
        )


def _build_child_model(
    base: FactModel, content: FactContent, columns: tuple[str, ...]
) -> FactModel:
    name = f"{base.name}_{content.list_column}"
    return replace(base, name=name, content=content, columns=columns)


def get_list_columns(source: InsightTable) -> list[str]:
    """Return the columns of a raw table that contain lists of actions or conversions."""
    return [column for column in LIST_COLUMNS if column in source.columns]


def _build_unsegmented_models(
    name: str, source: InsightTable, entity: str, value_columns: str
) -> list[FactModel]:
    keys = (entity, "date", "row_hash", "account_id")
    grain = (entity, "date", "account_id")
    columns = (*keys, *names(value_columns), "run_id", "loaded_at")
    base = FactModel(
        name, source, "", FactContent(FactGrain.BASE, grain), columns, (entity, "date")
    )
    list_columns = get_list_columns(source)
    actions = [
        FactContent(FactGrain.ACTIONS, (*grain, "action_type"), column)
        for column in list_columns
    ]
    return [
        base,
        *(
            _build_child_model(base, content, (*keys, *ACTION_COLUMNS))
            for content in actions
        ),
    ]


def _build_breakdown_models(
    name: str, source: InsightTable, feed: str
) -> list[FactModel]:
    synced_at = () if feed == UNSYNCED_FEED else ("synced_at",)
    keys = ("ad_id", "date", "row_hash", *synced_at, "account_id")
    labels = ("segment", "tenant")
    grain = ("ad_id", "date", "account_id")
    base = FactModel(
        name,
        source,
        feed,
        FactContent(FactGrain.BASE, (*grain, "segment")),
        columns=(*keys, "clicks", "impressions", "spend", *labels),
        required=("ad_id", "date"),
    )

    def build_child(list_column: str) -> FactModel:
        if feed == PAIR_FEED and list_column in PAIR_METRICS:
            metric_column, _ = PAIR_METRICS[list_column]
            content = FactContent(
                FactGrain.PAIRS, (*grain, "segment", "conversion_type"), list_column
            )
            columns = (
                *grain,
                "conversion_type",
                metric_column,
                *labels,
                "row_hash",
                "synced_at",
            )
        else:
            content = FactContent(
                FactGrain.ACTIONS, (*grain, "action_type", "segment"), list_column
            )
            columns = (*keys, *ACTION_COLUMNS, *labels)
        return _build_child_model(base, content, columns)

    return [base, *map(build_child, get_list_columns(source))]


def _build_account_platform_models(period: str) -> list[FactModel]:
    keys = names("account_id account_name date row_hash synced_at")
    grain = names("account_id date publisher_platform")
    base = FactModel(
        f"{period}_publisher_platform_account_report",
        raw.ACCOUNT_DELIVERY,
        period,
        FactContent(FactGrain.BASE, grain),
        columns=(
            *keys,
            *names("impressions reach spend clicks frequency publisher_platform"),
        ),
        required=grain,
    )
    actions = FactContent(FactGrain.ACTIONS, (*grain, "action_type"), "actions")
    child = _build_child_model(
        base, actions, (*keys, "publisher_platform", *ACTION_COLUMNS)
    )
    return [base, replace(child, source=raw.INSIGHTS_ACCOUNT)]


_MODEL_FAMILIES = (
    _build_unsegmented_models(
        "ad_report", raw.INSIGHTS_AD, "ad_id", "clicks impressions spend"
    ),
    _build_unsegmented_models(
        "monthly_campaign_report",
        raw.INSIGHTS_CAMPAIGN,
        "campaign_id",
        "account_name campaign_name clicks impressions spend reach frequency",
    ),
    *(
        _build_breakdown_models(f"{feed}_report", raw.INSIGHTS_BREAKDOWN, feed)
        for feed in raw.INSIGHTS_BREAKDOWN.feeds
    ),
    *(
        _build_breakdown_models(
            f"monthly_{feed}_report", raw.INSIGHTS_BREAKDOWN_MONTHLY, feed
        )
        for feed in raw.INSIGHTS_BREAKDOWN_MONTHLY.feeds
    ),
    *(_build_account_platform_models(period) for period in raw.INSIGHTS_ACCOUNT.feeds),
)
FACT_MODELS = {model.name: model for family in _MODEL_FAMILIES for model in family}
AD_REPORT = FACT_MODELS["ad_report"]


def get_models_for_source(source: InsightTable) -> list[FactModel]:
    """Return the fact models loaded from a raw table, under any variant of its rules."""
    return [model for model in FACT_MODELS.values() if model.source.name == source.name]


def get_sibling_models(
    source: InsightTable, shape: FactGrain, list_column: str | None = None
) -> list[FactModel]:
    """Return the model with the given shape and list column from each feed that has one."""
    return [
        model
        for model in get_models_for_source(source)
        if model.content.shape is shape and model.content.list_column == list_column
    ]
