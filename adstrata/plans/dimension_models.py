"""Dimension models: four SCD Type 1 tables (row per entity) and SCD Type 2 (row per version)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, TimestampType

from adstrata.functions.dates import utc_date, week_start
from adstrata.functions.hashing import row_hash
from adstrata.functions.json_text import get_json_scalar
from adstrata.functions.parsing import is_unparseable, read_integer
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.schema import build_schema, names
from adstrata.operators.snapshots import get_latest_per_key
from adstrata.plans.buckets import BY_BUCKET, bucket_of
from adstrata.sources import raw
from adstrata.sources.raw import EntityTable
from adstrata.sources.tables import Partitioning, Table, TableSpec

VALIDITY_TYPES = {
    "effective_from": TimestampType(),
    "effective_to": TimestampType(),
    "is_current": BooleanType(),
}

CURRENT, CLOSED = "current", "closed"


def _state_partition_value(spark: SparkSession) -> Column:
    """Partition current versions by bucket and closed versions by the week of `effective_to`."""
    current = F.concat_ws("-", F.lit(CURRENT), bucket_of(spark))
    closed = F.concat_ws(
        "-", F.lit(CLOSED), week_start(utc_date("effective_to")).cast("string")
    )
    return F.when(F.col("is_current"), current).otherwise(closed)


BY_STATE = Partitioning("state", _state_partition_value)


def get_current_partitions(history: Table) -> list[str]:
    """Return the partitions of a history table that contain current versions."""
    return [
        partition for partition in history.partitions if partition.startswith(CURRENT)
    ]


def creative_id() -> Column:
    """Extract the creative ID from an ad snapshot's `creative` JSON column."""
    return get_json_scalar("creative", "id")


@dataclass(frozen=True)
class DimensionModel:
    """An SCD Type 1 table with one row per entity, overwritten by each load.

    `integers` and `hashed` list raw column names; `renamed` maps raw names to stored names. After
    `columns`, each row stores its raw source record in `snapshot`, which streaming loads use to
    rank late-arriving snapshots.
    """

    name: str
    source: EntityTable
    columns: tuple[str, ...]
    hashed: tuple[str, ...]
    integers: tuple[str, ...] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> TableSpec:
        integer_types = {
            self.renamed.get(name, name): LongType() for name in self.integers
        }
        types = {**integer_types, "snapshot": self.source.schema}
        schema = build_schema((*self.columns, "snapshot"), types, required=["id"])
        return TableSpec(self.name, schema, BY_BUCKET)

    @property
    def receipts(self) -> TableSpec:
        """The side table that records each snapshot's extraction time, `digest` and `load`."""
        types = {
            EXTRACTED_AT: TimestampType(),
            "digest": LongType(),
            "load": LongType(),
        }
        return TableSpec(f"{self.name}_receipts", build_schema(types, types))

    def rejection(self) -> Column:
        """Return a snapshot's rejection reason, or null if it is valid."""
        reasons = (
            F.when(
                is_unparseable(name, read_integer(name)), f"{name} is not an integer"
            )
            for name in self.integers
        )
        return F.coalesce(*reasons, F.lit(None).cast("string"))

    def key(self) -> Column:
        """Return a snapshot's ID in the type this table uses to store and compare it."""
        return read_integer("id") if "id" in self.integers else F.col("id")

    def rejected(self, snapshots_df: DataFrame) -> DataFrame:
        """Return the snapshots that fail validation, with a `reason` column."""
        return snapshots_df.withColumn("reason", self.rejection()).where(
            F.isnotnull("reason")
        )

    def rows(self, snapshots_df: DataFrame) -> DataFrame:
        """Build one row per entity from its latest valid snapshot.

        The row hash uses the raw IDs, before they are parsed as integers.
        """
        raw_columns = self.source.schema.names
        valid_df = snapshots_df.where(self.rejection().isNull())
        keyed_df = valid_df.select(*raw_columns, self.key().alias("_key"))
        latest_df = get_latest_per_key(keyed_df, ["_key"], self.source.newest_by)
        if "creative_id" in self.columns:
            latest_df = latest_df.withColumn("creative_id", creative_id())
        derived_columns = {
            "snapshot": F.struct(*raw_columns),
            "row_hash": row_hash(self.hashed),
            **{name: read_integer(name) for name in self.integers},
        }
        typed_df = latest_df.withColumns(derived_columns).withColumnsRenamed(
            dict(self.renamed)
        )
        return typed_df.select(*self.columns, "snapshot")

    def snapshots(self, stored_df: DataFrame) -> DataFrame:
        """Recover raw snapshots from stored rows, falling back to the columns of legacy rows."""

        def build_select_expr(name: str) -> str:
            stored_name = self.renamed.get(name, name)
            fallback = (
                f"string({stored_name})" if stored_name in self.columns else "NULL"
            )
            if name == "creative":
                fallback = "nullif(to_json(named_struct('id', creative_id)), '{}')"
            return f"coalesce(snapshot.{name}, {fallback}) AS {name}"

        return stored_df.selectExpr(*map(build_select_expr, self.source.schema.names))


class MergeRule(Enum):
    """How an update is merged into a history table. See `adstrata.operators.versions`."""

    OPEN_ON_CHANGE = auto()
    CLOSE_ALWAYS = auto()
    CLOSE_ON_CHANGE = auto()


@dataclass(frozen=True)
class HistoryModel:
    """An SCD Type 2 table with one row per version. Changes to `untracked` columns are ignored."""

    name: str
    source: EntityTable
    attributes: tuple[str, ...]
    untracked: tuple[str, ...] = ()
    rule: MergeRule = MergeRule.OPEN_ON_CHANGE

    @property
    def tracked(self) -> tuple[str, ...]:
        return _exclude_columns(self.attributes, *self.untracked)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.attributes, *VALIDITY_TYPES, "row_hash")

    @property
    def table(self) -> TableSpec:
        schema = build_schema(self.columns, {**raw.RAW_TYPES, **VALIDITY_TYPES}, ["id"])
        return TableSpec(self.name, schema, BY_STATE)

    def rows(self, versions_df: DataFrame) -> DataFrame:
        """Build the table's rows from snapshots that already have validity columns."""
        hashed_df = versions_df.withColumn("row_hash", row_hash(self.tracked))
        return hashed_df.select(*self.columns)

    def under(self, rule: MergeRule) -> HistoryModel:
        """Return a copy of this model that uses the given merge rule and a separate table."""
        return replace(self, name=f"{self.name}_{rule.name.lower()}", rule=rule)


def _exclude_columns(columns: tuple[str, ...], *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in columns if name not in excluded)


ACCOUNT_HISTORY = DimensionModel(
    "account_history",
    raw.ACCOUNTS,
    columns=names("id account_id created_time name tenant row_hash"),
    hashed=names("id account_id created_time name tenant"),
    integers=("account_id",),
)
CAMPAIGN_HISTORY = DimensionModel(
    "campaign_history",
    raw.CAMPAIGNS,
    columns=names("id name account_id updated_time created_time tenant row_hash"),
    hashed=names("id name account_id updated_time created_time tenant"),
)
AD_SET_HISTORY = DimensionModel(
    "ad_set_history",
    raw.AD_SETS,
    columns=names(
        "id name account_id updated_time campaign_id created_time tenant row_hash"
    ),
    hashed=names("id name account_id updated_time campaign_id created_time tenant"),
    integers=names("id account_id campaign_id"),
)
AD_HISTORY = DimensionModel(
    "ad_history",
    raw.ADS,
    columns=names(
        "id account_id campaign_id ad_set_id creative_id"
        " updated_time created_time name effective_status tenant row_hash"
    ),
    hashed=names(
        "id account_id campaign_id adset_id creative_id"
        " updated_time created_time name effective_status tenant"
    ),
    integers=names("id account_id campaign_id adset_id"),
    renamed={"adset_id": "ad_set_id"},
)
DIMENSION_MODELS = (ACCOUNT_HISTORY, CAMPAIGN_HISTORY, AD_SET_HISTORY, AD_HISTORY)

CREATIVE_HISTORY = HistoryModel(
    "creative_history",
    raw.CREATIVES,
    _exclude_columns(raw.CREATIVES.columns, "asset_feed_spec_link_urls"),
)
IMAGE_HISTORY = HistoryModel(
    "ad_image_history", raw.IMAGES, raw.IMAGES.columns, untracked=("run_id",)
)
CONVERSION_HISTORY = HistoryModel(
    "custom_conversions_history",
    raw.CUSTOM_CONVERSIONS,
    names("account_id id name creation_time last_fired_time tenant"),
    untracked=("tenant",),
)
HISTORY_MODELS = (CREATIVE_HISTORY, IMAGE_HISTORY, CONVERSION_HISTORY)

# Maps each raw entity table name to the model that a refresh maintains for it.
ENTITY_MODELS = {
    model.source.name: model for model in (*HISTORY_MODELS, *DIMENSION_MODELS)
}

# SCD Type 2 histories for the four entities whose dimensions store only the latest state.
HIERARCHY_VERSIONS = tuple(
    HistoryModel(
        model.name.replace("_history", "_versions"),
        model.source,
        _exclude_columns(model.source.columns, "start_time", "stop_time", "creative"),
    )
    for model in DIMENSION_MODELS
)
