"""Read facts for reports and analyses, from a warehouse or directly from the raw tables.

Both paths return an insight table's current rows, after restatement. If the table has multiple
feeds, they are unioned, with `feed` and `segment` columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata import defaults
from adstrata.functions.dates import timestamp_literal_from_micros, datetime_from_micros
from adstrata.functions.json_text import may_contain_any
from adstrata.functions.metrics import sum_columns
from adstrata.functions.parsing import read_integer
from adstrata.operators.filters import filter_since
from adstrata.operators.flatten import (
    ActionEvent,
    explode_actions,
    explode_pairs,
    unpivot_list_columns,
    stack_rows_with_actions,
    with_event_totals,
)
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.schema import union_all
from adstrata.operators.skew import hot_keys
from adstrata.plans.fact_models import (
    ACTION_COLUMNS,
    PAIR_METRICS,
    FactModel,
    FactGrain,
    get_sibling_models,
)
from adstrata.plans.ledger import RunLedger
from adstrata.sources.insights import Insights
from adstrata.sources.raw import InsightTable, get_segment_column
from adstrata.sources.reading import MissingTableError, is_catalog
from adstrata.sources.tables import Warehouse

DELIVERY_METRICS = ("spend", "clicks", "impressions")


class Freshness(NamedTuple):
    """The latest load time and latest date covered by the facts; None if there are no facts."""

    loaded_at: datetime | None
    last_date: date | None

    @classmethod
    def of(cls, facts_df: DataFrame) -> Freshness:
        """Compute the freshness of stored base facts."""
        loaded_micros, last_date = facts_df.agg(
            F.unix_micros(F.max("loaded_at")), F.max("date")
        ).first()
        return cls(
            None if loaded_micros is None else datetime_from_micros(loaded_micros),
            last_date,
        )


class Facts(Protocol):
    """Read interface for the facts of one insight table."""

    def base(self) -> DataFrame:
        """Return the current insight rows with typed metrics."""

    def elements(self, *columns: str, prefix: str = "") -> DataFrame:
        """Return one row per array element in `columns` whose action type starts with `prefix`.

        The `measure` column identifies each element's source array.
        """

    def with_elements(self, keys: Sequence[str], *columns: str) -> DataFrame:
        """Union `keys` and `spend` from `base` (null `measure`) with `elements` and their keys.

        A single aggregation over the result counts spend once and computes the facts only once.
        """

    def of_newest_run(self) -> DataFrame:
        """Return the `base` rows from each feed's latest run."""

    def among(self, keys_df: DataFrame) -> Facts:
        """Filter the facts with a semi join on all columns of `keys_df`."""

    def pairs(self) -> DataFrame:
        """Return one row per `type:value` pair, with `conversion_count` or `conversion_value`."""

    def addends(
        self,
        keys: Sequence[str],
        metrics: Sequence[str],
        events: Mapping[str, ActionEvent],
    ) -> DataFrame:
        """Return only `keys`, metrics and events, with each amount appearing exactly once."""

    def totals(
        self,
        keys: Sequence[str],
        metrics: Sequence[str],
        events: Mapping[str, ActionEvent],
    ) -> DataFrame:
        """Sum metrics and events by `keys` in one shuffle. A sum over no values is null."""
        return (
            self.addends(keys, metrics, events)
            .groupBy(*keys)
            .agg(*sum_columns(*metrics, *events))
        )

    def freshness(self) -> Freshness:
        """Return the freshness of all the facts."""

    def hot_keys(self, key: str) -> list[int]:
        """Return the hashes of skewed `key` values that may have too many rows for one task."""

    def at_most(self) -> int:
        """Return an upper bound on the row count of `base` without computing its rows."""


@dataclass(frozen=True)
class RawFacts(Facts):
    """Facts computed from the raw table, as if it had been loaded at `now`."""

    insights: Insights
    since: date | None = None
    now: datetime = defaults.NOW
    keys: DataFrame | None = None

    @cached_property
    def _standing(self) -> DataFrame:
        insights = self.insights.reaching(self.since) if self.since else self.insights
        return _filter_by_date_and_keys(insights.standing(), self.since, self.keys)

    def _texts(self, columns: Sequence[str], shape: FactGrain) -> dict[str, Column]:
        """Map each list column to its raw string, or null in feeds where it has another shape."""
        return {
            name: F.when(self._has_shape(name, shape), F.col(name)) for name in columns
        }

    def _has_shape(self, column: str, shape: FactGrain) -> Column:
        return F.col("feed").isin(
            [m.feed for m in get_sibling_models(self.insights.table, shape, column)]
        )

    def _lists(self, columns: Sequence[str], shape: FactGrain) -> DataFrame:
        df = self._standing.where(
            reduce(or_, (self._has_shape(name, shape) for name in columns))
        )
        return unpivot_list_columns(df, self._texts(columns, shape))

    def base(self) -> DataFrame:
        return self._standing

    def with_elements(self, keys: Sequence[str], *columns: str) -> DataFrame:
        stacked_df = stack_rows_with_actions(
            self._standing, self._texts(columns, FactGrain.ACTIONS)
        )
        spend = F.when(F.isnull("measure"), F.col("spend")).alias("spend")
        return stacked_df.select(*keys, spend, "measure", *ACTION_COLUMNS)

    def of_newest_run(self) -> DataFrame:
        return replace(
            self, insights=self.insights.only(self.insights.runs.newest())
        ).base()

    def among(self, keys_df: DataFrame) -> Facts:
        return replace(self, keys=keys_df)

    def elements(self, *columns: str, prefix: str = "") -> DataFrame:
        lists_df = self._lists(columns, FactGrain.ACTIONS)
        if prefix:
            lists_df = lists_df.where(may_contain_any("list", [prefix]))
        return _filter_by_action_prefix(explode_actions(lists_df, "list"), prefix)

    def pairs(self) -> DataFrame:
        metric_columns = {
            metric: F.when(F.col("measure") == column, parse("figure"))
            for column, (metric, parse) in PAIR_METRICS.items()
        }
        lists_df = self._lists(list(PAIR_METRICS), FactGrain.PAIRS)
        return explode_pairs(lists_df, "list").withColumns(metric_columns)

    def addends(
        self,
        keys: Sequence[str],
        metrics: Sequence[str],
        events: Mapping[str, ActionEvent],
    ) -> DataFrame:
        return with_event_totals(self.base(), events).select(*keys, *metrics, *events)

    def freshness(self) -> Freshness:
        return Freshness(self.now, self.insights.last_date)

    def hot_keys(self, key: str) -> list[int]:
        """Detect skewed keys, counting superseded rows to scan one column and skip restatement."""
        return hot_keys(self.insights.keyed, key)

    def at_most(self) -> int:
        return self.insights.runs.valid_rows


@dataclass(frozen=True)
class StoredFacts(Facts):
    """Facts read from warehouse tables. Weekly partitions before `since` are pruned."""

    warehouse: Warehouse
    table: InsightTable
    since: date | None = None
    keys: DataFrame | None = None
    newest_run_only: bool = False

    @cached_property
    def feeds(self) -> set[str]:
        """The feeds whose base table exists in the warehouse."""
        return {
            m.feed
            for m in get_sibling_models(self.table, FactGrain.BASE)
            if self.warehouse.has(m.name)
        }

    def stacked(self, shape: FactGrain, list_column: str | None = None) -> DataFrame:
        """Union the tables of all feeds. `account_id` is a string if any feed stores it as one."""
        return union_all(
            map(self._with_feed, get_sibling_models(self.table, shape, list_column))
        )

    def _with_feed(self, model: FactModel) -> DataFrame:
        table = self.warehouse.open(model.table)
        df = table.read(table.weeks_since(self.since or date.min))
        if self.newest_run_only:
            df = df.where(
                F.col(EXTRACTED_AT)
                >= timestamp_literal_from_micros(RunLedger(table).newest_start)
            )
        df = _filter_by_date_and_keys(df, self.since, self.keys).drop(EXTRACTED_AT)
        if not model.feed:
            return df
        if model.source.text_account_feeds:
            df = df.withColumn("account_id", F.col("account_id").cast("string"))
        df = df.withColumnRenamed(get_segment_column(model.feed), "segment")
        return df.select(F.lit(model.feed).alias("feed"), "*")

    def _flattened(self, shape: FactGrain, list_column: str) -> DataFrame:
        """Union the child tables for a list column across feeds.

        Raises `MissingTableError` if a base table exists without its child table, so that a missing
        table is not mistaken for one with no events.
        """
        for model in get_sibling_models(self.table, shape, list_column):
            if model.feed in self.feeds and not self.warehouse.has(model.name):
                raise MissingTableError(self.warehouse.path, model.name)
        return self.stacked(shape, list_column).withColumn(
            "measure", F.lit(list_column)
        )

    def base(self) -> DataFrame:
        return self.stacked(FactGrain.BASE)

    def with_elements(self, keys: Sequence[str], *columns: str) -> DataFrame:
        elements_df = self.elements(*columns).select(*keys, "measure", *ACTION_COLUMNS)
        return union_all([self.base().select(*keys, "spend"), elements_df])

    def of_newest_run(self) -> DataFrame:
        return replace(self, newest_run_only=True).base()

    def among(self, keys_df: DataFrame) -> Facts:
        return replace(self, keys=keys_df)

    def elements(self, *columns: str, prefix: str = "") -> DataFrame:
        dfs = (self._flattened(FactGrain.ACTIONS, column) for column in columns)
        return _filter_by_action_prefix(union_all(dfs), prefix)

    def pairs(self) -> DataFrame:
        return union_all(
            self._flattened(FactGrain.PAIRS, column) for column in PAIR_METRICS
        )

    def addends(
        self,
        keys: Sequence[str],
        metrics: Sequence[str],
        events: Mapping[str, ActionEvent],
    ) -> DataFrame:
        dfs = [self.base().select(*keys, *metrics)]
        action_type = F.col("action_type")
        for column in dict.fromkeys(event.column for event in events.values()):
            event_types = {
                name: e.action_type for name, e in events.items() if e.column == column
            }
            pivot_columns = [
                F.when(action_type == t, F.col("value")).alias(n)
                for n, t in event_types.items()
            ]
            events_df = self.elements(column).where(
                action_type.isin(list(event_types.values()))
            )
            dfs.append(events_df.select(*keys, *pivot_columns))
        return union_all(dfs)

    def freshness(self) -> Freshness:
        return Freshness.of(self.base())

    def hot_keys(self, key: str) -> list[int]:
        return hot_keys(self.base(), key)

    def at_most(self) -> int:
        return self.base().count()


def _filter_by_date_and_keys(
    df: DataFrame, since: date | None, keys_df: DataFrame | None
) -> DataFrame:
    df = filter_since(df, since)
    return df if keys_df is None else df.join(keys_df, keys_df.columns, "left_semi")


def _filter_by_action_prefix(df: DataFrame, prefix: str) -> DataFrame:
    return df.where(F.col("action_type").startswith(prefix)) if prefix else df


def open_facts(
    spark: SparkSession,
    source: str,
    table: InsightTable,
    since: date | None = None,
    now: datetime = defaults.NOW,
) -> Facts:
    """Open the facts from `since` onward, preferring stored tables over the raw table."""
    stored_facts = StoredFacts(Warehouse(spark, source), table, since)
    if not is_catalog(source) and stored_facts.feeds:
        return stored_facts
    return RawFacts(Insights.read(spark, source, table), since, now)


def account_id_as_integer() -> Column:
    """Return a fact's `account_id` as an integer, whether stored as an integer or a string."""
    return read_integer(F.col("account_id").cast("string")).alias("account_id")


def account_id_as_stored(table: InsightTable) -> Column:
    """Return `account_id` as a string in its stored table's format, for raw or stored facts."""
    is_string_feed = table.feed.isin(list(table.text_account_feeds))
    raw_account_id = F.when(is_string_feed, F.col("account_id").cast("string"))
    return raw_account_id.otherwise(account_id_as_integer().cast("string")).alias(
        "account_id"
    )
