"""Insight rows paired with the extraction runs that produced them."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.parsing import read_date, read_integer, read_number
from adstrata.operators.restatement import RestatementScopes
from adstrata.operators.runs import RunIndex
from adstrata.sources.raw import InsightTable
from adstrata.sources.reading import read_raw

METRIC_PARSERS = {
    "clicks": read_integer,
    "impressions": read_integer,
    "reach": read_integer,
    "spend": read_number,
    "frequency": read_number,
}


def _account_key(table: InsightTable) -> Column:
    string_key = F.when(
        table.feed.isin(list(table.text_account_feeds)), F.col("account_id")
    )
    return string_key.otherwise(read_integer("account_id").cast("string"))


def _missing_key_reason(table: InsightTable) -> Column:
    """Return the rejection reason for a missing or invalid non-date key, or null if none."""
    if not table.keyed_by_account:
        return F.lit(None).cast("string")
    return (
        F.when(F.isnull("account_id"), "no account_id")
        .when(_account_key(table).isNull(), "no integer account_id")
        .when(F.isnull("publisher_platform"), "no publisher_platform")
    )


def with_keys(raw_df: DataFrame, table: InsightTable) -> DataFrame:
    """Add `feed`, `date` (null for invalid rows) and `account_key` (the normalized account id)."""
    return raw_df.withColumns(
        {
            "feed": table.feed,
            "date": F.when(
                _missing_key_reason(table).isNull(), read_date("date_start")
            ),
            "account_key": _account_key(table),
        }
    )


@dataclass(frozen=True)
class Insights:
    """The rows of an insight table that belong to a set of extraction runs (all by default)."""

    table: InsightTable
    keyed: DataFrame
    runs: RunIndex

    @classmethod
    def scan(cls, raw_df: DataFrame, table: InsightTable) -> Insights:
        """Detect the runs in raw rows. This triggers one scan of their narrow columns."""
        keyed_df = with_keys(raw_df, table)
        return cls(table, keyed_df, RunIndex.of_rows(keyed_df))

    @classmethod
    def read(cls, spark: SparkSession, source: str, table: InsightTable) -> Insights:
        """Read and scan a raw table from `source`. Raise `MissingTableError` if it is missing."""
        return cls.scan(read_raw(spark, source, table), table)

    def only(self, runs: RunIndex) -> Insights:
        """Return a copy restricted to `runs`, ignoring all other runs."""
        return Insights(self.table, self.keyed, runs)

    def reaching(self, start_date: date) -> Insights:
        """Drop runs with no data from `start_date` on, as they cannot add or restate such rows."""
        return self.only(
            self.runs.where(
                lambda run: run.valid_rows > 0 and run.max_date >= start_date
            )
        )

    @cached_property
    def rows(self) -> DataFrame:
        """All rows tagged with their `run_id`, with metrics still as strings."""
        return self.runs.tag(self.keyed)

    @cached_property
    def valid(self) -> DataFrame:
        """The valid rows, with metrics parsed to numeric types. `account_id` stays a raw string."""
        parsed_metrics = {
            name: parser(name)
            for name, parser in METRIC_PARSERS.items()
            if name in self.table.columns
        }
        return self.rows.where(F.isnotnull("date")).withColumns(parsed_metrics)

    def rejected(self) -> DataFrame:
        """Return the invalid rows with their rejection `reason`."""
        reason = F.coalesce(
            _missing_key_reason(self.table), F.lit("unreadable date_start")
        )
        return self.rows.where(F.isnull("date")).withColumn("reason", reason)

    def scopes(
        self, stored_weeks: Collection[date] = (), reused: bool = False
    ) -> RestatementScopes | None:
        """Return the accounts and dates the runs restate, in their own weeks and `stored_weeks`.

        Return None if there is nothing to restate: each feed has one run and nothing is stored.
        """
        if not (stored_weeks or self.runs.before_newest()):
            return None
        return RestatementScopes.of(self.valid, self.runs, stored_weeks, reused)

    def standing(self, scopes: RestatementScopes | None = None) -> DataFrame:
        """Return the valid rows not superseded by a later run. Pass `scopes` if precomputed."""
        if not self.runs.before_newest():
            return self.valid
        return (scopes or self.scopes()).survivors(self.valid)

    @property
    def last_date(self) -> date | None:
        """The latest date after restatement. Only a run containing that date can supersede it."""
        return max((run.max_date for run in self.runs if run.max_date), default=None)
