"""Apply restatements, in which later runs supersede the metrics of earlier runs.

A run is authoritative for each of its accounts over its entire date range. It supersedes all
earlier rows for those accounts and dates, even where it has no replacement row. Rows without an
account are never superseded. All runs are applied in a single anti join rather than replayed
one by one.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.operators.joins import broadcast_if_small, can_broadcast
from adstrata.operators.runs import EXTRACTED_AT, Run, RunIndex
from adstrata.operators.schema import create_small_df
from adstrata.session import checkpoint


def _list_run_weeks(
    runs: RunIndex, stored_weeks: Collection[date]
) -> list[tuple[Run, date]]:
    """List (run, week) pairs, skipping empty weeks so a mistyped year does not add thousands."""
    weeks = sorted(runs.weeks.union(stored_weeks))
    return [(run, week) for run in runs for week in run.covered(weeks)]


def build_run_scopes(
    valid_df: DataFrame, runs: RunIndex, stored_weeks: Collection[date] = ()
) -> DataFrame:
    """Return the restated range, `first_date` to `last_date`, for each run, account and week.

    `valid_df` contains the valid rows of `runs`, with `run_id` and `account_key`. `stored_weeks`
    are the weeks of any additional rows that the scopes will be applied to.
    """
    run_weeks = _list_run_weeks(runs, stored_weeks)
    ranges_df = create_small_df(
        valid_df.sparkSession,
        [
            (r.feed, r.run_id, r.started_at, week, r.min_date, r.max_date)
            for r, week in run_weeks
        ],
        feed=pa.string(),
        run_id=pa.int64(),
        started_at=pa.timestamp("us", "UTC"),
        week=pa.date32(),
        first_date=pa.date32(),
        last_date=pa.date32(),
    ).withColumns(
        {
            "first_date": F.greatest("first_date", "week"),
            "last_date": F.least("last_date", F.date_add("week", 6)),
        }
    )
    accounts_df = valid_df.select("feed", "run_id", "account_key").distinct()
    return accounts_df.join(
        broadcast_if_small(ranges_df, len(run_weeks)), ["feed", "run_id"]
    )


class RestatementScopes(NamedTuple):
    """The date ranges restated by a set of runs. `at_most` is an upper bound on their row count.

    Ranges are deduplicated per account, keeping the latest run. A week has only 28 possible ranges,
    which bounds the scopes that a row is compared with regardless of extraction frequency.
    """

    ranges: DataFrame
    at_most: int

    @classmethod
    def of(
        cls,
        valid_df: DataFrame,
        runs: RunIndex,
        stored_weeks: Collection[date],
        reused: bool,
    ) -> RestatementScopes:
        """Build the scopes, checkpointing them if they are `reused` across jobs or may be large.

        They are counted only if the upper bound exceeds the broadcast limit.
        """
        ranges_df = (
            build_run_scopes(valid_df, runs, stored_weeks)
            .groupBy("feed", "account_key", "week", "first_date", "last_date")
            .agg(F.max("started_at").alias("started_at"))
        )
        ranges_df = ranges_df.toDF(*(f"scope_{name}" for name in ranges_df.columns))
        max_rows = sum(run.valid_rows for run, _ in _list_run_weeks(runs, stored_weeks))
        if reused or not can_broadcast(valid_df.sparkSession, max_rows):
            ranges_df = checkpoint(ranges_df)
        if not can_broadcast(valid_df.sparkSession, max_rows):
            max_rows = ranges_df.count()
        return cls(ranges_df, max_rows)

    @property
    def need_shuffle(self) -> bool:
        """Whether the scopes are too large to broadcast, so applying them requires a shuffle."""
        return not can_broadcast(self.ranges.sparkSession, self.at_most)

    def survivors(self, df: DataFrame) -> DataFrame:
        """Return the rows that are not superseded by a later run.

        In a shuffle join, a large account is distributed by week, and AQE splits any partitions
        that are still skewed.
        """
        is_restated = F.expr(
            "feed = scope_feed AND account_key = scope_account_key"
            " AND trunc(date, 'week') = scope_week"
            " AND date >= scope_first_date AND date <= scope_last_date"
            f" AND {EXTRACTED_AT} < scope_started_at"
        )
        return df.join(
            broadcast_if_small(self.ranges, self.at_most), is_restated, "left_anti"
        )
