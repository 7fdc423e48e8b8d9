"""Detect extraction runs in a raw table by sessionizing on the extraction timestamp.

The extractor records only when each row was fetched, so a run is a sequence of rows with no gap
of 121 seconds or more. Sorting the rows to find the gaps would put an entire feed in one task.
Instead, rows are pre-aggregated into 120-second slots, which cannot contain a run boundary, and
only those aggregates are merged. There are at most 720 slots, and therefore at most 720 runs, per
feed and day, regardless of row count.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.dates import (
    MICROSECONDS_PER_SECOND,
    timestamp_literal_from_micros,
    get_week_start_date,
    week_start,
)
from adstrata.operators.joins import broadcast_if_small
from adstrata.operators.schema import create_small_df

EXTRACTED_AT = "_time_extracted"
RUN_GAP_SECONDS = 121
SLOT_SECONDS = 120


class Run(NamedTuple):
    """An extraction run. Times are epoch microseconds; dates and weeks come from its valid rows."""

    feed: str
    run_id: int
    started_at: int
    ended_at: int
    row_count: int
    valid_rows: int
    min_date: date | None
    max_date: date | None
    weeks: Sequence[date]

    def overlaps(self, other: Run) -> bool:
        """Return whether the date ranges of the two runs overlap."""
        if self.min_date is None or other.min_date is None:
            return False
        return self.min_date <= other.max_date and other.min_date <= self.max_date

    def covered(self, weeks: Sequence[date]) -> Sequence[date]:
        """Return the `weeks`, given as sorted Mondays, that overlap this run's date range."""
        if self.min_date is None:
            return []
        return weeks[
            bisect_left(weeks, get_week_start_date(self.min_date)) : bisect_right(
                weeks, self.max_date
            )
        ]


def _slot() -> Column:
    return F.floor(F.unix_seconds(EXTRACTED_AT) / SLOT_SECONDS)


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR conditions as a balanced tree; chaining thousands would overflow the planner's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def summarize_slots(df: DataFrame) -> DataFrame:
    """Aggregate rows into time spans by feed, slot and week. Valid rows have a non-null `date`."""
    return (
        df.groupBy("feed", _slot().alias("slot"), week_start("date").alias("week"))
        .agg(
            F.min(EXTRACTED_AT).alias("started_at"),
            F.max(EXTRACTED_AT).alias("ended_at"),
            F.count("*").alias("row_count"),
            F.count("date").alias("valid_rows"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
        .withColumn("weeks", F.array_compact(F.array("week")))
        .drop("slot", "week")
    )


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each feed's spans that overlap or are less than `RUN_GAP_SECONDS` apart.

    The result has one span per run, so it can be merged again with the spans of later rows.
    """
    # A session window includes rows that start exactly at its end, so subtract one microsecond.
    duration_micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    duration_micros += RUN_GAP_SECONDS * MICROSECONDS_PER_SECOND - 1
    gap_duration = F.make_interval(
        secs=duration_micros.cast("decimal(18,0)") / MICROSECONDS_PER_SECOND
    )
    return (
        spans_df.groupBy("feed", F.session_window("started_at", gap_duration))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("row_count").alias("row_count"),
            F.sum("valid_rows").alias("valid_rows"),
            F.min("min_date").alias("min_date"),
            F.max("max_date").alias("max_date"),
            F.array_distinct(F.flatten(F.collect_set("weeks"))).alias("weeks"),
        )
        .drop("session_window")
    )


class RunIndex:
    """An ordered set of runs from a raw table. Its size grows with time, not with data volume."""

    def __init__(self, runs: Iterable[Run]):
        runs_by_key = {(run.feed, run.run_id): run for run in runs}
        sorted_runs = [runs_by_key[key] for key in sorted(runs_by_key)]
        self.feeds = {
            feed: list(group)
            for feed, group in groupby(sorted_runs, attrgetter("feed"))
        }

    @classmethod
    def of_rows(cls, df: DataFrame) -> RunIndex:
        """Detect the runs in a DataFrame with `feed` and `date` columns in a single scan."""
        return cls.of_spans(merge_spans(summarize_slots(df)))

    @classmethod
    def of_spans(cls, spans_df: DataFrame) -> RunIndex:
        """Build an index from merged spans, one per run, numbering each feed's runs from 1."""
        micros_cols = {name: F.unix_micros(name) for name in ("started_at", "ended_at")}
        spans = sorted(
            spans_df.withColumns(micros_cols).collect(),
            key=attrgetter("feed", "started_at"),
        )
        return cls(
            Run(run_id=run_id, **span.asDict())
            for _, feed_spans in groupby(spans, attrgetter("feed"))
            for run_id, span in enumerate(feed_spans, start=1)
        )

    def __iter__(self) -> Iterator[Run]:
        return (run for runs in self.feeds.values() for run in runs)

    def __len__(self) -> int:
        return sum(map(len, self.feeds.values()))

    @property
    def started_at(self) -> int:
        """The earliest start time across all runs."""
        return min(run.started_at for run in self)

    @property
    def ended_at(self) -> int:
        """The latest end time across all runs."""
        return max(run.ended_at for run in self)

    @property
    def row_count(self) -> int:
        """The total number of rows across all runs."""
        return sum(run.row_count for run in self)

    @property
    def valid_rows(self) -> int:
        """The total number of valid rows across all runs."""
        return sum(run.valid_rows for run in self)

    @property
    def weeks(self) -> set[date]:
        """The weeks in which the runs have valid rows."""
        return {week for run in self for week in run.weeks}

    def where(self, predicate: Callable[[Run], bool]) -> RunIndex:
        """Return the runs that satisfy `predicate`, preserving their run ids."""
        return RunIndex(filter(predicate, self))

    def of_feeds(self, *feeds: str) -> RunIndex:
        """Return the runs of the given feeds."""
        return self.where(lambda run: run.feed in feeds)

    def newest(self) -> RunIndex:
        """Return the latest run of each feed."""
        return RunIndex(runs[-1] for runs in self.feeds.values())

    def before_newest(self) -> RunIndex:
        """Return all runs except the latest of each feed."""
        return RunIndex(run for runs in self.feeds.values() for run in runs[:-1])

    def period(self) -> Column:
        """Return a predicate that matches the rows extracted by these runs.

        Each sequence of consecutive runs becomes a simple range comparison, so the predicate is
        pushed down to the scan and skips the files of other runs.
        """
        conditions = []
        for feed, runs in self.feeds.items():
            for _, group in groupby(
                enumerate(runs), lambda pair: pair[1].run_id - pair[0]
            ):
                consecutive_runs = [run for _, run in group]
                start = timestamp_literal_from_micros(consecutive_runs[0].started_at)
                end = timestamp_literal_from_micros(consecutive_runs[-1].ended_at)
                conditions.append(
                    (F.col("feed") == feed) & F.col(EXTRACTED_AT).between(start, end)
                )
        return _any_of(conditions)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per run and its date range."""
        rows = [(run.feed, run.run_id, run.min_date, run.max_date) for run in self]
        date_types = {"min_date": pa.date32(), "max_date": pa.date32()}
        return create_small_df(
            spark, rows, feed=pa.string(), run_id=pa.int64(), **date_types
        )

    def tag(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of these runs and add their `run_id`."""
        slotted_df = df.where(self.period()).withColumn("_slot", _slot())
        return slotted_df.join(self._slots(df.sparkSession), ["feed", "_slot"]).drop(
            "_slot"
        )

    def _slots(self, spark: SparkSession) -> DataFrame:
        slot_micros = SLOT_SECONDS * MICROSECONDS_PER_SECOND
        bounds = [
            (r.feed, r.run_id, r.started_at // slot_micros, r.ended_at // slot_micros)
            for r in self
        ]
        slots_df = create_small_df(
            spark,
            bounds,
            feed=pa.string(),
            run_id=pa.int64(),
            first=pa.int64(),
            last=pa.int64(),
        ).select(
            "feed", "run_id", F.explode(F.sequence("first", "last")).alias("_slot")
        )
        return broadcast_if_small(
            slots_df, sum(last - first + 1 for *_, first, last in bounds)
        )
