"""Track which runs or snapshots a stored table has loaded and which are still pending."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.functions.dates import timestamp_literal_from_micros, datetime_from_micros
from adstrata.operators.runs import EXTRACTED_AT, Run, RunIndex
from adstrata.sources.tables import Table


class MissingSourceRowsError(RuntimeError):
    """Raised when a run must be reloaded but the source no longer has all of its rows."""


class LedgerEntry(NamedTuple):
    """A run's feed, time range and row count, recorded at load time."""

    feed: str
    started_at: int
    ended_at: int
    row_count: int

    @classmethod
    def of(cls, run: Run) -> LedgerEntry:
        return cls(run.feed, run.started_at, run.ended_at, run.row_count)

    def precedes(self, runs: RunIndex) -> bool:
        """Return whether this entry ended before any of the `runs` in the same feed started."""
        feed_runs = runs.feeds.get(self.feed)
        return not feed_runs or self.ended_at < feed_runs[0].started_at

    def is_part_of(self, run: Run) -> bool:
        """Return whether `run` is this entry's run, possibly extended or merged with others."""
        in_range = run.started_at <= self.started_at and self.ended_at <= run.ended_at
        return in_range and self.row_count <= run.row_count


class RunLedger:
    """The `runs` in a table's progress metadata, committed with its data so both stay consistent."""

    def __init__(self, table: Table):
        self._entries = [
            LedgerEntry(*entry) for entry in table.progress.get("runs", ())
        ]

    @property
    def newest_start(self) -> int:
        """Start time of the latest loaded run in a single-feed table, or 0 if there is none."""
        return max((entry.started_at for entry in self._entries), default=0)

    def pending(self, runs: RunIndex) -> RunIndex:
        """Return each feed's first new or extended run and all subsequent runs.

        Late-arriving rows can extend a run or merge two runs, changing what later runs overwrite.
        """
        loaded = set(self._entries)
        return RunIndex(
            run
            for feed_runs in runs.feeds.values()
            for run in dropwhile(lambda run: LedgerEntry.of(run) in loaded, feed_runs)
        )

    def changed(self, pending: RunIndex, has_run_numbers: bool) -> RunIndex:
        """Return the `pending` runs whose rows must be written because they are new or extended.

        If the table `has_run_numbers`, also include every run after one that was inserted between
        loaded runs or that merged two of them, because their run numbers may have shifted.
        """
        loaded, changed_runs = set(self._entries), []
        for feed, runs in pending.feeds.items():
            start_times = sorted(
                entry.started_at for entry in self._entries if entry.feed == feed
            )
            renumbered = False
            for run in runs:
                if LedgerEntry.of(run) not in loaded or renumbered:
                    changed_runs.append(run)
                entry_count = bisect_right(start_times, run.ended_at) - bisect_left(
                    start_times, run.started_at
                )
                renumbered |= has_run_numbers and entry_count != 1
        return RunIndex(changed_runs)

    def precedes(self, pending: RunIndex) -> bool:
        """Return whether the pending runs come after all loaded runs in their feed."""
        return all(entry.precedes(pending) for entry in self._entries)

    def after(self, pending: RunIndex) -> list[LedgerEntry]:
        """Return the `runs` entries to commit along with the pending runs.

        A loaded run later than the pending runs is kept with a zero row count to force a reload.
        Raises `MissingSourceRowsError` if the load would drop rows that it cannot restore.
        """
        entries = [LedgerEntry.of(run) for run in pending]
        for entry in self._entries:
            if entry.precedes(pending):
                entries.append(entry)
            elif entry.started_at > pending.feeds[entry.feed][-1].ended_at:
                entries.append(entry._replace(row_count=0))
            elif not any(map(entry.is_part_of, pending.feeds[entry.feed])):
                raise MissingSourceRowsError(
                    f"The source lacks rows fetched {datetime_from_micros(entry.started_at)}"
                )
        return sorted(entries)


class SnapshotDelta(NamedTuple):
    """Summary of the snapshots added to a source since a table last recorded its `progress`.

    `late` is true if the number of snapshots at or before the high-water mark has increased.
    """

    any: bool
    late: bool
    progress: dict[str, int | None]
    extra: list

    @classmethod
    def of(
        cls, snapshots: DataFrame, table: Table, *extra_aggs: Column
    ) -> SnapshotDelta:
        """Count the snapshots in the full source, computing any `extra_aggs` in the same pass."""
        base_aggs = (
            F.count("*"),
            F.count_if(cls.is_new(table)),
            F.unix_micros(F.max(EXTRACTED_AT)),
        )
        total_count, new_count, high_water_mark, *extra_values = snapshots.agg(
            *base_aggs, *extra_aggs
        ).first()
        has_late = total_count - new_count > table.progress.get("snapshots", 0)
        return cls(
            has_late or new_count > 0,
            has_late,
            {"through": high_water_mark, "snapshots": total_count},
            extra_values,
        )

    @staticmethod
    def is_new(table: Table) -> Column:
        """Return a predicate for snapshots extracted after the table's high-water mark."""
        high_water_mark = table.progress.get("through")
        return (
            F.lit(True)
            if high_water_mark is None
            else F.col(EXTRACTED_AT) > timestamp_literal_from_micros(high_water_mark)
        )
