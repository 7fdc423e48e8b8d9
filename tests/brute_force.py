"""Brute-force reference implementations of the load rules, applied run by run to lists of rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from adstrata.operators.runs import EXTRACTED_AT
from adstrata.plans.dimension_models import HistoryModel, MergeRule


def split_runs(
    rows: Iterable[dict], gap: timedelta = timedelta(seconds=121)
) -> list[list[dict]]:
    """Sort rows by extraction time and start a new run after every gap of at least `gap`."""
    runs = []
    for row in sorted(rows, key=lambda row: row[EXTRACTED_AT]):
        if not runs or row[EXTRACTED_AT] - runs[-1][-1][EXTRACTED_AT] >= gap:
            runs.append([])
        runs[-1].append(row)
    return runs


def _parse_date(text: str) -> date | None:
    try:
        return datetime.strptime(text.strip(), "%Y-%m-%d").date()
    except ValueError:
        return None


def _parse_account_id(text: str | None) -> int | None:
    return int(text) if text and text.strip().isdigit() and int(text) < 2**63 else None


def load_runs(rows: Iterable[dict]) -> list[tuple]:
    """Load ad rows run by run, overwriting each run's date range for the accounts it contains.

    Returns the `account_id`, `date`, `ad_id`, `run_id` and extraction time of the remaining rows.
    """
    stored = []
    for run_id, run in enumerate(split_runs(rows), start=1):
        new_rows = [
            (
                _parse_account_id(row["account_id"]),
                day,
                row["ad_id"],
                run_id,
                row[EXTRACTED_AT],
            )
            for row in run
            if (day := _parse_date(row["date_start"]))
        ]
        accounts, days = {row[0] for row in new_rows} - {None}, [
            row[1] for row in new_rows
        ]
        stored = [
            r
            for r in stored
            if not (r[0] in accounts and min(days) <= r[1] <= max(days))
        ]
        stored += new_rows
    return stored


def merge_runs(runs: Iterable[list[dict]], model: HistoryModel) -> list[tuple]:
    """Merge runs into an SCD Type 2 history using the model's merge rule.

    Returns the `id`, `name`, `effective_from` and `effective_to` of each version.
    """

    def sort_key(row: dict) -> list[tuple]:
        values = (row.get(name) for name in (EXTRACTED_AT, *model.source.columns))
        return [(value is not None, value) for value in values]

    versions, current, staged = [], {}, {}
    for run in runs:
        if model.rule is not MergeRule.CLOSE_ON_CHANGE:
            staged.clear()
        staged |= {row["id"]: row for row in sorted(run, key=sort_key)}
        for key, incoming in staged.items():
            existing = current.get(key)
            changed = existing and any(
                existing.get(name) != incoming.get(name) for name in model.tracked
            )
            if existing and (changed or model.rule is MergeRule.CLOSE_ALWAYS):
                current.pop(key)["until"] = incoming[EXTRACTED_AT]
            if not existing or (changed and model.rule is MergeRule.OPEN_ON_CHANGE):
                current[key] = dict(incoming)
                versions.append(current[key])
    return [
        (row["id"], row.get("name"), row[EXTRACTED_AT], row.get("until"))
        for row in versions
    ]
