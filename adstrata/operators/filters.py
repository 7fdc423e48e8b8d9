"""Row filters shared by reports and analyses."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_accounts(df: DataFrame, account_ids: Sequence[str | int]) -> DataFrame:
    """Filter to the given accounts. An empty list disables the filter."""
    if not account_ids:
        return df
    return df.where(
        F.col("account_id").isin([str(account_id) for account_id in account_ids])
    )


def filter_pattern(
    df: DataFrame, text_col: Column, pattern: str, should_match: bool
) -> DataFrame:
    """Filter on whether `text_col` matches the regex `pattern`. Nulls are dropped either way."""
    return df.where(text_col.rlike(pattern) == F.lit(should_match))


def lookback_start(as_of: date, months: int) -> date:
    """Return the date `months` months before `as_of`, clamped to the end of that month."""
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    return date(year, month + 1, min(as_of.day, monthrange(year, month + 1)[1]))


def filter_since(df: DataFrame, since: date | None) -> DataFrame:
    """Filter to rows dated on or after `since`. None disables the filter."""
    return df.where(F.col("date") >= since) if since else df


def filter_tenants(df: DataFrame, tenants: Sequence[str]) -> DataFrame:
    """Filter to the given tenants. An empty list returns no rows."""
    return df.where(F.col("tenant").isin(list(tenants)))
