"""Advertising metrics. Every ratio is a ratio of sums, and null for a null or zero denominator."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from adstrata.functions.parsing import as_column


def _build_alias_map(
    columns: Iterable[str], renamed: Mapping[str, Column | str]
) -> dict[str, Column | str]:
    return {**{name: name for name in columns}, **renamed}


def sum_columns(*columns: str, **renamed: Column | str) -> list[Column]:
    """Sum each column, aliased to its own name if positional or to its keyword otherwise."""
    return [
        F.sum(column).alias(name)
        for name, column in _build_alias_map(columns, renamed).items()
    ]


def sum_columns_or_zero(*columns: str, **renamed: Column | str) -> list[Column]:
    """Like `sum_columns`, but return 0 when all values are null."""
    alias_map = _build_alias_map(columns, renamed)
    return [
        F.coalesce(F.sum(column), F.lit(0)).alias(name)
        for name, column in alias_map.items()
    ]


def sum_delivery_metrics() -> list[Column]:
    """Sum insight rows into `cost`, `clicks` and `impressions`."""
    return sum_columns(cost="spend", clicks="clicks", impressions="impressions")


def ratio(
    numerator: Column | str, denominator: Column | str, scale: float = 1.0
) -> Column:
    """Return `scale * numerator / denominator`."""
    return F.try_divide(as_column(numerator) * float(scale), denominator)


def percent_of_total(column: str, *partition_keys: str) -> Column:
    """Return `column` as a percentage of its partition total. Expects one row per segment."""
    return ratio(column, F.sum(column).over(Window.partitionBy(*partition_keys)), 100)


def compute_efficiency_metrics(
    cost: str = "cost", clicks: str = "clicks", impressions: str = "impressions"
) -> dict[str, Column]:
    """Compute cost per click, cost per thousand impressions and click-through rate in percent."""
    return {
        "cost_per_click": ratio(cost, clicks),
        "cpm": ratio(cost, impressions, 1000),
        "ctr": ratio(clicks, impressions, 100),
    }
