"""Deterministic hash keys for rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _texts(columns: Iterable[str]) -> list[Column]:
    return [F.expr(f"string(`{name}`)") for name in columns]


def row_hash(columns: Iterable[str]) -> Column:
    """Return the MD5 hex digest of the values serialized as a compact JSON array of strings.

    JSON distinguishes nulls from empty strings and preserves the boundaries between values.
    """
    return F.md5(F.to_json(F.array(*_texts(columns))))


def concat_md5(columns: Iterable[str]) -> Column:
    """Return the MD5 hex digest of the concatenated values, or null if any value is null."""
    return F.md5(F.concat(*_texts(columns)))
