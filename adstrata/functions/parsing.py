"""Parse the extractor's string columns into integers, numbers, dates and timestamps.

Unparseable input returns null. Each cast is guarded by a regex because Spark's built-in casts are
too lenient for extracts: they accept `NaN`, `1d`, a bare year, or a date with trailing text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?+[0-9]++"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(?:Z|[+-][0-9]{2}:?[0-9]{2})"
)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a `Column`; return an existing `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *+{pattern} *+\z")


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(_is_full_match(text, pattern), text.try_cast(data_type))


def read_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def read_number(text: Column | str) -> Column:
    """Parse a finite double, with an optional decimal point and exponent."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(
        _is_full_match(text, NUMBER_PATTERN) & (F.abs(number) < math.inf), number
    )


def read_date(text: Column | str) -> Column:
    """Parse a valid year-month-day date; leading zeros on the month and day are optional."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def parse_timestamp(text: Column | str) -> Column:
    """Parse a whole-second ISO timestamp with `Z` or an offset, e.g. `2025-04-03T10:15:00-0700`."""
    return _cast_if_matches(text, TIMESTAMP_PATTERN, "timestamp")


def is_unparseable(text: Column | str, parsed: Column) -> Column:
    """Check whether `text` is non-null but its `parsed` value is null."""
    return F.isnotnull(text) & F.isnull(parsed)
