"""Column expressions for text processing, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only the six ASCII whitespace characters are word delimiters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def content_hash(*extra_cols: str) -> Column:
    """Hash `text` and `extra_cols` to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64(text_or_empty(), *extra_cols)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `func` references it for every element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan; appending would be quadratic."""

    def add_stride(sums: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), array, add_stride)

    return evaluate_once(numbers, scan)
