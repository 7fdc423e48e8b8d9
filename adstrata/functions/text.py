"""Extract categories from delimited names and query parameters from URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHARACTER = "\ufffd"

# The lookbehind avoids rescanning a long run of inner whitespace from each of its characters.
_OUTER_WHITESPACE_PATTERN = r"(?U)^\s+|(?<!\s)\s++\z"


def _escape_regex(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def piece(text: Column | str, delimiter: str, position: int) -> Column:
    """Split on a literal delimiter and return the token at 1-based `position`, or null if none."""
    return F.get(F.split(text, _escape_regex(delimiter)), position - 1)


def extract_category(name: Column | str, delimiter: str, position: int) -> Column:
    """Return the token at `position` in a delimited name, trimmed of Unicode whitespace."""
    return F.regexp_replace(
        piece(name, delimiter, position), _OUTER_WHITESPACE_PATTERN, ""
    )


def url_decode(text: Column) -> Column:
    """Decode `+` and percent escapes once; null if an escape is malformed or not UTF-8.

    Spark decodes invalid bytes to U+FFFD, so masking any U+FFFD already in the input makes them
    detectable.
    """
    masked = F.regexp_replace(text, f"(?i){REPLACEMENT_CHARACTER}|%EF%BF%BD", "_")
    has_invalid_utf8 = F.try_url_decode(masked).contains(REPLACEMENT_CHARACTER)
    return F.when(
        ~text.rlike(r"%(?!\p{XDigit}{2})") & ~has_invalid_utf8, F.try_url_decode(text)
    )


def extract_url_parameter(url: Column | str, name: str) -> Column:
    """Return the first value of a query parameter, URL-decoded; null if it is missing.

    The URL need not be valid: ad links often contain placeholders like `{{campaign.name}}`.
    """
    query = F.regexp_extract(url, r"^[^?#]*+\?([^#]*+)", 1)
    pairs = F.filter(F.split(query, "&"), lambda pair: pair.startswith(f"{name}="))
    values = F.transform(
        pairs, lambda pair: url_decode(F.substr(pair, F.lit(len(name) + 2)))
    )
    return F.get(values, 0)
