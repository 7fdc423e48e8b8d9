"""Parse the JSON string columns in extracts. Malformed input returns null instead of raising.

Spark can return any JSON value as a string, but then a string containing JSON is indistinguishable
from an object, and numbers lose their original formatting. So scalars are first *tagged*: the
string `"a"` becomes `":a"`, keys included, and the number `1.50` becomes `"1.50:"`. Tagging does
not affect whether a document is well-formed, and it lets array entries be parsed independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from adstrata.functions.parsing import as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps the JSON key of each metric in an action element to its stored column name.
ACTION_METRIC_FIELDS = {
    "value": "value",
    "inline": "inline",
    "7d_click": "_7_d_click",
    "1d_view": "_1_d_view",
}

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER_PATTERN = (
    r"(?<![0-9])(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)"
)


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse `text` as exactly one well-formed JSON value of `data_type`, or return null.

    On its own, `from_json` ignores trailing text and accepts a bare object as an array. Inside a
    wrapper object it does neither, and it reaches the wrapper's final sentinel field only if the
    input is complete. Tagged input cannot spoof the sentinel, nor can input without `true`.
    """
    wrapped = F.concat(F.lit('{"found":['), text, F.lit('],"whole":true}'))
    parsed = F.from_json(
        wrapped, f"found array<{data_type}>, whole boolean", STRICT_JSON_OPTIONS
    )
    valid = F.filter(
        F.array(parsed),
        lambda wrapper: wrapper["whole"] & (F.size(wrapper["found"]) == 1),
    )
    return F.get(valid, 0)["found"][0]


def _tag_scalars(text: Column | str) -> Column:
    return F.regexp_replace(text, f"{_STRING_PATTERN}|{_NUMBER_PATTERN}", '"$2:$1"')


def _build_tagged_schema(keys: Iterable[str]) -> str:
    return f"struct<{','.join(f'`:{key}`:string' for key in keys)}>"


def _entries(text: Column | str) -> Column:
    return parse_json_strict(_tag_scalars(text), "array<string>")


def _parse_entry(entry: Column, keys: Iterable[str]) -> Column:
    return F.from_json(F.when(entry.startswith("{"), entry), _build_tagged_schema(keys))


def _decode_tagged_scalar(value: Column) -> Column:
    """Decode a tagged string, number or boolean to a string; null for an object or array."""
    return F.when(~value.rlike(r"^[\[{]"), F.regexp_replace(value, "^([^:]*+):", "$1"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value` without re-evaluating `value` each time `func` references it."""
    return F.transform(F.array(value), func)[0]


def get_json_scalar(text: Column | str, key: str) -> Column:
    """Extract a top-level JSON field as a string; null if it is missing or not a scalar."""
    return _evaluate_once(
        parse_json_strict(_tag_scalars(text), _build_tagged_schema([key]))[f":{key}"],
        _decode_tagged_scalar,
    )


def get_first_entry_string(text: Column | str, key: str) -> Column:
    """Extract a string field from the first entry of a JSON array."""
    field = _evaluate_once(
        F.get(_entries(text), 0), lambda entry: _parse_entry(entry, [key])[f":{key}"]
    )
    return _evaluate_once(
        field, lambda value: F.when(value.startswith(":"), _decode_tagged_scalar(value))
    )


def id_list(text: Column | str) -> Column:
    """Return a JSON array's distinct strings and numbers verbatim; empty if it is not an array."""
    entries = F.filter(_entries(text), lambda entry: ~entry.isin("true", "false"))
    ids = F.array_compact(F.transform(entries, _decode_tagged_scalar))
    return F.coalesce(F.array_distinct(ids), F.array())


def _needs_fallback_parse(text: Column) -> Column:
    """Check whether a JSON array contains anything the typed fast path may parse incorrectly.

    That means a non-string `action_type`, a key that may contain Unicode escapes, or `true`, which
    could spoof the wrapper's sentinel. Each pattern is matched separately: a regex with a literal
    prefix can skip ahead, whereas an alternation tries every branch at every character.
    """
    patterns = (r'"action_type"\s*+:\s*+[^"]', r"\\u00[5-7]", "true")
    return reduce(or_, map(text.rlike, patterns))


def parse_action_elements(
    text: Column | str, figures: Iterable[str] = ACTION_METRIC_FIELDS
) -> Column:
    """Parse an action array into structs of strings: `action_type` and the metrics in `figures`.

    `action_type` is null unless the entry is an object with a scalar `action_type`. Nearly every
    array takes the fast path, a single typed parse. Only unusual arrays, or those with an entry
    that fails the typed parse, fall back to being tagged and parsed entry by entry.
    """
    text = as_column(text)
    keys = ("action_type", *figures)

    def decode_fields(tagged_struct: Column) -> Column:
        return F.struct(
            *(
                _decode_tagged_scalar(tagged_struct[f":{key}"]).alias(key)
                for key in keys
            )
        )

    element_schema = f"struct<{','.join(f'`{key}`:string' for key in keys)}>"
    typed_elements = F.when(
        ~_needs_fallback_parse(text),
        parse_json_strict(text, f"array<{element_schema}>"),
    )
    tagged_elements = F.transform(
        _entries(text), lambda entry: _parse_entry(entry, keys)
    )
    return F.coalesce(typed_elements, F.transform(tagged_elements, decode_fields))


def may_contain_any(text: Column | str, substrings: Iterable[str]) -> Column:
    """Pre-filter JSON to skip parsing: false only if no string in it contains any of `substrings`.

    Input with a backslash always passes, because an escape sequence can encode any character.
    """
    text = as_column(text)
    return reduce(or_, (text.contains(substring) for substring in (*substrings, "\\")))
