"""Tests for column functions that parse strings, JSON and URLs. Malformed inputs are synthetic."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from adstrata.functions.dates import utc_date, to_local_timestamp
from adstrata.functions.hashing import row_hash
from adstrata.functions.json_text import (
    get_first_entry_string,
    id_list,
    get_json_scalar,
)
from adstrata.functions.parsing import (
    read_date,
    read_integer,
    read_number,
    parse_timestamp,
)
from adstrata.functions.text import extract_category, extract_url_parameter
from adstrata.operators.filters import lookback_start
from tests.support import collect_tuples


def assert_function_results(spark, column_fn: Callable, expected: dict) -> None:
    input_df = spark.range(1).select(F.explode(F.lit([*expected])).alias("text"))
    assert dict(collect_tuples(input_df.select("text", column_fn("text")))) == expected


def unreadable(*texts: str) -> dict:
    return dict.fromkeys((*texts, "", None))


def test_read_integer(spark):
    valid = {"12": 12, " +007 ": 7, "-9223372036854775808": -(2**63)}
    invalid = unreadable(
        "9223372036854775808", "1,204", "3.5", "3.", "1e2", "١٢", "1 2", "12\n", "5L"
    )
    assert_function_results(spark, read_integer, valid | invalid)


def test_read_number(spark):
    valid = {"1.5": 1.5, " -.5 ": -0.5, "7.": 7.0, "+1.2E2": 120.0, "1e-999": 0.0}
    invalid = unreadable(
        "1e999", "NaN", "Infinity", "1d", "0x1p3", "1,5", "1.2.3", ".", "e5"
    )
    assert_function_results(spark, read_number, valid | invalid)


def test_read_date(spark):
    valid = {"2025-3-7": date(2025, 3, 7), " 2024-02-29 ": date(2024, 2, 29)}
    invalid = unreadable(
        "2025-02-30", "2025", "2025-03", "2025-03-07T10", "25-03-07", "0000-01-01"
    )
    assert_function_results(spark, read_date, valid | invalid)


def test_parse_timestamp_applies_utc_offset(spark):
    valid = {
        "2025-04-03T22:15:00-0700": date(2025, 4, 4),
        "2025-04-04T01:15:00+02:00": date(2025, 4, 3),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    invalid = unreadable("2025-04-03T22:15:00", "2025-04-03", "2025-04-03T25:00:00Z")
    assert_function_results(
        spark, lambda text: utc_date(parse_timestamp(text)), valid | invalid
    )


def test_to_local_timestamp_handles_daylight_saving(spark):
    utc_times = [datetime(2025, month, 6, 6, tzinfo=timezone.utc) for month in (1, 6)]
    local_df = spark.range(1).select(
        [to_local_timestamp(ts, "America/Chicago") for ts in utc_times]
    )
    assert collect_tuples(local_df) == [
        (datetime(2025, 1, 6, 0), datetime(2025, 6, 6, 1))
    ]


def test_row_hash_is_md5_of_compact_json(spark):
    def expected_hash(value: str | None) -> str:
        text = json.dumps([value, value], ensure_ascii=False, separators=(",", ":"))
        return hashlib.md5(text.encode()).hexdigest()

    values = (
        "007",
        "",
        None,
        "null",
        'a"b\\c/d',
        "tab\tline\nend\r",
        "é予約🌿\u2028\x7f",
        "\x01",
    )
    assert_function_results(
        spark,
        lambda text: row_hash([text, text]),
        {value: expected_hash(value) for value in values},
    )


def test_get_json_scalar(spark):
    valid = {'{"id":"7"}': "7", '{"id":731400000000007064}': "731400000000007064"}
    valid |= {'{"origin":{"id":"1"},"id":"2"}': "2", ' {"id":"{}"} ': "{}"}
    missing = unreadable('{"id":{}}', '{"id":[1]}', '{"id":null}', "{}", '[{"id":"1"}]')
    malformed = unreadable(
        '{"id":"7"', '{"id":"7"} x', "{'id':'7'}", '{"id":"7"}}', '{"id":"7",}'
    )
    assert_function_results(
        spark, lambda text: get_json_scalar(text, "id"), valid | missing | malformed
    )


def test_id_list(spark):
    valid = {'["1",2,"1",null,true,["3"],{}]': ["1", "2"]}
    valid |= {'["7",{"k":1,"k":2}]': ["7"], "[1.50,1e3,-0]": ["1.50", "1e3", "-0"]}
    valid |= {r'["true","[1]","a:b","\"\n",""]': ["true", "[1]", "a:b", '"\n', ""]}
    assert_function_results(
        spark, id_list, valid | dict.fromkeys(("[]", '["1"', '"1"', "{}", "", None), [])
    )


def test_get_first_entry_string(spark):
    valid = {
        '[{"url":"a:1"},{"k":1,"k":2}]': "a:1",
        '[{"k":1,"k":2,"url":"{}"},5]': "{}",
    }
    invalid = unreadable(
        '[{"url":7}]', '[{"url":true}]', r'["{\"url\":\"a\"}"]', '[{"url":"a"},'
    )
    assert_function_results(
        spark, lambda text: get_first_entry_string(text, "url"), valid | invalid
    )


def test_extract_category(spark):
    expected = {"a.\t b\u00a0.c": "b", "a..c": "", "a": None, "": None, None: None}
    assert_function_results(
        spark, lambda name: extract_category(name, ".", 2), expected
    )
    assert_function_results(
        spark, lambda name: extract_category(name, r"\E|", 2), {r"a\E|b|c": "b|c"}
    )


def test_extract_category_trims_name_with_long_inner_whitespace_in_linear_time(spark):
    name = "a" + " " * 1_000_000 + "b"
    assert_function_results(
        spark, lambda text: extract_category(text, "|", 1), {f" {name} ": name}
    )


def test_extract_url_parameter(spark):
    valid = {
        "x?utm_campaign=a+b%2Bc%2541&utm_campaign=2": "a b+c%41",
        "x?id={{ad.id}}&utm_campaign={{campaign.name}}#top": "{{campaign.name}}",
        "x?utm_campaign=%C3%A9?b=c": "é?b=c",
        "x?utm_campaign=%EF%BF%BD": "\ufffd",
        "x?utm_campaign=": "",
    }
    missing = unreadable("x#?utm_campaign=a", "x?UTM_CAMPAIGN=a", "x?my_utm_campaign=a")
    malformed = unreadable(
        *(f"x?utm_campaign={text}" for text in ("100%", "%zz", "%FF", "%+1"))
    )
    assert_function_results(
        spark,
        lambda url: extract_url_parameter(url, "utm_campaign"),
        valid | missing | malformed,
    )


def test_lookback_start_clamps_to_month_end():
    assert lookback_start(date(2025, 5, 31), 3) == date(2025, 2, 28)
    assert lookback_start(date(2025, 6, 6), 6) == date(2024, 12, 6)
