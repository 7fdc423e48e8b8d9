"""Tests for flattening action arrays and key-value pair lists. Malformed inputs are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.operators.flatten import (
    ActionEvent,
    find_malformed_pairs,
    explode_actions,
    explode_pairs,
    with_event_totals,
)
from tests.support import collect_tuples

LEAD_ACTION = '{"action_type":"lead","value":"3"}'


def make_list_df(spark, *texts: str | None) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.lit([*texts]).cast("array<string>")).alias("list")
    )


def elements(spark, *texts: str | None) -> list[tuple]:
    return collect_tuples(
        explode_actions(make_list_df(spark, *texts), "list").drop("list")
    )


def test_parses_quoted_and_unquoted_numbers(spark):
    text = '[{"1d_view":" 4 ","action_type":" Lead","value":1.5,"inline":{"a":1},"7d_click":"x"}]'
    assert elements(spark, text) == [(" Lead", 1.5, None, None, 4.0)]


@pytest.mark.parametrize(
    "entry",
    [
        "5",
        "null",
        '"lead"',
        f"[{LEAD_ACTION}]",
        "{}",
        '{"action_type":null}',
        '{"action_type" : {"a":1}}',
    ],
)
def test_invalid_entry_is_skipped_without_dropping_valid_entries(spark, entry):
    assert (
        elements(spark, f"[{LEAD_ACTION},{entry},{LEAD_ACTION}]")
        == [("lead", 3.0, None, None, None)] * 2
    )


def test_entries_are_parsed_independently(spark):
    double_encoded = json.dumps(LEAD_ACTION)
    texts = (
        f'[{LEAD_ACTION},5,{{"x":1,"x":2}}]',
        f"[{double_encoded},{LEAD_ACTION}]",
        f"[true,{LEAD_ACTION},1e999]",
    )
    assert elements(spark, *texts) == [("lead", 3.0, None, None, None)] * 3
    nested_with_escaped_key = (
        r'[{"action\u005ftype":{"a":1}},{"action_type":1.50,"value":2}]'
    )
    assert elements(spark, nested_with_escaped_key) == [("1.50", 2.0, None, None, None)]


def test_action_type_accepts_any_json_scalar(spark):
    text = '[{"action_type":7},{"action_type":true},{"action_type":"[1]"},{"action_type":""}]'
    for variant in (text, text.replace("[{", "[0,{")):
        assert [row[0] for row in elements(spark, variant)] == ["7", "true", "[1]", ""]


def test_malformed_or_non_array_json_yields_no_rows(spark):
    truncated = (f"[{LEAD_ACTION}", f"[{LEAD_ACTION},{{", f"[{LEAD_ACTION},]")
    trailing = (
        f"[{LEAD_ACTION}]{suffix}"
        for suffix in (" x", "]", "}", "]}", "[]", ",[]", ',"spend":"1"')
    )
    nonstandard = (
        f"[{LEAD_ACTION}]".replace('"', "'"),
        f"[{LEAD_ACTION}]".replace('"3"', "NaN"),
    )
    assert (
        elements(
            spark,
            None,
            "",
            "[]",
            "null",
            LEAD_ACTION,
            *truncated,
            *trailing,
            *nonstandard,
        )
        == []
    )
    invalid_numbers = (
        f"[{LEAD_ACTION},{entry}]"
        for entry in ("01", "1.", "-", "1e", "+1", "{1:2}", '1"a"')
    )
    injection_attempts = (
        f'[{LEAD_ACTION}]],"{key}":true}} junk' for key in ("whole", r"\u0077hole")
    )
    assert (
        elements(spark, *invalid_numbers, *injection_attempts, '["' + r"\"" * 500_000)
        == []
    )


def test_event_totals_return_one_row_per_input_row(spark):
    df = make_list_df(
        spark,
        f'[{LEAD_ACTION},{{"action_type":"lead","value":"x"}},{LEAD_ACTION}]',
        r'[{"action_type":"le\u0061d","value":2},{"action_type":"buy","value":0}]',
        '[{"action_type":"lead"},{"action_type":"leads","value":1}]',
        None,
    )
    totals_df = with_event_totals(
        df, {"leads": ActionEvent("list", "lead"), "buys": ActionEvent("list", "buy")}
    )
    assert collect_tuples(totals_df, "leads", "buys") == [
        (6.0, None),
        (2.0, 0.0),
        (None, None),
        (None, None),
    ]


def test_pairs_are_not_trimmed_or_deduplicated(spark):
    df = make_list_df(spark, "lead:2,lead:3:9, buy:x,none,:,", None)
    assert collect_tuples(explode_pairs(df, "list"), "conversion_type", "figure") == [
        ("lead", "2"),
        ("lead", "3"),
        (" buy", "x"),
        ("", ""),
    ]
    assert collect_tuples(find_malformed_pairs(df, "list"), "piece") == [
        ("none",),
        ("",),
    ]
