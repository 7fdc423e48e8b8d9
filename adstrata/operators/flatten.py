"""Flatten the list columns of insight rows into rows or columns."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.functions.json_text import (
    ACTION_METRIC_FIELDS,
    parse_action_elements,
    may_contain_any,
)
from adstrata.functions.parsing import read_number
from adstrata.functions.text import piece


class ActionEvent(NamedTuple):
    """An action type within an array column, such as `purchase` in `actions`."""

    column: str
    action_type: str


PURCHASES = {
    "purchases": ActionEvent("actions", "purchase"),
    "purchase_value": ActionEvent("action_values", "purchase"),
}


def explode_actions(df: DataFrame, json_col: Column | str) -> DataFrame:
    """Explode a JSON action array into one row per element, with `action_type` and four metrics."""
    actions_df = df.select("*", F.inline(parse_action_elements(json_col)))
    return _parse_action_metrics(actions_df.where(F.isnotnull("action_type")))


def stack_rows_with_actions(
    df: DataFrame, list_cols: Mapping[str, Column]
) -> DataFrame:
    """Return each row with a null `measure`, plus one row per element of its `list_cols`."""
    unpivoted_df = _unpivot(df, {**list_cols, None: F.lit(None)})
    actions_df = unpivoted_df.select("*", F.inline_outer(parse_action_elements("list")))
    return _parse_action_metrics(
        actions_df.where("measure IS NULL OR action_type IS NOT NULL")
    )


def _parse_action_metrics(actions_df: DataFrame) -> DataFrame:
    metrics = {field: read_number(field) for field in ACTION_METRIC_FIELDS}
    return actions_df.withColumns(metrics).withColumnsRenamed(ACTION_METRIC_FIELDS)


def unpivot_list_columns(df: DataFrame, list_cols: Mapping[str, Column]) -> DataFrame:
    """Unpivot non-null lists into `measure` (name) and `list` (value) rows in a single scan."""
    return _unpivot(df, list_cols).where(F.isnotnull("list"))


def _unpivot(df: DataFrame, list_cols: Mapping[str | None, Column]) -> DataFrame:
    stack_args = [
        arg for name, column in list_cols.items() for arg in (F.lit(name), column)
    ]
    return df.select(
        "*", F.stack(F.lit(len(list_cols)), *stack_args).alias("measure", "list")
    )


def _explode_csv(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn("piece", F.explode(F.split(column, ",")))


def explode_pairs(df: DataFrame, column: str) -> DataFrame:
    """Explode `type:value,type:value` strings into `conversion_type` and unparsed `figure` rows."""
    return (
        _explode_csv(df, column)
        .where(F.col("piece").contains(":"))
        .withColumns(
            {
                "conversion_type": piece("piece", ":", 1),
                "figure": piece("piece", ":", 2),
            }
        )
    )


def find_malformed_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return one row per `piece` that `explode_pairs` drops because it has no colon."""
    return _explode_csv(df, column).where(~F.col("piece").contains(":"))


def with_event_totals(df: DataFrame, events: Mapping[str, ActionEvent]) -> DataFrame:
    """Add a column per event with the sum of its values in the row, or null if there are none.

    Rows are not exploded, so spend and events can be summed in the same aggregation. Each array
    column is parsed once, and only in rows whose JSON may contain one of its events.
    """
    parsed_cols = {}
    for column in dict.fromkeys(event.column for event in events.values()):
        action_types = [
            event.action_type for event in events.values() if event.column == column
        ]
        elements = parse_action_elements(column, figures=["value"])
        parsed_cols[f"_{column}"] = F.when(
            may_contain_any(column, action_types), elements
        )
    totals = {
        name: _sum_action_values(f"_{event.column}", event.action_type)
        for name, event in events.items()
    }
    return df.withColumns(parsed_cols).withColumns(totals).drop(*parsed_cols)


def _sum_action_values(array_col: str, action_type: str) -> Column:
    matching = F.filter(
        array_col, lambda element: element["action_type"] == action_type
    )
    values = F.transform(matching["value"], read_number)
    initial_value = F.lit(None).cast("double")
    return F.aggregate(
        values, initial_value, lambda acc, x: F.coalesce(acc + x, acc, x)
    )
