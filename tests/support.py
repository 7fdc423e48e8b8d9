"""Test helpers for building raw rows, running reference SQL and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from adstrata.operators.runs import EXTRACTED_AT
from adstrata.sources.raw import RawTable

START = datetime(2025, 5, 1, tzinfo=timezone.utc)
HOUR = 3_600


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`, the base time for all synthetic extracts."""
    return START + timedelta(seconds=seconds)


def make_insight(seconds: float, account: str | None, day: str, **fields) -> dict:
    """Build an insight row extracted `seconds` after `START`."""
    row = {"ad_id": "1", "campaign_id": "1", "account_id": account, "date_start": day}
    return {**row, **fields, EXTRACTED_AT: timestamp_at(seconds)}


def snapshot(seconds: float, entity_id: str, **fields) -> dict:
    """Build an entity snapshot extracted `seconds` after `START`."""
    return {"id": entity_id, **fields, EXTRACTED_AT: timestamp_at(seconds)}


def actions(**values: float) -> str:
    """Build a JSON action array with one element per keyword argument."""
    return json.dumps(
        [{"action_type": key, "value": str(value)} for key, value in values.items()]
    )


def _to_arrow_table(table: RawTable, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_raw_df(
    spark: SparkSession, table: RawTable, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the raw table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_raw(
    directory: str | Path,
    table: RawTable,
    rows: Iterable[dict],
    name: str | None = None,
) -> None:
    """Write or overwrite one Parquet file of raw rows, named after the table by default."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows), Path(directory) / f"{name or table.name}.parquet"
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Like `collect_tuples`, but return a Counter for order-independent comparison."""
    return Counter(collect_tuples(df, *columns))


def run_sql(sql: str, source: str | Path) -> pa.Table:
    """Run DuckDB SQL with each Parquet file in `source` registered as a view named after it."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_python_values(column: pa.ChunkedArray) -> list:
    is_timestamp = pa.types.is_timestamp(column.type)
    return (column.cast(pa.timestamp("us")) if is_timestamp else column).to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows. Floats come last in the sort key because sums may differ by rounding."""
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )

    def sort_key(row: tuple) -> list[tuple]:
        values = (
            round(row[i], 5) if isinstance(row[i], float) else row[i]
            for i in column_order
        )
        return [(value is not None, value) for value in values]

    return sorted(zip(*map(_to_python_values, table.columns)), key=sort_key)


def _values_match(one, other, tolerance: float = 1e-9) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=tolerance, abs_tol=tolerance)
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, expected.column_names
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(row, expected_row)
        ), f"{row} is not {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} is not {expected.num_rows}"


def assert_same_order(
    actual: pa.Table, expected: pa.Table, columns: Iterable[str]
) -> None:
    """Assert that the given columns match row by row in both tables."""
    for name in columns:
        assert all(
            map(
                _values_match,
                _to_python_values(actual[name]),
                _to_python_values(expected[name]),
            )
        ), name
