"""Define schemas and conform DataFrames to them."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

# Spark infers a null check as non-nullable only if its coalesce ends in a literal, such as these.
_NOT_NULL_PLACEHOLDERS = {"string": "", "long": 0, "date": date(1970, 1, 1)}


def names(text: str) -> tuple[str, ...]:
    """Split a whitespace-separated string into column names."""
    return tuple(text.split())


def build_schema(
    columns: Iterable[str],
    types: Mapping[str, DataType],
    required: Collection[str] = (),
) -> StructType:
    """Build a schema from `columns` in order. Columns not in `types` default to string."""
    return StructType(
        [
            StructField(name, types.get(name, StringType()), name not in required)
            for name in columns
        ]
    )


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any columns of `schema` that are missing from `df` as typed nulls."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema
        if f.name not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform `df` to the exact columns, column order, types and metadata of `schema`.

    A null in a required column fails the job at runtime. Output files mark the column as required.
    """
    if df.schema == schema:
        return df
    nullable_fields = df.schema.toNullable().fields
    return df.select(
        [f.name if f in nullable_fields else _conform_column(f) for f in schema]
    )


def _conform_column(field: StructField) -> Column:
    column = F.col(field.name).cast(field.dataType.simpleString())
    if not field.nullable:
        null_error = F.raise_error(f"Required column {field.name} is null")
        column = F.coalesce(
            column,
            null_error,
            F.lit(_NOT_NULL_PLACEHOLDERS.get(field.dataType.typeName())),
        )
    return column.alias(field.name, metadata=field.metadata)


def build_empty_query(schema: StructType) -> str:
    """Build a SQL query that returns the columns of `schema` and no rows."""
    select_list = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return f"SELECT {select_list} WHERE false"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.sql(build_empty_query(schema)).to(schema.toNullable())


def create_failing_df(
    spark: SparkSession, schema: StructType, message: str
) -> DataFrame:
    """Create a DataFrame that raises an error when read, unless the optimizer prunes it."""
    error_cols = [F.raise_error(message).cast(f.dataType).alias(f.name) for f in schema]
    return spark.range(0, 1, numPartitions=1).select(error_cols)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a small DataFrame of run or table metadata, using Arrow to avoid Python workers."""
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(types)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
