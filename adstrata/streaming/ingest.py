"""Ingest JSON Lines extracts from a landing zone into a raw warehouse table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adstrata.functions.dates import utc_date
from adstrata.functions.json_text import parse_json_strict
from adstrata.functions.metrics import sum_columns_or_zero
from adstrata.functions.parsing import read_date
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.schema import build_schema, union_all
from adstrata.sources.raw import InsightTable, RawTable
from adstrata.sources.tables import TableSpec, Warehouse
from adstrata.streaming.landing import Landing, append_once

# The extractor names each file's directory after its UTC date, with an optional prefix.
_FOLDER_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})/[^/]*$"


def corrupt_lines(table: RawTable) -> TableSpec:
    """Return the spec of the quarantine table for corrupt lines and their source files."""
    return TableSpec(
        f"{table.name}_corrupt_lines", build_schema(("file", "line"), {}), sparse=True
    )


def ingest_json_lines(
    landing: Landing, table: RawTable, warehouse: Warehouse
) -> StreamingQuery:
    """Append the files that have not been ingested yet. String values are stored unmodified.

    A line is corrupt unless it is exactly one JSON object that matches the declared schema and has
    all required fields. Spark's JSON file reader would keep the first of two objects on a line and
    silently drop the second, so lines are read as text and parsed here. Blank lines are skipped.
    """
    lines_df = landing.load(warehouse.spark.readStream.format("text"))
    parsed_df = lines_df.where(F.col("value").rlike(r"\S")).select(
        F.col("_metadata.file_path").alias("file"),
        "value",
        parse_json_strict("value", table.schema.simpleString()).alias("row"),
    )
    is_valid = reduce(
        and_, (F.isnotnull(f"row.{name}") for name in (*table.required, EXTRACTED_AT))
    )
    validated_df = parsed_df.select(
        "file", F.when(~is_valid, F.col("value")).alias("line"), "row.*"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append(spec: TableSpec, df: DataFrame) -> None:
            append_once(warehouse.open(spec), df, batch_id)

        batch_df.persist()
        try:
            append(table.table, batch_df.where(F.isnull("line")))
            append(corrupt_lines(table), batch_df.where(F.isnotnull("line")))
        finally:
            batch_df.unpersist()

    return landing.start(validated_df, process_batch, warehouse, f"ingest_{table.name}")


def ingest_summary(table: InsightTable, warehouse: Warehouse) -> DataFrame:
    """Summarize ingested rows and quarantined lines per extraction day."""
    ingested_df = warehouse.open(table.table).read()
    corrupt_df = warehouse.open(corrupt_lines(table)).read()
    folder_date = read_date(F.regexp_extract("file", _FOLDER_DATE_PATTERN, 1))
    combined_df = union_all(
        [
            ingested_df.select(
                utc_date(EXTRACTED_AT).alias("extraction_day"), "actions", EXTRACTED_AT
            ),
            corrupt_df.select(folder_date.alias("extraction_day"), "file"),
        ]
    )
    return combined_df.groupBy("extraction_day").agg(
        F.count(EXTRACTED_AT).alias("row_count"),
        F.count("file").alias("corrupt_lines"),
        F.count("actions").alias("rows_with_actions"),
        *sum_columns_or_zero(action_bytes=F.octet_length("actions")),
        F.min(EXTRACTED_AT).alias("first_extracted"),
        F.max(EXTRACTED_AT).alias("last_extracted"),
    )
