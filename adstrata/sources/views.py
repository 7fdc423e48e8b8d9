"""Expose warehouse tables as Spark SQL views."""

from __future__ import annotations

from pyspark.sql.types import StructField

from adstrata.operators.schema import build_empty_query
from adstrata.sources.files import Folder
from adstrata.sources.tables import Warehouse


def create_temporary_views(warehouse: Warehouse) -> None:
    """Register the current version of every table as a temporary view in this session."""
    for name in warehouse.names():
        warehouse.read(name).createOrReplaceTempView(name)


def publish_views(warehouse: Warehouse, database: str) -> None:
    """Publish the current version of every table as a catalog view readable with plain Spark.

    Each view references the table's current directories, so it must be republished after a load.
    """
    spark = warehouse.spark
    root = Folder(spark, warehouse.path).absolute()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in warehouse.names():
        table = warehouse.table(name)
        if folders := ",".join(
            f.removeprefix(f"{warehouse.path}/") for f in table.folders()
        ):
            select_list = ", ".join(f"`{column}`" for column in table.schema.names)
            query = f"SELECT {select_list} FROM parquet.`{root}/{{{folders}}}`"
        else:
            query = build_empty_query(table.schema)
        columns_ddl = ", ".join(map(_format_column_ddl, table.schema))
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.`{name}` ({columns_ddl}) AS {query}"
        )


def _format_column_ddl(field: StructField) -> str:
    comment = field.metadata.get("comment")
    return f"`{field.name}` COMMENT {comment!r}" if comment else f"`{field.name}`"
