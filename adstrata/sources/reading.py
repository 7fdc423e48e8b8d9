"""Read raw tables from a directory or from the Spark catalog.

A source is `catalog:<database>`, or a directory containing each table as `<name>.parquet`, a
Parquet directory `<name>` or a warehouse table `<name>`. Schema drift is handled on read: a column
missing from some or all files is null for those files, with no rewrite or schema merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.operators.schema import (
    add_missing_columns,
    conform_to_schema,
    build_schema,
    union_all,
)
from adstrata.sources.files import Folder
from adstrata.sources.raw import (
    RAW_TYPES,
    InsightTable,
    RawTable,
    rename_segment_column,
)
from adstrata.sources.tables import TableSpec, Warehouse

CATALOG_PREFIX = "catalog:"


class MissingTableError(FileNotFoundError):
    """Raised when the source has none of the tables that a query could read from."""

    def __init__(self, source: str, *table_names: str):
        super().__init__(f"{source} has no table {' or '.join(table_names)}")


def is_catalog(source: str) -> bool:
    """Return whether `source` names a Spark catalog database rather than a directory."""
    return str(source).startswith(CATALOG_PREFIX)


def source_exists(spark: SparkSession, source: str) -> bool:
    """Return whether the database or directory exists, regardless of the tables it contains."""
    if is_catalog(source):
        return spark.catalog.databaseExists(source.removeprefix(CATALOG_PREFIX))
    return Folder(spark, source).has("")


def find_raw(spark: SparkSession, source: str, table: RawTable) -> DataFrame | None:
    """Read a raw table with its declared schema, or return None if `source` does not have it.

    Feeds that landed as separate tables are unioned. A filter on `feed` then prunes the other
    feeds' tables from the query plan.
    """
    df = _find_table(spark, source, table.table)
    if df is None and isinstance(table, InsightTable):
        feed_tables = {feed: table.feed_table.format(feed=feed) for feed in table.feeds}
        feed_dfs = [
            find_feed(spark, source, table, *item) for item in feed_tables.items()
        ]
        existing_dfs = [feed_df for feed_df in feed_dfs if feed_df is not None]
        return union_all(existing_dfs) if existing_dfs else None
    return df


def read_raw(spark: SparkSession, source: str, table: RawTable) -> DataFrame:
    """Like `find_raw`, but raise `MissingTableError` so a missing table is not treated as empty."""
    if (df := find_raw(spark, source, table)) is None:
        raise MissingTableError(source, table.name)
    return df


def _find_table(spark: SparkSession, source: str, spec: TableSpec) -> DataFrame | None:
    if is_catalog(source):
        name = f"{source.removeprefix(CATALOG_PREFIX)}.{spec.name}"
        if not spark.catalog.tableExists(name):
            return None
        return conform_to_schema(
            add_missing_columns(spark.table(name), spec.schema), spec.schema
        )
    folder = Folder(spark, source)
    if folder.has(f"{spec.name}/data") or folder.has(f"{spec.name}/commits"):
        stored_table = Warehouse(spark, source).open(spec)
        return stored_table.read() if stored_table.exists else None
    for name in (f"{spec.name}.parquet", spec.name):
        if folder.has(name):
            df = spark.read.schema(spec.schema).parquet(f"{folder.path}/{name}")
            return conform_to_schema(df, spec.schema)
    return None


def find_feed(
    spark: SparkSession,
    source: str,
    table: InsightTable,
    feed: str,
    feed_table_name: str,
) -> DataFrame | None:
    """Read a per-feed table in the schema of the unioned table, or return None if it is missing."""
    columns = [name for name in table.schema.names if name != "feed"]
    schema = build_schema(rename_segment_column(columns, feed), RAW_TYPES)
    df = _find_table(spark, source, TableSpec(feed_table_name, schema))
    if df is None:
        return None
    return df.toDF(*columns).withColumn("feed", F.lit(feed)).select(table.schema.names)
