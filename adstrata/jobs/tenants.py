"""Publish isolated per-tenant extracts that contain only that tenant's rows.

Each tenant directory is a separate warehouse, so access can be granted per directory. Like any
load, publishing atomically overwrites the previous extract, so it is safe to retry and schedule.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.defaults import TENANTS
from adstrata.functions.metrics import sum_columns
from adstrata.operators.filters import filter_tenants
from adstrata.operators.schema import names, create_empty_df, union_all
from adstrata.plans.fact_models import ACTION_COLUMNS, get_list_columns
from adstrata.plans.facts import DELIVERY_METRICS, open_facts, account_id_as_stored
from adstrata.session import run_concurrently, new_scratch_path
from adstrata.sources.raw import (
    INSIGHTS_BREAKDOWN,
    INSIGHTS_BREAKDOWN_MONTHLY,
    InsightTable,
)
from adstrata.sources.tables import TableSpec, Warehouse

_FOLDER_NAME_PATTERN = re.compile(r"[\w.-]+")
_KEY_COLUMNS = names("tenant feed ad_id date account_id segment")


def get_tenant_warehouse(spark: SparkSession, target: str, tenant: str) -> Warehouse:
    """Return the warehouse holding a tenant's published tables, at `<target>/tenant=<name>`."""
    return Warehouse(spark, f"{target}/tenant={tenant}")


def publish_to_tenants(
    df: DataFrame, table_name: str, tenants: Sequence[str], target: str | None
) -> DataFrame:
    """Overwrite each tenant's `table_name` with its rows from `df` and return the tables' union.

    `df` is computed once and staged partitioned by tenant, so each load reads only its own
    partition. A tenant with no rows gets an empty table.
    """
    spark = df.sparkSession
    schema = df.schema.toNullable()
    if invalid_tenants := [
        tenant for tenant in tenants if not _FOLDER_NAME_PATTERN.fullmatch(tenant)
    ]:
        raise ValueError(f"These tenants cannot name a folder: {invalid_tenants}")
    target, staging_path = target or new_scratch_path(
        spark, "tenants"
    ), new_scratch_path(spark, "shares")
    filtered_df = filter_tenants(df, tenants).hint("rebalance", "tenant")
    filtered_df.write.partitionBy("tenant").parquet(staging_path)
    staged_df = spark.read.schema(schema).parquet(staging_path)

    def load_tenant(tenant: str) -> DataFrame:
        table = get_tenant_warehouse(spark, target, tenant).open(
            TableSpec(table_name, schema)
        )
        table.replace(filter_tenants(staged_df, [tenant]))
        return table.read()

    published_dfs = run_concurrently(
        spark, [partial(load_tenant, tenant) for tenant in set(tenants)]
    )
    return union_all([create_empty_df(spark, schema), *published_dfs])


def _count_and_date_range_aggs() -> list[Column]:
    first_date = F.min("date").alias("first_date")
    last_date = F.max("date").alias("last_date")
    return [F.count("*").alias("row_count"), first_date, last_date]


def tenant_extracts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tenants: Sequence[str] = TENANTS,
) -> DataFrame:
    """Publish the daily breakdown facts to `tenants` and return totals per tenant and feed.

    Rows are written to `breakdown_reports`. Restatement is applied before the tenant filter, so a
    run replaces an account's rows regardless of their tenant.
    """
    facts_df = open_facts(spark, source, INSIGHTS_BREAKDOWN).base()
    normalized_df = facts_df.withColumn(
        "account_id", account_id_as_stored(INSIGHTS_BREAKDOWN)
    )
    published_df = publish_to_tenants(
        normalized_df.select(*_KEY_COLUMNS, *DELIVERY_METRICS),
        "breakdown_reports",
        tenants,
        target,
    )
    return published_df.groupBy("tenant", "feed").agg(
        *_count_and_date_range_aggs(), *sum_columns(*DELIVERY_METRICS)
    )


def tenant_action_delivery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tenants: Sequence[str] = TENANTS,
) -> DataFrame:
    """Publish all breakdown actions, conversions and values to `tenants` and return their totals.

    Rows are written to `breakdown_actions`, where `source`, `feed` and `model` identify each row's
    fact table. Conversions from the region feed have a count or a value but no attribution windows.
    """

    def select_output_columns(
        table: InsightTable, df: DataFrame, value_columns: Sequence[str]
    ) -> DataFrame:
        label_cols = F.lit(table.name).alias("source"), F.col("measure").alias("model")
        normalized_df = df.withColumn("account_id", account_id_as_stored(table))
        return normalized_df.select(*label_cols, *_KEY_COLUMNS, *value_columns)

    daily = INSIGHTS_BREAKDOWN
    monthly = INSIGHTS_BREAKDOWN_MONTHLY
    facts = {table: open_facts(spark, source, table) for table in (daily, monthly)}
    action_dfs = [
        select_output_columns(
            t, facts[t].elements(*get_list_columns(t)), ACTION_COLUMNS
        )
        for t in facts
    ]
    pairs_df = facts[daily].pairs().withColumnRenamed("conversion_type", "action_type")
    action_dfs.append(
        select_output_columns(
            daily, pairs_df, names("action_type conversion_count conversion_value")
        )
    )
    amount = F.coalesce("value", "conversion_value", "conversion_count")
    return (
        publish_to_tenants(union_all(action_dfs), "breakdown_actions", tenants, target)
        .groupBy("tenant", "source", "feed", "model", "action_type")
        .agg(*_count_and_date_range_aggs(), *sum_columns(amount=amount))
    )
