"""Load the fact tables from an extractor that writes each feed to a separate landing table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType

from adstrata.defaults import NOW
from adstrata.functions.metrics import sum_columns
from adstrata.operators.schema import (
    add_missing_columns,
    conform_to_schema,
    build_schema,
    names,
    create_empty_df,
    union_all,
)
from adstrata.plans.fact_load import load_facts
from adstrata.plans.fact_models import FACT_MODELS, FactModel, FactGrain
from adstrata.session import run_concurrently
from adstrata.sources import raw
from adstrata.sources.insights import Insights
from adstrata.sources.raw import InsightTable
from adstrata.sources.reading import find_feed
from adstrata.sources.tables import Warehouse

# Landing table name for each of the 16 feeds, keyed by "<multi-feed raw table>/<feed>".
FEED_TABLES = {
    f"{table.name}/{feed}": f"{prefix}_{feed}"
    for table, prefix in (
        (raw.INSIGHTS_BREAKDOWN, "feed"),
        (raw.INSIGHTS_BREAKDOWN_MONTHLY, "feed_monthly"),
        (raw.INSIGHTS_ACCOUNT, "feed_account"),
    )
    for feed in table.feeds
}

_SUMMARY_SCHEMA = build_schema(
    names("source model account_id date segment row_count amount clicks impressions"),
    {
        "date": DateType(),
        "amount": DoubleType(),
        **dict.fromkeys(names("row_count clicks impressions"), LongType()),
    },
)


def feed_tables_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = NOW,
    feed_tables: Mapping[str, str] = FEED_TABLES,
) -> DataFrame:
    """Load the fact tables of all available feeds and aggregate each by account, date and segment.

    Feeds without a landing table are skipped and create no tables. A missing list column is treated
    as null, so its fact table is created empty and appears in the summary as one row with count 0.
    """
    warehouse = Warehouse(spark, target)

    def refresh_table(table: InsightTable) -> list[DataFrame]:
        table_names = {
            feed: feed_tables.get(f"{table.name}/{feed}") for feed in table.feeds
        }
        feed_dfs = {
            f: find_feed(spark, source, table, f, name)
            for f, name in table_names.items()
            if name
        }
        available_dfs = {feed: df for feed, df in feed_dfs.items() if df is not None}
        models = [
            m
            for m in FACT_MODELS.values()
            if m.source == table and m.feed in available_dfs
        ]
        if models:
            insights = Insights.scan(union_all(available_dfs.values()), table)
            load_facts(
                insights.only(insights.runs.before_newest()), models, warehouse, now
            )
            load_facts(insights, models, warehouse, now)
        return [
            _summarize_feed(table_names[model.feed], model, warehouse)
            for model in models
        ]

    multi_feed_tables = dict.fromkeys(
        model.source for model in FACT_MODELS.values() if model.feed
    )
    tasks = [partial(refresh_table, table) for table in multi_feed_tables]
    summary_dfs = [df for dfs in run_concurrently(spark, tasks) for df in dfs]
    return union_all([create_empty_df(spark, _SUMMARY_SCHEMA), *summary_dfs])


def _summarize_feed(
    landing_table_name: str, model: FactModel, warehouse: Warehouse
) -> DataFrame:
    table = warehouse.open(model.table)
    table.create()
    if table.partitions:
        is_breakdown = "segment" in model.columns
        segment_col = F.col(
            raw.get_segment_column(model.feed) if is_breakdown else "publisher_platform"
        )
        count_columns = (
            ("clicks", "impressions") if model.content.shape is FactGrain.BASE else ()
        )
        grouped = table.read().groupBy(
            "account_id", "date", segment_col.alias("segment")
        )
        totals_df = grouped.agg(
            F.count("*").alias("row_count"),
            *sum_columns(*count_columns, amount=model.amount),
        )
    else:
        totals_df = table.read().agg(F.count("*").alias("row_count"))
    summary_df = totals_df.withColumns(
        {"source": F.lit(landing_table_name), "model": F.lit(model.kind)}
    )
    return conform_to_schema(
        add_missing_columns(summary_df, _SUMMARY_SCHEMA), _SUMMARY_SCHEMA
    )
