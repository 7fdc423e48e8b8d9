"""Load the daily ad facts with strict validation and compute post-load control totals."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.defaults import NOW
from adstrata.functions.dates import month_start
from adstrata.functions.metrics import sum_columns
from adstrata.functions.parsing import is_unparseable, read_integer
from adstrata.operators.schema import create_empty_df
from adstrata.plans.fact_load import load_facts
from adstrata.plans.fact_models import AD_REPORT
from adstrata.plans.facts import DELIVERY_METRICS
from adstrata.sources.insights import METRIC_PARSERS, Insights
from adstrata.sources.raw import INSIGHTS_AD
from adstrata.sources.reading import find_raw
from adstrata.sources.tables import Warehouse


def strict_load_validation(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load each run on an all-or-nothing basis and return one validation result row per run.

    A run with an unparseable date has an unknown date range, so it neither deletes nor inserts
    rows; later runs load as usual. Unparseable numeric values are counted and loaded as null.
    """
    warehouse = Warehouse(spark, target)
    raw_df = find_raw(spark, source, INSIGHTS_AD)
    raw_df = create_empty_df(spark, INSIGHTS_AD.schema) if raw_df is None else raw_df
    insights = Insights.scan(raw_df, INSIGHTS_AD)
    if insights.runs:
        valid_runs = insights.runs.where(lambda run: run.valid_rows == run.row_count)
        load_facts(insights.only(valid_runs), [AD_REPORT], warehouse, now)

    parsers = {
        "account_id": read_integer,
        **{name: METRIC_PARSERS[name] for name in DELIVERY_METRICS},
    }
    has_invalid_number = reduce(
        or_, (is_unparseable(name, parse(name)) for name, parse in parsers.items())
    )
    run_stats_df = insights.rows.groupBy("run_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("date")).alias("bad_dates"),
        F.count_if(has_invalid_number).alias("bad_figures"),
    )
    stored_counts_df = warehouse.open(AD_REPORT.table).read().groupBy("run_id").count()
    return run_stats_df.join(stored_counts_df, "run_id", "left").select(
        *run_stats_df.columns,
        (F.col("bad_dates") == 0).alias("loaded"),
        F.coalesce("count", F.lit(0)).alias("rows_remaining"),
    )


def compute_control_totals(warehouse: Warehouse, latest_run_id: int) -> DataFrame:
    """Aggregate the stored ad facts by month and account to detect missing or duplicate rows."""
    facts_df = warehouse.open(AD_REPORT.table).read()
    return facts_df.groupBy(month_start("date").alias("month"), "account_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("run_id") == latest_run_id).alias("newest_run_rows"),
        *sum_columns("clicks", "impressions", "spend"),
    )
