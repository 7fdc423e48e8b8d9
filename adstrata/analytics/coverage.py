"""Extraction coverage: run history, data freshness per account and gaps in extracted dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.operators.joins import broadcast_if_small
from adstrata.operators.runs import EXTRACTED_AT, RunIndex
from adstrata.operators.schema import union_all
from adstrata.sources.insights import Insights, with_keys
from adstrata.sources.raw import INSIGHTS_AD, INSIGHT_TABLES
from adstrata.sources.reading import MissingTableError, find_raw


def _union_all_feeds(spark: SparkSession, source: str) -> tuple[DataFrame, RunIndex]:
    """Union the available insight tables as feeds named `<table>/<feed>`, to process in one job."""
    raw_dfs = {table: find_raw(spark, source, table) for table in INSIGHT_TABLES}
    if all(raw_df is None for raw_df in raw_dfs.values()):
        raise MissingTableError(source, *(table.name for table in raw_dfs))
    feeds_df = union_all(
        with_keys(raw_df, table)
        .select("feed", "date", "account_key", EXTRACTED_AT)
        .withColumn("feed", F.concat(F.lit(f"{table.name}/"), "feed"))
        for table, raw_df in raw_dfs.items()
        if raw_df is not None
    )
    run_index = RunIndex.of_rows(feeds_df)
    return run_index.tag(feeds_df), run_index


def _split_source_and_feed(df: DataFrame) -> DataFrame:
    """Split the `<table>/<feed>` names from `_union_all_feeds` into `source` and `feed` columns."""
    parts = F.split("feed", "/", 2)
    return df.select(
        parts[0].alias("source"), parts[1].alias("feed"), *df.drop("feed").columns
    )


def extraction_runs(spark: SparkSession, source: str) -> DataFrame:
    """List the runs of each insight table and feed, with row counts and the date range replaced."""
    feeds_df, _ = _union_all_feeds(spark, source)
    runs_df = feeds_df.groupBy("feed", "run_id").agg(
        F.min(EXTRACTED_AT).alias("started_at"),
        F.max(EXTRACTED_AT).alias("ended_at"),
        F.count("*").alias("row_count"),
        F.count("date").alias("valid_rows"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct(F.when(F.isnotnull("date"), F.col("account_key"))).alias(
            "accounts"
        ),
    )
    return _split_source_and_feed(runs_df)


def account_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Compute each account's data lag in each insight table and feed.

    `runs_missed` counts the runs since the account last appeared. `days_behind` is the number of
    days between its latest date and the feed's. Reports show only overall freshness, which can
    hide a single stale account.
    """
    feeds_df, run_index = _union_all_feeds(spark, source)
    accounts_df = (
        feeds_df.dropna()
        .groupBy("feed", F.col("account_key").alias("account_id"))
        .agg(
            F.max("run_id").alias("last_run_id"),
            F.max(EXTRACTED_AT).alias("last_fetched_at"),
            F.max("date").alias("last_date"),
        )
    )
    max_aggs = [F.max(name).alias(name) for name in ("run_id", "max_date")]
    feed_latest_df = broadcast_if_small(
        run_index.frame(spark).groupBy("feed").agg(*max_aggs), len(run_index.feeds)
    )
    freshness_df = accounts_df.join(feed_latest_df, "feed").select(
        *accounts_df.columns,
        (F.col("run_id") - F.col("last_run_id")).alias("runs_missed"),
        F.date_diff("max_date", "last_date").alias("days_behind"),
    )
    return _split_source_and_feed(freshness_df)


def extract_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find date ranges between an account's first and last dates not covered by any daily ad run.

    A date with no rows inside a run's range had no delivery. A date outside every run's range is
    unknown and needs a backfill. The window function processes one row per account and run.
    """
    insights = Insights.read(spark, source, INSIGHTS_AD)
    run_ranges_df = broadcast_if_small(insights.runs.frame(spark), len(insights.runs))
    preceding_window = (
        Window.partitionBy("account_id")
        .orderBy("min_date", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        insights.valid.select(
            "run_id", F.col("account_key").cast("bigint").alias("account_id")
        )
        .dropna()
        .distinct()
        .join(run_ranges_df, "run_id")
        .select(
            "account_id",
            F.date_add(F.max("max_date").over(preceding_window), 1).alias("first_date"),
            F.date_sub("min_date", 1).alias("last_date"),
        )
        .withColumn("days", F.date_diff("last_date", "first_date") + 1)
        .where(F.col("days") > 0)
    )
