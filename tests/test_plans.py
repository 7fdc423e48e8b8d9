"""Tests that query plans scale when no table is small enough to broadcast."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.analytics import (
    attribution,
    campaigns,
    conversions,
    creatives,
    delivery,
    extracts,
)
from adstrata.defaults import NOW
from adstrata.operators.joins import BROADCAST_ROWS_SETTING, join_lookup
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.schema import add_missing_columns
from adstrata.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    hot_keys,
    sum_partitioned_by_key,
)
from adstrata.plans.fact_load import load_facts
from adstrata.plans.fact_models import AD_REPORT, FACT_MODELS
from adstrata.plans.hierarchy import Hierarchy
from adstrata.reports.config import ReportConfig
from adstrata.reports.publish import build_report
from adstrata.sources.insights import Insights
from adstrata.sources.raw import ADS, CAMPAIGNS, INSIGHTS_AD
from adstrata.sources.tables import Warehouse
from tests.support import assert_same_rows, make_insight, snapshot, write_raw

SHUFFLE_PARTITIONS = 32
NON_SCALABLE_OPERATORS = (
    r"CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|InPandas"
)


@pytest.fixture(scope="module")
def large(spark) -> SparkSession:
    """Return a session with broadcast joins disabled and an 8 KB skewed-partition threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.shuffle.partitions", SHUFFLE_PARTITIONS)
    return session


def make_skewed_insights(session: SparkSession, weeks: int) -> Insights:
    """Build two 15,000-row runs over the same accounts and dates, with a third of the rows in one account."""
    df = session.range(30_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS ad_id",
        "string(if(id % 3 = 0, 0, id % 1001)) AS account_id",
        f"string(date_add('2023-01-02', int(id % {weeks} * 7))) AS date_start",
        f"timestamp_seconds(id % 2 * 3600) AS {EXTRACTED_AT}",
    )
    return Insights.scan(add_missing_columns(df, INSIGHTS_AD.schema), INSIGHTS_AD)


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "analysis",
    [
        delivery.hierarchy_kpi_rollup,
        delivery.rolling_campaign_kpis,
        delivery.spend_by_historic_status,
        conversions.top_creatives_per_account,
        creatives.image_creative_links,
        extracts.restatement_audit,
    ],
)
def test_plan_has_no_broadcast_or_non_scalable_operators(
    large, odd_source, plan, analysis
):
    assert not re.search(
        f"Broadcast|{NON_SCALABLE_OPERATORS}", plan(analysis(large, odd_source))
    )


def test_scan_prunes_columns_and_pushes_down_time_filter(spark, odd_source, plan):
    plan_text = plan(campaigns.monthly_trends(spark, odd_source))
    assert not re.search(r"ReadSchema: .*(actions|campaign_name)", plan_text)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(_time_extracted", plan_text)


@pytest.mark.parametrize("name", ["ad_report_conversions", "region_report_conversions"])
def test_conversions_not_null_filter_is_pushed_down(large, odd_source, plan, name):
    model = FACT_MODELS[name]
    current_df = Insights.read(large, odd_source, model.source).standing()
    plan_text = plan(model.content.rows(current_df, NOW))
    assert re.search(r"PushedFilters: .*IsNotNull\(conversions\)", plan_text)


def test_report_does_not_scan_unused_hierarchy_levels(spark, odd_source, plan):
    plan_text = plan(
        build_report(spark, odd_source, ReportConfig.bundled("taxonomy_report"), NOW)
    )
    assert set(re.findall(r"(\w+)\.parquet", plan_text)) == {
        "insights_ad",
        "ads",
        "adsets",
        "campaigns",
    }
    assert not re.search(NON_SCALABLE_OPERATORS, plan_text)


def get_operators_above_scan(df: DataFrame, capsys) -> list[str]:
    """Return the physical plan operators from the single scan that reads `spend` up to the root."""
    df.explain()
    lines = capsys.readouterr().out.splitlines()
    (scan_index,) = (
        i for i, line in enumerate(lines) if re.search(r"Scan parquet \S*spend#", line)
    )
    operators, depth = [], math.inf
    for line in reversed(lines[1 : scan_index + 1]):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            operators.append(line[indent:])
            depth = indent
    return operators


def find_shuffle_positions(operators: list[str]) -> list[int]:
    return [
        i
        for i, op in enumerate(operators)
        if op.startswith("Exchange hashpartitioning")
    ]


def test_report_filters_are_applied_to_facts_before_first_shuffle(
    spark, odd_source, capsys
):
    report_df = build_report(
        spark, odd_source, ReportConfig.bundled("filtered_ad_report"), NOW
    )
    operators = get_operators_above_scan(report_df, capsys)
    assert any(
        "LeftSemi" in op for op in operators[: find_shuffle_positions(operators)[0]]
    )


def test_facts_are_shuffled_once_for_hierarchy_join(spark, odd_source, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    report_df = build_report(
        session, odd_source, ReportConfig.bundled("ad_performance_report"), NOW
    )
    assert len(find_shuffle_positions(get_operators_above_scan(report_df, capsys))) == 1
    # The rollup needs a second shuffle to aggregate the subtotals.
    rollup_df = delivery.hierarchy_kpi_rollup(session, odd_source)
    assert len(find_shuffle_positions(get_operators_above_scan(rollup_df, capsys))) == 2


@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize(
    ("name", "model", "entities"),
    [
        ("ad_performance_report", AD_REPORT, ADS),
        (
            "campaign_performance_report",
            FACT_MODELS["monthly_campaign_report"],
            CAMPAIGNS,
        ),
    ],
)
def test_report_partition_sizes_are_bounded(
    spark, source, warehouse, name, model, entities, stored
):
    ids = [str(number) for number in range(2_000)]
    rows = [
        make_insight(0, "1", "2025-04-01", ad_id=n, campaign_id=n, spend=n) for n in ids
    ]
    write_raw(source, model.source, rows)
    write_raw(source, entities, [snapshot(0, n, name=f"Name {n}") for n in ids])
    if stored:
        models = [
            FACT_MODELS[model.name + suffix]
            for suffix in ("", "_actions", "_action_values")
        ]
        load_facts(Insights.read(spark, source, model.source), models, warehouse, NOW)

    def make_report_df(session: SparkSession) -> DataFrame:
        config = ReportConfig.bundled(name)
        hierarchy = Hierarchy(session, source, optional=True)
        return build_report(
            session, warehouse.path if stored else source, config, NOW, hierarchy
        )

    session = spark.newSession()
    session.conf.set("spark.adstrata.taskRows", 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    partitioned = (
        make_report_df(session).withColumn("task", F.spark_partition_id()).toArrow()
    )
    assert max(Counter(partitioned["task"].to_pylist()).values()) < 150
    assert partitioned.num_rows == len(ids)
    assert_same_rows(partitioned.drop_columns("task"), make_report_df(spark).toArrow())


def test_spend_and_action_values_share_one_restatement_anti_join(
    spark, odd_source, plan
):
    config = ReportConfig.bundled("campaign_performance_report")
    report_df = build_report(spark, odd_source, config, NOW)
    for df in (report_df, attribution.roas_by_attribution(spark, odd_source)):
        assert plan(df).count("Join type: LeftAnti") == 1


def test_lookup_join_uses_skew_join_for_hot_key(large, plan):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = large.range(30_000, numPartitions=8).select(
        key, F.md5(F.col("id").cast("string"))
    )
    joined_df = join_lookup(
        df, large.range(30_000).groupBy(F.col("id").alias("key")).count(), "key"
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_preaggregated_before_partitioning_by_key(spark, plan, hot_key):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, 1_000)
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id")).alias("key")
    df = session.range(30_000).select(
        key, (F.col("id") % 2).alias("day"), F.lit(1).alias("n")
    )
    detected_hot_keys = hot_keys(df, "key")
    summed_df = sum_partitioned_by_key(df, "key", ["day"], ["n"], detected_hot_keys)
    assert len(detected_hot_keys) == 1 and summed_df.count() == 20_002
    assert sorted(summed_df.where("n > 1").collect()) == [
        (0, hot_key, 5_000),
        (1, hot_key, 5_000),
    ]
    assert re.search(r"hashpartitioning\(day\S+ key", plan(summed_df))


def test_hot_key_handling_does_not_change_report_results(spark, odd_source, plan):
    session = spark.newSession()
    config = ReportConfig.bundled("ad_performance_report")
    session.conf.set(HOT_KEY_ROWS_SETTING, 3)
    baseline_df, hot_key_df = (
        build_report(s, odd_source, config, NOW) for s in (spark, session)
    )
    assert plan(hot_key_df).count("Union") > plan(baseline_df).count("Union")
    assert_same_rows(hot_key_df.toArrow(), baseline_df.toArrow())


def test_restatement_uses_skew_join_for_hot_account(large, plan):
    current_df = make_skewed_insights(large, weeks=1).standing()
    assert len(current_df.collect()) == 15_000
    assert "Join(skew=true) LeftAnti" in plan(current_df)


def test_shuffled_backfill_avoids_small_file_per_task_and_week(large):
    warehouse = Warehouse(large)
    load_facts(make_skewed_insights(large, weeks=101), [AD_REPORT], warehouse, NOW)
    stored_df = warehouse.read("ad_report")
    assert stored_df.count() == 15_000
    assert len(stored_df.inputFiles()) < 101 * SHUFFLE_PARTITIONS / 4
