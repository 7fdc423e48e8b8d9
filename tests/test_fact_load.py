"""Tests for loading extraction runs into warehouse fact tables."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from adstrata import plain_sql
from adstrata.defaults import NOW
from adstrata.jobs import facts
from adstrata.jobs.validation import strict_load_validation
from adstrata.jobs.warehouse import refresh_facts
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.plans.fact_load import load_facts
from adstrata.plans.fact_models import (
    AD_REPORT,
    FACT_MODELS,
    FactModel,
    FactGrain,
    get_sibling_models,
)
from adstrata.plans.ledger import MissingSourceRowsError
from adstrata.sources.files import Folder
from adstrata.sources.insights import Insights
from adstrata.sources.raw import (
    ACCOUNT_DELIVERY,
    INSIGHTS_AD,
    INSIGHTS_BREAKDOWN,
    INSIGHT_TABLES,
)
from adstrata.sources.tables import Warehouse
from adstrata.streaming.facts import stream_facts
from adstrata.streaming.landing import Landing
from tests import brute_force
from tests.odd_tables import generate_insights
from tests.support import (
    HOUR,
    actions,
    assert_same_rows,
    collect_multiset,
    make_insight,
    make_raw_df,
    run_sql,
    collect_tuples,
    write_raw,
)

AD_ACTIONS = FACT_MODELS["ad_report_actions"]
COMPARED_COLUMNS = ("account_id", "date", "ad_id", "run_id", EXTRACTED_AT)


def load(warehouse: Warehouse, rows: list[dict], *models: FactModel) -> None:
    table = models[0].source
    insights = Insights.scan(make_raw_df(warehouse.spark, table, rows), table)
    load_facts(insights, models, warehouse, NOW)


def test_fact_model_count_and_schemas():
    def get_column_types(name: str) -> dict[str, str]:
        return {
            f.name: f.dataType.simpleString() for f in FACT_MODELS[name].table.schema
        }

    assert len(FACT_MODELS) == 58
    assert "device_platform" in get_column_types("device_report_actions")
    assert "synced_at" not in get_column_types("dma_report")
    assert get_column_types("region_report")["account_id"] == "string"
    assert get_column_types("monthly_region_report")["account_id"] == "bigint"
    assert get_column_types("region_report_conversions")["conversion_count"] == "bigint"


def test_out_of_order_incremental_load_matches_sequential_load(warehouse):
    rows = generate_insights(Random(7), INSIGHTS_AD, per_run=20)
    for source_rows in (rows[:15], rows[:70], rows):
        load(warehouse, source_rows, AD_REPORT)
        stored_df = warehouse.read("ad_report")
        assert collect_multiset(stored_df, *COMPARED_COLUMNS) == Counter(
            brute_force.load_runs(source_rows)
        )
    expected_rejects = [
        (row["date_start"],) for row in rows if not brute_force.load_runs([row])
    ]
    assert collect_multiset(
        warehouse.read("insights_ad_rejects"), "date_start"
    ) == Counter(expected_rejects)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_partial_refreshes_converge_to_same_tables(
    spark, source, warehouse, seed
):
    rng, table = Random(seed), ACCOUNT_DELIVERY
    rows = generate_insights(rng, table)
    rows.sort(
        key=lambda row: row[EXTRACTED_AT] + timedelta(days=rng.choice((0, 0, 0, 9, 90)))
    )
    for insight_table in INSIGHT_TABLES:
        write_raw(source, insight_table, [])
    for row_count in (*sorted(rng.sample(range(len(rows)), 3)), len(rows)):
        write_raw(source, table, rows[:row_count])
        sampled_models = rng.sample(get_sibling_models(table, FactGrain.BASE), 2)
        refresh_facts(
            source, sampled_models, warehouse, NOW, catch_up=rng.random() < 0.5
        )

    actual = facts.account_platform_reports(spark, source, warehouse.path).toArrow()
    assert_same_rows(
        actual, run_sql(plain_sql.load_statements()["account_platform_reports"], source)
    )
    string_key_filter = "feed = 'daily' AND year(date) > 0 AND account_id || publisher_platform IS NOT NULL"
    rejects_sql = plain_sql.inline_dependencies(
        f"SELECT feed, date_start FROM insight_rows WHERE (is_valid OR {string_key_filter}) IS NOT TRUE"
    )
    rejects_df = warehouse.read(table.rejects.name).select("feed", "date_start")
    assert_same_rows(rejects_df.toArrow(), run_sql(rejects_sql, source))


def test_repeated_load_is_a_noop(warehouse):
    rows = [make_insight(0, None, "2025-04-01"), make_insight(0, "1", "n/a")]
    for _ in range(2):
        load(warehouse, rows, AD_REPORT)
    assert [warehouse.table(name).version for name in warehouse.names()] == [1, 1]


def test_load_rewrites_only_affected_week_partitions(warehouse):
    rows = [
        make_insight(0, "1", day, actions=actions(lead=1))
        for day in ("2025-04-01", "2025-04-15")
    ]
    load(warehouse, rows, AD_ACTIONS)
    first_week_folders = warehouse.table(AD_ACTIONS.name).folders(["2025-03-31"])

    load(
        warehouse,
        [*rows, make_insight(HOUR, "1", "2025-04-15", actions="[]")],
        AD_ACTIONS,
    )
    assert warehouse.table(AD_ACTIONS.name).folders() == first_week_folders
    assert collect_tuples(warehouse.read(AD_ACTIONS.name), "date") == [
        (date(2025, 4, 1),)
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_late_row_rewrites_only_partitions_covered_by_its_run(
    source, warehouse, streamed
):
    def write_and_refresh(rows: list[dict], file_name: str) -> dict[str, list[str]]:
        write_raw(f"{source}/insights_ad", INSIGHTS_AD, rows, file_name)
        if streamed:
            landing_zone = Landing(f"{source}/insights_ad")
            stream_facts(landing_zone, [AD_REPORT], warehouse).awaitTermination()
        else:
            refresh_facts(source, [AD_REPORT], warehouse, NOW, catch_up=True)
        table = warehouse.table("ad_report")
        return {week: table.folders([week]) for week in table.partitions}

    week_starts = [str(date(2025, 3, 3) + timedelta(weeks=week)) for week in range(7)]
    rows = [
        make_insight(run * HOUR, account, day)
        for run in range(6)
        for account in ("1", None, *(["2"] if run == 2 else []))
        for day in week_starts[run : run + 2]
    ]
    # The second late row is superseded by the next run, which is already loaded when it arrives.
    late_rows = [make_insight(HOUR + 60, "2", day) for day in week_starts[1:3]]
    before = write_and_refresh(rows, "first")
    after = write_and_refresh(late_rows, "late")
    assert [week for week in week_starts if before[week] != after[week]] == week_starts[
        1:3
    ]
    actual = collect_multiset(warehouse.read("ad_report"), *COMPARED_COLUMNS)
    assert actual == Counter(brute_force.load_runs(rows + late_rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_late_rows_that_extend_merge_or_add_runs_match_sequential_load(
    source, warehouse, seed
):
    rng = Random(seed)
    rows = [
        make_insight(
            run * HOUR + rng.choice((0, 0, 100, 200)),
            rng.choice(("1", "2", "3", None)),
            str(date(2025, 3, 1) + timedelta(days=4 * run + rng.randrange(12))),
            actions=actions(lead=1),
        )
        for run in rng.choices(range(12), k=60)
    ]
    for row_count in (48, 50, 53, 56, 60):
        write_raw(source, INSIGHTS_AD, rows[:row_count])
        refresh_facts(source, [AD_REPORT, AD_ACTIONS], warehouse, NOW, catch_up=True)
        expected = brute_force.load_runs(rows[:row_count])
        assert collect_multiset(
            warehouse.read("ad_report"), *COMPARED_COLUMNS
        ) == Counter(expected)
        action_rows = collect_multiset(
            warehouse.read(AD_ACTIONS.name), "account_id", "date", EXTRACTED_AT
        )
        assert action_rows == Counter(
            (account, day, extracted_at) for account, day, *_, extracted_at in expected
        )


def test_run_deletes_stale_rows_from_covered_week_without_new_rows(warehouse):
    rows = [make_insight(0, account, "2025-04-15") for account in "12"]
    load(warehouse, rows, AD_REPORT)
    rows += [make_insight(HOUR, "1", day) for day in ("2025-04-01", "2025-04-30")]
    load(warehouse, rows, AD_REPORT)
    assert collect_multiset(warehouse.read("ad_report"), *COMPARED_COLUMNS) == Counter(
        brute_force.load_runs(rows)
    )


@pytest.mark.parametrize("stop", ["while writing", "before publishing"])
def test_failed_load_leaves_table_unchanged_and_can_be_retried(
    spark, warehouse, monkeypatch, stop
):
    def raise_os_error(*_):
        raise OSError("made-up failure")

    initial_rows = [
        make_insight(0, account, "2025-04-01") for account in ("1", "2", None)
    ]
    rows = initial_rows + [
        make_insight(HOUR, account, "2025-04-01") for account in ("1", None)
    ]
    load(warehouse, initial_rows, AD_REPORT)

    insights = Insights.scan(
        make_raw_df(spark, INSIGHTS_AD, rows).repartition(2), INSIGHTS_AD
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        if stop == "while writing":
            failing_col = F.when(
                F.isnull("account_id"), F.raise_error("made-up failure")
            ).otherwise("1")
            insights = replace(
                insights, keyed=insights.keyed.withColumn("spend", failing_col)
            )
        else:
            patch.setattr(Folder, "create_text", raise_os_error)
        load_facts(insights, [AD_REPORT], warehouse, NOW)
    assert collect_multiset(warehouse.read("ad_report"), *COMPARED_COLUMNS) == Counter(
        brute_force.load_runs(initial_rows)
    )

    load(warehouse, rows, AD_REPORT)
    assert collect_multiset(warehouse.read("ad_report"), *COMPARED_COLUMNS) == Counter(
        brute_force.load_runs(rows)
    )


def test_purged_source_runs_raise_only_when_reload_is_required(warehouse):
    rows = [
        make_insight(second, None, "2025-04-01")
        for second in (HOUR, HOUR + 1, 2 * HOUR, 3 * HOUR)
    ]
    load(warehouse, rows[:3], AD_REPORT)
    load(warehouse, rows[2:], AD_REPORT)
    with_partial_run = rows[1:]
    with_late_row_before_purged_run = [make_insight(0, None, "2025-04-01"), *rows[2:]]
    for source_rows in (with_partial_run, with_late_row_before_purged_run):
        with pytest.raises(MissingSourceRowsError):
            load(warehouse, source_rows, AD_REPORT)
    assert warehouse.read("ad_report").count() == 4


def test_new_table_is_backfilled_independently(warehouse):
    rows = [
        make_insight(run * HOUR, None, "2025-04-01", actions=actions(lead=1))
        for run in range(3)
    ]
    load(warehouse, rows[:2], AD_REPORT)
    load(warehouse, rows, AD_REPORT, AD_ACTIONS)
    assert [
        warehouse.read(model.name).count() for model in (AD_REPORT, AD_ACTIONS)
    ] == [3, 3]


def test_rejected_rows_are_stored_with_reason(spark, source, warehouse):
    keys = (
        ("1", "a", "2025-04-01"),
        ("act_1", "a", "2025-04-01"),
        ("1", None, ""),
        ("1", "a", ""),
    )
    rows = [
        make_insight(0, account, day, feed="weekly", publisher_platform=platform)
        for account, platform, day in keys
    ]
    write_raw(source, ACCOUNT_DELIVERY, rows)
    assert facts.account_platform_reports(spark, source, warehouse.path).count() == 1
    assert sorted(
        collect_tuples(warehouse.read("insights_account_delivery_rejects"), "reason")
    ) == [
        ("no integer account_id",),
        ("no publisher_platform",),
        ("unreadable date_start",),
    ]
    assert not warehouse.has("daily_publisher_platform_account_report")


def test_backfill_after_latest_run_does_not_duplicate_rejects(spark, source, warehouse):
    write_raw(
        source, INSIGHTS_AD, [make_insight(run * HOUR, "1", "n/a") for run in range(2)]
    )
    refresh_facts(source, [AD_REPORT], warehouse, NOW, catch_up=False)
    facts.ad_report(spark, source, warehouse.path)
    assert warehouse.read("insights_ad_rejects").count() == 2


def test_conversion_pairs_without_colon_are_rejected(spark, source, warehouse):
    row = make_insight(0, "1", "2025-04-01", feed="region", conversions="lead:2,none")
    write_raw(source, INSIGHTS_BREAKDOWN, [row])
    loaded_df = facts.region_report_conversions(spark, source, warehouse.path)
    assert collect_tuples(loaded_df, "conversion_type", "conversion_count") == [
        ("lead", 2)
    ]
    assert collect_tuples(
        warehouse.read("region_report_conversions_rejects"), "piece"
    ) == [("none",)]


def test_table_is_created_for_empty_source_but_not_missing_source(
    spark, source, warehouse
):
    assert facts.ad_report(spark, source, warehouse.path).count() == 0
    assert facts.breakdown_reports(spark, source, warehouse.path).count() == 0
    assert warehouse.names() == []

    write_raw(source, INSIGHTS_AD, [])
    assert facts.ad_report(spark, source, warehouse.path).count() == 0
    assert warehouse.table("ad_report").schema == AD_REPORT.table.schema


def test_strict_validation_skips_run_with_invalid_date(spark, source, warehouse):
    extractions = ((0, "2025-04-01"), (1, "2025-04-01"), (1, "n/a"), (2, "2025-04-02"))
    write_raw(
        source,
        INSIGHTS_AD,
        [make_insight(hour * HOUR, "1", day) for hour, day in extractions],
    )
    validation_df = strict_load_validation(spark, source, warehouse.path)
    assert sorted(collect_tuples(validation_df, "run_id", "loaded")) == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert sorted(collect_tuples(warehouse.read("ad_report"), "run_id")) == [(1,), (3,)]
