"""Tests for detecting extraction runs and selecting the rows no later run has superseded."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from adstrata.operators.joins import BROADCAST_ROWS_SETTING
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.session import checkpoint
from adstrata.sources.calendars import build_runs_spec, update_run_index
from adstrata.sources.insights import Insights, with_keys
from adstrata.sources.raw import INSIGHTS_AD, INSIGHTS_BREAKDOWN
from tests import brute_force
from tests.odd_tables import generate_insights
from tests.support import (
    HOUR,
    timestamp_at,
    collect_multiset,
    make_insight,
    make_raw_df,
    collect_tuples,
)


def scan(spark, rows: list[dict], table=INSIGHTS_AD) -> Insights:
    return Insights.scan(make_raw_df(spark, table, rows), table)


def test_gap_of_121_seconds_starts_new_run(spark):
    run_id_by_offset = {0: 1, 120: 1, 240.999999: 1, 361.999999: 2, 400: 2}
    insights = scan(
        spark, [make_insight(offset, "1", "n/a") for offset in run_id_by_offset]
    )
    assert dict(collect_tuples(insights.rows, EXTRACTED_AT, "run_id")) == {
        timestamp_at(offset): run_id for offset, run_id in run_id_by_offset.items()
    }


@pytest.mark.parametrize("first_second", [0, -timestamp_at(0).timestamp() - HOUR])
def test_run_ids_match_brute_force(spark, first_second):
    gaps = Random(3).choices(
        (0, 0.5, 60, 119, 120, 120.999999, 121, 121.5, 240, 9_000), k=400
    )
    rows = [
        make_insight(offset, "1", "n/a")
        for offset in accumulate(gaps, initial=first_second)
    ]
    expected = enumerate(brute_force.split_runs(rows), start=1)
    assert collect_multiset(scan(spark, rows).rows, EXTRACTED_AT, "run_id") == Counter(
        (row[EXTRACTED_AT], run_id) for run_id, run in expected for row in run
    )


def test_run_index_rescans_old_rows_only_for_late_data(spark, warehouse):
    def update_index(*offsets: int, readable_from: int = 0) -> list[int]:
        raw_df = make_raw_df(
            spark,
            INSIGHTS_AD,
            [make_insight(offset, "1", "2025-04-01") for offset in offsets],
        )
        fail_on_rescan = F.when(
            F.col(EXTRACTED_AT) < timestamp_at(readable_from),
            F.raise_error("read again"),
        )
        guarded_df = checkpoint(raw_df).withColumn(
            "date_start", F.coalesce(fail_on_rescan, "date_start")
        )
        runs_table = warehouse.open(build_runs_spec("insights_ad"))
        return [
            run.row_count
            for run in update_run_index(runs_table, with_keys(guarded_df, INSIGHTS_AD))
        ]

    assert update_index(0, 200) == [1, 1]
    assert update_index(0, 200, 300, 900, readable_from=300) == [1, 2, 1]
    assert update_index(0, 200, 300, 900, 100) == [4, 1]


def test_runs_and_restatements_are_isolated_per_feed(spark):
    extracts = ((0, "age"), (100, "gender"), (200, "age"))
    rows = [
        make_insight(offset, "1", "2025-04-01", feed=feed) for offset, feed in extracts
    ]
    current_df = scan(spark, rows, INSIGHTS_BREAKDOWN).standing()
    assert sorted(collect_tuples(current_df, "feed", "run_id")) == [
        ("age", 2),
        ("gender", 1),
    ]


def test_run_overwrites_its_accounts_across_full_date_range(spark):
    first_run = (("1", 1), ("01", 2), ("1", 4), ("2", 2), (None, 2), ("act_1", 2))
    second_run = (("1", 1), ("3", 3), (None, 2), ("act_1", 2))
    rows = [make_insight(0, account, f"2025-4-{day}") for account, day in first_run]
    rows += [
        make_insight(HOUR, account, f"2025-4-{day}") for account, day in second_run
    ]
    rows.append(make_insight(HOUR, "2", "n/a"))
    retained_df = scan(spark, rows).standing().where("run_id = 1")
    assert collect_multiset(
        retained_df.selectExpr("account_id", "day(date)")
    ) == Counter(first_run[2:])


def test_account_ids_compare_as_strings_in_some_feeds(spark):
    rows = [
        make_insight(offset, account, "2025-04-01", feed=feed)
        for feed in ("age", "region")
        for offset, account in ((0, "007"), (HOUR, "7"))
    ]
    current_df = scan(spark, rows, INSIGHTS_BREAKDOWN).standing()
    assert collect_multiset(current_df, "feed") == {("age",): 1, ("region",): 2}


def test_outlier_years_widen_run_range_without_exploding_scopes(spark):
    rows = [make_insight(0, "1", "2025-04-01")]
    rows += [make_insight(HOUR, "1", day) for day in ("0001-01-01", "9999-12-31")]
    insights = scan(spark, rows)
    assert sorted(collect_tuples(insights.standing(), "date")) == [
        (date.min,),
        (date.max,),
    ]
    assert insights.scopes().ranges.count() == 4


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_current_rows_match_sequential_run_loads(spark, broadcast_rows):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, broadcast_rows)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = generate_insights(Random(5), INSIGHTS_AD)
    current_df = scan(session, rows).standing()
    actual_df = current_df.selectExpr(
        "bigint(account_key)", "date", "ad_id", "run_id", EXTRACTED_AT
    )
    assert collect_multiset(actual_df) == Counter(brute_force.load_runs(rows))
