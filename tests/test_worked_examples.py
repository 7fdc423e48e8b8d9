"""Tests for analytics jobs on small datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from adstrata.analytics import (
    breakdowns,
    coverage,
    creatives,
    delivery,
    entities,
    money,
    platforms,
)
from adstrata.reports.point_in_time import ad_days_as_they_were
from adstrata.sources import raw
from tests.support import (
    HOUR,
    actions,
    timestamp_at,
    make_insight,
    snapshot,
    collect_tuples,
    write_raw,
)

DAY = 24 * HOUR


def april_date(day: int) -> date:
    return date(2025, 4, 1) + timedelta(days=day - 1)


def rows(df, *columns: str) -> set[tuple]:
    collected_rows = collect_tuples(df, *columns)
    assert len(collected_rows) == len(set(collected_rows))
    return set(collected_rows)


@pytest.fixture
def shop(source) -> str:
    """Write a raw source with ads 1 to 3 and no insights, and return its path.

    Each ad references the ad set, campaign and creative with the same ID.
    """
    for table in raw.RAW_TABLES.values():
        write_raw(source, table, [])
    ads = [snapshot(0, n, adset_id=n, creative=f'{{"id":{n}}}') for n in "123"]
    write_raw(source, raw.ADS, ads)
    write_raw(source, raw.AD_SETS, [snapshot(0, n, campaign_id=n) for n in "123"])
    write_raw(source, raw.CAMPAIGNS, [snapshot(0, n, account_id="7") for n in "123"])
    return source


def test_cost_anomalies_flag_spike_from_zero_and_drop_to_zero(spark, shop):
    costs_by_ad = {
        "1": {**dict.fromkeys(range(1, 16), 0), 16: 5_000},
        "2": dict.fromkeys(range(1, 16), 100),
        "3": {day: 100 + day % 2 for day in range(1, 17)},
    }
    insights = [
        make_insight(0, "7", str(april_date(day)), ad_id=ad_id, spend=str(cost))
        for ad_id, daily_costs in costs_by_ad.items()
        for day, cost in daily_costs.items()
    ]
    write_raw(shop, raw.INSIGHTS_AD, insights)
    assert rows(delivery.campaign_cost_anomalies(spark, shop)) == {
        ("1", april_date(16), 5_000, 0, 5_000),
        ("2", april_date(16), 0, 100, -10),
    }


def test_segment_trends(spark, shop):
    def make_segment_row(
        day: int, segment: str, spend: int, **extra_columns: str
    ) -> dict:
        metrics = {"spend": str(spend), "clicks": "5", "impressions": "1000"}
        return make_insight(
            0,
            "7",
            str(april_date(day)),
            feed="age",
            segment=segment,
            **metrics,
            **extra_columns,
        )

    young_rows = [
        make_segment_row(1, "young", 10, actions=actions(purchase=3)),
        make_segment_row(9, "young", 20),
    ]
    write_raw(
        shop,
        raw.INSIGHTS_BREAKDOWN_MONTHLY,
        [*young_rows, make_segment_row(1, "old", 10)],
    )
    columns = (
        "segment",
        "month",
        "cost_share",
        "cost_per_click",
        "cpm",
        "cost_per_purchase",
    )
    assert rows(breakdowns.segment_trends(spark, shop), *columns) == {
        ("young", april_date(1), 75, 3, 15, 10),
        ("old", april_date(1), 25, 2, 10, None),
    }


def test_platform_mix_uses_per_table_account_id_rules(spark, shop):
    insights = [
        make_insight(
            0,
            account,
            "2025-4-7",
            feed=feed,
            publisher_platform=platform,
            spend=cost,
            reach="500",
        )
        for feed in ("daily", "weekly")
        for account, platform, cost in (("7", "feed", "1"), ("007", "stories", "3"))
    ]
    write_raw(shop, raw.INSIGHTS_ACCOUNT, insights)
    columns = ("feed", "account_id", "cost_share", "cost_per_mille_reached")
    assert rows(platforms.platform_mix(spark, shop), *columns) == {
        ("daily", "7", 100, 2),
        ("daily", "007", 100, 6),
        ("weekly", "7", 25, 2),
        ("weekly", "7", 75, 6),
    }


def test_creatives_as_of_and_change_log(spark, shop):
    states = (("A", False), ("B", False), ("B", True))
    snapshots = [
        snapshot(run * HOUR, "1", title=title, enable_direct_install=direct_install)
        for run, (title, direct_install) in enumerate(states)
    ]
    write_raw(shop, raw.CREATIVES, [*snapshots, snapshot(2 * HOUR, "2")])
    as_of_df = entities.creatives_as_of(spark, shop, timestamp_at(HOUR))
    assert rows(as_of_df, "creative_id", "title", "effective_to") == {
        ("1", "B", timestamp_at(2 * HOUR))
    }
    assert rows(entities.entity_change_log(spark, shop)) == {
        ("creatives", "1", timestamp_at(HOUR), "title", "A", "B"),
        (
            "creatives",
            "1",
            timestamp_at(2 * HOUR),
            "enable_direct_install",
            "false",
            "true",
        ),
    }


def test_creative_fatigue_counts_weeks_from_first_impression(spark, shop):
    daily_metrics = (
        (1, "0", "0"),
        (3, "30", "500"),
        (9, "10", "500"),
        (10, "10", "1000"),
    )
    insights = [
        make_insight(0, "7", str(april_date(day)), clicks=c, impressions=i)
        for day, c, i in daily_metrics
    ]
    write_raw(shop, raw.INSIGHTS_AD, insights)
    actual = rows(
        creatives.creative_fatigue(spark, shop), "week_live", "ctr", "ctr_retained"
    )
    assert actual == {(1, 4, 100), (2, 1, 25)}


def test_asset_family_performance_groups_creatives_by_shared_image(spark, shop):
    write_raw(
        shop,
        raw.CREATIVES,
        [snapshot(0, n, image_hash=h) for n, h in zip("123", "aab")],
    )
    metrics = {"spend": "10", "action_values": actions(purchase=25)}
    insights = [
        make_insight(0, "7", "2025-04-01", ad_id=ad_id, **metrics) for ad_id in "1239"
    ]
    write_raw(shop, raw.INSIGHTS_AD, insights)
    columns = ("family_id", "family_size", "ad_count", "cost", "roas")
    assert rows(creatives.asset_family_performance(spark, shop), *columns) == {
        ("1", 2, 2, 20, 2.5),
        ("3", 1, 1, 10, 2.5),
        (None, None, 1, 10, 2.5),
    }


def test_account_freshness_and_extract_gaps(spark, shop):
    runs = ({"1": (1, 3), "2": (2,)}, {"2": (4, 6)}, {"1": (9, 10)})
    insights = [
        make_insight(run * HOUR, account, str(april_date(day)))
        for run, days_by_account in enumerate(runs)
        for account, days in days_by_account.items()
        for day in days
    ]
    write_raw(shop, raw.INSIGHTS_AD, insights)
    freshness_df = coverage.account_freshness(spark, shop)
    assert rows(freshness_df, "account_id", "runs_missed", "days_behind") == {
        ("1", 0, 0),
        ("2", 1, 4),
    }
    assert rows(coverage.extract_gaps(spark, shop)) == {
        (1, april_date(4), april_date(8), 5)
    }


def test_budget_pacing_uses_account_time_zone(spark, shop):
    def make_budget(campaign_id: str, start_day: str, **amounts: str) -> dict:
        period = {
            "start_time": f"2025-{start_day}T15:00:00Z",
            "stop_time": "2025-04-10T14:59:59Z",
        }
        return snapshot(
            0, "", campaign_id=campaign_id, account_id="7", **period, **amounts
        )

    settings = snapshot(
        0, "", account_id="7", currency="JPY", timezone_name="Asia/Tokyo"
    )
    write_raw(shop, raw.ACCOUNT_SETTINGS, [settings])
    budgets = [
        make_budget("1", "03-31", daily_budget="10", lifetime_budget="0"),
        make_budget("2", "04-08", daily_budget="10", lifetime_budget="50"),
        make_budget("3", "05-01", daily_budget="10"),
    ]
    write_raw(shop, raw.CAMPAIGN_BUDGETS, budgets)
    insights = [
        make_insight(0, "7", str(april_date(day)), spend="35") for day in (0, 1, 4, 5)
    ]
    write_raw(shop, raw.INSIGHTS_AD, insights)
    pacing_df = money.budget_pacing(
        spark, shop, datetime(2025, 4, 4, 15, tzinfo=timezone.utc)
    )
    assert rows(pacing_df.drop("account_id", "currency", "last_day", "today")) == {
        ("1", april_date(1), 4, 6, 100, 70, 30, 5, 175, 1.75),
        ("2", april_date(9), 0, 2, 50, 0, 50, 25, None, None),
        ("3", date(2025, 5, 2), *[None] * 8),
    }


def test_spend_is_split_between_tenants_when_account_ownership_changes(spark, shop):
    account_snapshots = [
        snapshot(0, "act_7", account_id="7", tenant="alder"),
        snapshot(2 * DAY - 1, "act_8", account_id="7", tenant="birch"),
        snapshot(3 * DAY, "act_8", account_id="8", tenant="birch"),
    ]
    write_raw(shop, raw.ACCOUNTS, account_snapshots)
    write_raw(
        shop, raw.ACCOUNT_SETTINGS, [snapshot(0, "", account_id="7", currency="EUR")]
    )
    insights = [
        make_insight(0, "07", str(april_date(day)), spend=str(day))
        for day in (30, 31, 32, 34)
    ]
    write_raw(shop, raw.INSIGHTS_AD, insights)
    statement_rows = rows(
        money.tenant_spend_statement(spark, shop), "tenant", "currency", "cost"
    )
    assert statement_rows == {
        (None, "EUR", 30),
        ("alder", "EUR", 31),
        ("birch", "EUR", 32 + 34),
    }
    point_in_time_rows = rows(ad_days_as_they_were(spark, shop), "cost", "tenant")
    assert point_in_time_rows == {
        (30, None),
        (31, "alder"),
        (32, "birch"),
        (34, "alder"),
    }
