"""Tests for configured reports and the incremental report."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from adstrata.defaults import NOW
from adstrata.jobs.facts import ad_report
from adstrata.jobs.reports import incremental_ad_report
from adstrata.plans.fact_models import AD_REPORT
from adstrata.reports.config import ReportConfig, ReportConfigError
from adstrata.reports.publish import build_report, publish_report
from adstrata.sources.raw import (
    ACCOUNTS,
    ADS,
    AD_SETS,
    CAMPAIGNS,
    INSIGHTS_AD,
    INSIGHTS_CAMPAIGN,
)
from tests.support import (
    HOUR,
    actions,
    timestamp_at,
    collect_multiset,
    make_insight,
    snapshot,
    collect_tuples,
    write_raw,
)

DAY = "2025-04-01"


def field(
    name: str, data_type: str = "string", expression: str | None = None, **flags
) -> dict:
    flags = flags or {"default": True}
    return {"name": name, "type": data_type, "expression": expression or name, **flags}


def config(**settings) -> ReportConfig:
    fields = {
        "dimensions": [field("ad_id")],
        "metrics": [field("cost", "double", "sum(cost)")],
    }
    return ReportConfig.from_dict(
        {"name": "report", "subject": "ad", **fields, **settings}
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write raw tables with insights for four ads and return their directory.

    Ads 1 and 2 have a complete hierarchy, ad 3 has no name or ad set, and ad 4 is missing
    from the ads table.
    """
    source_dir = tmp_path_factory.mktemp("shop")
    action_columns = {
        "actions": actions(purchase=2, lead=1),
        "action_values": actions(purchase=30),
    }
    for table in (INSIGHTS_AD, INSIGHTS_CAMPAIGN):
        write_raw(
            source_dir,
            table,
            [
                make_insight(0, "7", DAY, ad_id=n, spend=n, **action_columns)
                for n in "1234"
            ],
        )
    ads = (("1", "Spring", "5"), ("2", "A test", "5"), ("3", None, None))
    write_raw(
        source_dir,
        ADS,
        [
            snapshot(0, ad_id, name=name, adset_id=ad_set_id)
            for ad_id, name, ad_set_id in ads
        ],
    )
    write_raw(
        source_dir, AD_SETS, [snapshot(0, "5", name="Broad.Feed", campaign_id="1")]
    )
    write_raw(
        source_dir, CAMPAIGNS, [snapshot(0, "1", name="North / Sales", account_id="7")]
    )
    write_raw(source_dir, ACCOUNTS, [snapshot(0, "act_7", name="Shop", account_id="7")])
    return str(source_dir)


@pytest.fixture
def build(spark, shop):
    return lambda **settings: build_report(spark, shop, config(**settings), NOW)


def test_fields_are_deduplicated_with_defaults_before_active():
    dimensions = [
        field("a", active=True),
        field("b", default=True, active=True),
        field("c", active=False),
        field("d", default=True),
        field("d", active=True),
    ]
    assert [f.name for f in config(dimensions=dimensions).fields] == [
        "b",
        "d",
        "a",
        "cost",
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"name": "../elsewhere"},
        {"subject": "account"},
        {"timezone": "Mars/Olympus"},
        {"account_ids": "7"},
        {"campaign_delimiter": ""},
        {"dimensions": [field("Cost")]},
        {"dimensions": [], "metrics": []},
        {"dimensions": [{"name": "ad_id"}]},
        {"colour": "red"},
    ],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ReportConfigError):
        config(**settings)


def test_publish_overwrites_report_and_sets_column_comments(shop, warehouse):
    publish_report(shop, config(), warehouse, NOW)
    publish_report(shop, config(dimensions=[]), warehouse, NOW)
    parquet_df = warehouse.spark.read.parquet(*warehouse.table("report").folders())
    for stored_df in (warehouse.read("report"), parquet_df):
        assert collect_tuples(stored_df) == [(10.0,)]
        assert stored_df.schema["cost"].metadata == {
            "comment": "[db_field_name = cost]"
        }


def test_failed_publish_preserves_existing_report(shop, warehouse):
    original_rows = collect_multiset(publish_report(shop, config(), warehouse, NOW))
    for settings in (
        {"dimensions": [field("no_such_field")]},
        {"dimensions": [field("ad_id", "no_such_type")]},
        {"dimensions": [field("ad_id", expression="(")]},
        {"metrics": [field("cost", "double")]},
    ):
        with pytest.raises(ReportConfigError):
            publish_report(shop, config(**settings), warehouse, NOW)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        publish_report(
            shop, config(dimensions=[field("ad_name", "int")]), warehouse, NOW
        )
    assert collect_multiset(warehouse.read("report")) == original_rows


def test_report_fails_on_fact_table_name_conflict_or_missing_fact_table(
    spark, shop, warehouse
):
    ad_report(spark, shop, warehouse.path)
    with pytest.raises(ReportConfigError, match="another kind"):
        publish_report(shop, config(name="ad_report"), warehouse, NOW)
    with pytest.raises(FileNotFoundError, match="ad_report_actions"):
        build_report(
            spark, warehouse.path, ReportConfig.bundled("taxonomy_report"), NOW
        )
    assert warehouse.table("ad_report").schema == AD_REPORT.table.schema


def test_inactive_report_is_empty_with_full_schema(shop, warehouse):
    active_df = publish_report(shop, config(), warehouse, NOW)
    inactive_df = publish_report(shop, config(active=False), warehouse, NOW)
    assert inactive_df.schema == active_df.schema
    assert warehouse.read("report").count() == 0


@pytest.mark.parametrize("subject", ["ad", "campaign"])
@pytest.mark.parametrize(
    ("off", "on", "total"),
    [("actions", "action_values", 120), ("action_values", "actions", 8)],
)
def test_either_pivot_can_be_disabled(build, subject, off, on, total):
    def build_orders_report(pivot: str):
        return build(
            subject=subject,
            conversions=[{"event_name": "purchase", "output_name": "orders"}],
            dimensions=[field(f"has_{off}", "BOOL"), field(f"has_{on}", "BOOL")],
            metrics=[field("total", "INT64", f"sum({pivot}_orders)")],
            **{off: False},
        )

    assert collect_tuples(build_orders_report(on)) == [(False, True, total)]
    with pytest.raises(ReportConfigError):
        build_orders_report(off)


@pytest.mark.parametrize(
    ("settings", "ads"),
    [
        ({"account_ids": []}, "1234"),
        ({"account_ids": [7, "8"]}, "12"),
        ({"regexp_filters": [{"dimension": "ad_name", "expression": "te?st"}]}, "2"),
        (
            {
                "regexp_filters": [
                    {"dimension": "ad_name", "expression": "est", "result": False}
                ]
            },
            "1",
        ),
    ],
)
def test_filters_exclude_null_values(build, settings, ads):
    assert sorted(collect_tuples(build(metrics=[], **settings))) == [
        (ad_id,) for ad_id in ads
    ]


def test_applies_delimiters_and_time_zone(build):
    report_df = build(
        dimensions=[field("campaign_pos_2"), field("ad_set_pos_2")],
        metrics=[field("synced", "DATETIME", "max(last_synced_at)")],
        campaign_delimiter="/",
        ad_set_delimiter=".",
        timezone="Asia/Tokyo",
        account_ids=[7],
    )
    assert collect_tuples(report_df) == [("Sales", "Feed", datetime(2025, 6, 6, 15))]


def test_incremental_report_appends_only_new_dates(spark, source, warehouse):
    def run_report() -> list[tuple]:
        report_df = incremental_ad_report(
            spark,
            source,
            warehouse.path,
            timestamp_at(2 * HOUR),
            cutoff=timestamp_at(HOUR),
        )
        return sorted(collect_tuples(report_df, "date", "cost", "last_synced_at"))

    assert run_report() == []
    assert warehouse.names() == []

    extracts = ((0, DAY, "1"), (HOUR, DAY, "5"), (HOUR, "2025-04-02", "2"))
    write_raw(
        source,
        INSIGHTS_AD,
        [make_insight(offset, "7", day, spend=cost) for offset, day, cost in extracts],
    )
    expected = [
        (date(2025, 4, 1), 1.0, timestamp_at(HOUR)),
        (date(2025, 4, 2), 2.0, timestamp_at(2 * HOUR)),
    ]
    assert run_report() == expected
    assert run_report() == expected
    assert warehouse.table("incremental_ad_report").version == 2
