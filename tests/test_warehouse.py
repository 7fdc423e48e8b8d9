"""Tests for the scheduled warehouse refresh and the jobs that read from the warehouse."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from adstrata import plain_sql
from adstrata.analytics import creatives, entities
from adstrata.cli import RUNNABLE_JOBS
from adstrata.defaults import NOW
from adstrata.jobs import reports
from adstrata.jobs.facts import breakdown_report_actions
from adstrata.jobs.feeds import feed_tables_refresh
from adstrata.jobs.tenants import (
    tenant_action_delivery,
    tenant_extracts,
    get_tenant_warehouse,
)
from adstrata.jobs.warehouse import (
    STANDARD_REPORTS,
    refresh_entities,
    refresh_facts,
    warehouse_refresh,
)
from adstrata.plans import newest
from adstrata.plans.dimension_models import ENTITY_MODELS
from adstrata.plans.fact_models import AD_REPORT, FACT_MODELS
from adstrata.plans.hierarchy import Hierarchy
from adstrata.sources import raw
from adstrata.sources.raw import (
    INSIGHTS_AD,
    INSIGHTS_BREAKDOWN,
    INSIGHTS_CAMPAIGN,
    get_segment_column,
)
from adstrata.sources.reading import MissingTableError
from adstrata.sources.tables import Warehouse
from tests.support import (
    HOUR,
    actions,
    assert_same_rows,
    collect_multiset,
    make_insight,
    run_sql,
    snapshot,
    collect_tuples,
    write_raw,
)

STATEMENTS = plain_sql.load_statements()
READ_ONLY_JOBS = {
    job.__name__: job
    for job in (
        *(
            job
            for job in RUNNABLE_JOBS
            if "target" not in inspect.signature(job).parameters
        ),
        reports.user_defined_report,
        reports.ad_performance_report,
        reports.campaign_performance_report,
        reports.taxonomy_report,
        reports.filtered_ad_report,
        tenant_extracts,
        tenant_action_delivery,
    )
}
READ_ONLY_JOBS["entity_versions"] = partial(
    entities.entity_versions, entity="ads", entity_id="1"
)

# Jobs that need data the warehouse does not store, mapped to the raw table their error must name.
REQUIRED_RAW_TABLES = {
    **dict.fromkeys(("spend_by_historic_status", "hierarchy_as_of"), "ads"),
    "tenant_spend_statement": "adaccounts",
    **dict.fromkeys(
        ("extraction_runs", "account_freshness", "extract_gaps"), "insights_ad"
    ),
    **dict.fromkeys(("restatement_audit", "late_correction_profile"), "insights_ad"),
    "deduplicated_ad_report": "insights_ad",
}


@pytest.fixture(scope="module")
def loaded(spark, odd_source) -> Warehouse:
    warehouse = Warehouse(spark)
    warehouse_refresh(
        spark, odd_source, warehouse.path, catch_up=True, keep_versions=True
    )
    return warehouse


@pytest.fixture(scope="module")
def answers(request, spark, loaded) -> Iterator[dict[str, Future]]:
    """Run the read-only jobs of all selected tests concurrently and yield futures by job name."""
    dependent_tests = (
        test for test in request.session.items if "answers" in test.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in dependent_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        n: pool.submit(lambda n=n: READ_ONLY_JOBS[n](spark, loaded.path).toArrow())
        for n in job_names
    }
    pool.shutdown(cancel_futures=True)


def test_tables_match_declared_schemas(spark, loaded):
    for model in (*FACT_MODELS.values(), *ENTITY_MODELS.values()):
        parquet_df = spark.read.parquet(loaded.table(model.name).folders()[0])
        assert parquet_df.schema == model.table.schema.toNullable()
        parquet_schema = pq.read_schema(urlparse(parquet_df.inputFiles()[0]).path)
        required_columns = {
            field.name for field in model.table.schema if not field.nullable
        }
        assert required_columns <= {
            field.name for field in parquet_schema if not field.nullable
        }


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_job_on_warehouse_matches_raw_source_or_reports_missing_table(
    spark, odd_source, answers, name
):
    if name in REQUIRED_RAW_TABLES:
        with pytest.raises(
            MissingTableError, match=f"has no table {REQUIRED_RAW_TABLES[name]}"
        ):
            answers[name].result()
    elif name in STATEMENTS:
        assert_same_rows(answers[name].result(), run_sql(STATEMENTS[name], odd_source))
    else:
        # Model fits converge only to within a tolerance, so results depend on summation order.
        tolerance = 0.01 if name.endswith("_model") else 1e-9
        expected = READ_ONLY_JOBS[name](spark, odd_source).toArrow()
        assert_same_rows(answers[name].result(), expected, tolerance)


def test_link_only_changes_and_rejected_snapshots_propagate_to_analytics(
    spark, source, warehouse, monkeypatch
):
    def make_creative_snapshot(run: int) -> dict:
        urls = f'[{{"website_url":"x?utm_campaign={run}"}}]'
        return snapshot(run * HOUR, "1", asset_feed_spec_link_urls=urls)

    monkeypatch.setattr(newest, "LOADS_PER_REWRITE", 2)
    for runs in ((0,), (0, 2), (0, 1, 2)):
        write_raw(source, raw.CREATIVES, map(make_creative_snapshot, runs))
        ads = [
            snapshot(n * HOUR, "1", name=str(n), account_id="act_" * n + "7")
            for n in runs
        ]
        write_raw(source, raw.ADS, ads)
        refresh_entities(
            source, [raw.CREATIVES, raw.ADS], warehouse, keep_versions=False
        )
        expected = [(str(max(runs)),)]
        assert (
            collect_tuples(
                creatives.creative_utm(spark, warehouse.path), "utm_campaign"
            )
            == expected
        )
        assert (
            collect_tuples(Hierarchy(spark, warehouse.path).ads, "ad_name") == expected
        )
    assert (
        warehouse.read("ads_newest").count()
        == warehouse.read("creative_history").count()
        == 1
    )
    with pytest.raises(Exception, match="has no table adimages"):
        creatives.creative_images(spark, warehouse.path).collect()
    with pytest.raises(MissingTableError, match="ads or ad_versions"):
        entities.ad_version_changes(spark, warehouse.path)


def test_later_refreshes_update_existing_version_history(source, warehouse):
    for run_count, keep_versions in ((1, True), (2, False)):
        write_raw(
            source,
            raw.ADS,
            [snapshot(n * HOUR, "1", name=str(n)) for n in range(run_count)],
        )
        refresh_entities(source, [raw.ADS], warehouse, keep_versions)
    assert dict(
        collect_tuples(warehouse.read("ad_versions"), "name", "is_current")
    ) == {"0": 0, "1": 1}


@pytest.mark.parametrize(
    ("report", "facts"),
    [
        ("ad_performance_report", "ad_report"),
        ("campaign_performance_report", "monthly_campaign_report"),
    ],
)
def test_report_cost_reconciles_with_fact_spend(loaded, report, facts):
    (cost,) = loaded.read(report).groupBy().sum("cost").first()
    (spend,) = loaded.read(facts).groupBy().sum("spend").first()
    assert cost == pytest.approx(spend)


def test_repeated_refresh_only_republishes_configured_reports(
    spark, loaded, odd_source
):
    def get_table_versions() -> set[tuple[str, int]]:
        return {(name, loaded.table(name).version) for name in loaded.names()}

    versions_before = get_table_versions()
    warehouse_refresh(spark, odd_source, loaded.path)
    assert get_table_versions() - versions_before == {
        (name, 2) for name in STANDARD_REPORTS
    }


def test_creates_tables_only_for_existing_feeds_even_if_empty(spark, source, warehouse):
    write_raw(source, raw.RawTable("by_country", ("ad_id", "country"), required=()), [])
    feed_tables = {
        "insights_breakdown_monthly/country": "by_country",
        "insights_breakdown/age": "absent",
    }
    manifest_df = feed_tables_refresh(
        spark, source, warehouse.path, feed_tables=feed_tables
    )
    assert collect_multiset(manifest_df, "source", "row_count") == {
        ("by_country", 0): 2
    }
    assert warehouse.names() == [
        "monthly_country_report",
        "monthly_country_report_actions",
    ]


def test_skips_missing_sources(spark, source, warehouse):
    report_warehouse = Warehouse(spark)
    assert (
        warehouse_refresh(spark, source, warehouse.path, report_warehouse.path).count()
        == 0
    )
    assert warehouse.names() == report_warehouse.names() == []

    write_raw(
        source,
        INSIGHTS_CAMPAIGN,
        [make_insight(0, "1", "2025-04-01", actions=actions(lead=1))],
    )
    manifest_df = warehouse_refresh(
        spark, source, warehouse.path, report_warehouse.path
    )
    expected_counts = {"base": 1, "actions": 1, "action_values": 0}
    assert dict(collect_tuples(manifest_df, "model", "row_count")) == expected_counts
    assert report_warehouse.names() == ["campaign_performance_report"]


def test_catch_up_backfills_skipped_runs(source, warehouse):
    extracts = ((0, "1"), (0, "2"), (HOUR, "2"), (HOUR, None))
    write_raw(
        source,
        INSIGHTS_AD,
        [make_insight(offset, account, "2025-04-01") for offset, account in extracts],
    )
    for catch_up, expected in ((False, {2: 2, None: 2}), (True, {1: 1, 2: 2, None: 2})):
        refresh_facts(source, [AD_REPORT], warehouse, NOW, catch_up)
        actual = collect_multiset(warehouse.read("ad_report"), "account_id", "run_id")
        assert actual == dict.fromkeys(expected.items(), 1)


def test_tenant_extracts_stay_isolated_across_repeated_deliveries(
    spark, source, tmp_path
):
    target = str(tmp_path / "out")
    allowed_tenants = ["alder", "007", "cedar"]
    for tenants in (
        ("alder", "cedar"),
        ("alder", "alder", "ALDER", " alder", "007", "oak", None),
    ):
        rows = [
            make_insight(0, "1", "2025-04-01", feed="age", tenant=t, segment=t)
            for t in tenants
        ]
        write_raw(source, INSIGHTS_BREAKDOWN, rows)
        tenant_extracts(spark, source, target, allowed_tenants)
    tenant_dfs = [
        get_tenant_warehouse(spark, target, t).read("breakdown_reports")
        for t in allowed_tenants
    ]
    assert [collect_tuples(df, "segment") for df in tenant_dfs] == [
        [("alder",)] * 2,
        [("007",)],
        [],
    ]
    assert len(list((tmp_path / "out").iterdir())) == 3
