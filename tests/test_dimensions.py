"""Tests for merging snapshots into dimension and SCD Type 2 history tables."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from adstrata.analytics.entities import entity_versions
from adstrata.jobs import dimensions
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.operators.versions import (
    get_current_versions,
    get_state_as_of,
    build_scd2_from_snapshots,
)
from adstrata.plans.buckets import BUCKETS_SETTING
from adstrata.plans.dimension_load import load_dimension, load_history
from adstrata.plans.dimension_models import (
    AD_HISTORY,
    AD_SET_HISTORY,
    CAMPAIGN_HISTORY,
    CONVERSION_HISTORY,
    CREATIVE_HISTORY,
    DIMENSION_MODELS,
    DimensionModel,
    HistoryModel,
    MergeRule,
    get_current_partitions,
)
from adstrata.plans.dimensions import read_history
from adstrata.plans.hierarchy import Hierarchy
from adstrata.sources.files import Folder
from adstrata.sources.raw import ADS, CUSTOM_CONVERSIONS
from adstrata.sources.tables import TableSpec, Warehouse
from tests import brute_force
from tests.support import (
    HOUR,
    timestamp_at,
    collect_multiset,
    make_raw_df,
    snapshot,
    collect_tuples,
    write_raw,
)

VERSION_COLUMNS = ("id", "name", "effective_from", "effective_to")


def load(
    warehouse: Warehouse, rows: list[dict], model: DimensionModel | HistoryModel
) -> None:
    load_fn = load_history if isinstance(model, HistoryModel) else load_dimension
    load_fn(make_raw_df(warehouse.spark, model.source, rows), model, warehouse)


def test_upsert_overwrites_newer_rows_and_never_deletes(warehouse):
    rows = [snapshot(0, key, name="new", updated_time="2025-04") for key in "12"]
    load(warehouse, rows, CAMPAIGN_HISTORY)
    rows += [snapshot(HOUR, key, updated_time="2025-03") for key in "23"]
    for _ in range(2):
        load(warehouse, rows, CAMPAIGN_HISTORY)
    table = warehouse.table("campaign_history")
    assert dict(collect_tuples(table.read(), "id", "name")) == {
        "1": "new",
        "2": None,
        "3": None,
    }
    assert table.version == 2


def test_failed_merge_does_not_mark_snapshots_as_processed(warehouse, monkeypatch):
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, *args) -> None:
        if folder.path.endswith("/campaign_history"):
            raise OSError("made-up failure")
        original_create_text(folder, *args)

    rows = [snapshot(0, "1"), snapshot(HOUR, "2"), snapshot(-HOUR, "3")]
    load(warehouse, rows[:1], CAMPAIGN_HISTORY)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create_text", failing_create_text)
        load(warehouse, rows, CAMPAIGN_HISTORY)
    load(warehouse, rows, CAMPAIGN_HISTORY)
    assert warehouse.read("campaign_history").count() == 3


@pytest.mark.parametrize("model", DIMENSION_MODELS, ids=lambda model: model.name)
def test_late_snapshot_is_merged_without_reprocessing_others(warehouse, model):
    rows = [snapshot(0, key, name="first", updated_time="2025-04") for key in "12"]
    load(warehouse, rows, model)
    rows.append(snapshot(HOUR, "1", name="second", updated_time="2025-03"))
    load(warehouse, rows, model)
    for _ in range(2):
        load(warehouse, [*rows, snapshot(0, "2", name="a late one")], model)
    table = warehouse.table(model.name)
    assert sorted(collect_tuples(table.read(), "name")) == [
        ("a late one",),
        ("second",),
    ]
    assert table.version == 3


def test_table_is_rebucketed_when_bucket_count_changes(spark, warehouse):
    rows = [snapshot(0, str(key), name="old") for key in range(40)]
    load(warehouse, rows, CAMPAIGN_HISTORY)
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, 3)
    load(
        Warehouse(session, warehouse.path),
        [*rows, snapshot(HOUR, "1")],
        CAMPAIGN_HISTORY,
    )
    table = warehouse.table("campaign_history")
    assert table.partitions == ["0of3", "1of3", "2of3"]
    assert collect_multiset(table.read(), "name") == {("old",): 39, (None,): 1}


def test_snapshots_with_invalid_ids_are_rejected_before_deduplication(warehouse):
    rows = [
        snapshot(0, "007", name="first"),
        snapshot(1, "7", name="second"),
        snapshot(2, "7", name="third", account_id="act_1"),
    ]
    load(warehouse, rows, AD_SET_HISTORY)
    assert collect_tuples(warehouse.read("ad_set_history"), "id", "name") == [
        (7, "second")
    ]
    assert collect_tuples(warehouse.read("adsets_rejects"), "name", "reason") == [
        ("third", "account_id is not an integer")
    ]


def test_load_handles_missing_creative_columns_in_source_and_target(spark, warehouse):
    def make_ads_df(ad_id: str):
        return make_raw_df(spark, ADS, [snapshot(0, ad_id, creative='{"id":"5"}')])

    legacy_df = AD_HISTORY.rows(make_ads_df("1")).drop("creative_id")
    warehouse.open(TableSpec("ad_history", legacy_df.schema)).replace(legacy_df)
    load_dimension(make_ads_df("2").drop("creative"), AD_HISTORY, warehouse)
    assert dict(collect_tuples(warehouse.read("ad_history"), "id", "creative_id")) == {
        1: None,
        2: None,
    }


def test_hierarchy_reads_legacy_rows_without_snapshot_column(spark, warehouse):
    ads_df = make_raw_df(
        spark, ADS, [snapshot(0, "1", name="Spring", creative='{"id":"5"}')]
    )
    legacy_df = AD_HISTORY.rows(ads_df).drop("snapshot")
    warehouse.open(TableSpec("ad_history", legacy_df.schema)).replace(legacy_df)
    actual = collect_tuples(
        Hierarchy(spark, warehouse.path).ads, "ad_id", "ad_name", "creative_id"
    )
    assert actual == [("1", "Spring", "5")]


def test_missing_source_creates_no_table(spark, source, warehouse):
    for job in (dimensions.ad_history, dimensions.creative_history):
        assert job(spark, source, warehouse.path).count() == 0
    assert warehouse.names() == []


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (MergeRule.OPEN_ON_CHANGE, [("A", 0, 2), ("B", 2, None)]),
        (MergeRule.CLOSE_ALWAYS, [("A", 0, 1), ("B", 2, 3)]),
        (MergeRule.CLOSE_ON_CHANGE, [("A", 0, 2), ("B", 3, None)]),
    ],
)
def test_merge_rules_produce_expected_versions(warehouse, rule, expected):
    model = CONVERSION_HISTORY.under(rule)
    load(
        warehouse,
        [snapshot(run * HOUR, "1", name=name) for run, name in enumerate("AABB")],
        model,
    )
    assert sorted(collect_tuples(warehouse.read(model.name), *VERSION_COLUMNS)) == [
        ("1", name, timestamp_at(start * HOUR), end and timestamp_at(end * HOUR))
        for name, start, end in expected
    ]


@pytest.mark.parametrize("rule", MergeRule)
def test_incremental_load_with_late_data_matches_sequential_merge(warehouse, rule):
    rng = Random(11)
    model = CONVERSION_HISTORY.under(rule)
    rows = [
        snapshot(
            run * HOUR + rng.randrange(3),
            str(rng.randrange(40)),
            name=rng.choice(("A", "B", None)),
            tenant=rng.choice("xy"),
        )
        for run in range(10)
        for _ in range(40)
    ]
    for source_rows in (rows[:120], rows[:220], rows[:250] + rows[300:], rows, rows):
        load(warehouse, source_rows, model)
        expected = brute_force.merge_runs(brute_force.split_runs(source_rows), model)
        assert collect_multiset(
            warehouse.read(model.name), *VERSION_COLUMNS
        ) == Counter(expected)
    assert warehouse.table(model.name).version == 4


def test_load_does_not_rewrite_closed_versions(warehouse):
    rows = [snapshot(run * HOUR, "1", name=name) for run, name in enumerate("ABC")]
    load(warehouse, rows[:2], CREATIVE_HISTORY)
    (closed_folder,) = warehouse.table("creative_history").folders(
        ["closed-2025-04-28"]
    )
    load(warehouse, rows, CREATIVE_HISTORY)
    assert closed_folder in warehouse.table("creative_history").folders()


@pytest.mark.parametrize("rule", [MergeRule.OPEN_ON_CHANGE, MergeRule.CLOSE_ALWAYS])
@pytest.mark.parametrize("fetched", [2 * HOUR, HOUR + 1], ids=["new", "late"])
def test_history_load_rewrites_only_affected_buckets(warehouse, rule, fetched):
    model = CONVERSION_HISTORY.under(rule)
    rows = [snapshot(0, str(key), name="A") for key in range(60)] + [
        snapshot(HOUR, "7", name="B")
    ]
    load(warehouse, rows, model)
    table = warehouse.table(model.name)
    folders_before = set(table.folders(get_current_partitions(table)))
    rows.append(snapshot(fetched, "7", name="C"))
    load(warehouse, rows, model)
    assert (
        len(folders_before) == 8
        and len(folders_before - set(warehouse.table(model.name).folders())) == 1
    )
    expected = brute_force.merge_runs(brute_force.split_runs(rows), model)
    assert collect_multiset(warehouse.read(model.name), *VERSION_COLUMNS) == Counter(
        expected
    )


def test_history_supports_current_as_of_and_per_entity_queries(spark, source):
    rows = [snapshot(run * HOUR, "1", name=name) for run, name in enumerate("ABA")]
    write_raw(source, CUSTOM_CONVERSIONS, [*rows, snapshot(2 * HOUR, "2", name="C")])
    history_df = read_history(spark, source, CONVERSION_HISTORY)
    assert sorted(collect_tuples(get_current_versions(history_df), "name")) == [
        ("A",),
        ("C",),
    ]
    assert collect_tuples(get_state_as_of(history_df, timestamp_at(HOUR)), "name") == [
        ("B",)
    ]
    assert collect_tuples(
        entity_versions(spark, source, "customconversions", "1"), "effective_from"
    ) == [(timestamp_at(run * HOUR),) for run in (2, 1, 0)]


def test_scd2_from_snapshot_bursts_matches_brute_force(spark):
    rng = Random(13)
    rows = [
        snapshot(half_seconds / 2, key, name=rng.choice(names))
        for key, names in (
            ("1", "AB"),
            ("2", "AAAAAAAAB"),
            ("3", "A"),
            ("4", ("A", "B", None)),
        )
        for half_seconds in rng.sample(range(2_000), 250)
    ]
    snapshots_df = make_raw_df(spark, CUSTOM_CONVERSIONS, rows)
    actual_df = build_scd2_from_snapshots(
        snapshots_df.withColumnRenamed(EXTRACTED_AT, "effective_from"), ["name"]
    )
    runs = brute_force.split_runs(rows, gap=timedelta.resolution)
    assert collect_multiset(actual_df, *VERSION_COLUMNS) == Counter(
        brute_force.merge_runs(runs, CONVERSION_HISTORY)
    )
