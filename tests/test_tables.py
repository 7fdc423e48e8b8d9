"""Tests for warehouse tables, raw sources and the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.operators.schema import build_schema
from adstrata.session import build_session, get_shared_folder
from adstrata.sources.raw import (
    ACCOUNTS,
    INSIGHTS_AD,
    INSIGHTS_BREAKDOWN,
    INSIGHTS_CAMPAIGN,
)
from adstrata.sources.reading import find_raw
from adstrata.sources.tables import (
    ConcurrentLoadError,
    Partitioning,
    TableSpec,
    Warehouse,
)
from adstrata.sources.views import publish_views
from tests.support import collect_multiset, make_insight, make_raw_df, collect_tuples

SPEC = TableSpec(
    "things",
    build_schema(("id", "kind"), {}, required=["id"]),
    Partitioning("part", lambda _: F.col("kind")),
)


def things(spark, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), "id string, kind string")


def test_partition_overwrite_replaces_or_clears_only_listed_partitions(
    spark, warehouse
):
    table = warehouse.open(SPEC)
    table.replace(things(spark, ("1", "a"), ("2", "b"), ("3", "c")), step=1)
    unchanged_paths = table.folders(["a"])
    table.replace(things(spark, ("4", "b")), ["b", "c"], step=2)

    reopened_table = warehouse.table("things")
    assert sorted(collect_tuples(reopened_table.read())) == [("1", "a"), ("4", "b")]
    assert reopened_table.folders(["a"]) == unchanged_paths
    assert reopened_table.progress == {"step": 2}
    assert sorted(Path(folder).name for folder in reopened_table.unused_folders()) == [
        "part=b",
        "part=c",
    ]


def test_null_in_required_column_fails_load_atomically(spark, warehouse):
    warehouse.open(SPEC).replace(things(spark, ("1", "a")), step=1)
    with pytest.raises(Exception, match="Required column id is null"):
        warehouse.open(SPEC).replace(things(spark, ("2", "a"), (None, "a")), step=2)
    assert collect_tuples(warehouse.read("things")) == [("1", "a")]
    assert warehouse.table("things").progress == {"step": 1}


def test_reads_are_snapshot_isolated(spark, warehouse):
    warehouse.open(SPEC).replace(things(spark, ("1", "a")))
    snapshot_df = warehouse.read("things")
    warehouse.open(SPEC).replace(things(spark, ("2", "a")))
    assert collect_tuples(snapshot_df) == [("1", "a")]


def test_rejects_second_concurrent_commit(warehouse):
    first_writer = warehouse.open(SPEC)
    second_writer = warehouse.open(SPEC)
    first_writer.record(by="one")
    with pytest.raises(ConcurrentLoadError):
        second_writer.record(by="other")
    assert warehouse.open(SPEC).progress == {"by": "one"}


def test_finds_latest_version_across_many_commits(warehouse):
    assert warehouse.names() == []
    for step in range(1, 19):
        warehouse.open(SPEC).record(step=step)
        assert warehouse.table("things").version == step
    assert warehouse.names() == ["things"]


def test_view_is_pinned_to_table_version_at_publish_time(spark, warehouse):
    table = warehouse.open(SPEC)
    table.create()
    publish_views(warehouse, "shown")
    table.append(things(spark, ("1", "a"), ("2", "b")))
    assert collect_tuples(spark.table("shown.things"), "id", "kind") == []

    table.replace(things(spark, ("3", "b")), ["b"])
    publish_views(warehouse, "shown")
    assert sorted(collect_tuples(spark.newSession().table("shown.things"))) == [
        ("1", "a"),
        ("3", "b"),
    ]


def test_reads_files_with_different_schemas_as_one_source(spark, source):
    raw_df = make_raw_df(
        spark, INSIGHTS_AD, [make_insight(0, "1", "2025-04-01", conversions="[]")]
    )
    raw_df.drop("conversions", "conversion_values").write.parquet(
        f"{source}/insights_ad"
    )
    raw_df.drop("conversion_values").write.mode("append").parquet(
        f"{source}/insights_ad"
    )
    actual_df = find_raw(spark, source, INSIGHTS_AD)
    assert collect_multiset(actual_df, "conversions", "conversion_values") == {
        (None, None): 1,
        ("[]", None): 1,
    }
    assert find_raw(spark, source, INSIGHTS_CAMPAIGN) is None


def test_unions_per_feed_tables(spark, source):
    rows = [
        make_insight(0, "1", "2025-04-01", feed=feed, segment="a")
        for feed in ("age", "device")
    ]
    all_feeds_df = make_raw_df(spark, INSIGHTS_BREAKDOWN, rows)
    for feed, column in (("age", "age"), ("device", "device_platform")):
        feed_df = (
            all_feeds_df.where(F.col("feed") == feed)
            .drop("feed")
            .withColumnRenamed("segment", column)
        )
        feed_df.write.parquet(f"{source}/adsinsights_{feed}_report")
    assert collect_multiset(
        find_raw(spark, source, INSIGHTS_BREAKDOWN)
    ) == collect_multiset(all_feeds_df)


def test_reads_catalog_table_with_declared_schema(spark):
    spark.sql("CREATE DATABASE landed")
    spark.sql(
        "CREATE TABLE landed.adaccounts USING parquet AS SELECT 'act_7' id, 7 account_id"
    )
    accounts_df = find_raw(spark, "catalog:landed", ACCOUNTS)
    assert collect_tuples(accounts_df) == [("act_7", "7", None, None, None, None)]
    assert find_raw(spark, "catalog:landed", INSIGHTS_AD) is None


def test_temporary_warehouse_is_under_checkpoint_dir(spark):
    assert Warehouse(spark).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_existing_session_config_overrides_recommended_settings(spark):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    assert build_session().conf.get("spark.sql.session.timeZone") == time_zone != "UTC"


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
