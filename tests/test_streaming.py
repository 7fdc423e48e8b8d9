"""Tests that streaming output is independent of batching, arrival order and crash recovery."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from adstrata.operators.runs import EXTRACTED_AT
from adstrata.plans.dimension_models import AD_HISTORY, CONVERSION_HISTORY
from adstrata.plans.fact_models import AD_REPORT, get_models_for_source
from adstrata.sources.files import Folder
from adstrata.sources.raw import (
    ACCOUNT_SETTINGS,
    ADS,
    INSIGHTS_ACCOUNT,
    INSIGHTS_AD,
    INSIGHT_TABLES,
    RawTable,
)
from adstrata.sources.reading import find_raw
from adstrata.streaming.dimensions import (
    stream_dimension,
    stream_history,
    stream_settings,
)
from adstrata.streaming.facts import stream_facts
from adstrata.streaming.ingest import ingest_json_lines
from adstrata.streaming.landing import Landing
from adstrata.streaming.runs import read_detected_runs, stream_runs
from tests import brute_force
from tests.odd_tables import generate_insights
from tests.support import (
    HOUR,
    actions,
    collect_multiset,
    make_insight,
    make_raw_df,
    snapshot,
    collect_tuples,
    write_raw,
)


@pytest.fixture
def landing(tmp_path) -> Landing:
    return Landing(str(tmp_path / "landing"), batch_files=1)


@pytest.fixture
def crash(monkeypatch) -> Callable:
    """Return a helper that runs a stream and fails it just before it commits to a given table."""

    def run_until_crash(start_stream: Callable, table_name: str) -> None:
        original_create_text = Folder.create_text

        def failing_create_text(folder: Folder, *args) -> None:
            if folder.path.endswith(f"/{table_name}"):
                raise OSError("made-up failure")
            original_create_text(folder, *args)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create_text", failing_create_text)
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                start_stream().awaitTermination()

    return run_until_crash


@pytest.fixture
def deliver(landing, crash) -> Callable:
    """Return a helper that streams rows as three files.

    The last two files are loaded after a restart, with a crash injected during the load.
    """

    def stream_with_recovery(
        table: RawTable, rows: list[dict], start_stream: Callable, crash_table: str
    ) -> None:
        chunk_size = len(rows) // 3
        write_raw(landing.folder, table, rows[:chunk_size], "first")
        start_stream().awaitTermination()
        write_raw(landing.folder, table, rows[chunk_size:-chunk_size], "second")
        write_raw(landing.folder, table, rows[-chunk_size:], "third")
        crash(start_stream, crash_table)
        start_stream().awaitTermination()
        assert len(list(Path(landing.folder).iterdir())) == 3

    return stream_with_recovery


def test_late_row_merging_two_runs_restores_superseded_rows(landing, warehouse):
    row_counts = []
    for offset in (0, 200, 100):
        write_raw(
            landing.folder,
            INSIGHTS_AD,
            [make_insight(offset, "1", "2025-04-01")],
            str(offset),
        )
        stream_facts(landing, [AD_REPORT], warehouse).awaitTermination()
        row_counts.append(warehouse.read("ad_report").count())
    assert row_counts == [1, 1, 3]


def test_stream_runs_matches_brute_force(landing, warehouse, deliver):
    offsets = Random(23).choices(range(20_000), k=300)
    rows = [make_insight(offset, "1", "n/a") for offset in offsets]
    start_stream = partial(stream_runs, landing, INSIGHTS_AD, warehouse)
    deliver(INSIGHTS_AD, rows, start_stream, "insights_ad_landed_runs")
    actual = collect_tuples(
        read_detected_runs(INSIGHTS_AD, warehouse),
        "started_at",
        "ended_at",
        "bad_dates",
    )
    assert sorted(actual) == [
        (run[0][EXTRACTED_AT], run[-1][EXTRACTED_AT], len(run))
        for run in brute_force.split_runs(rows)
    ]


def test_late_snapshot_does_not_overwrite_newer_record(landing, warehouse, deliver):
    rows = [
        snapshot(0, "1", name="newest", updated_time="2025-04"),
        snapshot(0, "2", name="tied, but lesser"),
        snapshot(HOUR, "01", name="stale", updated_time="2025-03"),
        snapshot(HOUR, "x", name="rejected"),
        snapshot(0, "2", name="tied, but the greater row"),
        snapshot(0, "2", name="tied, but lesser"),
    ]
    deliver(
        ADS,
        rows,
        partial(stream_dimension, landing, AD_HISTORY, warehouse),
        "ad_history",
    )
    actual = sorted(collect_tuples(warehouse.read("ad_history"), "id", "name"))
    assert actual == [(1, "newest"), (2, "tied, but the greater row")]
    assert collect_tuples(warehouse.read("ads_rejects"), "name") == [("rejected",)]


@pytest.mark.parametrize("in_order", [True, False])
def test_stream_history_matches_brute_force(landing, warehouse, deliver, in_order):
    rng, model = Random(29), CONVERSION_HISTORY
    rows = [
        snapshot(
            rng.randrange(40) * 9 * HOUR, rng.choice("12345"), name=rng.choice("AAB")
        )
        for _ in range(150)
    ]
    if in_order:
        rows.sort(key=lambda row: row[EXTRACTED_AT])
    deliver(
        model.source,
        rows,
        partial(stream_history, landing, model, warehouse),
        model.name,
    )
    actual = collect_multiset(
        warehouse.read(model.name), "id", "name", "effective_from", "effective_to"
    )
    timestamp_groups = brute_force.split_runs(rows, gap=timedelta.resolution)
    assert actual == Counter(brute_force.merge_runs(timestamp_groups, model))


@pytest.mark.parametrize(
    ("stream", "model"),
    [(stream_dimension, AD_HISTORY), (stream_history, CONVERSION_HISTORY)],
)
def test_late_snapshot_for_one_id_rewrites_one_partition(
    landing, warehouse, stream, model
):
    def load_and_list_partitions(file_name: str, rows: list[dict]) -> set[str]:
        write_raw(landing.folder, model.source, rows, file_name)
        stream(landing, model, warehouse).awaitTermination()
        return set(warehouse.table(model.name).folders())

    states = ((0, "A"), (1, "B"), (900, "B"))
    rows = [
        snapshot(hour * HOUR, str(n), name=name)
        for hour, name in states
        for n in range(40)
    ]
    paths_before = load_and_list_partitions("first", rows)
    paths_after = load_and_list_partitions(
        "late", [snapshot(800 * HOUR, "7", name="C")]
    )
    assert len(paths_before) >= 8 and len(paths_before - paths_after) == 1


def test_shared_stream_applies_per_table_account_id_rules(landing, warehouse):
    columns = {
        "feed": "daily",
        "publisher_platform": "feed",
        "actions": actions(lead=1),
    }
    rows = [
        make_insight(0, account, "2025-04-01", **columns)
        for account in ("act_7", "007")
    ]
    write_raw(landing.folder, INSIGHTS_ACCOUNT, rows)
    stream_facts(
        landing, get_models_for_source(INSIGHTS_ACCOUNT), warehouse
    ).awaitTermination()
    table_name = "daily_publisher_platform_account_report"
    assert sorted(collect_tuples(warehouse.read(table_name), "account_id")) == [
        ("007",),
        ("act_7",),
    ]
    assert collect_tuples(warehouse.read(f"{table_name}_actions"), "account_id") == [
        (7,)
    ]


def test_stream_settings_keeps_latest_record(landing, warehouse):
    rows = [
        snapshot(hour * HOUR, "", account_id="7", currency=str(hour)) for hour in (2, 1)
    ]
    write_raw(landing.folder, ACCOUNT_SETTINGS, rows)
    stream_settings(landing, ACCOUNT_SETTINGS, warehouse).awaitTermination()
    assert collect_tuples(warehouse.read("account_settings_newest"), "currency") == [
        ("2",)
    ]


def test_json_lines_ingestion_is_lossless_and_exactly_once(
    spark, tmp_path, warehouse, crash
):
    rows = generate_insights(Random(31), INSIGHTS_AD, per_run=10)
    lines = [
        json.dumps(
            {name: value for name, value in row.items() if value is not None},
            default=datetime.isoformat,
            ensure_ascii=False,
        )
        for row in rows
    ]
    # Synthetic corrupt input: a truncated line, two concatenated lines, and JSON values that
    # are not valid records.
    corrupt_lines = [lines[0][:-1], lines[0] + lines[1], '{"ad_id":"1"}', "[]"]
    input_dir = tmp_path / "landing" / "2025-05-01"
    input_dir.mkdir(parents=True)
    (input_dir / "rows.json").write_text(
        "\n".join([*corrupt_lines, "", *lines]), encoding="utf-8"
    )

    start_stream = partial(
        ingest_json_lines, Landing(str(input_dir.parent)), INSIGHTS_AD, warehouse
    )
    crash(start_stream, "insights_ad_corrupt_lines")
    for _ in range(2):
        start_stream().awaitTermination()
    ingested_df = find_raw(spark, warehouse.path, INSIGHTS_AD)
    assert collect_multiset(ingested_df) == collect_multiset(
        make_raw_df(spark, INSIGHTS_AD, rows)
    )
    assert collect_multiset(
        warehouse.read("insights_ad_corrupt_lines"), "line"
    ) == Counter(zip(corrupt_lines))
