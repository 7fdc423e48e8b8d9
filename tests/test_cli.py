"""End-to-end CLI tests, from ingesting landing files to querying results."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from adstrata.cli import RUNNABLE_JOBS, build_parser, main
from adstrata.defaults import NOW
from adstrata.sources.raw import ADS, CREATIVES, INSIGHTS_AD, RawTable
from tests.support import HOUR, make_insight, snapshot, collect_tuples, write_raw

pytestmark = pytest.mark.usefixtures("spark")

ROWS = [
    make_insight(0, "1", "2025-04-01", spend="2"),
    make_insight(HOUR, "2", "2025-04-01", spend="3"),
]


def test_every_job_parses_with_only_source_and_required_args():
    required_args = {
        "entity_versions": ["--entity", "ads", "--entity-id", "1"],
        "hierarchy_version_history": ["--target", "out"],
        "image_history_close_always": ["--target", "out"],
        "conversion_history_close_on_change": ["--target", "out"],
        "strict_load_validation": ["--target", "out"],
        "feed_tables_refresh": ["--target", "out", "--feed-tables", "{}"],
        "tenant_action_delivery": ["--target", "out", "--tenants", "alder"],
        "tenant_extracts": ["--target", "out", "--tenants", "alder", "birch"],
    }
    parser = build_parser(NOW)
    for job in RUNNABLE_JOBS:
        command = [
            "run",
            job.__name__,
            "--source",
            "raw",
            *required_args.get(job.__name__, ()),
        ]
        assert parser.parse_args(command).job is job
    for name in required_args:
        with pytest.raises(SystemExit):
            parser.parse_args(["run", name, "--source", "raw"])


def test_missing_source_or_config_exits_with_error_message(tmp_path, source):
    for missing_source in (source, "catalog:absent"):
        with pytest.raises(SystemExit, match="There is no source"):
            main(["run", "monthly_trends", "--source", missing_source])
    with pytest.raises(SystemExit, match="Cannot read absent.json"):
        main(["report", "absent.json", "--source", str(tmp_path), "--target", source])


def test_ingest_refresh_and_analyse(spark, tmp_path, source, warehouse, capsys):
    landing_dir = tmp_path / "landing"
    output_path = str(tmp_path / "result")
    landing_dir.mkdir()
    lines = (json.dumps(row, default=datetime.isoformat) for row in ROWS)
    (landing_dir / "rows.json").write_text("\n".join(lines))

    main(
        [
            "ingest",
            "insights_campaign",
            "--landing",
            str(landing_dir),
            "--target",
            source,
        ]
    )
    main(
        [
            "refresh",
            "--source",
            source,
            "--target",
            warehouse.path,
            "--catch-up",
            "--database=ad",
        ]
    )
    assert "insights_campaign" in capsys.readouterr().out
    first_column, *_ = spark.catalog.listColumns("ad.campaign_performance_report")
    assert first_column.description == "[db_field_name = date]"

    options = ["--source", warehouse.path, "--as-of", "2025-05-01", "--months", "1"]
    main(["run", "monthly_trends", *options, "--output", output_path])
    assert collect_tuples(spark.read.parquet(output_path), "month", "total_cost") == [
        ("2025-04", 5.0)
    ]

    main(
        [
            "sql",
            "SELECT sum(cost) FROM campaign_performance_report",
            "--source",
            warehouse.path,
        ]
    )
    assert "5.0" in capsys.readouterr().out


def test_stream_and_report(tmp_path, warehouse, capsys):
    def write_and_stream(
        table: RawTable, rows: list[dict], file_name: str = "first"
    ) -> None:
        landing_dir = tmp_path / table.name
        write_raw(landing_dir, table, rows, file_name)
        main(
            [
                "stream",
                table.name,
                "--landing",
                str(landing_dir),
                "--target",
                warehouse.path,
            ]
        )

    write_and_stream(INSIGHTS_AD, ROWS)
    write_and_stream(ADS, [snapshot(0, "1")])
    write_and_stream(ADS, [snapshot(HOUR, "1", creative='{"id":"4"}')], "second")
    write_and_stream(CREATIVES, [snapshot(0, "4", body="Hello")])

    config = {
        "name": "by_post",
        "subject": "ad",
        "dimensions": [
            {"name": "a", "type": "string", "expression": "post_body", "active": True}
        ],
        "metrics": [
            {"name": "b", "type": "double", "expression": "sum(cost)", "active": True}
        ],
    }
    (tmp_path / "report.json").write_text(json.dumps(config))
    path_args = ["--source", warehouse.path, "--target", warehouse.path]
    main(["report", str(tmp_path / "report.json"), *path_args])
    assert collect_tuples(warehouse.read("by_post")) == [("Hello", 5.0)]

    main(["unused", "--target", warehouse.path])
    assert "/ad_history/data/" in capsys.readouterr().out
