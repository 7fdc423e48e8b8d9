"""Refresh an advertising warehouse, publish reports, run analyses and stream landing folders."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from adstrata.analytics import (
    attribution,
    breakdowns,
    campaigns,
    consistency,
    conversions,
    coverage,
    creatives,
    delivery,
    entities,
    extracts,
    levels,
    money,
    platforms,
)
from adstrata.jobs import dimensions
from adstrata.jobs.feeds import feed_tables_refresh
from adstrata.jobs.tenants import tenant_action_delivery, tenant_extracts
from adstrata.jobs.validation import strict_load_validation
from adstrata.jobs.warehouse import warehouse_refresh
from adstrata.learning import ad_days, response_curves
from adstrata.plans.dimension_models import ENTITY_MODELS, DimensionModel, HistoryModel
from adstrata.plans.fact_models import FACT_MODELS, get_models_for_source
from adstrata.reports.config import ReportConfig, ReportConfigError
from adstrata.reports.point_in_time import ad_days_as_they_were
from adstrata.reports.publish import publish_report
from adstrata.session import build_session
from adstrata.sources.raw import RAW_TABLES, SETTING_TABLES
from adstrata.sources.reading import MissingTableError, source_exists
from adstrata.sources.tables import Warehouse
from adstrata.sources.views import create_temporary_views, publish_views
from adstrata.streaming.dimensions import (
    stream_dimension,
    stream_history,
    stream_settings,
)
from adstrata.streaming.facts import stream_facts
from adstrata.streaming.ingest import ingest_json_lines
from adstrata.streaming.landing import Landing

# Jobs exposed as `run` subcommands by function name. Their keyword arguments become CLI options.
RUNNABLE_JOBS = (
    campaigns.monthly_campaign_performance,
    campaigns.performance_by_account,
    campaigns.monthly_trends,
    campaigns.campaign_efficiency,
    attribution.action_summary,
    attribution.value_summary,
    attribution.action_attribution,
    attribution.value_attribution,
    attribution.action_trends,
    attribution.value_trends,
    attribution.top_action_per_campaign,
    attribution.top_value_actions,
    attribution.campaign_engagement,
    attribution.campaign_revenue,
    attribution.roas_by_attribution,
    breakdowns.breakdown_kpis,
    breakdowns.breakdown_with_actions,
    breakdowns.breakdown_attribution,
    breakdowns.regional_conversion_stats,
    breakdowns.segment_trends,
    breakdowns.approx_active_ads,
    breakdowns.approx_cpc_quantiles,
    platforms.platform_mix,
    delivery.newest_run_campaign_kpis,
    delivery.hierarchy_kpi_rollup,
    delivery.rolling_campaign_kpis,
    delivery.campaign_cost_anomalies,
    delivery.spend_by_historic_status,
    conversions.conversion_funnel,
    conversions.custom_conversion_performance,
    conversions.top_creatives_per_account,
    entities.ad_taxonomy,
    entities.hierarchy_as_of,
    entities.creatives_as_of,
    entities.entity_versions,
    entities.ad_version_changes,
    entities.entity_change_log,
    entities.current_custom_conversions,
    creatives.creative_utm,
    creatives.creative_images,
    creatives.image_creative_links,
    creatives.creative_asset_families,
    creatives.asset_family_performance,
    creatives.creative_fatigue,
    extracts.restatement_audit,
    extracts.deduplicated_ad_report,
    extracts.late_correction_profile,
    coverage.extraction_runs,
    coverage.account_freshness,
    coverage.extract_gaps,
    consistency.breakdown_reconciliation,
    consistency.campaign_month_reconciliation,
    consistency.broken_reference_audit,
    levels.hierarchy_attribution,
    levels.hierarchy_breakdown_report,
    money.budget_pacing,
    money.tenant_spend_statement,
    ad_days_as_they_were,
    ad_days.click_rate_model,
    ad_days.purchase_propensity_model,
    response_curves.spend_response_curves,
    dimensions.hierarchy_version_history,
    dimensions.image_history_close_always,
    dimensions.conversion_history_close_on_change,
    strict_load_validation,
    feed_tables_refresh,
    tenant_extracts,
    tenant_action_delivery,
)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# The argparse settings for a job parameter, keyed by its type annotation.
_OPTIONS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": _instant},
    "Sequence[str]": {"nargs": "+"},
    "Mapping[str, str]": {"type": json.loads, "metavar": "JSON"},
}

# The output location and tenants must be passed explicitly, even if the job defines defaults.
_ALWAYS_REQUIRED_PARAMS = ("target", "tenants")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all fact and dimension tables, publish the reports and print a manifest."""
    configs = [ReportConfig.from_file(path) for path in args.config] or None
    locations = args.source, args.target, args.reports
    manifest_df = warehouse_refresh(
        spark, *locations, args.now, args.catch_up, configs, args.keep_versions
    )
    if args.database:
        for folder in filter(None, (args.target, args.reports)):
            publish_views(Warehouse(spark, folder), args.database)
    manifest_df.orderBy("source", "feed", "model").show(
        len(FACT_MODELS) + len(ENTITY_MODELS), False
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the report defined by a JSON configuration file."""
    config = ReportConfig.from_file(args.config)
    publish_report(args.source, config, Warehouse(spark, args.target), args.now)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append JSON Lines files from the landing folder to a raw table."""
    landing = Landing(args.landing, args.interval)
    warehouse = Warehouse(spark, args.target)
    ingest_json_lines(landing, RAW_TABLES[args.table], warehouse).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a raw table's downstream tables as its Parquet files arrive."""
    landing = Landing(args.landing, args.interval)
    warehouse = Warehouse(spark, args.target)
    match ENTITY_MODELS.get(args.table):
        case DimensionModel() as model:
            query = stream_dimension(landing, model, warehouse)
        case HistoryModel() as model:
            query = stream_history(landing, model, warehouse)
        case _ if RAW_TABLES[args.table] in SETTING_TABLES:
            query = stream_settings(landing, RAW_TABLES[args.table], warehouse)
        case _:
            query = stream_facts(
                landing, get_models_for_source(RAW_TABLES[args.table]), warehouse
            )
    query.awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an analysis, model or specialized load job, and print or save its result."""
    _, *parameters = inspect.signature(args.job).parameters
    _output_result(
        args.job(spark, **{name: getattr(args, name) for name in parameters}), args
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables, and print or save its result."""
    create_temporary_views(Warehouse(spark, args.source))
    _output_result(spark.sql(args.query), args)


def _views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a catalog view over the current version of each table."""
    publish_views(Warehouse(spark, args.source), args.database)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the data folders that no table references. Run only when no load is in progress."""
    warehouse = Warehouse(spark, args.target)
    for name in warehouse.names():
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


_ARGUMENTS = {
    "--source": {"required": True, "help": "a folder of tables, or catalog:<database>"},
    "--target": {"required": True, "help": "the folder of the stored tables"},
    "--output": {
        "help": "a new folder for the result as Parquet; else its first rows are printed"
    },
    "--landing": {"required": True, "help": "the folder in which the files land"},
    "--interval": {
        "help": "keep looking this often, as in '5 minutes'; else stop when done"
    },
    "--reports": {"help": "the folder of the reports, if it is not the target"},
    "--catch-up": {
        "action": "store_true",
        "help": "load every missing run, not only the newest",
    },
    "--keep-versions": {
        "action": "store_true",
        "help": "keep full histories of the hierarchy",
    },
    "--config": {
        "action": "append",
        "default": [],
        "help": "publish this, not the standard ones",
    },
    "--database": {
        "help": "afterwards, point views in this catalog database at the tables"
    },
    "database": {"help": "the catalog database for the views"},
    "config": {"help": "the report's JSON file"},
    "table": {"choices": RAW_TABLES},
    "query": {"help": "a SELECT statement"},
}
_COMMANDS = {
    "refresh": (
        _refresh,
        "--source --target --reports --catch-up --keep-versions --config --database".split(),
    ),
    "report": (_report, ("config", "--source", "--target")),
    "ingest": (_ingest, ("table", "--landing", "--target", "--interval")),
    "stream": (_stream, ("table", "--landing", "--target", "--interval")),
    "run": (_run, ()),
    "sql": (_sql, ("query", "--source", "--output")),
    "views": (_views, ("database", "--source")),
    "unused": (_unused, ("--target",)),
}


def _add_parser(subparsers, name: str, handler: Callable, arguments: Sequence[str]):
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for argument in arguments:
        parser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _add_job_parser(subparsers, job: Callable, now: datetime) -> None:
    parser = _add_parser(subparsers, job.__name__, job, ("--source", "--output"))
    parser.set_defaults(job=job)
    time_defaults = {
        "now": now,
        "instant": now,
        "as_of": now.date(),
        "first_scored": now.date() - timedelta(weeks=2),
    }
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if parameter.default is parameter.empty or name in _ALWAYS_REQUIRED_PARAMS:
            default_kwargs = {"required": True}
        else:
            default_kwargs = {
                "default": time_defaults.get(name, parameter.default),
                "help": "else %(default)s",
            }
        type_kwargs = _OPTIONS_BY_TYPE.get(parameter.annotation, {})
        parser.add_argument(
            f"--{name.replace('_', '-')}", **type_kwargs, **default_kwargs
        )


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build the argument parser for all commands, deriving time-based defaults from `now`."""
    parser = argparse.ArgumentParser(prog="adstrata", description=__doc__)
    command_parsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        _add_parser(command_parsers, name, command, arguments).set_defaults(
            command=command, now=now
        )
    job_parsers = command_parsers.choices["run"].add_subparsers(
        required=True, metavar="job"
    )
    for job in RUNNABLE_JOBS:
        _add_job_parser(job_parsers, job, now)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser(datetime.now(timezone.utc)).parse_args(argv)
    spark = build_session()
    # Jobs skip missing tables, so a mistyped source would otherwise look like a day with no data.
    if "source" in args and not source_exists(spark, args.source):
        sys.exit(f"There is no source {args.source}")
    try:
        args.command(spark, args)
    except (ReportConfigError, MissingTableError) as error:
        sys.exit(str(error))
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        sys.exit(error.getMessageParameters()["errorMessage"])
