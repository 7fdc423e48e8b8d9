"""An append-only daily ad report with a fixed schema, loaded incrementally by date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampType

from adstrata.functions.dates import EPOCH
from adstrata.functions.hashing import concat_md5
from adstrata.functions.metrics import sum_delivery_metrics
from adstrata.operators.schema import add_missing_columns, build_schema, names
from adstrata.operators.snapshots import upsert
from adstrata.plans.fact_models import AD_REPORT, BY_WEEK
from adstrata.plans.facts import Freshness
from adstrata.plans.hierarchy import Hierarchy
from adstrata.sources.tables import Table, TableSpec, Warehouse

KEY_COLUMNS = ("date", "ad_id")

INCREMENTAL_AD_REPORT = TableSpec(
    "incremental_ad_report",
    build_schema(
        names(
            "date ad_id ad_name ad_set_id ad_set_name campaign_id campaign_name account_id"
            " account_name creative_id image_url campaign_start_date campaign_end_date cost clicks"
            " impressions conversions last_synced_at last_data_date row_hash"
        ),
        {
            **dict.fromkeys(
                names("date campaign_start_date campaign_end_date"), DateType()
            ),
            **dict.fromkeys(names("cost conversions"), DoubleType()),
            **dict.fromkeys(names("clicks impressions"), LongType()),
            "last_synced_at": TimestampType(),
            "last_data_date": DateType(),
        },
        required=KEY_COLUMNS,
    ),
    BY_WEEK,
)


def get_high_water_mark(report: Table) -> date:
    """Return the latest date in the stored report, reading only its last weekly partition."""
    if not report.partitions:
        return EPOCH.date()
    return report.read(report.partitions[-1:]).agg(F.max("last_data_date")).first()[0]


def extend_ad_report(
    warehouse: Warehouse, hierarchy: Hierarchy, reports: Warehouse
) -> None:
    """Append daily ad rows dated after the report's high-water mark.

    Dates already reported are never restated, so the report keeps the metrics as first loaded.
    Does nothing if the ad fact table does not exist.
    """
    facts = warehouse.open(AD_REPORT.table)
    if not facts.exists:
        return
    report = reports.open(INCREMENTAL_AD_REPORT)
    high_water_mark = get_high_water_mark(report)
    weeks = facts.weeks_since(high_water_mark)
    new_facts = facts.read(weeks).where(F.col("date") > high_water_mark)
    freshness = Freshness.of(new_facts)
    if freshness.last_date is None:
        report.create()
        return
    daily_totals = new_facts.groupBy(*KEY_COLUMNS).agg(*sum_delivery_metrics())
    enriched_df = daily_totals.join(
        hierarchy.ads_with_creatives, "ad_id", "left"
    ).withColumns(
        {
            "last_synced_at": F.lit(freshness.loaded_at),
            "last_data_date": F.lit(freshness.last_date),
            "row_hash": concat_md5(KEY_COLUMNS),
        }
    )
    new_rows = add_missing_columns(enriched_df, report.schema).select(
        report.schema.names
    )
    report.replace(upsert(report.read(weeks), new_rows, KEY_COLUMNS), weeks)
