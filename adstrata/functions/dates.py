"""Date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECONDS_PER_DAY = 86_400
MICROSECONDS_PER_SECOND = 1_000_000

# Area prefixes in the IANA time zone database.
ZONE_AREAS = (
    "Africa|America|Antarctica|Arctic|Asia|Atlantic|Australia|Europe|Indian|Pacific"
)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def local_date(timestamp: Column, zone: Column) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def zone_or_utc(zone_name: Column) -> Column:
    """Return `zone_name` if it is a valid Area/City time zone, otherwise UTC."""
    dummy_timestamp_parts = [F.lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    is_valid = F.try_make_timestamp(*dummy_timestamp_parts, zone_name).isNotNull()
    return F.when(zone_name.rlike(f"^({ZONE_AREAS})/") & is_valid, zone_name).otherwise(
        "UTC"
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.date_format(day, "yyyy-MM")


def timestamp_literal_from_micros(microseconds: int) -> Column:
    """Build a timestamp literal from microseconds since the Unix epoch."""
    return F.timestamp_micros(F.lit(microseconds))


def to_local_timestamp(timestamp: datetime | None, zone: str) -> Column:
    """Convert `timestamp` to wall-clock time in `zone`, as a `timestamp_ntz` literal."""
    local_iso = (
        timestamp
        and timestamp.astimezone(ZoneInfo(zone)).replace(tzinfo=None).isoformat()
    )
    return F.lit(local_iso).cast("timestamp_ntz")


def get_week_start_date(day: date) -> date:
    """Return the Monday of the week containing `day`; the Python equivalent of `week_start`."""
    return day - timedelta(days=day.weekday())


def datetime_from_micros(microseconds: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC `datetime`."""
    return EPOCH + timedelta(microseconds=microseconds)
