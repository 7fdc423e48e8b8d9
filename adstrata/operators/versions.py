"""SCD Type 2 histories: rows are valid from `effective_from` until `effective_to` (exclusive).

The merge rules take *updates*: at most one snapshot per `id` and run, with its extraction time as
`effective_from`. A stored current version is treated as the first update for its id, so the same
rule handles both incremental loads and full backfills. An id has at most one update per run,
which bounds the size of every window partition here.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BURST_SECONDS = 10


def _version_window(*keys: Column | str) -> WindowSpec:
    return Window.partitionBy("id", *keys).orderBy("effective_from")


def _is_first_or_changed(tracked_cols: Sequence[str], window: WindowSpec) -> Column:
    """Return whether a row is first in its window or differs (null-safe) from the previous row."""
    state = F.struct(*tracked_cols)
    return ~state.eqNullSafe(F.lag(state).over(window))


def _with_effective_to(versions_df: DataFrame, effective_to: Column) -> DataFrame:
    end_dated_df = versions_df.withColumn("effective_to", effective_to)
    return end_dated_df.withColumn("is_current", F.isnull("effective_to"))


def _with_effective_to_from_next(df: DataFrame) -> DataFrame:
    return _with_effective_to(df, F.lead("effective_from").over(_version_window()))


def build_scd2_versions(
    updates_df: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Close the current version and open the next at the same time if a tracked column changes."""
    changes_df = (
        updates_df.withColumn(
            "_new", _is_first_or_changed(tracked_cols, _version_window())
        )
        .where("_new")
        .drop("_new")
    )
    return _with_effective_to_from_next(changes_df)


def build_versions_close_always(updates_df: DataFrame) -> DataFrame:
    """Legacy rule: any update closes the current version, changed or not, without opening another.

    An update opens a version only if there is no current one, so every second update opens one.
    """
    numbered_df = updates_df.withColumn(
        "_number", F.row_number().over(_version_window())
    )
    return (
        _with_effective_to_from_next(numbered_df)
        .where(F.col("_number") % 2 == 1)
        .drop("_number")
    )


def build_versions_close_on_change(
    updates_df: DataFrame, tracked_cols: Sequence[str], last_run_id: int
) -> DataFrame:
    """Legacy rule: a change closes the current version, and the next load opens the new one.

    A load follows every run up to `last_run_id`, and reapplies an id's previous snapshot if the
    run has none. A load that opens a version cannot also close it, so when consecutive runs have
    changes, only the first, third and so on close a version.
    """
    window = _version_window()
    run_id = F.col("run_id")
    previous_run_id = F.lag("run_id").over(window)
    next_run_id = F.lead("run_id", default=last_run_id + 2).over(window)

    def is_set_in_previous_run(flag_col: str) -> Column:
        return F.lag(flag_col, default=False).over(window) & (
            previous_run_id == run_id - 1
        )

    is_changed = F.col("_changed")
    closes_version = F.col("_closes")
    streak_start = F.max("_streak_start").over(window)
    is_reapplied = closes_version & (run_id < last_run_id) & (next_run_id > run_id + 1)
    events_df = (
        updates_df.withColumn(
            "_changed",
            previous_run_id.isNotNull() & _is_first_or_changed(tracked_cols, window),
        )
        .withColumn(
            "_streak_start",
            F.when(is_changed & ~is_set_in_previous_run("_changed"), run_id),
        )
        .withColumn("_closes", is_changed & ((run_id - streak_start) % 2 == 0))
        .withColumn(
            "_opens",
            previous_run_id.isNull() | is_set_in_previous_run("_closes") | is_reapplied,
        )
        .where(F.col("_opens") | closes_version)
    )
    versions_df = _with_effective_to_from_next(events_df).where("_opens")
    return versions_df.drop("_changed", "_streak_start", "_closes", "_opens")


def build_scd2_from_snapshots(
    snapshots_df: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Like `build_scd2_versions`, but for any number of snapshots per id, one per timestamp.

    Unchanged snapshots are first dropped within each burst, a time bucket of `BURST_SECONDS`. Only
    a burst's first and last versions depend on other bursts, so only those enter the per-id window.
    """
    effective_from = F.col("effective_from")
    burst_window = _version_window("_burst")
    burst_versions_df = (
        snapshots_df.withColumn(
            "_burst", F.floor(F.unix_seconds(effective_from) / BURST_SECONDS)
        )
        .withColumn("_new", _is_first_or_changed(tracked_cols, burst_window))
        .where("_new")
        .withColumn("_first", F.lag(effective_from).over(burst_window).isNull())
        .withColumn("_next", F.lead(effective_from).over(burst_window))
        .withColumn(
            "_inside", F.when(~F.col("_first") & F.isnotnull("_next"), F.col("_burst"))
        )
    )
    later_rows_window = (
        Window.partitionBy("id", "_inside")
        .orderBy(effective_from.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_change_at = F.min(
        F.when(F.col("_new"), effective_from).otherwise(F.col("_next"))
    ).over(later_rows_window)
    flagged_df = burst_versions_df.withColumn(
        "_new",
        ~F.col("_first")
        | _is_first_or_changed(tracked_cols, _version_window("_inside")),
    )
    versions_df = _with_effective_to(
        flagged_df, F.coalesce("_next", next_change_at)
    ).where("_new")
    return versions_df.drop("_burst", "_new", "_first", "_next", "_inside")


def get_current_versions(history_df: DataFrame) -> DataFrame:
    """Return the current version of each entity."""
    return history_df.where("is_current")


def get_state_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each entity that was effective at `as_of`."""
    is_expired = F.col("effective_to") <= as_of
    return history_df.where(
        (F.col("effective_from") <= as_of) & ~is_expired.eqNullSafe(True)
    )


def join_as_of(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    timestamp_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left join `columns` from the version of entity `key` effective at each row's `timestamp_col`.

    The hash in the join condition lets AQE split skewed partitions, as in `joins.join_lookup`.
    """
    join_cols = ("id AS _id", "effective_from AS _from", "effective_to AS _to")
    versions_df = history_df.selectExpr(*join_cols, *columns)
    join_condition = (
        (F.xxhash64(key) == F.xxhash64("_id"))
        & (F.col(key) == F.col("_id"))
        & (F.col("_from") <= F.col(timestamp_col))
        & (F.isnull("_to") | (F.col(timestamp_col) < F.col("_to")))
    )
    return df.join(versions_df, join_condition, "left").drop("_id", "_from", "_to")


def with_recency_rank(history_df: DataFrame) -> DataFrame:
    """Add a `recency` column that ranks each entity's versions from 1, newest first."""
    window = Window.partitionBy("id").orderBy(F.desc("effective_from"))
    return history_df.withColumn("recency", F.row_number().over(window).cast("bigint"))


def get_entity_versions(history_df: DataFrame, entity_id: str) -> DataFrame:
    """Return all versions of an entity, newest first."""
    return history_df.where(F.col("id") == entity_id).orderBy(F.desc("effective_from"))


def get_attribute_changes(
    updates_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per attribute changed since the id's previous row, with values as strings."""
    changes = F.array(
        *(
            F.struct(
                F.lit(name).alias("attribute"),
                F.col(f"_before.{name}").cast("string").alias("old_value"),
                F.col(name).cast("string").alias("new_value"),
            )
            for name in attributes
        )
    )
    return (
        updates_df.withColumn(
            "_before", F.lag(F.struct(*attributes)).over(_version_window())
        )
        .where(F.col("_before") != F.struct(*attributes))
        .select("id", F.col("effective_from").alias("changed_at"), F.inline(changes))
        .where(~F.equal_null("old_value", "new_value"))
    )


def build_membership_periods(updates_df: DataFrame, members_col: str) -> DataFrame:
    """Return one version per `id`, `member` and continuous period in the `members_col` array.

    Only added and removed members are exploded, and for each member the two events alternate.
    """
    previous_members = F.coalesce(F.lag(members_col).over(_version_window()), F.array())
    diffs_df = updates_df.withColumn("_before", previous_members).select(
        "id",
        "effective_from",
        F.array_except(members_col, "_before").alias("joins"),
        F.array_except("_before", members_col).alias("leaves"),
    )
    events_df = diffs_df.unpivot(
        ["id", "effective_from"], ["joins", "leaves"], "move", "member"
    )
    events_df = events_df.withColumn("member", F.explode("member"))
    periods_df = _with_effective_to(
        events_df, F.lead("effective_from").over(_version_window("member"))
    )
    return periods_df.where(F.col("move") == "joins").drop("move")
