"""Slowly changing dimension (SCD) Type 2 merges and operations on validity periods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, greatest, least

from cardsieve.functions.sql import exprs
from cardsieve.functions.times import date_array_sql
from cardsieve.operators.skew import skew_join
from cardsieve.session import materialize, union_all
from cardsieve.tables import OPEN_END, UNKNOWN_START, VERSION_COLUMNS


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the versions that have not been superseded."""
    return history.where("NOT deleted_flg")


def get_versions_as_of(history: DataFrame, day: date) -> DataFrame:
    """Return the versions valid on ``day`` (start inclusive, end exclusive)."""
    return history.where(
        f"effective_from <= DATE '{day}' AND DATE '{day}' < effective_to"
    )


def merge_scd2(
    history: DataFrame, updates: DataFrame, key: str, null_safe: bool = False
) -> DataFrame:
    """Merge ``updates`` (one row per key, dated by ``changed_on``) into an SCD Type 2 ``history``.

    A current version is closed if its update differs from it. Each update whose key then has no
    current version opens a new one. Keys absent from ``updates`` stay open. Changes to or from null
    are ignored in the comparison unless ``null_safe`` is set.

    The result contains all versions and a ``change`` column: ``closed``, ``opened``, ``none``, or
    ``undated`` for a version that differs but stays open because ``changed_on`` is null.
    """
    tracked_cols = _get_tracked_columns(history, key)
    has_changed = " OR ".join(
        f"NOT {name} {'<=>' if null_safe else '='} offer.{name}"
        for name in tracked_cols
    )
    staged_updates = updates.selectExpr(
        key, "changed_on", f"struct({', '.join(tracked_cols)}) AS offer"
    )
    classified = (
        skew_join(get_current_versions(history), staged_updates, [key], "left")
        .selectExpr(
            "*",
            f"""IF(offer IS NOT NULL AND ({has_changed}),
                   IF(changed_on IS NULL, 'undated', 'closed'), 'none') AS change""",
        )
        .selectExpr(
            key,
            *tracked_cols,
            "effective_from",
            "IF(change = 'closed', changed_on, effective_to) AS effective_to",
            "change = 'closed' AS deleted_flg",
            "change",
        )
    )
    new_versions = updates.join(
        get_current_versions(classified).select(key).distinct(), key, "left_anti"
    ).selectExpr(
        key,
        *tracked_cols,
        *_open_version_exprs(f"coalesce(changed_on, {UNKNOWN_START})"),
        "'opened' AS change",
    )
    superseded = history.where("deleted_flg").selectExpr("*", "'none' AS change")
    return union_all([superseded, classified, new_versions])


def apply_daily_snapshots(
    history: DataFrame,
    snapshots: DataFrame,
    dates: Sequence[date],
    key: str,
    null_safe: bool = False,
) -> DataFrame:
    """Return the versions current after, or closed on, each of a small number of ``dates``.

    Each row is tagged with that ``business_date``. Versions already superseded in ``history``
    appear once, under the earliest date.

    The ``snapshots`` are applied in date order with the semantics of :func:`merge_scd2`, except
    that a snapshot may contain duplicate keys: any of those rows can close a version, and all of
    them open new versions. A null key always opens a version.

    All dates are processed in one pass. A version closes on the first later date with a differing
    row, independently of other versions, so that date is computed for every snapshot row as if it
    had opened a version. Rows actually open versions only on dates when their key is left without
    a current one.
    """
    tracked_cols = _get_tracked_columns(history, key)
    candidates = history.selectExpr("*", "date(NULL) AS listed_on").unionByName(
        snapshots.selectExpr(
            key,
            *tracked_cols,
            *_open_version_exprs("business_date"),
            "business_date AS listed_on",
        )
    )
    versions = materialize(
        _with_closing_dates(candidates, snapshots, key, tracked_cols, null_safe)
    )
    is_closed = "coalesce(closed_on <= business_date, false)"
    return (
        skew_join(versions, _find_opening_dates(versions, key), [key], "left")
        .where(
            f"listed_on IS NULL OR {key} IS NULL OR array_contains(opening_dates, listed_on)"
        )
        .selectExpr("*", f"explode({date_array_sql(dates)}) AS business_date")
        .where("listed_on IS NULL OR listed_on <= business_date")
        .where(
            f"coalesce(business_date <= IF(deleted_flg, DATE '{min(dates)}', closed_on), true)"
        )
        .selectExpr(
            key,
            *tracked_cols,
            "effective_from",
            f"IF({is_closed}, closed_on, effective_to) AS effective_to",
            f"deleted_flg OR {is_closed} AS deleted_flg",
            "business_date",
        )
    )


def build_history_from_snapshots(
    snapshots: DataFrame, key: str, state_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history in one pass from full snapshots dated by ``business_date``.

    A version is a maximal run of consecutive snapshots containing the same ``state_cols`` values,
    treating nulls as equal. It ends on the date of the first snapshot without those values, so
    deletions are captured too. Rows with a null ``key`` are excluded.
    """
    # One row per calendar day at most, so the global sort and the broadcast are bounded.
    calendar = (
        snapshots.select("business_date")
        .distinct()
        .selectExpr(
            "business_date",
            "row_number() OVER (ORDER BY business_date) AS list_no",
            "lead(business_date) OVER (ORDER BY business_date) AS next_date",
        )
    )
    state_window = f"PARTITION BY {', '.join(state_cols)} ORDER BY list_no"
    return (
        snapshots.where(f"{key} IS NOT NULL")
        .select(*state_cols, "business_date")
        .distinct()
        .join(broadcast(calendar), "business_date")
        .selectExpr("*", f"list_no - row_number() OVER ({state_window}) AS series")
        .groupBy(*state_cols, "series")
        .agg(
            *exprs(
                "min(business_date) AS effective_from",
                "max_by(next_date, list_no) AS ended",
            )
        )
        .selectExpr(
            *state_cols,
            "effective_from",
            f"coalesce(ended, {OPEN_END}) AS effective_to",
            "ended IS NOT NULL AS deleted_flg",
        )
    )


def join_overlapping(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Join versions with overlapping periods, setting each pair's period to the intersection."""
    renamed_right = right.withColumnsRenamed(
        {"effective_from": "their_from", "effective_to": "their_to"}
    )
    return (
        skew_join(left, renamed_right, [on])
        .withColumns(
            {
                "effective_from": greatest("effective_from", "their_from"),
                "effective_to": least("effective_to", "their_to"),
            }
        )
        .where("effective_from < effective_to")
        .drop("their_from", "their_to")
    )


def max_previous_end_sql(keys: Sequence[str]) -> str:
    """Return SQL for the latest end of a key's preceding periods; assumes one row per start date."""
    return (
        f"max(effective_to) OVER (PARTITION BY {', '.join(keys)} ORDER BY effective_from "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent and overlapping periods for each key.

    Periods are first reduced to one per start date, limiting a key's window to one row per day.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY effective_from"
    return (
        periods.groupBy(*keys, "effective_from")
        .agg(expr("max(effective_to) AS effective_to"))
        .selectExpr("*", f"{max_previous_end_sql(keys)} < effective_from AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window}) AS stretch")
        .groupBy(*keys, "stretch")
        .agg(
            *exprs(
                "min(effective_from) AS effective_from",
                "max(effective_to) AS effective_to",
            )
        )
        .drop("stretch")
    )


def _get_tracked_columns(history: DataFrame, key: str) -> list[str]:
    return [name for name in history.columns if name not in (key, *VERSION_COLUMNS)]


def _open_version_exprs(start: str) -> list[str]:
    return [
        f"{start} AS effective_from",
        f"{OPEN_END} AS effective_to",
        "false AS deleted_flg",
    ]


def _with_closing_dates(
    versions: DataFrame,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    null_safe: bool,
) -> DataFrame:
    """Add ``closed_on``: the first snapshot date after ``listed_on`` with a differing row.

    A snapshot has a differing value if and only if its minimum or maximum differs, so duplicate
    keys can be aggregated to one entry per date.
    """
    value_exprs = {
        name: f"struct({name})" if null_safe else name for name in tracked_cols
    }
    min_max_sql = ", ".join(
        f"min({value}) AS least_{name}, max({value}) AS greatest_{name}"
        for name, value in value_exprs.items()
    )
    has_changed = " OR ".join(
        f"{value} <> it.least_{name} OR {value} <> it.greatest_{name}"
        for name, value in value_exprs.items()
    )
    snapshot_summaries = (
        snapshots.groupBy(key, "business_date")
        .agg(expr(f"struct(business_date, {min_max_sql}) AS listing"))
        .groupBy(key)
        .agg(expr("collect_list(listing) AS listings"))
    )
    closes_version = (
        f"coalesce(it.business_date > listed_on, NOT deleted_flg) AND ({has_changed})"
    )
    return skew_join(versions, snapshot_summaries, [key], "left").selectExpr(
        *versions.columns,
        f"array_min(filter(listings, it -> {closes_version}).business_date) AS closed_on",
    )


def _find_opening_dates(versions: DataFrame, key: str) -> DataFrame:
    """Find each key's opening dates by tracing successors of its current versions or first snapshot."""
    all_closed_on = "IF(count(closed_on) = count(*), max(closed_on), NULL)"
    return (
        get_current_versions(versions)
        .groupBy(key, "listed_on")
        .agg(expr(f"struct(listed_on, {all_closed_on} AS outlived_on) AS generation"))
        .groupBy(key)
        .agg(expr("sort_array(collect_list(generation)) AS generations"))
        .selectExpr(
            key,
            """aggregate(generations, slice(generations, 1, 1), (opened, it) ->
                   IF(it.listed_on = element_at(opened, -1).outlived_on,
                      concat(opened, array(it)), opened)).listed_on AS opening_dates""",
        )
    )
