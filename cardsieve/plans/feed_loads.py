"""Load the daily feeds into staging, fact and history tables in business date order.

Several dates are prepared in one pass over the files and then published one at a time. Publishing a
date atomically overwrites its feeds' staging tables, updates their fact or history tables, advances
their watermarks and records their files, so each date is loaded exactly once.

A file may arrive late for a date that is already loaded: from another office, under a path that
sorts later, or with changed content. Its new rows are appended to a fact table. A history table
applies the file only if no later snapshot has been applied, so validity intervals are never
inverted. Watermarks never move backwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime, time
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardsieve import tables
from cardsieve.functions.times import is_in_dates
from cardsieve.operators.facts import find_new_rows
from cardsieve.operators.history import apply_daily_snapshots
from cardsieve.operators.screening import (
    get_rejected_rows_for_keys,
    validate_rows,
    resolve_materialized_keys,
)
from cardsieve.plans.provisioning import stage_watermarks, seed_watermarks
from cardsieve.plans.reporting import UNREPORTED, PendingBatch
from cardsieve.plans.upkeep import (
    CURRENT_PARTITION,
    stage_history_merge,
    versions_to_merge,
)
from cardsieve.rules.batches import INITIAL_WATERMARK
from cardsieve.session import run_concurrently
from cardsieve.settings import DERIVED_COLUMNS, TRANSACTION_FILES, Feed, Settings
from cardsieve.sources.feeds import Delivery, open_feeds
from cardsieve.sources.warehouse import StagedWrite, Warehouse

# One table's staged writes, keyed by business date.
DraftsByDate = Mapping[date, StagedWrite]

_FILE_SCOPE_COLUMNS = ["business_date"]

# Only clean and mixed keys are staged. A mixed key has identical valid rows plus some invalid rows.
_KEY_STATUS_SQL = """CASE WHEN valid_rows = 0 THEN 'invalid' WHEN conflict THEN 'conflict'
                       WHEN invalid_rows > 0 THEN 'mixed' ELSE 'clean' END"""


class PreparedDate(NamedTuple):
    """All writes for one business date, staged but not yet published.

    ``makes_batch`` is true if any feed has a staged file for the date, and ``dates_left`` counts
    the later such dates. ``watermark`` is the transactions watermark after the date is loaded.
    """

    day: date
    drafts: list[StagedWrite]
    watermark: datetime
    makes_batch: bool
    dates_left: int


class FeedLoad:
    """Validates one feed's rows for the given business ``dates`` and stages the accepted rows.

    If the feed has a key, rows are deduplicated within each date, and keys with conflicting valid
    rows are rejected.
    """

    def __init__(
        self, warehouse: Warehouse, feed: Feed, rows: DataFrame, dates: Sequence[date]
    ):
        self._warehouse = warehouse
        self._feed = feed
        self._rows = rows
        self._dates = dates
        validated = validate_rows(rows, feed.source, feed.clean)
        if feed.source.key:
            deduplicated = resolve_materialized_keys(
                validated, feed.source, _FILE_SCOPE_COLUMNS, carry=["source_path"]
            )
            keyed_record = expr(f"struct({', '.join(_keyed_fields(feed.source))})")
            classified = deduplicated.withColumns(
                {"record": keyed_record, "verdict": expr(_KEY_STATUS_SQL)}
            )
        else:
            classified = validated.where("reason IS NULL").selectExpr(
                "*", "'clean' AS verdict"
            )
        derived_exprs = (f"{DERIVED_COLUMNS[name][1]} AS {name}" for name in feed.add)
        classified = classified.selectExpr(
            "record.*", "source_path", "business_date", "verdict", *derived_exprs
        )
        staged = warehouse.draft(
            feed.staging, classified, labels=["business_date", "verdict"]
        )
        self._accepted = staged.only(verdict=["clean", "mixed"])
        self._faulty = staged.only(verdict=["mixed", "invalid", "conflict"])

    def staging(self) -> DraftsByDate:
        """Return each date's accepted rows as an overwrite of the staging table."""
        return _overwrite_drafts_by_date(self._accepted, self._dates)

    def quarantine(self, last_loaded_date: date) -> DraftsByDate:
        """Stage each date's rejected rows, overwriting any left by a staging-only run."""
        source = self._feed.source
        clean_cols = self._feed.clean
        if source.key:
            failed_keys = self._warehouse.preview(self._faulty).selectExpr(
                f"{source.key[0]} AS key_value",
                *_FILE_SCOPE_COLUMNS,
                "IF(verdict = 'conflict', 'key_conflict', NULL) AS refusal",
            )
            rejected = get_rejected_rows_for_keys(
                self._rows, source, failed_keys, clean_cols
            )
        else:
            rejected = validate_rows(self._rows, source, clean_cols).where(
                "reason IS NOT NULL"
            )
        writes = _by_date(
            self._warehouse.draft(self._feed.quarantine, rejected), self._dates
        )
        return {
            day: (
                write.replacing(business_date=[day])
                if day > last_loaded_date
                else write
            )
            for day, write in writes.items()
        }

    def target(self) -> DraftsByDate:
        """Stage each date's changes to the feed's history table, or new rows for its fact table."""
        warehouse = self._warehouse
        feed = self._feed
        table = self._feed.target
        incoming = warehouse.preview(self._accepted).withColumnsRenamed(
            dict(feed.mapping)
        )
        if not table.is_history:
            new_rows = find_new_rows(incoming, warehouse.read(table), table.key)
            return _by_date(warehouse.draft(table, new_rows), self._dates)
        existing = versions_to_merge(warehouse, table)
        first_date = self._dates[0]
        versions = apply_daily_snapshots(
            existing, incoming, self._dates, table.key[0], feed.null_safe
        )
        writes = _by_date(
            warehouse.draft(table, versions, labels=_FILE_SCOPE_COLUMNS), self._dates
        )
        return {
            day: (
                stage_history_merge(warehouse, write)
                if day == first_date
                else write.replacing(**CURRENT_PARTITION)
            )
            for day, write in writes.items()
        }


def load_feeds(warehouse: Warehouse, settings: Settings) -> None:
    """Load all pending files in date order."""
    for prepared in prepare_dates(warehouse, settings):
        publish_date(warehouse, prepared)


def stage_feeds(warehouse: Warehouse, settings: Settings) -> None:
    """Stage pending files in date order and advance watermarks, without loading target tables.

    The files stay pending for :func:`load_feeds`.
    """
    for prepared in prepare_dates(warehouse, settings, staging_only=True):
        warehouse.publish(*prepared.drafts)


def prepare_dates(
    warehouse: Warehouse, settings: Settings, staging_only: bool = False
) -> Iterator[PreparedDate]:
    """Prepare and yield the dates that have unloaded files, in ascending order.

    Callers must publish each date before requesting the next. Dates are written in batches of
    ``settings.dates_per_pass``.
    """
    source = open_feeds(warehouse.spark, settings)
    loaded_files = warehouse.read(tables.LOADED_FILES)
    latest_staged = (
        loaded_files.where("status = 'staged'")
        .groupBy("feed")
        .agg(F.max("business_date"))
    )
    last_loaded_dates = {feed.name: date.min for feed in settings.feeds} | dict(
        latest_staged.collect()
    )
    last_snapshot_dates = {
        feed.name: last_loaded_dates[feed.name]
        for feed in settings.feeds
        if feed.target.is_history
    }
    watermarks, delivery = run_concurrently(
        warehouse.spark,
        [
            lambda: seed_watermarks(warehouse, settings),
            lambda: source.fetch(loaded_files, last_snapshot_dates),
        ],
    )
    feeds_by_date = delivery.calendar
    for dates in batched(feeds_by_date, settings.dates_per_pass):
        watermarks_by_date = {}
        for day in dates:
            watermarks = watermarks_by_date[day] = watermarks | {
                feed.staging.name: _start_of_day(max(day, last_loaded_dates[feed.name]))
                for feed in settings.feeds
                if feed.name in feeds_by_date[day]
            }
        table_writes = _write_pass(
            warehouse,
            settings.feeds,
            delivery,
            watermarks_by_date,
            last_loaded_dates,
            staging_only,
        )
        for day in dates:
            yield PreparedDate(
                day,
                drafts=[writes[day] for writes in table_writes if day in writes],
                watermark=watermarks_by_date[day].get(
                    TRANSACTION_FILES.staging.name, INITIAL_WATERMARK
                ),
                makes_batch=bool(feeds_by_date[day]),
                dates_left=sum(
                    other_day > day
                    for other_day, feeds in feeds_by_date.items()
                    if feeds
                ),
            )


def publish_date(warehouse: Warehouse, prepared: PreparedDate) -> None:
    """Publish a date's writes and queue it for :func:`cardsieve.plans.reporting.report_pending`."""
    queue = warehouse.mark(UNREPORTED, [])
    if prepared.makes_batch:
        version = warehouse.version + 1
        queue.append(PendingBatch(str(prepared.day), str(prepared.watermark), version))
    warehouse.publish(*prepared.drafts, **{UNREPORTED: queue})


def _write_pass(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    delivery: Delivery,
    watermarks_by_date: Mapping[date, Mapping[str, datetime]],
    last_loaded_dates: Mapping[str, date],
    staging_only: bool,
) -> list[DraftsByDate]:
    """Stage every table's changes for the dates in ``watermarks_by_date``.

    ``last_loaded_dates`` maps each feed to the last date it loaded before this run.
    """
    dates = list(watermarks_by_date)

    def load_feed(feed: Feed) -> list[DraftsByDate]:
        feed_dates = [day for day in dates if feed.name in delivery.calendar[day]]
        if not feed_dates:
            return []
        feed_load = FeedLoad(
            warehouse, feed, delivery.rows(feed, feed_dates), feed_dates
        )
        quarantine_writer = partial(feed_load.quarantine, last_loaded_dates[feed.name])
        steps = [
            feed_load.staging,
            quarantine_writer,
            *([] if staging_only else [feed_load.target]),
        ]
        return run_concurrently(warehouse.spark, steps)

    def advance_watermarks() -> list[DraftsByDate]:
        return [
            _overwrite_drafts_by_date(
                stage_watermarks(warehouse, watermarks_by_date), dates
            )
        ]

    def stage_file_records(
        table: tables.Table, rows: DataFrame | None
    ) -> list[DraftsByDate]:
        if staging_only or rows is None:
            return []
        file_records = rows.where(is_in_dates("business_date", dates))
        return [_by_date(warehouse.draft(table, file_records), dates)]

    writers = [
        *(partial(load_feed, feed) for feed in feeds),
        advance_watermarks,
        partial(stage_file_records, tables.LOADED_FILES, delivery.files),
        partial(stage_file_records, tables.FILE_QUARANTINE, delivery.faults),
    ]
    return list(chain.from_iterable(run_concurrently(warehouse.spark, writers)))


def _keyed_fields(source: tables.Table) -> list[str]:
    """Return SQL for a deduplicated record's fields, keeping its key even if no row is valid."""
    return [
        f"{'key_value' if n in source.key else f'record.{n}'} AS {n}"
        for n in source.columns
    ]


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time())


def _by_date(staged: StagedWrite, dates: Sequence[date]) -> DraftsByDate:
    return {day: staged.only(business_date=[day]) for day in dates}


def _overwrite_drafts_by_date(
    staged: StagedWrite, dates: Sequence[date]
) -> DraftsByDate:
    return {day: write.replacing() for day, write in _by_date(staged, dates).items()}
