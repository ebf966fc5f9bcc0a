"""Streaming feed ingestion. The final tables are the same for any arrival order and batching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame

from cardsieve import tables
from cardsieve.functions.paths import parse_filename_date
from cardsieve.functions.times import is_in_dates
from cardsieve.operators.facts import IdRangeFilter, deduplicate_by_key
from cardsieve.operators.history import apply_daily_snapshots
from cardsieve.operators.screening import validate_rows
from cardsieve.plans.intake import draft_intake
from cardsieve.plans.upkeep import CURRENT_PARTITION, draft_upsert
from cardsieve.session import run_concurrently, materialize
from cardsieve.settings import FEEDS, TERMINAL_FILES, TRANSACTION_FILES, Feed, Settings
from cardsieve.sources.feeds import LandingTable, select_latest_file_rows
from cardsieve.sources.warehouse import StagedWrite, Warehouse
from cardsieve.streaming.jobs import StreamJob
from cardsieve.tables import Table

INGESTED_TRANSACTIONS = Table(
    "stream_transactions",
    {**tables.TRANSACTION_COLUMNS, "file_date": "date"},
    key=("trans_id",),
    partition_by=("file_date",),
)
INGEST_QUARANTINE = replace(
    TRANSACTION_FILES.quarantine, name="stream_transactions_quarantine"
)
TERMINAL_LISTS = replace(TERMINAL_FILES.landed, name="stream_terminal_lists")
TERMINAL_SNAPSHOTS = Table(
    "stream_terminal_snapshots",
    {**tables.TERMINAL_HISTORY.columns, "business_date": "date"},
    partition_by=("business_date",),
)

# Deduplication keeps the first valid row per id, sorted ascending by these columns.
DEDUP_ORDER = [
    "file_date",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
]


def ingest_transactions(
    warehouse: Warehouse, feed_rows: DataFrame, feed: Feed = TRANSACTION_FILES
) -> StreamJob:
    """Upsert deduplicated rows into :data:`INGESTED_TRANSACTIONS` for ids not in the fact table."""
    sort_key = f"struct({', '.join(DEDUP_ORDER)})"

    def stage_upsert(validated: DataFrame) -> StagedWrite:
        valid = validated.where("reason IS NULL").select("record.*", "business_date")
        valid = valid.withColumnsRenamed({**feed.mapping, "business_date": "file_date"})
        candidates = materialize(deduplicate_by_key(valid, ["trans_id"], DEDUP_ORDER))
        id_filter = IdRangeFilter(candidates.select("trans_id"))
        fact_rows = id_filter.narrow(warehouse.read(feed.target), "trans_id")
        ingested = id_filter.narrow(warehouse.read(INGESTED_TRANSACTIONS), "trans_id")
        upserts = materialize(
            candidates.join(fact_rows, "trans_id", "left_anti")
            .join(
                ingested.selectExpr("trans_id", f"{sort_key} AS holder"),
                "trans_id",
                "left",
            )
            .where(f"holder IS NULL OR {sort_key} < holder")
        )
        replaced_ids = upserts.where("holder IS NOT NULL").select("trans_id")
        return draft_upsert(
            warehouse, INGESTED_TRANSACTIONS, upserts, replaced_ids, search=ingested
        )

    def process_batch(batch: DataFrame) -> list[StagedWrite]:
        validated = validate_rows(
            _select_dated_rows(batch, feed), feed.source, feed.clean
        )
        invalid = validated.where("reason IS NOT NULL")
        return run_concurrently(
            warehouse.spark,
            [
                lambda: stage_upsert(validated),
                lambda: warehouse.draft(INGEST_QUARANTINE, invalid),
            ],
        )

    return StreamJob("transactions", warehouse, feed_rows, process_batch)


def maintain_terminal_history(
    warehouse: Warehouse,
    feed_rows: DataFrame,
    initial_history: DataFrame,
    feed: Feed = TERMINAL_FILES,
) -> StreamJob:
    """Maintain the SCD Type 2 history by applying terminal lists to ``initial_history`` by date.

    A snapshot of the current versions is also stored for each date. Late rows or a replacement file
    trigger a replay of only the lists from their date on. Versions that were closed before that
    date are neither read nor written.
    """

    def get_business_dates(write: StagedWrite) -> set[date]:
        return set(map(date.fromisoformat, write.values("business_date")))

    def process_batch(batch: DataFrame) -> list[StagedWrite]:
        staged_lists = warehouse.draft(TERMINAL_LISTS, _select_dated_rows(batch, feed))
        if not staged_lists.folders:
            return []
        replay_start = min(get_business_dates(staged_lists))
        all_dates = get_business_dates(staged_lists) | get_business_dates(
            warehouse.published(TERMINAL_LISTS)
        )
        replay_dates = sorted(day for day in all_dates if day >= replay_start)
        history = initial_history
        rollback = StagedWrite(feed.target).replacing()
        if earlier_dates := all_dates.difference(replay_dates):
            history = warehouse.read_partitions(
                TERMINAL_SNAPSHOTS, business_date=[max(earlier_dates)]
            )
            rollback = StagedWrite(feed.target).instead_of(
                warehouse.published(feed.target).only(business_date=replay_dates)
            )

        stored_lists = warehouse.read_partitions(
            TERMINAL_LISTS, business_date=replay_dates
        )
        replay_rows = stored_lists.unionByName(warehouse.preview(staged_lists)).drop(
            "business_date"
        )
        validated = materialize(
            validate_rows(select_latest_file_rows(replay_rows, feed), feed.source)
        )
        valid = validated.where("reason IS NULL").selectExpr(
            "record.*", "business_date"
        )
        staged_quarantine = warehouse.draft(
            feed.quarantine, validated.where("reason IS NOT NULL")
        )
        writes = [
            staged_lists,
            staged_quarantine.replacing(business_date=replay_dates),
            rollback,
        ]
        [key] = feed.target.key
        for pass_dates in batched(replay_dates, Settings.dates_per_pass):
            prior_history = history.drop("business_date")
            pass_rows = _on(valid, *pass_dates)
            versions = apply_daily_snapshots(
                prior_history, pass_rows, pass_dates, key, feed.null_safe
            )
            staged_versions = warehouse.draft(
                feed.target, versions, labels=["business_date"]
            )
            snapshots = warehouse.preview(staged_versions.only(**CURRENT_PARTITION))
            staged_current = staged_versions.only(
                business_date=pass_dates[-1:], **CURRENT_PARTITION
            )
            writes += [
                warehouse.draft(TERMINAL_SNAPSHOTS, snapshots).replacing(
                    business_date=pass_dates
                ),
                staged_versions.only(deleted_flg=["true"]),
                staged_current.replacing(**CURRENT_PARTITION),
            ]
            history = warehouse.preview(staged_current)
        return writes

    return StreamJob("terminals", warehouse, feed_rows, process_batch)


def ingest_files(
    warehouse: Warehouse, files: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> StreamJob:
    """Stage files as they arrive, and retract those superseded by a file whose path sorts later."""

    def process_batch(batch: DataFrame) -> list[StagedWrite]:
        return draft_intake(warehouse, LandingTable(batch, feeds))

    return StreamJob("landing", warehouse, files, process_batch)


def _select_dated_rows(df: DataFrame, feed: Feed) -> DataFrame:
    with_date = df.withColumn(
        "business_date", parse_filename_date("source_path", feed.pattern)
    )
    return with_date.where("business_date IS NOT NULL")


def _on(df: DataFrame, *dates: date) -> DataFrame:
    return df.where(is_in_dates("business_date", dates))
