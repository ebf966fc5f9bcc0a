"""Ingest the offices' landing folders, storing raw rows by feed and date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardsieve.functions.paths import parse_filename_date
from cardsieve.operators.skew import skew_join
from cardsieve.plans.archive import draft_archive
from cardsieve.plans.upkeep import draft_upsert
from cardsieve.session import run_concurrently, materialize, materialize_and_count
from cardsieve.settings import Feed
from cardsieve.sources.feeds import (
    HOLDS_SLOT,
    SLOT_KEY,
    FileFeedSource,
    extract_feed_rows,
    extract_read_errors,
    read_records,
)
from cardsieve.sources.warehouse import StagedWrite, Warehouse
from cardsieve.tables import FILE_QUARANTINE, LANDED_FILES


def ingest_files(warehouse: Warehouse, source: FileFeedSource) -> None:
    """Ingest unprocessed files, then mark them as archived."""
    warehouse.publish(*draft_intake(warehouse, source))
    warehouse.publish(draft_archive(warehouse, warehouse.read(LANDED_FILES)))


def draft_intake(warehouse: Warehouse, source: FileFeedSource) -> list[StagedWrite]:
    """Stage writes for the rows, read errors and status of every new file.

    A new file that outranks an earlier one with the same ``SLOT_KEY`` supersedes it, and the
    earlier file's rows and errors are deleted. The same applies to the old rows and errors of a
    file whose content has changed; its path keeps a single status row. A new file that is
    outranked by an earlier one is never parsed.
    """
    existing_files = warehouse.read(LANDED_FILES)
    delivery = source.fetch(existing_files, applied={})
    statuses, stale_files, stale_rows = delivery.files, None, None
    if warehouse.published(LANDED_FILES).folders:
        redelivered = existing_files.join(statuses, "file_path", "left_semi")
        outranked = existing_files.where(HOLDS_SLOT).join(
            statuses.where(HOLDS_SLOT), SLOT_KEY, "left_semi"
        )
        replaced, replaced_count = materialize_and_count(
            redelivered.unionByName(outranked).distinct()
        )
        if replaced_count:
            superseded = replaced.join(statuses, "file_path", "left_anti").withColumns(
                {"status": lit("superseded"), "row_count": lit(None)}
            )
            statuses = statuses.unionByName(superseded)
            stale_files = replaced.select("file_path")
            stale_rows = stale_files.toDF("source_path")

    def stage_feed_rows(feed: Feed) -> StagedWrite:
        feed_df = extract_feed_rows(delivery.records, feed)
        return draft_upsert(warehouse, feed.landed, feed_df, stale_rows)

    return run_concurrently(
        warehouse.spark,
        [
            partial(draft_upsert, warehouse, LANDED_FILES, statuses, stale_files),
            partial(
                draft_upsert, warehouse, FILE_QUARANTINE, delivery.faults, stale_files
            ),
            *(partial(stage_feed_rows, feed) for feed in source.feeds),
        ],
    )


def read_all_files(warehouse: Warehouse, files: DataFrame, feed: Feed) -> DataFrame:
    """Read all of a feed's files from any folder, including duplicate deliveries.

    Read errors are written to the file quarantine, unless the file is already listed there.
    """
    feed_files = files.where(parse_filename_date("file_path", feed.pattern).isNotNull())
    records = materialize(read_records(feed_files, feed))
    quarantined_paths = warehouse.read(FILE_QUARANTINE).select("file_path").distinct()
    new_errors = skew_join(
        extract_read_errors(records), quarantined_paths, ["file_path"], "left_anti"
    )
    warehouse.publish(warehouse.draft(FILE_QUARANTINE, new_errors))
    return extract_feed_rows(records, feed)
