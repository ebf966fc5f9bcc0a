"""The load steps of the nightly job as standalone queries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardsieve import tables
from cardsieve.plans.bank_sync import stage_bank_tables, sync_bank_tables
from cardsieve.plans.feed_loads import load_feeds, stage_feeds
from cardsieve.plans.upkeep import rebuild_history
from cardsieve.quality.deliveries import summarize_loads
from cardsieve.queries.folder import DataFolder
from cardsieve.settings import (
    ACCOUNTS,
    BLACKLIST_FILES,
    CARDS,
    CLIENTS,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    Entity,
    Feed,
)


def bank_table_extract(spark: SparkSession, data_dir: str, **changes: Any) -> DataFrame:
    """Stage the bank's client table, quarantining null or duplicate keys and oversized strings."""
    folder = DataFolder(spark, data_dir)
    warehouse, settings = folder.warehouse(entities=(CLIENTS,), **changes)
    stage_bank_tables(warehouse, settings)
    return warehouse.read(CLIENTS.staging)


def bank_snapshot_sync(spark: SparkSession, data_dir: str, **changes: Any) -> DataFrame:
    """Merge all three bank extracts into their history tables and log the outcome per key."""
    return sync_bank_tables(*DataFolder(spark, data_dir).warehouse(**changes)).drop(
        "run_date"
    )


def clients_history_merge(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Return the client history after merging the bank extract."""
    return _merged(spark, data_dir, CLIENTS, **changes)


def accounts_history_merge(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Return the account history after merging the bank extract."""
    return _merged(spark, data_dir, ACCOUNTS, **changes)


def cards_history_merge(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Return the card history after merging the bank extract; the merge key is not trimmed."""
    return _merged(spark, data_dir, CARDS, **changes)


def transactions_fact_load(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Clean, validate and load the transaction files, and return the inserted fact rows."""
    inserted = _load_feed(spark, data_dir, TRANSACTION_FILES, **changes)
    return inserted.selectExpr(
        *tables.TRANSACTION_COLUMNS, "business_date AS file_date"
    )


def blacklist_fact_load(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Load and deduplicate the cumulative blacklist files, keeping each entry's first file date."""
    inserted = _load_feed(spark, data_dir, BLACKLIST_FILES, **changes)
    return inserted.withColumnRenamed("business_date", "file_date")


def terminals_history_load(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Return the terminal history after applying the daily snapshots in date order."""
    folder = DataFolder(spark, data_dir)
    warehouse, settings = folder.warehouse(feeds=(TERMINAL_FILES,), **changes)
    load_feeds(warehouse, settings)
    return warehouse.read(tables.TERMINAL_HISTORY)


def terminals_history_rebuild(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Rebuild the terminal history from snapshots, with null-safe change and delete detection."""
    folder = DataFolder(spark, data_dir)
    warehouse, _ = folder.warehouse(**changes)
    rebuild_history(warehouse, TERMINAL_FILES, folder.read(TERMINAL_FILES.delivered))
    return warehouse.read(tables.TERMINAL_HISTORY)


def staging_replace(spark: SparkSession, data_dir: str, **changes: Any) -> DataFrame:
    """Return the terminals staging table after overwriting it with each daily snapshot in order."""
    folder = DataFolder(spark, data_dir)
    warehouse, settings = folder.warehouse(feeds=(TERMINAL_FILES,), **changes)
    stage_feeds(warehouse, settings)
    return warehouse.read(TERMINAL_FILES.staging)


def transactions_quarantine(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Return the raw quarantined feed rows with their rejection reasons, for the sender to fix."""
    folder = DataFolder(spark, data_dir)
    warehouse, settings = folder.warehouse(feeds=(TRANSACTION_FILES,), **changes)
    stage_feeds(warehouse, settings)
    quarantined = warehouse.read(TRANSACTION_FILES.quarantine)
    feed_columns = tables.TRANSACTION_FEED.columns
    return quarantined.selectExpr("business_date AS file_date", *feed_columns, "reason")


def feed_watermarks(spark: SparkSession, data_dir: str, **changes: Any) -> DataFrame:
    """Provision the warehouse, stage pending feeds, and return each staging table's watermark."""
    warehouse, settings = DataFolder(spark, data_dir).warehouse(**changes)
    stage_feeds(warehouse, settings)
    return warehouse.read(tables.WATERMARKS)


def feed_load_summary(spark: SparkSession, data_dir: str, **changes: Any) -> DataFrame:
    """Load pending feeds and return file counts and row counts by outcome per date and feed."""
    warehouse, settings = DataFolder(spark, data_dir).warehouse(**changes)
    load_feeds(warehouse, settings)
    return summarize_loads(warehouse, settings.feeds)


def _merged(
    spark: SparkSession, data_dir: str, entity: Entity, **changes: Any
) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    warehouse, settings = folder.warehouse(entities=(entity,), **changes)
    sync_bank_tables(warehouse, settings)
    return warehouse.read(entity.target)


def _load_feed(
    spark: SparkSession, data_dir: str, feed: Feed, **changes: Any
) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    warehouse, settings = folder.warehouse(feeds=(feed,), **changes)
    version_before_load = warehouse.version
    load_feeds(warehouse, settings)
    return warehouse.read(feed.target, after=version_before_load)
