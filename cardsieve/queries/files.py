"""Queries that read, ingest and archive files from the offices' landing folders."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans.archive import archive_deliveries
from cardsieve.plans.intake import read_all_files, ingest_files
from cardsieve.quality.deliveries import build_delivery_calendar
from cardsieve.queries.folder import DataFolder
from cardsieve.settings import BLACKLIST_FILES, TERMINAL_FILES, TRANSACTION_FILES, Feed
from cardsieve.sources.feeds import LandingTable
from cardsieve.tables import LANDED_FILES, LANDING_FILES


def feed_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files to load and the missing feeds per office and business date."""
    return build_delivery_calendar(DataFolder(spark, data_dir).read(LANDING_FILES))


def read_transaction_files(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Read all transaction files as raw text, with file path and business date."""
    return _read(spark, data_dir, TRANSACTION_FILES, **changes)


def read_terminal_workbooks(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Read all terminal workbooks, with file path and business date."""
    return _read(spark, data_dir, TERMINAL_FILES, **changes)


def read_blacklist_workbooks(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Read entry dates and passports from all blacklist workbooks, with path and business date."""
    return _read(spark, data_dir, BLACKLIST_FILES, **changes)


def landing_folder_intake(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Stage and archive the landing files, and return each file's status and row count."""
    folder = DataFolder(spark, data_dir)
    warehouse, _ = folder.warehouse(**changes)
    ingest_files(warehouse, LandingTable(folder.read(LANDING_FILES)))
    return warehouse.read(LANDED_FILES).drop("modified_at", "digest", "office")


def archive_feed_files(spark: SparkSession, data_dir: str, **changes: Any) -> DataFrame:
    """Record the feed files under their archive paths as new, duplicate or changed deliveries."""
    folder = DataFolder(spark, data_dir)
    warehouse, _ = folder.warehouse(**changes)
    return archive_deliveries(warehouse, folder.read(LANDING_FILES))


def _read(spark: SparkSession, data_dir: str, feed: Feed, **changes: Any) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    warehouse, _ = folder.warehouse(**changes)
    return read_all_files(warehouse, folder.read(LANDING_FILES), feed)
