"""Data quality checks for the sources, the transaction load and the history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.quality import constraints, histories, transaction_feed
from cardsieve.queries.folder import DataFolder
from cardsieve.session import union_all
from cardsieve.settings import ENTITIES, FEEDS, TRANSACTION_FILES
from cardsieve.sources.feeds import select_latest_file_rows
from cardsieve.tables import HISTORIES


def source_emptiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bank table and feed is empty."""
    return constraints.check_empty_sources(_read_sources(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that would violate the staging tables' primary key constraints."""
    return constraints.find_duplicate_keys(_read_sources(spark, data_dir))


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the source columns that the warehouse requires."""
    return constraints.count_nulls(_read_sources(spark, data_dir))


def dq_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check source string columns against the warehouse's length limits."""
    return constraints.check_text_lengths(_read_sources(spark, data_dir))


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed amount as a decimal, with a status explaining any failure."""
    feed_df = DataFolder(spark, data_dir).read(TRANSACTION_FILES.delivered)
    return transaction_feed.parse_amounts_with_status(
        feed_df.select("transaction_id", "amount")
    )


def transactions_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate, already loaded and inserted rows in each transaction file."""
    folder = DataFolder(spark, data_dir)
    return transaction_feed.audit_load(
        _read_transaction_feed(folder), folder.transactions
    )


def feed_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered transactions whose values differ from those in the fact table."""
    folder = DataFolder(spark, data_dir)
    return transaction_feed.reconcile(
        _read_transaction_feed(folder), folder.transactions
    )


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, on-time and late-arriving rows by file date and event date."""
    return transaction_feed.summarize_lateness(
        _read_transaction_feed(DataFolder(spark, data_dir))
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with zero or multiple current versions, inverted periods, overlaps or gaps."""
    folder = DataFolder(spark, data_dir)
    return histories.find_integrity_violations(
        {name: folder.read(t) for name, t in HISTORIES.items()}
    )


def bank_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source deletions and changes to or from null, which the bank merge never records."""
    folder = DataFolder(spark, data_dir)
    return union_all(
        histories.detect_drift(
            entity, folder.read(entity.source), folder.read(entity.target)
        )
        for entity in ENTITIES
    )


def _read_sources(spark: SparkSession, data_dir: str) -> constraints.Sources:
    folder = DataFolder(spark, data_dir)
    return {
        **{entity.source: folder.read(entity.source) for entity in ENTITIES},
        **{feed.source: folder.read(feed.delivered) for feed in FEEDS},
    }


def _read_transaction_feed(folder: DataFolder) -> DataFrame:
    return select_latest_file_rows(
        folder.read(TRANSACTION_FILES.delivered), TRANSACTION_FILES
    )
