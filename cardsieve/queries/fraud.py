"""Queries that run the fraud rules and build the fraud report."""

from __future__ import annotations

from datetime import date, datetime, time
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans import reporting
from cardsieve.plans.provisioning import set_watermark
from cardsieve.queries.folder import LAST_LOADED, DataFolder
from cardsieve.rules import as_of, enrichment
from cardsieve.rules.batches import INITIAL_WATERMARK
from cardsieve.settings import TRANSACTION_FILES, Thresholds
from cardsieve.tables import FRAUD_REPORT, HIT_COLUMNS

_OWNER = ["account_num", "valid_to", "client_id", "passport", "fio", "phone"]


def rule_blocked_passport(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Report transactions made with a blacklisted passport, once it is listed or expired."""
    return _report_rule(spark, data_dir, "blocked_passport", **changes)


def rule_invalid_contract(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Report transactions on an account whose contract has expired."""
    return _report_rule(spark, data_dir, "invalid_contract", **changes)


def rule_two_cities(spark: SparkSession, data_dir: str, **changes: Any) -> DataFrame:
    """Report transactions made with the same passport in different cities within an hour."""
    return _report_rule(spark, data_dir, "two_cities", **changes)


def rule_amount_guessing(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Report sequences of rejected attempts with decreasing amounts that end in a success."""
    return _report_rule(spark, data_dir, "amount_guessing", **changes)


def fraud_report_rebuild(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Rebuild and return the report, running all four rules over all transactions."""
    folder = DataFolder(spark, data_dir)
    warehouse, settings = folder.warehouse(**changes)
    reporting.rebuild_report(warehouse, settings, folder.directory)
    return warehouse.read(FRAUD_REPORT).select(*HIT_COLUMNS)


def fraud_report_incremental(
    spark: SparkSession, data_dir: str, last_loaded: date = LAST_LOADED, **changes: Any
) -> DataFrame:
    """Run one nightly batch of all four rules on the transactions since the stored watermark."""
    folder = DataFolder(spark, data_dir)
    warehouse, settings = folder.warehouse(**changes)
    set_watermark(
        warehouse, TRANSACTION_FILES.staging.name, datetime.combine(last_loaded, time())
    )
    reporting.report_since_stored_watermark(warehouse, settings, folder.directory)
    return warehouse.read(FRAUD_REPORT).select(*HIT_COLUMNS)


def fraud_report_backfill(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Backfill all nightly reports in one run, each using only transactions through its date."""
    folder = DataFolder(spark, data_dir)
    warehouse, settings = folder.warehouse(**changes)
    reporting.backfill_report(warehouse, settings, directory=folder.directory)
    return warehouse.read(FRAUD_REPORT).select(*HIT_COLUMNS, "batch_date")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with their current account, client and terminal city."""
    folder = DataFolder(spark, data_dir)
    return enrichment.with_current_owners(folder.activity, folder.directory).selectExpr(
        "trans_id",
        "trans_date",
        "card",
        "amt",
        "oper_result",
        *_OWNER,
        "city AS terminal_city",
    )


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with no matching card, account, client or terminal."""
    folder = DataFolder(spark, data_dir)
    return enrichment.find_unmatched_transactions(folder.activity, folder.directory)


def enrich_transactions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with their account, client and terminal city as of transaction time."""
    folder = DataFolder(spark, data_dir)
    return as_of.with_owners_as_of(folder.activity, folder.directory).selectExpr(
        "trans_id", "trans_date", *_OWNER, "city AS terminal_city"
    )


def rule_passport_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose passport, as of transaction time, was blacklisted or expired."""
    folder = DataFolder(spark, data_dir)
    return as_of.find_passport_hits(folder.activity, folder.directory)


def rule_contract_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expired-contract hits between current and point-in-time dimension versions."""
    folder = DataFolder(spark, data_dir)
    return as_of.find_contract_hits(folder.activity, folder.directory)


def rule_two_cities_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-city rule using the card owner and terminal city as of transaction time."""
    folder = DataFolder(spark, data_dir)
    return as_of.find_two_city_hits(
        folder.activity, folder.directory, Thresholds.city_limit
    )


def _report_rule(
    spark: SparkSession,
    data_dir: str,
    rule: str,
    watermark: datetime = INITIAL_WATERMARK,
    **changes: Any,
) -> DataFrame:
    """Write and return one rule's hits; ``changes`` overrides fields of ``Settings``."""
    folder = DataFolder(spark, data_dir)
    warehouse, settings = folder.warehouse(**changes)
    reporting.report_since(warehouse, settings, watermark, [rule], folder.directory)
    return warehouse.read(FRAUD_REPORT).select(*HIT_COLUMNS)
