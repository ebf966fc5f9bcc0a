"""Streaming jobs that run until all available data in a data folder has been processed."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardsieve import tables
from cardsieve.queries.folder import DataFolder
from cardsieve.settings import BLACKLIST_FILES, TERMINAL_FILES, TRANSACTION_FILES
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming import alerts, loads

# Approximate micro-batch size per core when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


def stream_transactions_ingest(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Ingest the transaction stream, dropping replays and deduplicating new rows by ID."""
    folder, warehouse = _open_folder_and_warehouse(spark, data_dir, **changes)
    loads.ingest_transactions(
        warehouse, _read_stream(folder, TRANSACTION_FILES.delivered)
    ).catch_up()
    return warehouse.read(loads.INGESTED_TRANSACTIONS)


def stream_landing_intake(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Stage feed files as they arrive, retracting those superseded by a later delivery."""
    folder, warehouse = _open_folder_and_warehouse(spark, data_dir, **changes)
    loads.ingest_files(warehouse, _read_stream(folder, tables.LANDING_FILES)).catch_up()
    return warehouse.read(tables.LANDED_FILES).drop("modified_at", "digest", "office")


def stream_terminals_history(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Keep the terminal history up to date, even when snapshots arrive late or are replaced."""
    folder, warehouse = _open_folder_and_warehouse(spark, data_dir, **changes)
    snapshots = _read_stream(folder, TERMINAL_FILES.delivered)
    initial_history = folder.read(tables.TERMINAL_HISTORY)
    loads.maintain_terminal_history(warehouse, snapshots, initial_history).catch_up()
    return warehouse.read(tables.TERMINAL_HISTORY)


def stream_blocked_passport_alerts(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Emit passport alerts from the transaction and blacklist streams, in either arrival order."""
    folder, warehouse = _open_folder_and_warehouse(spark, data_dir, **changes)
    blacklist = _read_stream(folder, BLACKLIST_FILES.delivered)
    alerts.blocked_passports(
        warehouse, _read_stream(folder), blacklist, folder.directory
    ).catch_up()
    return warehouse.read(alerts.PASSPORT_ALERTS)


def stream_invalid_contract_alerts(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Emit an alert as soon as a transaction arrives on an account with an expired contract."""
    folder, warehouse = _open_folder_and_warehouse(spark, data_dir, **changes)
    alerts.invalid_contracts(
        warehouse, _read_stream(folder), folder.directory
    ).catch_up()
    return warehouse.read(alerts.CONTRACT_ALERTS)


def stream_two_cities_alerts(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Emit two-city alerts, also flagging the earlier transaction once its match arrives."""
    folder, warehouse = _open_folder_and_warehouse(spark, data_dir, **changes)
    alerts.two_cities(warehouse, _read_stream(folder), folder.directory).catch_up()
    return warehouse.read(alerts.CITY_ALERTS).drop("event_date")


def stream_amount_guessing_alerts(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Emit amount-guessing alerts, including for sequences that span micro-batches or midnight."""
    folder, warehouse = _open_folder_and_warehouse(spark, data_dir, **changes)
    alerts.amount_guessing(warehouse, _read_stream(folder)).catch_up()
    return warehouse.read(alerts.GUESSING_ALERTS).drop("event_date")


def stream_terminal_reject_windows(
    spark: SparkSession, data_dir: str, **changes: Any
) -> DataFrame:
    """Find terminals with a burst of rejected transactions in a 20-minute sliding window."""
    folder, warehouse = _open_folder_and_warehouse(spark, data_dir, **changes)
    alerts.count_terminal_windows(warehouse, _read_stream(folder)).catch_up()
    return alerts.find_reject_bursts(warehouse.read(alerts.WINDOW_COUNTS)).drop(
        "event_date"
    )


def _open_folder_and_warehouse(
    spark: SparkSession, data_dir: str, **changes: Any
) -> tuple[DataFolder, Warehouse]:
    folder = DataFolder(spark, data_dir)
    return folder, folder.warehouse(**changes)[0]


def _read_stream(
    folder: DataFolder, table: tables.Table = tables.TRANSACTIONS
) -> DataFrame:
    cores = folder.spark.sparkContext.defaultParallelism
    return folder.stream(table, maxBytesPerTrigger=BATCH_BYTES_PER_CORE * cores)
