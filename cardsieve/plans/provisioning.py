"""Warehouse setup and watermark management."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import SparkSession

from cardsieve import tables
from cardsieve.plans.upkeep import stage_compaction
from cardsieve.rules.batches import INITIAL_WATERMARK
from cardsieve.session import create_literal_df
from cardsieve.settings import Settings
from cardsieve.sources.warehouse import StagedWrite, Warehouse
from cardsieve.tables import WATERMARKS, Table


def warehouse_tables(settings: Settings) -> list[Table]:
    """Return all tables maintained by the batch jobs."""
    sources = [*settings.entities, *settings.feeds]
    return [
        *(source.staging for source in sources),
        *(source.quarantine for source in sources),
        *(feed.landed for feed in settings.feeds),
        *tables.HISTORIES.values(),
        tables.TRANSACTIONS,
        tables.BLACKLIST,
        tables.FRAUD_REPORT,
        tables.WATERMARKS,
        tables.SYNC_LOG,
        tables.LOADED_FILES,
        tables.LANDED_FILES,
        tables.ARCHIVED_FILES,
        tables.ARCHIVE_LOG,
        tables.FILE_QUARANTINE,
    ]


def open_warehouse(spark: SparkSession, settings: Settings) -> Warehouse:
    """Open the warehouse and create any missing tables, preserving existing data."""
    warehouse = Warehouse(spark, settings.warehouse, settings.table_names)
    warehouse.create(warehouse_tables(settings), settings.existing_tables)
    return warehouse


def stage_fact_repartition(warehouse: Warehouse) -> list[StagedWrite]:
    """Stage a one-time copy of the transactions fact into daily partitions if it is read in place."""
    in_place = warehouse.reads_in_place(tables.TRANSACTIONS)
    return [stage_compaction(warehouse, tables.TRANSACTIONS)] if in_place else []


def register_views(warehouse: Warehouse, settings: Settings) -> None:
    """Register each table's current snapshot as a temporary view under its stored name."""
    for table in warehouse_tables(settings):
        warehouse.read(table).createOrReplaceTempView(
            f"`{warehouse.stored_name(table)}`"
        )


def read_watermarks(warehouse: Warehouse) -> dict[str, datetime]:
    """Return the stored watermark for each staging table."""
    return {
        row.table_name: row.max_update_dt
        for row in warehouse.read(WATERMARKS).collect()
    }


def stage_watermarks(
    warehouse: Warehouse, snapshots: Mapping[date, Mapping[str, datetime]]
) -> StagedWrite:
    """Stage a snapshot of all watermarks after each date, labelled with that ``business_date``."""
    rows = [
        {
            "table_name": name,
            "max_update_dt": watermark.isoformat(),
            "business_date": day,
        }
        for day, watermarks in snapshots.items()
        for name, watermark in watermarks.items()
    ]
    watermarks_df = create_literal_df(
        warehouse.spark, f"{WATERMARKS.schema}, business_date date", rows
    )
    return warehouse.draft(WATERMARKS, watermarks_df, labels=["business_date"])


def seed_watermarks(warehouse: Warehouse, settings: Settings) -> dict[str, datetime]:
    """Initialize missing staging table watermarks to 1900-01-01 and return all watermarks."""
    stored = read_watermarks(warehouse)
    table_names = [
        source.staging.name for source in (*settings.entities, *settings.feeds)
    ]
    seeded = {**dict.fromkeys(table_names, INITIAL_WATERMARK), **stored}
    if seeded != stored:
        _store_watermarks(warehouse, seeded)
    return seeded


def set_watermark(warehouse: Warehouse, table_name: str, watermark: datetime) -> None:
    """Set one staging table's watermark. Moving it backwards is allowed."""
    _store_watermarks(warehouse, {**read_watermarks(warehouse), table_name: watermark})


def _store_watermarks(warehouse: Warehouse, watermarks: Mapping[str, datetime]) -> None:
    latest_date = max(watermarks.values()).date()
    warehouse.publish(
        stage_watermarks(warehouse, {latest_date: watermarks}).replacing()
    )
