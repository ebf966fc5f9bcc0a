"""End-to-end runs of the nightly job."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardsieve import tables
from cardsieve.plans.nightly import run_nightly
from cardsieve.queries.folder import DataFolder
from cardsieve.session import union_all
from cardsieve.sources.warehouse import Warehouse


class SimulatedInterruption(Exception):
    """Raised to interrupt a run deliberately when testing recovery."""


def daily_fraud_run(spark: SparkSession, data_dir: str, **changes: Any) -> DataFrame:
    """Sync the bank tables, load each pending feed date and report its new fraud hits."""
    return _read_report(
        run_nightly(spark, DataFolder(spark, data_dir).settings(**changes))
    )


def file_to_report_run(spark: SparkSession, data_dir: str, **changes: Any) -> DataFrame:
    """Run the nightly job on landed text files and workbooks; each date covers all offices."""
    folder = DataFolder(spark, data_dir)
    landing = folder.location(tables.LANDING_FILES)
    settings = folder.settings(landing=landing, landing_format="file_table", **changes)
    return _read_report(run_nightly(spark, settings))


def daily_run_restart(
    spark: SparkSession, data_dir: str, stop_after: int = 2
) -> DataFrame:
    """Test recovery: interrupt, resume and rerun the nightly job, then return table row counts.

    The run is interrupted once ``stop_after`` dates (or all, if there are fewer) are loaded but
    not yet reported.
    """
    settings = DataFolder(spark, data_dir).settings()
    loaded_dates = []

    def maybe_interrupt(day: date, remaining_dates: int) -> None:
        loaded_dates.append(day)
        if len(loaded_dates) == stop_after or not remaining_dates:
            raise SimulatedInterruption

    with suppress(SimulatedInterruption):
        run_nightly(spark, settings, on_loaded=maybe_interrupt)
    run_nightly(spark, settings)
    warehouse = run_nightly(spark, settings)

    def count_rows(table: tables.Table) -> DataFrame:
        current_expr = (
            "count_if(NOT deleted_flg)" if table.is_history else "bigint(NULL)"
        )
        return warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"{current_expr} AS current_count",
        )

    fact_tables = [tables.TRANSACTIONS, tables.BLACKLIST]
    return union_all(
        map(count_rows, [*tables.HISTORIES.values(), *fact_tables, tables.FRAUD_REPORT])
    )


def _read_report(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(tables.FRAUD_REPORT).select(*tables.HIT_COLUMNS, "batch_date")
