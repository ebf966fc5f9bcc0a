"""Write the fraud report, partitioned by batch date and rule."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardsieve import tables
from cardsieve.functions.times import date_array_sql
from cardsieve.operators.skew import skew_join
from cardsieve.plans.provisioning import read_watermarks
from cardsieve.rules.batches import (
    INITIAL_WATERMARK,
    batch_by_day,
    filter_since_watermark,
    batch_by_watermark,
)
from cardsieve.rules.detection import ALL_RULES, detect
from cardsieve.rules.directory import ReferenceData
from cardsieve.session import run_concurrently, materialize, union_all
from cardsieve.settings import TRANSACTION_FILES, Settings
from cardsieve.sources.warehouse import StagedWrite, Warehouse
from cardsieve.tables import FRAUD_REPORT, TRANSACTIONS, Table

# Progress marker listing the batches that are loaded but not yet reported.
UNREPORTED = "unreported"


class PendingBatch(NamedTuple):
    """A loaded business date, its transactions watermark and the resulting warehouse version."""

    batch_date: str
    watermark: str
    version: int


def report_pending(warehouse: Warehouse, settings: Settings) -> None:
    """Run the fraud rules for all loaded but unreported dates in a single pass.

    Each date is evaluated against the transactions, blacklist and terminals as of its load.
    A hit is dropped if an earlier batch has reported the same event time, passport and rule.
    """
    batches = [PendingBatch(*batch) for batch in warehouse.mark(UNREPORTED, [])]
    if not batches:
        return
    watermarks = [datetime.fromisoformat(batch.watermark) for batch in batches]

    def read_batch_transactions() -> DataFrame:
        fact_df = _with_first_batch(warehouse, TRANSACTIONS, batches)
        lookback = settings.thresholds.reach
        if min(watermarks) > INITIAL_WATERMARK:
            fact_df = materialize(
                filter_since_watermark(fact_df, min(watermarks), lookback)
            )
        batched_df = batch_by_watermark(fact_df, watermarks, lookback)
        return batched_df.where("first_batch <= batch").drop("first_batch")

    def read_reference_table(table: Table) -> DataFrame:
        if table is tables.BLACKLIST:
            return _with_first_batch(warehouse, table, batches)
        if table is tables.TERMINAL_HISTORY:
            return union_all(
                warehouse.read(table, batch.version).selectExpr(
                    "*", f"{index} AS batch"
                )
                for index, batch in enumerate(batches)
            )
        return warehouse.read(table)

    directory = ReferenceData(read_reference_table)
    transactions, _owners, _cities = run_concurrently(
        warehouse.spark,
        [read_batch_transactions, lambda: directory.owners, lambda: directory.cities],
    )
    hits = detect(transactions, directory, settings.thresholds)
    reported_hits = warehouse.read(FRAUD_REPORT).where(
        f"horizon >= DATE '{min(watermarks).date()}'"
    )
    dates_sql = date_array_sql(batch.batch_date for batch in batches)
    report_df = _exclude_reported_hits(materialize(hits), reported_hits).selectExpr(
        "*",
        f"{dates_sql}[batch] AS batch_date",
        f"DATE '{settings.run_date}' AS report_dt",
    )
    warehouse.publish(warehouse.draft(FRAUD_REPORT, report_df), **{UNREPORTED: []})


def report_since(
    warehouse: Warehouse,
    settings: Settings,
    watermark: datetime = INITIAL_WATERMARK,
    rules: Collection[str] = ALL_RULES,
    directory: ReferenceData | None = None,
) -> None:
    """Report hits for ``rules`` from ``watermark`` onward, using its date as the batch date.

    A rerun overwrites only these rules' partitions for that batch. Pass ``directory`` to read
    the histories and blacklist from outside the warehouse.
    """
    batch = batch_by_watermark(
        warehouse.read(TRANSACTIONS), [watermark], settings.thresholds.reach
    )
    if watermark > INITIAL_WATERMARK:
        # Each rule reads these rows, and a fact table read in place has no partitions to prune.
        batch = materialize(batch)
    hits = detect(
        batch, directory or ReferenceData(warehouse.read), settings.thresholds, rules
    )
    staged = _stage_report(
        warehouse, hits, f"DATE '{watermark.date()}'", f"DATE '{settings.run_date}'"
    )
    warehouse.publish(staged.replacing(batch_date=[watermark.date()], rule=rules))


def report_since_stored_watermark(
    warehouse: Warehouse, settings: Settings, directory: ReferenceData | None = None
) -> None:
    """Run nightly detection from the stored transactions watermark; do nothing if it is missing."""
    if watermark := read_watermarks(warehouse).get(TRANSACTION_FILES.staging.name):
        report_since(warehouse, settings, watermark, directory=directory)


def rebuild_report(
    warehouse: Warehouse, settings: Settings, directory: ReferenceData | None = None
) -> None:
    """Rebuild the full report from all transactions, using each event date as the batch date."""
    batch = batch_by_watermark(
        warehouse.read(TRANSACTIONS), [INITIAL_WATERMARK], settings.thresholds.reach
    )
    hits = detect(
        batch, directory or ReferenceData(warehouse.read), settings.thresholds
    )
    staged = _stage_report(
        warehouse, hits, "CAST(event_dt AS DATE)", f"DATE '{settings.run_date}'"
    )
    warehouse.publish(staged.replacing())


def backfill_report(
    warehouse: Warehouse,
    settings: Settings,
    days: Collection[date] | None = None,
    directory: ReferenceData | None = None,
) -> None:
    """Backfill the nightly reports for ``days`` (default: all), leaving other dates untouched.

    Each day is evaluated without later transactions, and its report is dated the following day.
    """
    daily_batches = batch_by_day(
        warehouse.read(TRANSACTIONS), settings.thresholds.reach, days
    )
    hits = detect(
        daily_batches, directory or ReferenceData(warehouse.read), settings.thresholds
    )
    staged = _stage_report(
        warehouse, hits, "date_from_unix_date(batch)", "date_from_unix_date(batch + 1)"
    )
    warehouse.publish(
        staged.replacing() if days is None else staged.replacing(batch_date=days)
    )


def _stage_report(
    warehouse: Warehouse, hits: DataFrame, batch_date_sql: str, report_dt_sql: str
) -> StagedWrite:
    report_df = hits.selectExpr(
        "*", f"{batch_date_sql} AS batch_date", f"{report_dt_sql} AS report_dt"
    )
    return warehouse.draft(FRAUD_REPORT, report_df)


def _with_first_batch(
    warehouse: Warehouse, fact_table: Table, batches: Sequence[PendingBatch]
) -> DataFrame:
    """Read each fact row once, with ``first_batch`` set to the first batch it is visible in."""

    def read_increment(index: int, version: int) -> DataFrame:
        df = warehouse.read(fact_table, version, after=version - 1 if index else 0)
        return df.selectExpr("*", f"{index} AS first_batch")

    return union_all(
        read_increment(index, batch.version) for index, batch in enumerate(batches)
    )


def _exclude_reported_hits(hits: DataFrame, reported_hits: DataFrame) -> DataFrame:
    """Drop hits that appear in an earlier batch, keeping duplicates within a batch."""
    event_key = ["event_dt", "passport", "rule"]
    all_hits = hits.select(*event_key, "batch").unionByName(
        reported_hits.selectExpr(*event_key, "-1 AS batch")
    )
    first_batches = (
        all_hits.groupBy(*event_key)
        .min("batch")
        .withColumnRenamed("min(batch)", "batch")
    )
    return skew_join(
        hits, first_batches, [*event_key, "batch"], "left_semi", nulls_equal=True
    )
