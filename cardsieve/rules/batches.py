"""Assign transactions to batches for rule evaluation.

A *batch* is one nightly evaluation. Its rows carry a ``batch`` number and a ``watermark``. Only
rows at or after the watermark are reported; rows in the lookback window serve as context. The rules
evaluate each batch independently, so any number of batches can be processed in one pass.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod

from cardsieve.functions.times import epoch_micros, interval_sql, micros

# Default watermark for a table that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1)


def batch_by_watermark(
    transactions: DataFrame, watermarks: Sequence[datetime], lookback: timedelta
) -> DataFrame:
    """Build one batch per watermark, numbered from 0, of rows since ``watermark - lookback``."""
    recent_df = filter_since_watermark(transactions, min(watermarks), lookback)
    literals = [f"TIMESTAMP_NTZ '{watermark}'" for watermark in watermarks]
    if len(watermarks) == 1:
        return recent_df.selectExpr("*", "0 AS batch", f"{literals[0]} AS watermark")
    return recent_df.selectExpr(
        "*", f"posexplode(array({', '.join(literals)})) AS (batch, watermark)"
    ).where(f"trans_date >= watermark - {interval_sql(lookback)}")


def batch_by_day(
    transactions: DataFrame, lookback: timedelta, days: Collection[date] | None = None
) -> DataFrame:
    """Build one batch per calendar day, restricted to ``days`` if given.

    Each batch excludes transactions after its day. ``batch`` is the number of days since the Unix
    epoch. Rows within ``lookback`` before midnight are also context for the next day's batch.
    """
    min_watermark = datetime.combine(min(days), time()) if days else INITIAL_WATERMARK
    if days:
        transactions = _filter_through_day(transactions, max(days))
    last_day = f"unix_date(date(trans_date + {interval_sql(lookback)}))"
    batched_df = (
        filter_since_watermark(transactions, min_watermark, lookback)
        .selectExpr(
            "*", f"explode(sequence(unix_date(date(trans_date)), {last_day})) AS batch"
        )
        .selectExpr(
            "*", "CAST(date_from_unix_date(batch) AS TIMESTAMP_NTZ) AS watermark"
        )
    )
    if days is not None:
        batched_df = batched_df.where(
            batched_df.batch.isin([(day - date(1970, 1, 1)).days for day in days])
        )
    return batched_df.where(f"watermark >= TIMESTAMP_NTZ '{INITIAL_WATERMARK}'")


def filter_since_watermark(
    transactions: DataFrame, watermark: datetime, lookback: timedelta
) -> DataFrame:
    """Keep rows at or after ``watermark - lookback``, pruning partitions of a stored fact table."""
    cutoff = max(watermark, datetime.min + lookback) - lookback
    if "horizon" in transactions.columns:
        transactions = transactions.where(
            f"horizon IS NULL OR horizon >= DATE '{cutoff.date()}'"
        )
    return transactions.where(f"trans_date >= TIMESTAMP_NTZ '{cutoff}'")


def is_near_midnight(time_column: str, tolerance: timedelta) -> Column:
    """Check whether a timestamp is at most ``tolerance`` before or after midnight."""
    shifted = epoch_micros(time_column) + micros(tolerance)
    return pmod(shifted, micros(timedelta(days=1))) <= 2 * micros(tolerance)


def _filter_through_day(transactions: DataFrame, day: date) -> DataFrame:
    """Keep rows through the end of ``day``, reading only late-arriving rows from later files."""
    if "horizon" in transactions.columns:
        is_later = (
            f"horizon > DATE '{day}' AND horizon >= coalesce(business_date, horizon)"
        )
        transactions = transactions.where(f"horizon IS NULL OR NOT ({is_later})")
    return transactions.where(
        f"trans_date <= TIMESTAMP_NTZ '{datetime.combine(day, time.max)}'"
    )
