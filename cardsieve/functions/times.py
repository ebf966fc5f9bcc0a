"""Date and ``TIMESTAMP_NTZ`` helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, expr

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def interval_sql(duration: timedelta) -> str:
    """Format a duration as a SQL interval expression."""
    return f"({micros(duration)} * INTERVAL '0.000001' SECOND)"


def date_array_sql(dates: Iterable[date | str]) -> str:
    """Format dates as a SQL ``ARRAY<DATE>`` expression."""
    literals = ", ".join(f"'{day}'" for day in dates)
    return f"CAST(array({literals}) AS ARRAY<DATE>)"


def is_in_dates(date_col: Column | str, dates: Iterable[date]) -> Column:
    """Check whether ``date_col`` is one of ``dates``.

    Unlike ``IN``, this avoids Parquet predicate pushdown through the legacy hybrid calendar, in
    which some dates do not exist.
    """
    return array_contains(
        expr(date_array_sql(dates)),
        col(date_col) if isinstance(date_col, str) else date_col,
    )


def epoch_micros(column: str) -> Column:
    """Convert a timestamp to wall-clock epoch microseconds, preserving fractional seconds."""
    return expr(
        f"({column} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
    )


def micros_to_timestamp(micros_expr: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01' + {micros_expr} * INTERVAL '0.000001' SECOND"
    )


def time_bucket(width_micros: int, micros_expr: str = "micros") -> Column:
    """Return the index of the fixed-width time bucket that contains ``micros_expr``."""
    return expr(
        f"({micros_expr} - pmod({micros_expr}, {width_micros})) DIV {width_micros}"
    )


def parse_timestamp(column: str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits, or return null."""
    return _parse_strict(column, f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP_NTZ")


def parse_date(column: str) -> Column:
    """Strictly parse ``yyyy-MM-dd``, returning null for other formats and invalid dates."""
    return _parse_strict(column, _DATE_PATTERN, "DATE")


def _parse_strict(column: str, pattern: str, sql_type: str) -> Column:
    return expr(
        rf"IF({column} RLIKE r'\A{pattern}\z', try_cast({column} AS {sql_type}), NULL)"
    )
