"""Shorthand for writing column lists as SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, so ``agg`` can be used like ``selectExpr``."""
    return [expr(expression) for expression in expressions]
