"""Deduplicate nightly batches against large, insert-only fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, expr

from cardsieve.functions.sql import exprs
from cardsieve.operators.skew import Lookup

# Ids that differ only in this many trailing characters belong to the same block.
BLOCK_DIGITS = 3


class IdRangeFilter:
    """A pre-join filter for a fact table, built from a single-column DataFrame of ids.

    Ids increase roughly with time, so a nightly batch covers few blocks. The min/max range lets
    Parquet skip most of the history, and the block filter keeps the rest out of the shuffle even if
    an outlier widens that range. Matching rows are never dropped, regardless of id format.
    """

    def __init__(self, ids: DataFrame):
        blocks = ids.toDF("id").groupBy(expr(_block_hash_sql("id")))
        blocks = blocks.agg(*exprs("min(id) AS low", "max(id) AS high"))
        bounds = Observation()
        blocks = blocks.observe(bounds, *exprs("min(low) AS low", "max(high) AS high"))
        self._blocks = Lookup.of(blocks.select("block"), "block")
        self._range = bounds.get["low"], bounds.get["high"]

    def narrow(self, fact: DataFrame, column: str) -> DataFrame:
        """Filter ``fact`` to rows whose ``column`` could match one of the ids."""
        in_range = fact.where(col(column).between(*self._range))
        if not self._blocks.fits_broadcast:
            return in_range
        with_block = in_range.selectExpr("*", _block_hash_sql(column))
        return with_block.join(broadcast(self._blocks.rows), "block", "left_semi").drop(
            "block"
        )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by`` (ascending, nulls first); drop other columns."""
    first_row = expr(f"min(struct({', '.join(order_by)})) AS least_row")
    return df.groupBy(*keys).agg(first_row).select(*keys, "least_row.*")


def find_new_rows(
    incoming: DataFrame, fact: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the earliest incoming row by ``business_date`` for each key not yet in ``fact``."""
    value_cols = [
        name for name in incoming.columns if name not in (*keys, "business_date")
    ]
    deduplicated = deduplicate_by_key(incoming, keys, ["business_date", *value_cols])
    if fact.isEmpty():
        return deduplicated
    existing_keys = IdRangeFilter(incoming.select(keys[0])).narrow(
        fact.select(*keys), keys[0]
    )
    return deduplicated.join(existing_keys, list(keys), "left_anti")


def _block_hash_sql(column: str) -> str:
    return f"xxhash64(left({column}, length({column}) - {BLOCK_DIGITS})) AS block"
