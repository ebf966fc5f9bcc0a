"""Transactions enriched with the derived columns used by rules and analytics."""

from __future__ import annotations

import copy

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql.functions import expr, lit

from cardsieve.functions.times import epoch_micros
from cardsieve.operators.skew import (
    HotKeys,
    Lookup,
    is_hot_key_candidate,
    sample_by_bucket,
    skew_join,
    downsample,
)
from cardsieve.session import locked_cached_property


class Activity:
    """Transactions with derived columns and hot key information for cards and terminals.

    ``rows`` adds ``card`` (the trimmed card number), ``micros`` (epoch microseconds),
    ``event_date`` and the non-null flags ``rejected`` and ``succeeded``. Hot keys and the latest
    timestamp are computed lazily, together in a single pass.
    """

    def __init__(self, transactions: DataFrame):
        self.rows = transactions.withColumns(
            {
                "card": expr("trim(card_num)"),
                "micros": epoch_micros("trans_date"),
                "event_date": expr("CAST(trans_date AS DATE)"),
                "rejected": expr("oper_result <=> 'REJECT'"),
                "succeeded": expr("oper_result <=> 'SUCCESS'"),
            }
        )
        self._profile = _ActivityProfile(self.rows)
        self.hot_cards, self.hot_terminals = (
            self._profile.cards,
            self._profile.terminals,
        )

    @property
    def latest(self) -> Column:
        """A literal upper bound on transaction timestamps; null if there are no timestamps."""
        return lit(self._profile.sample_and_latest[1]).cast("timestamp_ntz")

    def hot_holders(self, holders: Lookup, key: str) -> HotKeys:
        """Return the hot values of ``key``, found by joining sampled cards to ``holders``."""

        def sample_holders() -> list[Row]:
            sample, _ = self._profile.sample_and_latest
            if not is_hot_key_candidate(len(sample)):
                return []
            cards = pa.table(
                {"card": pa.array([row.card for row in sample], pa.string())}
            )
            sample_df = self.rows.sparkSession.createDataFrame(cards)
            return hot_keys.points_of(skew_join(sample_df, holders.rows, ["card"]))

        hot_keys = HotKeys(holders.rows, [key], draw=sample_holders)
        return hot_keys

    @property
    def timeline(self) -> DataFrame:
        """Rows with a non-null card and timestamp, which can be ordered per card by time and id."""
        return self.rows.where("card_num IS NOT NULL AND trans_date IS NOT NULL")

    def where(self, condition: str) -> Activity:
        """Return a filtered copy that reuses the hot keys of the unfiltered data."""
        filtered = copy.copy(self)
        filtered.rows = self.rows.where(condition)
        return filtered


class _ActivityProfile:
    """A single-pass profile of the transactions, used to plan downstream steps."""

    def __init__(self, rows: DataFrame):
        self._rows = (
            rows if "terminal" in rows.columns else rows.withColumn("terminal", lit(""))
        )
        self.cards = HotKeys(
            rows, ["card"], ["micros", "trans_id"], lambda: self._drawn("by_card")
        )
        self.terminals = HotKeys(
            rows, ["terminal"], draw=lambda: self._drawn("by_terminal")
        )

    @locked_cached_property
    def sample_and_latest(self) -> tuple[list[Row], str | None]:
        """A bounded sample, and the latest timestamp across all rows as a string."""
        observation = Observation()
        df = self._rows.select("card", "terminal", "micros", "trans_id", "trans_date")
        sample = downsample(
            df.observe(observation, expr("string(max(trans_date)) AS latest"))
        )
        # Add a placeholder row: Spark prunes empty stages from the plan and loses their metrics.
        placeholder = df.sparkSession.range(1, numPartitions=1).selectExpr(
            "string(NULL) AS card"
        )
        points = sample.unionByName(placeholder, allowMissingColumns=True).selectExpr(
            "card",
            f"{self.cards.point} AS by_card",
            f"{self.terminals.point} AS by_terminal",
        )
        return sample_by_bucket(points), observation.get["latest"]

    def _drawn(self, column: str) -> list[Row]:
        return [row[column] for row in self.sample_and_latest[0]]
