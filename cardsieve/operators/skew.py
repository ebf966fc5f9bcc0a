"""Skew handling for joins and per-key sorts where a few keys account for most of the rows.

A settlement card or a web terminal can account for a third of all transactions. :class:`HotKeys`
detects such keys from a bounded sample and determines how to split them. The sample only affects
partitioning: every row is processed, and results are the same for any sample.

Two session settings tune this module:

``spark.cardsieve.minPieceRows``
    approximate minimum rows per split; a key is hot if it fills four or more splits (16,000)
``spark.cardsieve.broadcastBytes``
    maximum measured size for broadcasting a lookup table, or all lookups of a loop (64 MiB)
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    floor,
    from_json,
    get,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.types import ArrayType

from cardsieve.session import (
    run_concurrently,
    materialize_and_sum,
    get_parallelism,
    locked_cached_property,
)

MIN_PIECE_ROWS = 16_000
BROADCAST_BYTES = 64 * 2**20
PIECES_PER_TASK = 8
MIN_PIECES_PER_KEY = 4
MAX_PIECES = 2**15
SAMPLES_PER_PIECE = 16

# The slice number assigned to rows whose key is not split.
UNCUT = -1


class HotKeys:
    """Detects the keys of ``rows`` that are too large for one task and computes their split points.

    Detection is lazy. The first use makes one pass over ``rows`` and collects at most
    ``MAX_PIECES * SAMPLES_PER_PIECE`` sampled points, regardless of input size. Several instances
    can share one pass by passing ``draw``, which returns a sample of :attr:`point` values.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        draw: Callable[[], list[Row]] | None = None,
    ):
        self.key = list(key)
        self.order = list(order_by)
        self._draw = draw or (lambda: self.points_of(downsample(rows)))
        self._fingerprint = f"xxhash64({', '.join(key)})"

    @property
    def point(self) -> str:
        """SQL expression for a struct of the row's key hash and its sort columns."""
        return (
            f"struct({', '.join([f'{self._fingerprint} AS fingerprint', *self.order])})"
        )

    def points_of(self, sample: DataFrame) -> list[Row]:
        """Collect a bounded number of :attr:`point` values from ``sample``."""
        return [
            point
            for (point,) in sample_by_bucket(
                sample.selectExpr(f"{self.point} AS point")
            )
        ]

    def exist(self) -> bool:
        """Return whether any key is hot."""
        return bool(self._cuts)

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return expr(self._is_hot)

    def pieces(self) -> Column:
        """Return the number of splits for the row's key, which is 1 unless the key is hot."""
        if not self.exist():
            return lit(1)
        # Spark map lookups are linear scans, so put the most frequent keys first.
        by_frequency = sorted(self._cuts.items(), key=lambda entry: -len(entry[1]))
        split_counts = ", ".join(
            f"{key}L, {len(bounds) + 1}" for key, bounds in by_frequency
        )
        return expr(f"IF({self._is_hot}, map({split_counts})[{self._fingerprint}], 1)")

    def salted(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Add a ``salt`` column that assigns each row to one of its key's splits.

        The salt is a hash of ``spread_by`` rather than a random number, so a retried task sends
        every row to the same partition.
        """
        return rows.withColumn("salt", pmod(F.hash(spread_by), self.pieces()))

    def copied(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per ``salt`` value of its key."""
        return rows.withColumn("salt", explode(sequence(lit(0), self.pieces() - 1)))

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``slice``: a range partition number for hot keys, or :data:`UNCUT` for other keys.

        The number is non-decreasing in the key's sort order. Slices are roughly equal in size, even
        if all of a key's rows share one timestamp. The number is found by binary search over the
        split points, using one projection per bit to keep the search inside generated code.
        """
        if not self.exist():
            return rows.withColumn("slice", lit(UNCUT))
        split_points = [
            bound.asDict() for bounds in self._cuts.values() for bound in bounds
        ]
        point_sql = f"IF({self._is_hot}, {self.point}, NULL) AS point"
        with_slice = rows.selectExpr("*", point_sql, "0 AS slice")
        points_type = ArrayType(with_slice.schema["point"].dataType)
        for bit in reversed(range(len(split_points).bit_length())):
            pivots_json = json.dumps(
                split_points[2**bit - 1 :: 2 ** (bit + 1)], default=str
            )
            pivot = get(from_json(lit(pivots_json), points_type), "slice")
            with_slice = with_slice.withColumn("pivot", pivot).withColumn(
                "slice", expr("2 * slice + IF(pivot <= point, 1, 0)")
            )
        return with_slice.selectExpr(
            *rows.columns, f"IF(point IS NULL, {UNCUT}, slice) AS slice"
        )

    @property
    def _is_hot(self) -> str:
        keys = ", ".join(f"{key}L" for key in self._cuts)
        return f"{self._fingerprint} IN ({keys})" if keys else "false"

    @locked_cached_property
    def _cuts(self) -> dict[int, list[Row]]:
        """The sorted split points of each hot key, in ascending fingerprint order."""
        points_by_key = defaultdict(list)
        for point in self._draw():
            points_by_key[point.fingerprint].append(point)
        split_points = {}
        for key, points in sorted(points_by_key.items()):
            if is_hot_key_candidate(len(points)):
                num_splits = len(points) // SAMPLES_PER_PIECE
                points.sort(
                    key=lambda point: [(value is not None, value) for value in point]
                )
                split_points[key] = [
                    points[i * len(points) // num_splits] for i in range(1, num_splits)
                ]
        return split_points


def is_hot_key_candidate(sample_count: int) -> bool:
    """Return whether a key with ``sample_count`` sampled rows is large enough to split."""
    return sample_count >= MIN_PIECES_PER_KEY * SAMPLES_PER_PIECE


def downsample(rows: DataFrame) -> DataFrame:
    """Sample at a rate that yields about ``SAMPLES_PER_PIECE`` rows per minimum-size split."""
    min_split_rows = rows.sparkSession.conf.get(
        "spark.cardsieve.minPieceRows", str(MIN_PIECE_ROWS)
    )
    return rows.sample(min(SAMPLES_PER_PIECE / int(min_split_rows), 1.0), seed=1)


def sample_by_bucket(rows: DataFrame) -> list[Row]:
    """Randomly assign rows to a fixed number of buckets and collect one row per bucket."""
    max_splits = min(PIECES_PER_TASK * get_parallelism(rows.sparkSession), MAX_PIECES)
    random_key_sql = f"rand(104729) * {max_splits * SAMPLES_PER_PIECE} AS ticket"
    sampled = (
        rows.selectExpr("struct(*) AS entry", random_key_sql)
        .groupBy(floor("ticket"))
        .agg(expr("min_by(entry, ticket) AS entry"))
    )
    return sampled.select("entry.*").collect()


@dataclass(frozen=True)
class Lookup:
    """A lookup table, such as card owners, that is joined to fact rows on the ``on`` columns.

    Such a table grows with the bank, so it is broadcast only if its measured ``size`` in bytes is
    within the limit. Otherwise both sides are shuffled, with the fact table's hot keys salted.
    """

    rows: DataFrame
    on: Sequence[str]
    size: int

    @classmethod
    def of(cls, rows: DataFrame, *on: str) -> Lookup:
        """Materialize ``rows`` to shared storage and measure their size in the same pass."""
        materialized, size = materialize_and_sum(rows, row_bytes_sql(rows))
        return cls(materialized, on, size)

    @classmethod
    def of_stored(cls, rows: DataFrame, *on: str) -> Lookup:
        """Build a lookup from already materialized ``rows``, measuring their size."""
        [(size,)] = rows.selectExpr(
            f"coalesce(sum({row_bytes_sql(rows)}), 0)"
        ).collect()
        return cls(rows, on, size)

    @classmethod
    def each(cls, **rows_by_key: DataFrame) -> list[Lookup]:
        """Build one lookup per join key, concurrently."""
        spark = next(iter(rows_by_key.values())).sparkSession
        return run_concurrently(
            spark, (partial(cls.of, rows, on) for on, rows in rows_by_key.items())
        )

    def narrowed(self, rows: DataFrame, *on: str) -> Lookup:
        """Derive a lookup from ``rows``, optionally with a different join key.

        ``rows`` must be no larger than this lookup. They are measured only if this lookup is too
        large to broadcast.
        """
        join_keys = on or self.on
        return (
            Lookup(rows, join_keys, self.size)
            if self.fits_broadcast
            else Lookup.of(rows, *join_keys)
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast limit. False if broadcasts are disabled."""
        conf = self.rows.sparkSession.conf
        if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
            return False
        return self.size <= int(
            conf.get("spark.cardsieve.broadcastBytes", str(BROADCAST_BYTES))
        )

    def attach(
        self,
        facts: DataFrame,
        hot: HotKeys,
        how: str = "inner",
        condition: str = "true",
        spread_by: str = "trans_id",
    ) -> DataFrame:
        """Join ``facts`` to this table (inner or any left join), with an optional ``condition``."""
        if self.fits_broadcast:
            return _join(facts, broadcast(self.rows), self.on, how, condition=condition)
        salted = hot.salted(facts, spread_by)
        replicated = hot.copied(self.rows)
        return _join(
            salted, replicated, [*self.on, "salt"], how, condition=condition
        ).drop("salt")


class RepeatedJoin:
    """Context manager for joining materialized ``rows`` on ``key`` to a series of lookups.

    The broadcast limit applies to the combined size of the lookups. The first time one does not
    fit, the rows are repartitioned by key, with hot keys salted, and persisted to executor disk
    until the ``with`` block ends. After that, only the lookups are shuffled. Partitions lost with
    an executor are recomputed from the materialized rows.
    """

    def __init__(self, rows: DataFrame, key: str, spread_by: str):
        self._rows = rows
        self._on = [key, "salt"]
        self._spread_by = spread_by
        self._hot = HotKeys(rows, [key])
        self._dealt: DataFrame | None = None
        self._broadcast_bytes = 0

    def __enter__(self) -> RepeatedJoin:
        return self

    def __exit__(self, *_: object) -> None:
        if self._dealt is not None:
            self._dealt.unpersist()

    def to(self, lookup: Lookup) -> DataFrame:
        """Inner join the rows to ``lookup``, broadcasting it if it fits the remaining limit."""
        if not replace(lookup, size=self._broadcast_bytes + lookup.size).fits_broadcast:
            return self.to_shuffled(lookup.rows)
        self._broadcast_bytes += lookup.size
        return lookup.attach(self._rows, self._hot)

    def to_shuffled(self, lookup: DataFrame) -> DataFrame:
        """Inner join the repartitioned rows to ``lookup`` by sort-merge, never by broadcast."""
        if self._dealt is None:
            salted = self._hot.salted(self._rows, self._spread_by)
            repartitioned = salted.repartition(
                get_parallelism(salted.sparkSession), *self._on
            )
            self._dealt = repartitioned.sortWithinPartitions(*self._on).persist(
                StorageLevel.DISK_ONLY
            )
            # Spark knows the partitioning of a persisted DataFrame only after it is materialized.
            self._dealt.count()
        replicated = self._hot.copied(lookup).hint("merge")
        return _join(self._dealt, replicated, self._on, "inner").drop("salt")


def row_bytes_sql(rows: DataFrame) -> str:
    """Return SQL that estimates the broadcast size in bytes of a row of strings and numbers."""
    return " + ".join(
        f"coalesce(octet_length({name}), 0) + 16L" if sql_type == "string" else "16L"
        for name, sql_type in rows.dtypes
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_equal: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join whose skewed partitions adaptive execution can split.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no later
    step relies on the join's partitioning, which rules out joining to an aggregate on the same key.
    Adding a key hash to the join keys meets both conditions. Spark can still broadcast a side that
    turns out to be small.
    """
    hashed = (
        side.selectExpr("*", f"hash(string({on[0]})) AS key_hash")
        for side in (left, right)
    )
    return _join(*hashed, ["key_hash", *on], how, "<=>" if nulls_equal else "=").drop(
        "key_hash"
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    equality_op: str = "=",
    condition: str = "true",
) -> DataFrame:
    """Join on identically named columns, keeping only the left side's join keys."""
    right_names = {name: f"right_{name}" for name in on}
    key_condition = " AND ".join(
        f"{name} {equality_op} {right_names[name]}" for name in on
    )
    renamed = right.withColumnsRenamed(right_names)
    return left.join(renamed, expr(f"{key_condition} AND ({condition})"), how).drop(
        *right_names.values()
    )
