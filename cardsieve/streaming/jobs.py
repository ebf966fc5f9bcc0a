"""Streaming jobs that store their state in warehouse tables.

Late rows must never be dropped, so there is no watermark that would let Spark's state store evict
old state. State is stored in Parquet instead, partitioned by day, and each micro-batch reads only
the partitions that its rows affect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.times import epoch_micros, interval_sql, micros, time_bucket
from cardsieve.operators.skew import HotKeys, Lookup
from cardsieve.plans.upkeep import stage_incremental_compaction
from cardsieve.session import materialize, temporary_steps
from cardsieve.sources.warehouse import StagedWrite, Warehouse
from cardsieve.tables import Table

# Number of micro-batches between small-file compactions.
BATCHES_PER_MERGE = 50


@dataclass(frozen=True)
class StreamJob:
    """A streaming source and the ``step`` that turns each micro-batch into staged writes.

    The writes are published together with the batch id. Spark replays the last batch on restart;
    if it was already published it is skipped, so every batch takes effect exactly once. Data that a
    step materializes is deleted afterwards, so lookups shared across batches must be built up front.

    Each table's recent rows are periodically passed through ``combine`` and compacted. Tables that
    the step writes with labels are not compacted.
    """

    name: str
    warehouse: Warehouse
    source: DataFrame
    step: Callable[[DataFrame], Sequence[StagedWrite]]
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream with the arguments of ``DataStreamWriter.trigger``."""
        return (
            self.source.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", f"{self.warehouse.root}/_streams/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        progress_key = f"stream_{self.name}"
        if batch_id <= self.warehouse.mark(progress_key, -1):
            return
        with temporary_steps(self.warehouse.spark):
            writes = self.step(batch)
        self.warehouse.publish(*writes, **{progress_key: batch_id})
        if (batch_id + 1) % BATCHES_PER_MERGE == 0:
            last_writes = {write.table.name: write for write in writes}.values()
            self._merge_small_files(
                write.table for write in last_writes if not write.label_types
            )

    def _merge_small_files(self, tables: Iterable[Table]) -> None:
        warehouse = self.warehouse
        progress_key = f"stream_{self.name}_merged"
        compacted_version = warehouse.mark(progress_key, 0)
        writes = [
            stage_incremental_compaction(
                warehouse, table, compacted_version, self.combine
            )
            for table in tables
        ]
        warehouse.publish(*writes, **{progress_key: warehouse.version + 1})


class AffectedTimeBuckets:
    """The time buckets within ``radius`` buckets of newly arrived rows, per ``key``.

    All tables involved must have ``event_dt`` and be partitioned by ``event_date``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        new_rows: DataFrame,
        key: str,
        bucket_width: timedelta,
        radius: int,
    ):
        self._warehouse = warehouse
        self._arrived = new_rows
        self._key = key
        self._radius = radius
        self._width = max(bucket_width, timedelta(microseconds=1))

    def on_its_days(self, table: Table) -> DataFrame:
        """Read the table's daily partitions that cover the affected buckets."""
        days = self._days if self._warehouse.published(table).folders else []
        return self._warehouse.read_partitions(table, event_date=days)

    def within(self, table: Table) -> DataFrame:
        """Return stored rows within ``radius`` buckets of a new row, with their ``distance``."""
        stored = self.on_its_days(table)
        if stored.isEmpty():
            return stored.selectExpr("*", "0 AS distance")
        buckets = (
            self._placed(self._arrived)
            .selectExpr(
                "*", f"explode(sequence(-{self._radius}, {self._radius})) AS step"
            )
            .groupBy(self._key, expr("cell + step AS cell"))
            .agg(expr("min(abs(step)) AS distance"))
        )
        bucketed = self._placed(stored)
        join_keys = ["cell", self._key]
        matched = Lookup.of(buckets, *join_keys).attach(
            bucketed, HotKeys(bucketed, join_keys)
        )
        return materialize(matched.select(*stored.columns, "distance"))

    @cached_property
    def _days(self) -> list[str]:
        margin = interval_sql(self._width * (self._radius + 1))
        date_range = f"sequence(CAST(event_dt - {margin} AS DATE), CAST(event_dt + {margin} AS DATE))"
        days = self._arrived.selectExpr(f"explode({date_range}) AS day").distinct()
        return [day for (day,) in days.selectExpr("string(day)").collect()]

    def _placed(self, rows: DataFrame) -> DataFrame:
        with_micros = rows.withColumn("micros", epoch_micros("event_dt"))
        return with_micros.withColumn("cell", time_bucket(micros(self._width)))
