"""Load the inputs for rules, analytics and jobs from a data folder."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from cardsieve import tables
from cardsieve.operators.activity import Activity
from cardsieve.plans.provisioning import open_warehouse
from cardsieve.rules.batches import INITIAL_WATERMARK, batch_by_watermark
from cardsieve.rules.detection import ALL_RULES, detect
from cardsieve.rules.directory import ReferenceData
from cardsieve.session import new_scratch_path
from cardsieve.settings import BLACKLIST_FILES, Settings, Thresholds
from cardsieve.sources.relational import ParquetSource
from cardsieve.sources.warehouse import Warehouse
from cardsieve.tables import Table

# The run date for the built-in queries, and the last business date loaded before it.
RUN_DATE = date(2024, 4, 4)
LAST_LOADED = date(2024, 3, 28)


class DataFolder(ParquetSource):
    """Lazily loaded tables of a data folder."""

    @cached_property
    def transactions(self) -> DataFrame:
        """The transactions fact table, without its partition columns."""
        return self.read(tables.TRANSACTIONS).drop(*tables.TRANSACTIONS.partition_by)

    @cached_property
    def activity(self) -> Activity:
        """All transactions with their derived columns."""
        return Activity(self.transactions)

    @cached_property
    def blacklist(self) -> DataFrame:
        """The raw rows from all blacklist files."""
        return self.read(BLACKLIST_FILES.delivered)

    @cached_property
    def directory(self) -> ReferenceData:
        """Reference data: the history tables and the distinct blacklist entries without nulls."""

        def read_table(table: Table) -> DataFrame:
            if table is not tables.BLACKLIST:
                return self.read(table)
            entries = self.blacklist.withColumnsRenamed(dict(BLACKLIST_FILES.mapping))
            return entries.select(*table.key).dropna().distinct()

        return ReferenceData(read_table)

    def hits(self, rules: Collection[str] = ALL_RULES) -> DataFrame:
        """Run the given rules over all transactions and return the hits."""
        batch = batch_by_watermark(
            self.transactions, [INITIAL_WATERMARK], Thresholds().reach
        )
        return detect(batch, self.directory, rules=rules)

    def settings(self, **changes: Any) -> Settings:
        """Build settings for a new warehouse seeded with this folder's fact and history tables."""
        seed_tables = [tables.TRANSACTIONS, *tables.HISTORIES.values()]
        defaults = {
            "warehouse": new_scratch_path(self.spark, "warehouse"),
            "bank": self.folder,
            "landing": self.folder,
            "landing_format": "feed_tables",
            "run_date": RUN_DATE,
            "existing_tables": {
                table.name: self.location(table) for table in seed_tables
            },
        }
        return Settings(**{**defaults, **changes})

    def warehouse(self, **changes: Any) -> tuple[Warehouse, Settings]:
        """Open a new warehouse seeded from this folder and return it with its settings."""
        settings = self.settings(**changes)
        return open_warehouse(self.spark, settings), settings
