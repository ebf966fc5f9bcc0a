"""Sync the client, account and card SCD2 history tables from the bank's full extracts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardsieve.functions.sql import exprs
from cardsieve.operators.history import merge_scd2
from cardsieve.operators.screening import get_rejected_rows, validate_rows, settle_keys
from cardsieve.plans.upkeep import stage_history_merge, versions_to_merge
from cardsieve.session import run_concurrently, union_all
from cardsieve.settings import Entity, Settings
from cardsieve.sources.relational import open_bank
from cardsieve.sources.warehouse import StagedWrite, Warehouse
from cardsieve.tables import SYNC_LOG

# Change types that an SCD2 merge can assign to a version, excluding unchanged versions.
CHANGE_TYPES = ("closed", "opened", "undated")


class EntityMerge(NamedTuple):
    """An entity's staging and history writes, deferred quarantine write and per-key events."""

    drafts: list[StagedWrite]
    quarantine: Callable[[], StagedWrite]
    events: DataFrame


class BankExtract:
    """One bank table, validated against its staging key and length limits, and written to staging.

    Exact duplicates are removed. If a key still has multiple rows, all of them are rejected, even
    if only one is otherwise valid.
    """

    def __init__(
        self, warehouse: Warehouse, entity: Entity, rows: DataFrame, run_date: date
    ):
        self._warehouse = warehouse
        self._entity = entity
        self._run_date = run_date
        self._screened = validate_rows(rows, entity.source)
        deduplicated = settle_keys(
            self._screened, entity.source, invalid_rows_compete=True
        )
        classified = deduplicated.selectExpr(
            "record.*", "IF(accepted, 'accepted', 'refused') AS verdict"
        )
        staged = warehouse.draft(entity.staging, classified, labels=["verdict"])
        self._staging = staged.only(verdict=["accepted"]).replacing()
        [key] = entity.source.key
        self._keys = warehouse.preview(staged).selectExpr("*", f"{key} AS key_value")
        self._conflicts = self._keys.where("verdict = 'refused'").selectExpr(
            "key_value", "'key_conflict' AS refusal"
        )

    def stage(self) -> list[StagedWrite]:
        """Return the staged writes for the staging and quarantine tables."""
        return [self._staging, self._quarantine(self._conflicts)]

    def merge(self) -> EntityMerge:
        """Prepare the writes for the staging table and the merged history table.

        A row that would close a version but has no change date is rejected as
        ``undated_change``.
        """
        entity, warehouse = self._entity, self._warehouse
        [key] = entity.target.key
        incoming = (
            self._keys.where("verdict = 'accepted'")
            .selectExpr("*", f"CAST({entity.changed_at} AS DATE) AS changed_on")
            .withColumnsRenamed(dict(entity.mapping))
        )
        existing = versions_to_merge(warehouse, entity.target)
        versions = merge_scd2(existing, incoming, key, entity.null_safe)
        history_write = stage_history_merge(
            warehouse, warehouse.draft(entity.target, versions, labels=["change"])
        )
        changes = warehouse.preview(history_write.only(change=CHANGE_TYPES))
        changes = changes.selectExpr(f"{key} AS key_value", "change")
        undated_keys = changes.where("change = 'undated'").selectExpr(
            "key_value", "'undated_change' AS refusal"
        )
        rejected_keys = self._conflicts.unionByName(undated_keys.distinct())
        key_statuses = self._keys.selectExpr("key_value", "verdict AS change").dropna()
        events = key_statuses.unionByName(changes).selectExpr(
            f"'{entity.name}' AS entity", "*"
        )
        return EntityMerge(
            [self._staging, history_write],
            partial(self._quarantine, rejected_keys),
            events,
        )

    def _quarantine(self, rejected_keys: DataFrame) -> StagedWrite:
        rejected = get_rejected_rows(self._screened, self._entity.source, rejected_keys)
        rejected = rejected.selectExpr("*", f"DATE '{self._run_date}' AS run_date")
        staged = self._warehouse.draft(self._entity.quarantine, rejected)
        return staged.replacing(run_date=[self._run_date])


def stage_bank_tables(warehouse: Warehouse, settings: Settings) -> None:
    """Overwrite the bank entities' staging tables without updating their history tables."""
    warehouse.publish(
        *chain.from_iterable(_for_each_extract(warehouse, settings, BankExtract.stage))
    )


def draft_bank_sync(warehouse: Warehouse, settings: Settings) -> list[StagedWrite]:
    """Stage all writes for a sync without publishing them."""
    merges = _for_each_extract(warehouse, settings, BankExtract.merge)
    if not merges:
        return []
    writes, quarantine_writers, events = zip(*merges)
    log_writer = partial(
        warehouse.draft, SYNC_LOG, _build_sync_log(union_all(events), settings.run_date)
    )
    return [
        *chain.from_iterable(writes),
        *run_concurrently(warehouse.spark, [*quarantine_writers, log_writer]),
    ]


def sync_bank_tables(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Atomically merge all entities into their history tables and return the per-key sync log.

    The merge is idempotent: syncing the same extracts again does not close or open any versions.
    """
    previous_version = warehouse.version
    warehouse.publish(*draft_bank_sync(warehouse, settings))
    return warehouse.read(SYNC_LOG, after=previous_version)


def _build_sync_log(events: DataFrame, run_date: date) -> DataFrame:
    count_exprs = (
        f"count_if(change = '{change}') AS {change}"
        for change in (*CHANGE_TYPES, "refused")
    )
    return (
        events.groupBy("entity", "key_value")
        .agg(*exprs(*count_exprs))
        .selectExpr(
            "entity",
            "key_value",
            """CASE WHEN refused > 0 OR undated > 0 THEN 'rejected'
                    WHEN closed > 0 THEN 'changed'
                    WHEN opened > 0 THEN 'added'
                    ELSE 'unchanged' END AS action""",
            "closed AS closed_count",
            "opened AS opened_count",
            f"DATE '{run_date}' AS run_date",
        )
    )


def _for_each_extract[T](
    warehouse: Warehouse, settings: Settings, step: Callable[[BankExtract], T]
) -> list[T]:
    bank = open_bank(warehouse.spark, settings)

    def process_entity(entity: Entity) -> T:
        return step(
            BankExtract(warehouse, entity, bank.read(entity.source), settings.run_date)
        )

    return run_concurrently(
        warehouse.spark,
        (partial(process_entity, entity) for entity in settings.entities),
    )
