"""Table maintenance: upserts, compaction and history rewrites."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cardsieve.operators.history import (
    get_current_versions,
    build_history_from_snapshots,
)
from cardsieve.operators.skew import skew_join
from cardsieve.settings import Feed
from cardsieve.sources.feeds import select_latest_file_rows
from cardsieve.sources.warehouse import StagedWrite, Warehouse
from cardsieve.tables import Table

# The partition of a history table that holds its current versions.
CURRENT_PARTITION = {"deleted_flg": ["false"]}


def draft_upsert(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    stale: DataFrame | None,
    search: DataFrame | None = None,
) -> StagedWrite:
    """Stage an upsert that inserts ``rows`` and deletes existing rows matching ``stale``.

    The table must be partitioned by a single date column. ``stale`` holds distinct values of a
    subset of its columns. Only partitions with deleted rows are rewritten. ``search`` optionally
    limits the scan to the part of the table that can contain stale rows.
    """
    if stale is None:
        return warehouse.draft(table, rows)
    [partition_col] = table.partition_by
    candidates_df = warehouse.read(table) if search is None else search
    matched_df = skew_join(candidates_df, stale, stale.columns, "left_semi")
    affected_dates = [
        row[partition_col]
        for row in matched_df.select(partition_col).distinct().collect()
    ]
    if not affected_dates:
        return warehouse.draft(table, rows)
    existing_df = warehouse.read_partitions(table, **{partition_col: affected_dates})
    retained_df = skew_join(existing_df, stale, stale.columns, "left_anti")
    merged_df = retained_df.unionByName(rows.select(*retained_df.columns))
    return warehouse.draft(table, merged_df).replacing(
        **{partition_col: affected_dates}
    )


def versions_to_merge(warehouse: Warehouse, history: Table) -> DataFrame:
    """Return the versions a merge rewrites: current ones, or all if the table is read in place."""
    history_df = warehouse.read(history)
    return (
        history_df
        if warehouse.reads_in_place(history)
        else get_current_versions(history_df)
    )


def stage_history_merge(warehouse: Warehouse, merged: StagedWrite) -> StagedWrite:
    """Stage ``merged`` to overwrite the versions returned by :func:`versions_to_merge`."""
    return merged.replacing(
        **({} if warehouse.reads_in_place(merged.table) else CURRENT_PARTITION)
    )


def compact(warehouse: Warehouse, table: Table) -> None:
    """Rewrite a table in its declared layout, compacting the small files from incremental loads.

    A table that was read in place from an existing location is partitioned from then on.
    """
    warehouse.publish(stage_compaction(warehouse, table))


def stage_compaction(warehouse: Warehouse, table: Table) -> StagedWrite:
    """Stage the full table rewrite that :func:`compact` publishes."""
    return warehouse.draft(table, warehouse.read(table)).replacing()


def stage_incremental_compaction(
    warehouse: Warehouse,
    table: Table,
    after: int,
    combine: Callable[[DataFrame], DataFrame],
) -> StagedWrite:
    """Stage a compaction of the rows added since version ``after``, applying ``combine`` to them."""
    increment = warehouse.published(table, after)
    return warehouse.draft(table, combine(warehouse.preview(increment))).instead_of(
        increment
    )


def rebuild_history(warehouse: Warehouse, feed: Feed, feed_df: DataFrame) -> None:
    """Rebuild a feed's history table from all of its daily snapshots."""
    snapshots = select_latest_file_rows(feed_df, feed).withColumnsRenamed(
        dict(feed.mapping)
    )
    state_cols = [feed.mapping.get(name, name) for name in feed.source.columns]
    versions = build_history_from_snapshots(snapshots, feed.target.key[0], state_cols)
    warehouse.publish(warehouse.draft(feed.target, versions).replacing())
