"""A Parquet warehouse with atomic multi-table commits.

Parquet has no transactions, so a job writes in two phases. It first *stages* ordinary partitioned
Parquet in new folders that are invisible to readers. It then *publishes* them by committing one
versioned JSON manifest, which lists every table's folders and the job's progress markers. Data is
never overwritten or deleted, so an interrupted job leaves only unreferenced folders behind.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardsieve.session import (
    resolve_hadoop_path,
    to_scala_seq,
    create_literal_df,
    materialize_and_count,
    union_all,
)
from cardsieve.tables import Table

# Allowed values by partition column. A folder matches if every listed column has an allowed value.
PartitionFilter = Mapping[str, Collection[Any]]

# A sorted write uses all cores, as long as the row count per task stays within these bounds.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 5_000_000

# Number of commits between updates of the hint file, where the latest-version lookup starts.
VERSION_HINT_INTERVAL = 8
_VERSION_HINT_PATH = "_manifests/recent"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Another job has published to the warehouse since this one opened it."""


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet visible. By default, publishing appends it to its table."""

    table: Table
    folders: tuple[str, ...] = ()
    label_types: Mapping[str, str] = field(default_factory=dict)
    replaces: PartitionFilter | None = None
    withdraws: frozenset[str] = frozenset()

    def only(self, **scope: Collection[Any]) -> StagedWrite:
        """Return a copy filtered to the given partition column or label values."""
        return replace(
            self,
            folders=tuple(
                f for f in self.folders if _matches_partition_filter(f, scope)
            ),
        )

    def values(self, column: str) -> set[str]:
        """Return the distinct values of a partition column or label, as strings."""
        return {_parse_partition_values(folder)[column] for folder in self.folders}

    def replacing(self, **scope: Collection[Any]) -> StagedWrite:
        """Return a copy that overwrites these partitions, or the whole table if none are given."""
        if unknown_columns := set(scope) - set(self.table.partition_by):
            raise ValueError(
                f"{self.table.name} is not partitioned by {sorted(unknown_columns)}"
            )
        return replace(self, replaces=scope)

    def instead_of(self, published: StagedWrite) -> StagedWrite:
        """Return a copy that replaces exactly the folders of ``published``."""
        return replace(self, withdraws=frozenset(published.folders))


class Warehouse:
    """The tables under ``root``, as of the latest manifest. Supports one writing job at a time."""

    def __init__(
        self, spark: SparkSession, root: str, names: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._names = names or {}
        self._lock = threading.Lock()
        self.version = self._latest_version()
        self._state = self._manifest(self.version)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the last published value of the progress marker ``name``."""
        return copy.deepcopy(self._state["marks"].get(name, default))

    def stored_name(self, table: Table) -> str:
        """Return the table's physical name in this warehouse."""
        return self._names.get(table.name, table.name)

    def create(
        self, tables: Iterable[Table], external_paths: Mapping[str, str] | None = None
    ) -> None:
        """Register any missing tables, leaving the others unchanged.

        A new table starts empty, or from the Parquet data at its location in ``external_paths``,
        which is read in place and never copied or modified.
        """
        with self._lock:
            state = self._next_state()
            for table in tables:
                self._declare(state, table, (external_paths or {}).get(table.name))
            if state != self._state:
                self._commit(state)

    def reads_in_place(self, table: Table) -> bool:
        """Return whether the table still references external data outside its managed layout."""
        return bool(self._entry(table, None)["existing"])

    def read(
        self, table: Table, version: int | None = None, after: int = 0
    ) -> DataFrame:
        """Read a table at ``version`` (default: current), excluding folders in version ``after``."""
        entry = self._entry(table, version)
        base_entry = self._entry(table, after)
        folders = sorted(set(entry["folders"]) - set(base_entry["folders"]))
        return self._scan(
            table, folders, None if base_entry["existing"] else entry["existing"]
        )

    def read_partitions(self, table: Table, **scope: Collection[Any]) -> DataFrame:
        """Read the matching partitions. Other folders are pruned without being listed."""
        if self.reads_in_place(table):
            raise ValueError(f"compact {table.name} before reading it by partition")
        return self.preview(self.published(table).only(**scope))

    def published(self, table: Table, after: int = 0) -> StagedWrite:
        """Return the table's folders as one staged write, excluding those in version ``after``."""
        current_folders, base_folders = (
            set(self._entry(table, version)["folders"]) for version in (None, after)
        )
        return StagedWrite(table, tuple(sorted(current_folders - base_folders)))

    def preview(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write, including its label columns."""
        labelled_table = replace(
            staged.table, columns={**staged.table.columns, **staged.label_types}
        )
        return self._scan(labelled_table, staged.folders)

    def draft(
        self, table: Table, df: DataFrame, labels: Sequence[str] = ()
    ) -> StagedWrite:
        """Stage ``df`` in a new folder, using the table's schema and layout.

        ``labels`` are extra partition columns that split one write into subsets that can be
        published or read separately. They are intended for tables that are always fully replaced.
        """
        label_types = {name: dict(df.dtypes)[name] for name in labels}
        df = df.selectExpr(
            *(
                f"CAST({table.computed.get(name, name)} AS {sql_type}) AS {name}"
                for name, sql_type in table.types.items()
            ),
            *labels,
        )
        if table.sort_by:
            df = _repartition_and_sort(df, [*table.partition_by, *table.sort_by])
        elif table.partition_by and not table.is_history:
            df = df.hint("rebalance", *table.partition_by)
        partition_cols = [*table.partition_by, *labels]
        load_folder = f"load=w{uuid.uuid4().hex}"
        location = f"{self._folder(table)}/{load_folder}"
        df.write.partitionBy(*partition_cols).parquet(location)
        paths = self._matching(location + "/*=*" * len(partition_cols))
        return StagedWrite(
            table,
            tuple(path[path.rindex(load_folder) :] for path in paths),
            label_types,
        )

    def publish(self, *drafts: StagedWrite, **marks: Any) -> None:
        """Atomically commit the staged writes in ``drafts`` and progress markers in ``marks``."""
        with self._lock:
            state = self._next_state()
            for staged in drafts:
                entry = self._declare(state, staged.table)
                if staged.replaces is not None:
                    if staged.replaces and entry["existing"]:
                        raise ValueError(
                            f"compact {staged.table.name} before replacing partitions"
                        )
                    unmatched_folders = [
                        f
                        for f in entry["folders"]
                        if not _matches_partition_filter(f, staged.replaces)
                    ]
                    entry.update(folders=unmatched_folders, existing=None)
                retained_folders = [
                    f for f in entry["folders"] if f not in staged.withdraws
                ]
                entry["folders"] = [*retained_folders, *staged.folders]
            state["marks"].update(marks)
            self._commit(state)

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's folders not referenced by the latest manifest, for a retention job."""
        referenced = {
            folder.partition("/")[0] for folder in self._entry(table, None)["folders"]
        }
        load_folders = {
            path.split("/")[-1]
            for path in self._matching(f"{self._folder(table)}/load=*")
        }
        return [
            f"{self._folder(table)}/{name}"
            for name in sorted(load_folders - referenced)
        ]

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{self.stored_name(table)}"

    def _entry(self, table: Table, version: int | None) -> dict:
        state = (
            self._state if version in (None, self.version) else self._manifest(version)
        )
        return state["tables"].get(
            self.stored_name(table), {"folders": [], "existing": None}
        )

    def _matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob, fetched from the JVM in a single batch."""
        file_system, glob = resolve_hadoop_path(self.spark, pattern)
        statuses = file_system.globStatus(glob)
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return to_scala_seq(self.spark, paths).mkString("\n").splitlines()

    def _next_state(self) -> dict:
        """Copy the state for the next commit. Folder lists are shared, as they are never mutated."""
        entries = {name: dict(entry) for name, entry in self._state["tables"].items()}
        return {"tables": entries, "marks": dict(self._state["marks"])}

    def _declare(
        self, state: dict, table: Table, external_path: str | None = None
    ) -> dict:
        entry = state["tables"].setdefault(
            self.stored_name(table),
            {"schema": table.schema, "folders": [], "existing": external_path},
        )
        if entry["schema"] != table.schema:
            raise ValueError(
                f"{table.name} is stored with other columns: {entry['schema']}"
            )
        return entry

    def _scan(
        self, table: Table, folders: Collection[str], external_path: str | None = None
    ) -> DataFrame:
        dfs = []
        if external_path:
            dfs.append(self.spark.read.schema(table.schema).parquet(external_path))
        if folders:
            base_path = self._folder(table)
            reader = self.spark.read.schema(table.schema).option("basePath", base_path)
            dfs.append(reader.parquet(*(f"{base_path}/{folder}" for folder in folders)))
        if not dfs:
            return create_literal_df(self.spark, table.schema, []).limit(0)
        return union_all(df.selectExpr(*table.columns) for df in dfs)

    def _latest_version(self) -> int:
        """Search forward from the version hint, or list all manifests if there is no valid hint."""
        hint = (
            self._read_text(_VERSION_HINT_PATH)
            if self._exists(_VERSION_HINT_PATH)
            else ""
        )
        if hint.isdigit() and self._exists(_manifest_name(int(hint))):
            version = int(hint)
            while self._exists(_manifest_name(version + 1)):
                version += 1
            return version
        manifests = self._matching(f"{self.root}/_manifests/*.json")
        return int(max(manifests, default="0").split("/")[-1].removesuffix(".json"))

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "marks": {}}
        return json.loads(self._read_text(_manifest_name(version)))

    def _commit(self, state: dict) -> None:
        final_name = _manifest_name(self.version + 1)
        temp_name = f"_pending/{uuid.uuid4().hex}.json"
        self._write_text(temp_name, json.dumps(state))
        (file_system, temp_path), (_, final_path) = self._path(temp_name), self._path(
            final_name
        )
        file_system.mkdirs(final_path.getParent())
        if file_system.exists(final_path) or not file_system.rename(
            temp_path, final_path
        ):
            raise ConcurrentWriteError(
                f"{self.root} is no longer at version {self.version}"
            )
        self._state, self.version = state, self.version + 1
        if self.version % VERSION_HINT_INTERVAL == 1:
            self._write_text(_VERSION_HINT_PATH, str(self.version))

    def _path(self, name: str) -> tuple[Any, Any]:
        return resolve_hadoop_path(self.spark, f"{self.root}/{name}")

    def _exists(self, name: str) -> bool:
        file_system, path = self._path(name)
        return file_system.exists(path)

    def _read_text(self, name: str) -> str:
        file_system, path = self._path(name)
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def _write_text(self, name: str, text: str) -> None:
        file_system, path = self._path(name)
        with closing(file_system.create(path)) as stream:
            stream.write(text.encode())


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:012d}.json"


def _repartition_and_sort(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    # Range partitioning samples its input, so materialize first to avoid computing it twice.
    df, row_count = materialize_and_count(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_cores, row_count // MIN_ROWS_PER_TASK),
        row_count // MAX_ROWS_PER_TASK + 1,
    )
    partitioned_df = (
        df.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions > 1
        else df.coalesce(1)
    )
    return partitioned_df.sortWithinPartitions(*sort_cols)


def _parse_partition_values(folder: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in folder.split("/"))


def _matches_partition_filter(folder: str, scope: PartitionFilter) -> bool:
    partition_values = _parse_partition_values(folder)
    return all(
        partition_values[column]
        in {
            _NULL_PARTITION if value is None else str(value) for value in allowed_values
        }
        for column, allowed_values in scope.items()
    )
