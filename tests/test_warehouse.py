"""Tests for atomic warehouse commits and cleanup of the shared checkpoint directory."""

from dataclasses import replace
from pathlib import Path

import pytest

from cardsieve.plans.upkeep import compact
from cardsieve.session import run_concurrently, materialize, temporary_steps
from cardsieve.sources.warehouse import ConcurrentWriteError, Warehouse
from cardsieve.tables import Table
from tests.support import assert_same_rows, day, create_df

NOTES = Table("notes", {"text": "varchar(5)", "day": "date"}, partition_by=("day",))
FIRST, SECOND = day("03-01"), day("03-02")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


def draft(warehouse, *rows):
    return warehouse.draft(NOTES, create_df(warehouse.spark, NOTES.schema, rows))


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_rows_and_metadata_are_visible_only_after_publish(warehouse):
    staged_write = draft(warehouse, ("a", FIRST))
    assert reopen_warehouse(warehouse).read(NOTES).isEmpty()
    warehouse.publish(staged_write, step=1)
    assert_same_rows(reopen_warehouse(warehouse).read(NOTES), [("a", FIRST)])
    assert reopen_warehouse(warehouse).mark("step") == 1


def test_partition_overwrite_preserves_other_partitions_and_history(warehouse):
    initial_rows = [("a", FIRST), ("b", SECOND), ("c", None)]
    warehouse.publish(draft(warehouse, *initial_rows))
    warehouse.publish(draft(warehouse, ("d", SECOND)).replacing(day=[SECOND, None]))
    assert_same_rows(warehouse.read(NOTES), [("a", FIRST), ("d", SECOND)])
    assert_same_rows(warehouse.read(NOTES, version=1), initial_rows)
    assert_same_rows(warehouse.read(NOTES, after=1), [("d", SECOND)])
    warehouse.publish(draft(warehouse).replacing())
    assert warehouse.read(NOTES).isEmpty()


def test_old_manifests_can_be_deleted(warehouse):
    for step in range(12):
        warehouse.publish(step=step)
    min(Path(warehouse.root).glob("_manifests/[0-9]*")).unlink()
    assert reopen_warehouse(warehouse).mark("step") == 11


def test_open_lists_manifests_only_when_version_hint_is_corrupt(warehouse, monkeypatch):
    for step in range(12):
        warehouse.publish(step=step)
    with monkeypatch.context() as patch:
        patch.delattr(Warehouse, "_matching")
        assert reopen_warehouse(warehouse).version == 12
    warehouse._write_text("_manifests/recent", "")
    assert reopen_warehouse(warehouse).version == 12


def test_rejects_concurrent_write(warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.publish(winner="first")
    with pytest.raises(ConcurrentWriteError):
        stale_writer.publish(winner="second")
    assert reopen_warehouse(warehouse).mark("winner") == "first"


def test_create_rejects_schema_change(warehouse):
    warehouse.create([NOTES])
    with pytest.raises(ValueError, match="other columns"):
        warehouse.create([replace(NOTES, columns={"text": "int", "day": "date"})])


def test_external_table_is_read_in_place_until_compacted(spark, warehouse, tmp_path):
    external_dir = tmp_path / "existing"
    create_df(spark, NOTES.schema, [("old", FIRST)]).write.parquet(str(external_dir))
    original_files = sorted(external_dir.iterdir())
    warehouse.create([NOTES], {NOTES.name: str(external_dir)})
    warehouse.publish(draft(warehouse, ("new", FIRST)))
    assert warehouse.unused_folders(NOTES) == []
    compact(warehouse, NOTES)
    assert_same_rows(warehouse.read(NOTES), [("old", FIRST), ("new", FIRST)])
    assert (
        len(warehouse.read(NOTES).inputFiles())
        == len(warehouse.unused_folders(NOTES))
        == 1
    )
    assert sorted(external_dir.iterdir()) == original_files


def test_materializes_to_checkpoint_dir_and_removes_only_temporary_outputs(spark):
    def materialize_step() -> Path:
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))

    with temporary_steps(spark, keep_last=True):
        intermediate_path = materialize_step()
        retained_path = materialize_step()
    with temporary_steps(spark):
        [temporary_path] = run_concurrently(spark, [materialize_step])
        assert temporary_path.exists()
    assert retained_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (
        retained_path.exists()
        and not temporary_path.exists()
        and not intermediate_path.exists()
    )
