"""Tests that streaming results match batch results regardless of row order or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardsieve.queries import files
from cardsieve.queries.catalog import all_queries
from cardsieve.queries.folder import DataFolder
from cardsieve.settings import FEEDS
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming import alerts, jobs
from tests.support import (
    INPUT_TABLES,
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    read_reference_sql,
    run_ahead,
    write_rows,
)
from tests.tangled import generate_edge_case_tables

STREAMED_TABLES = {
    "stream_landing_intake": ["landing_files"],
    "stream_terminals_history": ["terminal_feed"],
    "stream_amount_guessing_alerts": ["fact_transactions"],
    "stream_two_cities_alerts": ["fact_transactions"],
    "stream_blocked_passport_alerts": ["fact_transactions", "blacklist_feed"],
    "stream_transactions_ingest": ["transaction_feed"],
    "stream_terminal_reject_windows": ["fact_transactions"],
    "stream_invalid_contract_alerts": ["fact_transactions"],
}
NUM_DELIVERIES = 3


def remove_last_checkpoint_commit(warehouse_dir: Path) -> None:
    """Simulate a crash between publishing a micro-batch and committing it to the checkpoint."""
    [commits_dir] = warehouse_dir.glob("_streams/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def piecemeal(request, spark, tmp_path_factory):
    """Yield each stream's result and warehouse after out-of-order deliveries with restarts."""
    base_dir = tmp_path_factory.mktemp("streams")

    def run_with_restarts(name):
        data_dir = base_dir / name / "data"
        warehouse_dir = base_dir / name / "store"
        tables = generate_edge_case_tables(seed=1)
        for table, rows in tables.items():
            random.Random(name).shuffle(rows)
            if table not in STREAMED_TABLES[name]:
                write_rows(data_dir / f"{table}.parquet", table, rows)
        for part in range(NUM_DELIVERIES):
            for table in STREAMED_TABLES[name]:
                path = data_dir / f"{table}.parquet" / f"{part}.parquet"
                write_rows(path, table, tables[table][part::NUM_DELIVERIES])
            result_df = all_queries()[name](
                spark, str(data_dir), warehouse=str(warehouse_dir)
            )
            remove_last_checkpoint_commit(warehouse_dir)
        return result_df, Warehouse(spark, str(warehouse_dir))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "BATCHES_PER_MERGE", 2)
        with run_ahead(request, run_with_restarts) as futures:
            yield futures


@pytest.mark.parametrize("name", ["stream_landing_intake"])
def test_late_files_retract_superseded_rows(spark, tangled, piecemeal, name):
    result_df, warehouse = piecemeal[name].result()
    assert_same_rows(result_df, files.landing_folder_intake(spark, tangled))
    staged_counts = {
        (row.file_path,): row.row_count for row in result_df.collect() if row.row_count
    }
    landed_counts = [
        to_multiset(warehouse.read(feed.landed).select("source_path")) for feed in FEEDS
    ]
    assert staged_counts and sum(landed_counts, to_multiset([])) == staged_counts


@pytest.mark.parametrize("name", list(STREAMED_TABLES)[1:])
def test_result_is_independent_of_row_order_and_batching(tangled, piecemeal, name):
    result_df, _ = piecemeal[name].result()
    assert (
        assert_matches_sql(result_df, read_reference_sql(all_queries()[name]), tangled)
        > 0
    )


@pytest.mark.parametrize("name", ["stream_invalid_contract_alerts"])
def test_small_writes_are_compacted_periodically(piecemeal, name):
    _, warehouse = piecemeal[name].result()
    assert (
        len(warehouse.published(alerts.CONTRACT_ALERTS).folders) == NUM_DELIVERIES - 1
    )


def test_failed_batch_publishes_nothing_and_is_retried(spark, tangled, tmp_path):
    folder = DataFolder(spark, tangled)
    table = INPUT_TABLES["fact_transactions"]
    warehouse = Warehouse(spark, str(tmp_path))
    attempts = []

    def copy_batch(batch_df):
        attempts.append(warehouse.draft(table, batch_df))
        if len(attempts) == 1:
            raise OSError("a failure made up for the test")
        return attempts[-1:]

    job = jobs.StreamJob("copy", warehouse, folder.stream(table), copy_batch)
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    assert warehouse.read(table).isEmpty()
    job.catch_up()
    assert_same_rows(warehouse.read(table), folder.read(table))
