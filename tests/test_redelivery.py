"""Tests for file redelivery on already loaded dates, across all landing formats."""

import os
from datetime import datetime

import pytest

from cardsieve import tables
from cardsieve.plans.feed_loads import load_feeds
from cardsieve.plans.intake import ingest_files
from cardsieve.plans.provisioning import open_warehouse
from cardsieve.settings import TERMINAL_FILES, TRANSACTION_FILES, Settings
from cardsieve.sources.feeds import open_feeds
from tests.feed_files import drop, terminals_file, transactions_file
from tests.support import (
    assert_same_rows,
    to_multiset,
    day,
    run_ahead,
    version,
    write_folder,
)

# Each path maps to a city (terminal snapshots) or a transaction ID (transaction files).
INITIAL_FILES = {
    "a/data/z/terminals_01032024.xlsx": "NEW",
    "a/data/terminals_02032024.xlsx": "NEWER",
    "a/data/z/transactions_01032024.txt": "1",
    "a/data/transactions_02032024.txt": "2",
}
LOWER_PRECEDENCE_FILES = {
    "a/data/terminals_01032024.xlsx": "OLD",
    "a/data/transactions_01032024.txt": "3",
}
HIGHER_PRECEDENCE_FILES = {
    "a/data/z[z]/terminals_01032024.xlsx": "LATE",
    "a/data/z[z]/terminals_02032024.xlsx": "MENDED",
    "a/data/z[z]/transactions_01032024.txt": "4",
}
MODIFIED_FILES = {
    "a/data/z[z]/terminals_01032024.xlsx": "LATER",
    "a/data/transactions_02032024.txt": "5",
}
SOURCE_TYPES = ["folders", "file_table", "feed_tables"]


def write_landing_files(base_dir, landing_format, files, modified_at):
    """Write files to the landing area with the same modification time and return the settings."""
    rows = {
        path: (
            (value, "2024-03-01 10:00:00", "1", "K", "PAYMENT", "SUCCESS", "T")
            if path.endswith(".txt")
            else ("T", "POS", value, "Street")
        )
        for path, value in files.items()
    }
    contents = {
        path: (
            transactions_file(";".join(row))
            if path.endswith(".txt")
            else terminals_file(row)
        )
        for path, row in rows.items()
    }
    if landing_format == "folders":
        landing_path = drop(base_dir / "landing", contents)
        for path in contents:
            os.utime(base_dir / "landing" / path, (modified_at.timestamp(),) * 2)
    else:
        landing_path = write_folder(
            base_dir,
            landing_files=[
                (path, modified_at, content) for path, content in contents.items()
            ],
            transaction_feed=[
                (*row, path) for path, row in rows.items() if len(row) == 7
            ],
            terminal_feed=[(*row, path) for path, row in rows.items() if len(row) == 4],
        )
        landing_path += (
            "/landing_files.parquet" if landing_format == "file_table" else ""
        )
    feeds = (TRANSACTION_FILES, TERMINAL_FILES)
    return Settings(
        str(base_dir / "warehouse"),
        landing=landing_path,
        landing_format=landing_format,
        feeds=feeds,
    )


@pytest.fixture(scope="module")
def nights(request, spark, tmp_path_factory):
    """Yield warehouse snapshots after each of four deliveries, which update every file's mtime."""
    base_dir = tmp_path_factory.mktemp("redelivery")

    def load_deliveries(landing_format):
        files, warehouses = {}, []
        for run_day, delivery in enumerate(
            [
                INITIAL_FILES,
                LOWER_PRECEDENCE_FILES,
                HIGHER_PRECEDENCE_FILES,
                MODIFIED_FILES,
            ],
            1,
        ):
            files |= delivery
            settings = write_landing_files(
                base_dir / landing_format,
                landing_format,
                files,
                datetime(2024, 4, run_day),
            )
            warehouses.append(open_warehouse(spark, settings))
            load_feeds(warehouses[-1], settings)
        return warehouses

    with run_ahead(request, load_deliveries) as futures:
        yield futures


def get_loaded_ids(warehouse):
    return "".join(
        sorted(row.trans_id for row in warehouse.read(tables.TRANSACTIONS).collect())
    )


@pytest.mark.parametrize("name", SOURCE_TYPES)
def test_ignores_lower_precedence_files_and_mtime_changes(nights, name):
    before, after, *_ = nights[name].result()
    for table in (tables.TERMINAL_HISTORY, tables.TRANSACTIONS, tables.WATERMARKS):
        assert_same_rows(after.read(table), before.read(table))
    expected_statuses = dict.fromkeys(INITIAL_FILES, "staged") | dict.fromkeys(
        LOWER_PRECEDENCE_FILES, "superseded"
    )
    loaded_files_df = after.read(tables.LOADED_FILES)
    assert_same_rows(
        loaded_files_df.select("file_path", "status"), expected_statuses.items()
    )


@pytest.mark.parametrize("name", SOURCE_TYPES)
def test_redelivery_appends_facts_and_corrects_only_latest_snapshot(nights, name):
    after_initial, _, after_higher_precedence, after_modified = nights[name].result()
    expected_history = [
        version("T", "POS", "NEW", "Street", start=day("03-01"), end=day("03-02")),
        version("T", "POS", "NEWER", "Street", start=day("03-02"), end=day("03-02")),
        version("T", "POS", "MENDED", "Street", start=day("03-02")),
    ]
    for warehouse in (after_higher_precedence, after_modified):
        assert_same_rows(warehouse.read(tables.TERMINAL_HISTORY), expected_history)
        assert_same_rows(
            warehouse.read(tables.WATERMARKS), after_initial.read(tables.WATERMARKS)
        )
    assert get_loaded_ids(after_higher_precedence) == "124"
    assert get_loaded_ids(after_modified) == (
        "124" if name == "feed_tables" else "1245"
    )


@pytest.mark.parametrize("form", SOURCE_TYPES[:2])
def test_ingestion_keeps_one_row_per_path_when_files_are_touched_or_modified(
    spark, tmp_path, form
):
    for run_day, files in enumerate(
        [INITIAL_FILES, INITIAL_FILES | {"a/data/transactions_02032024.txt": "5"}], 1
    ):
        settings = write_landing_files(
            tmp_path, form, files, datetime(2024, 4, run_day)
        )
        warehouse = open_warehouse(spark, settings)
        ingest_files(warehouse, open_feeds(spark, settings))
    landed_files_df = warehouse.read(tables.LANDED_FILES).select(
        "file_path", "status", "row_count"
    )
    assert_same_rows(landed_files_df, [(path, "staged", 1) for path in INITIAL_FILES])
    assert to_multiset(
        warehouse.read(TRANSACTION_FILES.landed).select("transaction_id")
    ) == to_multiset("15")
    assert warehouse.read(TERMINAL_FILES.landed).count() == 2
    assert warehouse.read(tables.ARCHIVED_FILES).count() == len(INITIAL_FILES) + 1
