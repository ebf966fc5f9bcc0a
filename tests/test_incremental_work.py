"""Tests that jobs read and write incrementally instead of reprocessing all stored data.

To verify that a partition is never read, a test overwrites its files with invalid bytes.
"""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cardsieve import tables
from cardsieve.plans import reporting
from cardsieve.plans.nightly import run_nightly
from cardsieve.queries import streams
from cardsieve.queries.folder import DataFolder
from cardsieve.rules.batches import INITIAL_WATERMARK, batch_by_watermark
from cardsieve.rules.detection import detect
from cardsieve.settings import CARDS, Thresholds
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming import alerts
from tests.support import (
    assert_same_rows,
    at,
    day,
    owners,
    make_transaction,
    version,
    write_folder,
    write_rows,
)

HISTORIES = owners({"K": "P", "L": "Q"}, contracts={"K": day("01-01")})


def corrupt_partitions(warehouse, table, **partition_filters):
    folders = warehouse.published(table).only(**partition_filters).folders
    assert folders
    for folder in folders:
        for file in Path(warehouse.root, table.name, folder).glob("*.parquet"):
            file.write_bytes(b"not to be opened")


def make_transaction_feed_row(trans_id, time, file_day):
    path = f"transactions_{file_day}032024.txt"
    return trans_id, f"2024-{time}:00", "1", "K", "PAYMENT", "SUCCESS", "T1", path


def make_terminal_feed_row(city, file_day):
    return "T1", "POS", city, "Street", f"terminals_{file_day}032024.xlsx"


def get_hit_timestamps(warehouse, batch_day):
    hits_df = warehouse.read(tables.FRAUD_REPORT).where(
        col("batch_date") == day(batch_day)
    )
    return sorted(row.event_dt for row in hits_df.collect())


def test_incremental_run_and_backfill_read_only_relevant_partitions(spark, tmp_path):
    def write_inputs(transaction_feed, terminal_feed, account):
        fact_rows = [
            make_transaction("1", "03-02 10:00", "K"),
            make_transaction("2", "03-06 10:00", "K"),
        ]
        inputs = {
            "transaction_feed": transaction_feed,
            "terminal_feed": terminal_feed,
            **HISTORIES,
        }
        cards = [("L", account, None, at("03-01 00:00"))]
        return write_folder(
            tmp_path, fact_transactions=fact_rows, bank_cards=cards, **inputs
        )

    transactions = [
        make_transaction_feed_row("3", "03-10 10:00", 10),
        make_transaction_feed_row("4", "03-06 11:00", 10),
    ]
    snapshots = [make_terminal_feed_row("A", "09"), make_terminal_feed_row("B", 10)]
    settings = DataFolder(spark, write_inputs(transactions, snapshots, "one")).settings(
        entities=(CARDS,)
    )
    warehouse = run_nightly(spark, settings)

    corrupt_partitions(warehouse, tables.FRAUD_REPORT)
    for history_table in (tables.CARD_HISTORY, tables.TERMINAL_HISTORY):
        corrupt_partitions(warehouse, history_table, deleted_flg=["true"])

    def corrupt_fact_partitions(*_):
        # Deferred until after the load, which may scan any fact partition for existing IDs.
        corrupt_partitions(
            warehouse, tables.TRANSACTIONS, horizon=[day("03-02"), day("03-10")]
        )

    write_inputs(
        [*transactions, make_transaction_feed_row("5", "03-20 10:00", 20)],
        [*snapshots, make_terminal_feed_row("C", 20)],
        "other",
    )
    updated_warehouse = run_nightly(
        spark,
        replace(settings, run_date=day("04-05")),
        on_loaded=corrupt_fact_partitions,
    )
    assert get_hit_timestamps(updated_warehouse, "03-20") == [at("03-20 10:00")]
    assert_same_rows(
        updated_warehouse.read(tables.TERMINAL_HISTORY, after=warehouse.version),
        [
            version("T1", "POS", "B", "Street", start=day("03-10"), end=day("03-20")),
            version("T1", "POS", "C", "Street", start=day("03-20")),
        ],
    )
    closed_df = updated_warehouse.read(
        tables.CARD_HISTORY, after=warehouse.version
    ).where("deleted_flg")
    assert_same_rows(closed_df.select("account_num"), [("one",)])

    reporting.backfill_report(updated_warehouse, settings, [day("03-06")])
    assert get_hit_timestamps(updated_warehouse, "03-06") == [
        at("03-06 10:00"),
        at("03-06 11:00"),
    ]


def count_transaction_scans(spark, folder):
    folder = DataFolder(spark, folder)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fact_df = folder.transactions.mapInArrow(count_rows, folder.transactions.schema)
    hits_df = detect(
        batch_by_watermark(fact_df, [INITIAL_WATERMARK], Thresholds().reach),
        folder.directory,
    )
    assert hits_df.collect()
    return rows_read.value / folder.transactions.count()


def test_all_rules_scan_fact_table_at_most_four_times(spark, tangled):
    assert count_transaction_scans(spark, tangled) <= 4


@pytest.mark.usefixtures("as_if_huge")
class TestHotPassportsAndNothingBroadcast:
    def test_all_rules_scan_fact_table_at_most_four_times(self, spark, tangled):
        assert count_transaction_scans(spark, tangled) <= 4


def run_stream_increment(query, spark, folder, file_index, **rows_by_table):
    """Add one file per table, run the streaming query, and return its result and warehouse."""
    for table, rows in rows_by_table.items():
        write_rows(folder / f"{table}.parquet" / f"{file_index}.parquet", table, rows)
    root = str(folder / "store")
    return query(spark, str(folder), warehouse=root), Warehouse(spark, root)


def test_new_blacklist_entry_skips_partitions_before_its_start_date(spark, tmp_path):
    query = streams.stream_blocked_passport_alerts
    transactions = [
        make_transaction("1", "03-02 10:00", "K"),
        make_transaction("2", "03-06 10:00", "K"),
    ]
    first_batch = {
        "fact_transactions": transactions,
        "blacklist_feed": [(day("03-01"), "Q", "list")],
    }
    _, warehouse = run_stream_increment(
        query, spark, tmp_path, 0, **first_batch, **HISTORIES
    )
    corrupt_partitions(warehouse, alerts.SEEN_CARD_USES, event_date=[day("03-02")])
    transactions = [make_transaction("3", "03-07 10:00", "L")]
    blacklist = [(day("03-05"), "P", "list")]
    alerts_df, _ = run_stream_increment(
        query,
        spark,
        tmp_path,
        1,
        fact_transactions=transactions,
        blacklist_feed=blacklist,
    )
    assert_same_rows(alerts_df.select("trans_id", "passport"), [("2", "P"), ("3", "Q")])


def test_window_counts_are_appended_without_reading_existing_counts(spark, tmp_path):
    query = streams.stream_terminal_reject_windows
    transactions = [
        make_transaction(str(n), f"03-02 {n}:00", "K") for n in range(10, 20)
    ]
    _, before = run_stream_increment(
        query, spark, tmp_path, 0, fact_transactions=transactions
    )
    corrupt_partitions(before, alerts.WINDOW_COUNTS)
    _, after = run_stream_increment(
        query, spark, tmp_path, 1, fact_transactions=transactions[:1]
    )
    assert after.read(alerts.WINDOW_COUNTS, after=before.version).count() == 2


def test_streamed_snapshots_skip_previously_closed_versions(spark, tmp_path):
    query = streams.stream_terminals_history
    snapshots = [make_terminal_feed_row("A", 10), make_terminal_feed_row("B", 11)]
    _, before = run_stream_increment(
        query, spark, tmp_path, 0, terminal_feed=snapshots, dim_terminals_hist=[]
    )
    corrupt_partitions(before, tables.TERMINAL_HISTORY, deleted_flg=["true"])
    _, after = run_stream_increment(
        query, spark, tmp_path, 1, terminal_feed=[make_terminal_feed_row("C", 12)]
    )
    written_df = after.read(tables.TERMINAL_HISTORY, after=before.version)
    assert_same_rows(
        written_df.select("terminal_city", "deleted_flg"), [("B", True), ("C", False)]
    )
