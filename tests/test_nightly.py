"""Tests for the nightly job on three days of on-disk files. All personal data is synthetic."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from cardsieve import tables
from cardsieve.__main__ import main
from cardsieve.plans.nightly import run_nightly
from cardsieve.plans.provisioning import (
    open_warehouse,
    read_watermarks,
    warehouse_tables,
)
from cardsieve.queries import files, runs
from cardsieve.queries.runs_sql import DAILY_FRAUD_RUN
from cardsieve.rules.batches import INITIAL_WATERMARK, batch_by_watermark
from cardsieve.settings import (
    BLACKLIST_FILES,
    CARDS,
    FEEDS,
    TRANSACTION_FILES,
    Thresholds,
    load_settings,
)
from cardsieve.sources.warehouse import Warehouse
from tests.feed_files import (
    to_file_table_rows,
    blacklist_file,
    drop,
    terminals_file,
    transactions_file,
)
from tests.support import (
    INPUT_TABLES,
    assert_matches_sql,
    assert_same_rows,
    at,
    to_multiset,
    day,
    get_final_plan,
    read_rows,
    write_folder,
)


def line(trans_id, time, card, amount="10,00", result="SUCCESS", terminal="T1"):
    return f"{trans_id};2024-{time}:00;{amount};{card};PAYMENT;{result};{terminal}"


LANDING_FILES = {
    "north/data/terminals_01032024.xlsx": terminals_file(
        ["T1", "POS", "X"], ["T2", "POS", "X"]
    ),
    "north/data/passport_blacklist_01032024.xlsx": blacklist_file(
        ["2024-03-01", "P1"], [45352]
    ),
    "north/data/transactions_01032024.txt": transactions_file(
        line(1, "03-01 10:00", "K1"),
        line(2, "03-01 10:00", "K2"),
        line(3, "03-02 08:00", "K2"),
        line(4, "03-01 11:00", "K1", amount="1,234.56"),
        line(5, "03-01 12:00", "K1"),
    ),
    "south/data/transactions_01032024.txt": transactions_file(
        line(1, "03-01 10:00", "K1", amount="10"),
        line(5, "03-01 12:00", "K1", amount="11"),
    ),
    "north/data/transactions_02032024.txt": transactions_file(
        line(1, "03-02 10:00", "K1"),
        line(6, "03-01 23:00", "K1"),
        line(7, "03-02 09:00", "K3"),
        line(8, "03-02 09:30", "K3", terminal="T2"),
        *(line(10 + n, f"03-02 12:0{n}", "K4", 9 - n, "REJECT") for n in range(3)),
        line(13, "03-02 12:03", "K4", amount="1"),
    ),
    "north/data/transactions_03032024.txt.bak": transactions_file(
        line(20, "03-03 10:00", "K1")
    ),
    "north/data/terminals_03032024.xlsx": terminals_file(["T1", "POS", "Z"]),
    "north/data/v2/terminals_03032024.xlsx": terminals_file(["T2", "POS", "Y"]),
    "south/data/terminals_04032024.xlsx": b"cut off",
}
BANK_TABLES = {
    "bank_clients": [
        (n, "Last", None, n, None, f"P{n}", None, n, None, None) for n in "1234"
    ],
    "bank_accounts": [
        (n, day("03-02") if n == "2" else None, n, None, None) for n in "1234"
    ],
    "bank_cards": [
        *((f"K{n} ", n, None, None) for n in "1234"),
        (None, "1", None, None),
    ],
}
EXPECTED_REPORT = [
    ("03-01", "blocked_passport", "P1", "03-01 10:00"),
    # Future-dated, so the first nightly batch reports it and the second does not repeat it.
    ("03-01", "invalid_contract", "P2", "03-02 08:00"),
    *(("03-02", "amount_guessing", "P4", f"03-02 12:0{n}") for n in range(4)),
    # The third batch has no transactions, but re-evaluates the second's after a terminal moves.
    ("03-03", "two_cities", "P3", "03-02 09:00"),
    ("03-03", "two_cities", "P3", "03-02 09:30"),
]


@pytest.fixture(scope="module")
def settings_file(tmp_path_factory):
    base = tmp_path_factory.mktemp("nightly")
    path = base / "settings.toml"
    path.write_text(f"""
        warehouse = "{base / "warehouse"}"
        bank = "{write_folder(base / "bank", landing_files=to_file_table_rows(LANDING_FILES), **BANK_TABLES)}"
        landing = "{drop(base / "landing", LANDING_FILES)}"
        run_date = 2024-04-04
        table_names.fraud_report = "suspicious_events"
        """)
    return str(path)


@pytest.fixture(scope="module")
def settings(settings_file):
    return load_settings(settings_file)


@pytest.fixture(scope="module")
def warehouse(spark, settings_file, settings):
    main(["nightly", settings_file])
    return open_warehouse(spark, settings)


def snapshot_warehouse(warehouse, settings, but=()):
    included_tables = [
        table for table in warehouse_tables(settings) if table not in but
    ]
    return {table.name: to_multiset(warehouse.read(table)) for table in included_tables}


def test_each_hit_is_reported_by_first_batch_that_detects_it(warehouse):
    report_df = warehouse.read(tables.FRAUD_REPORT)
    assert_same_rows(
        report_df.select("batch_date", "rule", "passport", "event_dt"),
        [
            (day(batch), rule, passport, at(time))
            for batch, rule, passport, time in EXPECTED_REPORT
        ],
    )
    first_hit = report_df.where("passport = 'P1'").first()
    assert (first_hit.fio, first_hit.report_dt) == ("Last  1", at("04-04 00:00"))


def test_every_row_is_loaded_or_quarantined(warehouse):
    loaded_rows = warehouse.read(tables.TRANSACTIONS).collect()
    assert sorted(int(row.trans_id) for row in loaded_rows) == [
        1,
        2,
        3,
        6,
        7,
        8,
        10,
        11,
        12,
        13,
    ]
    assert_same_rows(
        warehouse.read(TRANSACTION_FILES.quarantine).select(
            "transaction_id", "amount", "reason"
        ),
        [
            ("4", "1,234.56", "bad_amount"),
            *(("5", amount, "key_conflict") for amount in ("10,00", "11")),
        ],
    )
    assert_same_rows(warehouse.read(CARDS.quarantine).select("reason"), [("null_id",)])
    assert_same_rows(
        warehouse.read(BLACKLIST_FILES.quarantine).select("reason"), [("null_value",)]
    )
    unreadable_df = warehouse.read(tables.FILE_QUARANTINE).select("file_path")
    assert_same_rows(unreadable_df, [("south/data/terminals_04032024.xlsx",)])


def test_staging_and_watermarks_reflect_latest_file_per_feed(warehouse):
    assert warehouse.read(TRANSACTION_FILES.staging).count() == 8
    assert read_watermarks(warehouse) == {
        "stg_blacklist": at("03-01 00:00"),
        "stg_transactions": at("03-02 00:00"),
        "stg_terminals": at("03-03 00:00"),
        **dict.fromkeys(
            ["stg_clients", "stg_accounts", "stg_cards"], INITIAL_WATERMARK
        ),
    }


def test_watermark_prunes_fact_partitions(warehouse):
    fact_df = warehouse.read(tables.TRANSACTIONS)
    recent_df = batch_by_watermark(fact_df, [at("03-02 09:00")], Thresholds().reach)
    assert (
        "horizon"
        in get_final_plan(recent_df).partition("PartitionFilters")[2].partition("]")[0]
    )
    assert recent_df.count() == 7


def test_nightly_run_is_idempotent(spark, warehouse, settings):
    rerun_warehouse = run_nightly(spark, settings)
    log_tables = [tables.SYNC_LOG]
    assert snapshot_warehouse(
        rerun_warehouse, settings, but=log_tables
    ) == snapshot_warehouse(warehouse, settings, but=log_tables)
    actions_df = rerun_warehouse.read(tables.SYNC_LOG, after=warehouse.version).select(
        "action"
    )
    assert set(to_multiset(actions_df)) == {("unchanged",)}


def test_repeatedly_interrupted_run_matches_uninterrupted_run(
    spark, warehouse, settings, tmp_path, monkeypatch
):
    retry_settings = replace(settings, warehouse=str(tmp_path), dates_per_pass=2)
    original_publish = Warehouse.publish
    failing_versions = [4, 5, 9]

    def publish_or_fail(self, *drafts, **kwargs):
        if self.version in failing_versions:
            failing_versions.remove(self.version)
            raise runs.SimulatedInterruption
        original_publish(self, *drafts, **kwargs)

    monkeypatch.setattr(Warehouse, "publish", publish_or_fail)
    for _ in ("between two dates", "before a report", "before archiving"):
        with pytest.raises(runs.SimulatedInterruption):
            run_nightly(spark, retry_settings)
        assert (
            open_warehouse(spark, retry_settings).read(tables.ARCHIVED_FILES).isEmpty()
        )
    assert snapshot_warehouse(
        run_nightly(spark, retry_settings), retry_settings
    ) == snapshot_warehouse(warehouse, settings)


def test_file_table_and_landing_folders_produce_same_report(spark, warehouse, settings):
    report_df = runs.file_to_report_run(spark, settings.bank)
    assert_same_rows(
        report_df, warehouse.read(tables.FRAUD_REPORT).select(*report_df.columns)
    )


def test_cli_exports_table_by_configured_name(
    spark, warehouse, settings_file, tmp_path
):
    main(
        [
            "show",
            settings_file,
            "suspicious_events",
            "--output",
            str(tmp_path / "export"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "export")).count() == len(EXPECTED_REPORT)
    with pytest.raises(SystemExit, match="unknown table"):
        main(["show", settings_file, "no_such_table"])


def test_cli_runs_sql_against_warehouse_tables(warehouse, settings_file, capsys):
    main(["sql", settings_file, "SELECT 'hits: ' || count(*) FROM suspicious_events"])
    assert f"hits: {len(EXPECTED_REPORT)}" in capsys.readouterr().out


def test_cli_lists_and_runs_builtin_queries(spark, tangled, capsys):
    main(["queries"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert query_names == re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)
    main(["query", "dq_not_null", tangled])
    assert "bank_clients" in capsys.readouterr().out


@pytest.mark.exhaustive
def test_report_from_generated_files_matches_reference_sql(spark, data_root, tmp_path):
    source = str(data_root / "sf0.01")
    root = str(tmp_path / "intake")
    files.landing_folder_intake(spark, source, warehouse=root)
    rows_by_table = {name: read_rows(source, name) for name in INPUT_TABLES}
    for feed in FEEDS:
        landed_rows = Warehouse(spark, root).read(feed.landed).collect()
        rows_by_table[feed.source.name] = [
            (*row, path.rpartition("/")[2]) for *row, path, _ in landed_rows
        ]
    report_df = runs.file_to_report_run(spark, source)
    assert (
        assert_matches_sql(
            report_df, DAILY_FRAUD_RUN, write_folder(tmp_path, **rows_by_table)
        )
        > 0
    )
