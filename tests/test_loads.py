"""Tests that loads are idempotent and respect their settings."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from cardsieve.operators.facts import IdRangeFilter
from cardsieve.plans.feed_loads import stage_feeds
from cardsieve.queries import loads
from cardsieve.queries.folder import DataFolder
from cardsieve.session import union_all
from cardsieve.settings import TRANSACTION_FILES, Settings, load_settings
from cardsieve.sources.relational import open_bank
from cardsieve.tables import BANK_CARDS
from tests.support import assert_same_rows, day, create_df, read_rows, write_folder


def test_bank_snapshot_sync_is_idempotent(spark, tangled, tmp_path):
    for is_first_run in (True, False):
        log_df = loads.bank_snapshot_sync(spark, tangled, warehouse=str(tmp_path))
        assert (
            any(row.closed_count or row.opened_count for row in log_df.collect())
            == is_first_run
        )


@pytest.mark.parametrize(
    "load, table",
    [
        (loads.transactions_fact_load, "transaction_feed"),
        (loads.blacklist_fact_load, "blacklist_feed"),
    ],
)
def test_files_redelivered_under_new_paths_add_no_rows(
    spark, tangled, tmp_path, load, table
):
    root = str(tmp_path / "warehouse")
    assert not load(spark, tangled, warehouse=root).isEmpty()
    redelivered = [(*row, f"again/{path}") for *row, path in read_rows(tangled, table)]
    assert load(
        spark, write_folder(tmp_path, **{table: redelivered}), warehouse=root
    ).isEmpty()


def test_id_range_filter_prunes_fact_table_despite_outlier_id(spark):
    fact_df = spark.range(100_000).selectExpr("lpad(string(id), 8, '0') AS trans_id")
    existing_ids = ["00000007", "00099001", "00099999"]
    ids_df = create_df(
        spark, "id string", zip([*existing_ids, "00100000", "7", "", None])
    )
    candidate_ids = {
        trans_id
        for (trans_id,) in IdRangeFilter(ids_df).narrow(fact_df, "trans_id").collect()
    }
    assert candidate_ids >= set(existing_ids) and len(candidate_ids) == 2000


def test_feed_config_controls_added_cleaned_and_dropped_columns(spark, tmp_path):
    feed = replace(
        TRANSACTION_FILES,
        pattern=r"ops-(\d{8})\.csv",
        clean=(),
        add=("file_name", "file_date"),
        drop=(
            "source_path",
            "transaction_date",
            "card_num",
            "oper_type",
            "oper_result",
        ),
    )
    amounts = {"1": "-5", "2": "5,5"}
    rows = [
        (trans_id, None, amount, "K", "", "", "T", "in/ops-01032024.csv")
        for trans_id, amount in amounts.items()
    ]
    folder = DataFolder(spark, write_folder(tmp_path, transaction_feed=rows))
    warehouse, settings = folder.warehouse(feeds=(feed,))
    stage_feeds(warehouse, settings)
    expected = [("1", -5, "T", "ops-01032024.csv", day("03-01"))]
    assert_same_rows(warehouse.read(feed.staging), expected)
    assert_same_rows(warehouse.read(feed.quarantine).select("amount"), [("5,5",)])


def test_partitioned_jdbc_read_returns_each_row_once(spark, tangled):
    cards_df = DataFolder(spark, tangled).read(BANK_CARDS)

    def fake_jdbc(url, table, predicates, properties):
        assert (table, len(predicates), properties["user"]) == (
            "core.cards",
            3,
            "reader",
        )
        return union_all(cards_df.where(predicate) for predicate in predicates)

    # The URL and user are placeholders; no database connection is made.
    settings = Settings(
        warehouse="",
        bank="jdbc:example://bank",
        bank_options={
            "user": "reader",
            "numPartitions": "3",
            "keyHash": "abs(hash({key}))",
        },
        table_names={"bank_cards": "core.cards"},
    )
    bank = open_bank(Mock(read=Mock(jdbc=fake_jdbc)), settings)
    assert_same_rows(bank.read(BANK_CARDS), cards_df)


def test_example_settings_match_defaults():
    example = load_settings(Path(__file__).parent.parent / "settings.example.toml")
    locations = (example.warehouse, example.bank, example.landing)
    assert example == Settings(*locations, run_date=example.run_date)


def test_password_is_read_from_environment_and_hidden_from_repr(tmp_path, monkeypatch):
    # The password is a dummy value.
    monkeypatch.setenv("BANK_PASSWORD", "not-a-real-password")
    path = tmp_path / "settings.toml"
    path.write_text('warehouse = "w"\nbank_options.password = "$BANK_PASSWORD"')
    settings = load_settings(path)
    assert settings.bank_options == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(settings)


@pytest.mark.parametrize(
    "mistake",
    [
        "feeds.weather.separator = ','",
        "feeds.terminals.add = ['mood']",
        "dates_per_pass = 0",
    ],
)
def test_invalid_settings_are_rejected(tmp_path, mistake):
    path = tmp_path / "settings.toml"
    path.write_text(f'warehouse = "w"\n{mistake}')
    with pytest.raises(ValueError):
        load_settings(path)
