"""Tests that loads avoid shuffling rows unnecessarily."""

import pytest

from cardsieve.operators import screening
from cardsieve.plans.feed_loads import stage_feeds
from cardsieve.queries.folder import DataFolder
from cardsieve.settings import TRANSACTION_FILES
from tests.support import assert_same_rows, create_df, session_settings, write_folder


def feed_row(trans_id, amount="1", file_day=10):
    path = f"transactions_{file_day}032024.txt"
    return (
        trans_id,
        "2024-03-10 10:00:00",
        amount,
        "K",
        "PAYMENT",
        "SUCCESS",
        "T1",
        path,
    )


def test_staging_compares_only_rows_with_duplicate_keys(spark, tmp_path, monkeypatch):
    compared_ids = []
    original_settle_keys = screening.settle_keys

    def settle_keys_spy(validated_df, *args):
        compared_ids.extend(row.transaction_id for row in validated_df.collect())
        return original_settle_keys(validated_df, *args)

    monkeypatch.setattr(screening, "settle_keys", settle_keys_spy)
    rows = [*map(feed_row, "12334"), feed_row("4", "2")]
    folder = DataFolder(spark, write_folder(tmp_path, transaction_feed=rows))
    warehouse, settings = folder.warehouse(feeds=(TRANSACTION_FILES,))
    stage_feeds(warehouse, settings)
    assert sorted(compared_ids) == list("3344")
    assert_same_rows(
        warehouse.read(TRANSACTION_FILES.staging).select("transaction_id"), zip("123")
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000"])
def test_resolve_materialized_keys_matches_settle_keys(spark, broadcast_bytes):
    # The unparseable amounts are synthetic test data.
    amounts_by_key = {
        "lone": "1",
        "bad": "x",
        "copies": "11",
        "rivals": "12",
        "mixed": "1x",
        None: "12",
    }
    rows = [
        feed_row(key, amount)
        for key, amounts in amounts_by_key.items()
        for amount in amounts
    ]
    rows += [
        feed_row(key, file_day=11)
        for key in ("lone", None, "x".ljust(12), "x".ljust(14))
    ]
    feed = TRANSACTION_FILES
    options = (["source_path"], ["amount"])
    validated_df = screening.validate_rows(
        create_df(spark, feed.delivered.schema, rows), feed.source, feed.clean
    )
    with session_settings(spark, {"spark.cardsieve.broadcastBytes": broadcast_bytes}):
        resolved_df = screening.resolve_materialized_keys(
            validated_df, feed.source, *options
        )
    assert_same_rows(
        resolved_df, screening.settle_keys(validated_df, feed.source, *options)
    )
