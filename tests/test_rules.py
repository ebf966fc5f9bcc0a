"""Tests for the four fraud rules (edge cases and options) and the persisted fraud report."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from cardsieve.operators.chains import ChainRule
from cardsieve.plans import reporting
from cardsieve.plans.provisioning import set_watermark
from cardsieve.queries.folder import DataFolder
from cardsieve.rules.batches import batch_by_watermark
from cardsieve.rules.detection import detect
from cardsieve.settings import Thresholds
from cardsieve.tables import FRAUD_REPORT
from tests.support import (
    at,
    to_multiset,
    client,
    day,
    owners,
    make_transaction,
    terminals,
    write_folder,
)

WATERMARK = at("03-02 00:00")


def hits(folder, rule, **thresholds):
    """Run a rule and return each passport's alert times as a sorted, space-separated string."""
    rule_config = Thresholds(**thresholds)
    batch = batch_by_watermark(folder.transactions, [WATERMARK], rule_config.reach)
    times_by_passport = {}
    for alert in detect(batch, folder.directory, rule_config, [rule]).collect():
        times_by_passport.setdefault(alert.passport, []).append(
            f"{alert.event_dt:%H:%M}"
        )
    return {
        passport: " ".join(sorted(times))
        for passport, times in times_by_passport.items()
    }


def test_blocked_passports(spark, tmp_path):
    names = ["at_midnight", "expired", "unlisted", "listed_later", "twice", "renamed"]
    tables = owners(
        {n: n for n in names}, {"expired": day("03-02"), "unlisted": day("03-01")}
    )
    tables["dim_clients_hist"].append(client("Crenamed", "renamed", end=day("01-01")))
    blacklist_dates = {
        "at_midnight": ["03-02"],
        "expired": ["03-03"],
        "listed_later": ["03-03"],
        "twice": ["03-01", "03-02", "03-02"],
        "renamed": ["03-01"],
    }
    write_folder(
        tmp_path,
        fact_transactions=[
            make_transaction(name, "03-02 00:00", name) for name in names
        ],
        blacklist_feed=[
            (day(d), name, "list")
            for name, days in blacklist_dates.items()
            for d in days
        ],
        **tables,
    )
    folder = DataFolder(spark, tmp_path)
    one_alert, two_alerts = "00:00", "00:00 00:00"
    common_alerts = {
        "at_midnight": one_alert,
        "expired": one_alert,
        "twice": two_alerts,
    }
    assert hits(folder, "blocked_passport") == {**common_alerts, "renamed": two_alerts}
    strict_alerts = hits(
        folder, "blocked_passport", superseded_owners=False, unlisted_passports=True
    )
    assert strict_alerts == {
        **common_alerts,
        "renamed": one_alert,
        "unlisted": one_alert,
    }


def test_invalid_contracts(spark, tmp_path):
    expiry_dates = {
        "long_ago": day("01-01"),
        "today": day("03-02"),
        "soon": day("03-03"),
        "never": None,
    }
    times = ["03-01 23:59:59", "03-02 00:00", "03-02 23:59:59.999999", None]
    write_folder(
        tmp_path,
        fact_transactions=[
            make_transaction(f"{c}{t}", t, f" {c} ")
            for c in expiry_dates
            for t in times
        ],
        **owners({card: card for card in expiry_dates}, contracts=expiry_dates),
    )
    alerts = hits(DataFolder(spark, tmp_path), "invalid_contract")
    assert alerts == {"long_ago": "00:00 23:59", "today": "00:00 23:59"}


def test_two_cities(spark, tmp_path):
    events_by_card = {
        "overnight": [("03-01 23:30", "X"), ("03-02 00:20", "Y")],
        "an_hour": [("03-02 10:00", "X"), ("03-02 10:30", "X"), ("03-02 11:00", "Y")],
        "just_over": [("03-02 10:00", "X"), ("03-02 11:00:00.5", "Y")],
        "same_city": [("03-02 10:00", "X"), ("03-02 10:10", "X2")],
        "no_city": [("03-02 10:00", "X"), ("03-02 10:10", "NONE")],
        "both_at_once": [("03-02 10:00", "BOTH")],
        "no_passport": [("03-02 10:00", "X"), ("03-02 10:10", "Y")],
    }
    write_folder(
        tmp_path,
        fact_transactions=[
            make_transaction(card + time, time, card, terminal=terminal_id)
            for card, events in events_by_card.items()
            for time, terminal_id in events
        ],
        dim_terminals_hist=terminals(X="x", X2="x", Y="y", NONE=None, BOTH="x")
        + terminals(BOTH="y"),
        **owners({**{card: card for card in events_by_card}, "no_passport": None}),
    )
    folder = DataFolder(spark, tmp_path)
    assert hits(folder, "two_cities") == {
        "overnight": "00:20",
        "an_hour": "10:00 10:30 11:00",
        "both_at_once": "10:00",
    }
    short_window_alerts = hits(folder, "two_cities", city_limit=timedelta(minutes=30))
    assert short_window_alerts == {"an_hour": "10:30 11:00", "both_at_once": "10:00"}


def test_amount_guessing(spark, tmp_path):
    attempts_by_card = {
        "on_the_limit": "10:00 R100, 10:05 R90, 10:10 R80, 10:20 S70",
        "too_slow": "10:00 R100, 10:05 R90, 10:10 R80, 10:20:01 S70",
        "equal": "10:00 R100, 10:01 R90, 10:02 R90, 10:03 S70",
        "success_inside": "10:00 R100, 10:03 R90, 10:06 S80, 10:09 R70, 10:12 S60",
        "too_short": "10:00 R100, 10:01 R90, 10:02 S80",
        "two_ends": "10:00 R100, 10:02 R90, 10:04 R80, 10:06 S70, 10:08 S60",
        "no_amount": "10:00 R100, 10:01 R, 10:02 R80, 10:03 S70",
        "overnight": "23:55 R100, 00:00 R90, 00:02 R80, 00:04 S70",
    }
    rows = []
    for card, attempts in attempts_by_card.items():
        for time, outcome in map(str.split, attempts.split(", ")):
            timestamp = f"{'03-01' if time > '23' else '03-02'} {time}"
            result = "REJECT" if outcome[0] == "R" else "SUCCESS"
            rows.append(
                make_transaction(
                    card + time, timestamp, card, outcome[1:] or None, result
                )
            )
    write_folder(
        tmp_path,
        fact_transactions=rows,
        **owners({card: card for card in attempts_by_card}),
    )
    folder = DataFolder(spark, tmp_path)
    default_alerts = {
        "on_the_limit": "10:00 10:05 10:10 10:20",
        "success_inside": "10:00 10:03 10:09 10:12",
        "two_ends": "10:00 10:02 10:04 10:08",
    }
    assert hits(folder, "amount_guessing") == default_alerts
    relaxed_thresholds = {
        "chain": ChainRule(min_length=3, min_rejects=2),
        "chain_lookback": ChainRule.span,
    }
    assert hits(folder, "amount_guessing", **relaxed_thresholds) == {
        **default_alerts,
        "too_slow": "10:05 10:10 10:20",
        "too_short": "10:00 10:01 10:02",
        "overnight": "00:00 00:02 00:04",
    }
    lookback_alerts = hits(folder, "amount_guessing", chain_lookback=ChainRule.span)
    assert lookback_alerts == {**default_alerts, "overnight": "00:00 00:02 00:04"}


def test_rejects_unknown_rule(spark, tangled):
    with pytest.raises(ValueError, match="unknown rules"):
        hits(DataFolder(spark, tangled), "stolen_card")


class TestStoredReport:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, spark, tangled):
        return DataFolder(spark, tangled)

    def test_backfill_rewrites_only_requested_date(self, folder):
        warehouse, settings = folder.warehouse()
        reporting.backfill_report(warehouse, settings, directory=folder.directory)
        initial_rows = to_multiset(warehouse.read(FRAUD_REPORT))
        initial_version = warehouse.version
        reporting.backfill_report(warehouse, settings, [day("03-28")], folder.directory)
        assert to_multiset(warehouse.read(FRAUD_REPORT)) == initial_rows
        rewritten_rows = warehouse.read(FRAUD_REPORT, after=initial_version).collect()
        assert {row.batch_date for row in rewritten_rows} == {day("03-28")}

    def test_reruns_are_idempotent_and_rebuild_sorts_by_event_time(self, folder):
        warehouse, settings = folder.warehouse()

        def run_contract_report(since):
            rules = ["invalid_contract"]
            reporting.report_since(
                warehouse, settings, at(since), rules, folder.directory
            )
            return to_multiset(warehouse.read(FRAUD_REPORT))

        initial_rows = run_contract_report("03-01 00:00")
        combined_rows = run_contract_report("03-28 00:00")
        assert initial_rows < combined_rows == run_contract_report("03-28 00:00")

        reporting.rebuild_report(warehouse, settings, folder.directory)
        report_df = warehouse.read(FRAUD_REPORT)
        assert report_df.where("batch_date <> event_date").isEmpty()
        times_by_partition = {}
        for uri in sorted(report_df.inputFiles()):
            event_times = pq.ParquetFile(uri.removeprefix("file://")).read()["event_dt"]
            times_by_partition.setdefault(uri.rpartition("/")[0], []).extend(
                event_times.to_pylist()
            )
        assert times_by_partition and all(
            times == sorted(times) for times in times_by_partition.values()
        )

    def test_report_is_empty_without_transactions_watermark(self, folder):
        warehouse, settings = folder.warehouse()
        set_watermark(warehouse, "stg_terminals", WATERMARK)
        reporting.report_since_stored_watermark(warehouse, settings, folder.directory)
        assert warehouse.read(FRAUD_REPORT).isEmpty()
