"""Amounts, times, names and file names. The corrupted values are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

from cardsieve.functions.paths import parse_filename_date
from cardsieve.functions.text import trim_excess_spaces, full_name
from cardsieve.functions.times import (
    epoch_micros,
    parse_date,
    parse_timestamp,
    time_bucket,
    micros_to_timestamp,
)
from cardsieve.quality.transaction_feed import parse_amounts_with_status
from cardsieve.settings import TRANSACTION_FILES
from tests.support import at, create_df


def evaluate(spark, expression, inputs, schema="value string"):
    return dict(create_df(spark, schema, zip(inputs)).select("*", expression).collect())


def test_parses_amounts_with_status(spark):
    expected = {
        "1 234,56": (Decimal("1234.56"), "ok"),
        "-15,5": (Decimal("15.50"), "ok"),
        "12 руб.": (Decimal("12.00"), "ok"),
        ",005": (Decimal("0.01"), "ok"),
        "0" * 60 + "7": (Decimal("7.00"), "ok"),
        "0,00" + "4" + "9" * 60: (Decimal("0.00"), "ok"),
        "9999999999999999,994": (Decimal("9999999999999999.99"), "ok"),
        "9999999999999999,995": (None, "overflow"),
        "9" * 3000: (None, "overflow"),
        "1,234.56": (None, "malformed"),
        "١٢": (None, "missing"),
        ".,": (None, "missing"),
        None: (None, "missing"),
    }
    rows = parse_amounts_with_status(
        create_df(spark, "amount string", zip(expected))
    ).collect()
    assert {row.amount: (row.amt, row.status) for row in rows} == expected


def test_parse_timestamp_requires_valid_value_in_exact_format(spark):
    invalid_inputs = [
        "2024-02-30 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00.1234567",
        "2024-03-01 10:00:00\n",
        " 2024-03-01 10:00:00",
        "2024-3-1 10:00:00",
        "2024-03-01",
        None,
    ]
    expected = {
        "2024-03-31 02:30:00": at("03-31 02:30"),
        "2024-02-29 23:59:59.5": at("02-29 23:59:59.5"),
        **dict.fromkeys(invalid_inputs),
    }
    assert evaluate(spark, parse_timestamp("value"), expected) == expected


def test_parse_date_requires_valid_value_in_exact_format(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-02-29 ": None,
    }
    assert evaluate(spark, parse_date("value"), expected) == expected


def test_epoch_micros_uses_wall_clock_time(spark):
    before = at("03-31 01:30")
    after = at("03-31 03:30:00.000001")
    actual = evaluate(spark, epoch_micros("t"), [before, after], "t timestamp_ntz")
    assert actual[before] == (before - datetime(1970, 1, 1)).total_seconds() * 10**6
    assert actual[after] - actual[before] == 7200 * 10**6 + 1


def test_timestamps_round_trip_through_epoch_micros(spark):
    timestamps = [
        datetime.min,
        datetime(1899, 12, 31, 23, 59, 59, 1),
        at("03-31 02:30"),
        datetime.max,
    ]
    micros_by_ts = evaluate(spark, epoch_micros("t"), timestamps, "t timestamp_ntz")
    ts_by_micros = evaluate(
        spark, micros_to_timestamp("n"), micros_by_ts.values(), "n long"
    )
    assert [ts_by_micros[micros_by_ts[ts]] for ts in timestamps] == timestamps


def test_time_buckets_have_equal_width_before_epoch(spark):
    expected = {-11: -2, -10: -1, -1: -1, 0: 0, 9: 0, 10: 1}
    assert evaluate(spark, time_bucket(10), expected, "micros long") == expected


def test_parse_filename_date_requires_full_base_name_match(spark):
    expected = {
        "20200101/transactions_01032021.txt": date(2021, 3, 1),
        "transactions_31022021.txt": None,
        "transactions_01032021.txt.bak": None,
        "transactions_01032021_txt": None,
        "Transactions_01032021.txt": None,
        "transactions_01032021.txt/notes": None,
    }
    assert (
        evaluate(
            spark, parse_filename_date("value", TRANSACTION_FILES.pattern), expected
        )
        == expected
    )


def test_trims_only_spaces_beyond_max_length(spark):
    expected = {
        "яя ": "яя ",
        "я     ": "я  ",
        "яяяя  ": "яяяя",
        "яяя\t": "яяя\t",
        None: None,
    }
    assert evaluate(spark, trim_excess_spaces("value", 3), expected) == expected


def test_full_name_keeps_separator_for_null_part(spark):
    expected = {"B": "A B C", None: "A  C"}
    assert evaluate(spark, full_name("'A'", "value", "'C'"), expected) == expected
