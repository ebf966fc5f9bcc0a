"""Tests for reading text files and workbooks, and for ingesting landing folders.

All passports and corrupt content here are synthetic test data.
"""

import csv
import random
import re
from datetime import date, datetime

import pytest

from cardsieve.plans.intake import ingest_files
from cardsieve.queries import files
from cardsieve.settings import BLACKLIST_FILES, TERMINAL_FILES, TRANSACTION_FILES
from cardsieve.sources.feeds import LandingFolders, LandingTable, filter_landing_files
from cardsieve.sources.warehouse import Warehouse
from cardsieve.sources.workbooks import read_sheet_values
from cardsieve.tables import (
    ARCHIVED_FILES,
    FILE_QUARANTINE,
    LANDED_FILES,
    LANDING_FILES,
)
from tests.feed_files import (
    TRANSACTIONS_HEADER,
    to_file_table_rows,
    blacklist_file,
    drop,
    terminals_file,
    transactions_file,
    workbook,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    day,
    create_df,
    read_rows,
    session_settings,
    write_folder,
)


def read(spark, tmp_path, query, file_name, contents):
    """Read files sharing a base name; return rows and quarantine reasons, tagged by folder."""
    landing = to_file_table_rows(
        {f"{folder}/{file_name}": content for folder, content in contents.items()}
    )
    root = str(tmp_path / "warehouse")
    rows = query(
        spark, write_folder(tmp_path, landing_files=landing), warehouse=root
    ).collect()
    assert {row.business_date for row in rows} == {day("03-01")}
    errors = Warehouse(spark, root).read(FILE_QUARANTINE).collect()
    return (
        [(row.source_path.partition("/")[0], *row[2:]) for row in rows],
        [(error.file_path.partition("/")[0], error.reason) for error in errors],
    )


def generate_random_rows(rng, header):
    tokens = ["a", "Я", "007", " ", "\t", ";", '"', "\\", "'", "<&>", "😀", " ", "\x85"]
    return [
        (
            str(n),
            *(
                "".join(rng.choices(tokens, k=rng.randint(0, 3))) or None
                for _ in header[1:]
            ),
        )
        for n in range(40)
    ]


def test_text_files_round_trip_in_any_layout(spark, tmp_path):
    rng = random.Random(3)
    contents, expected = {}, []

    def format_field(text):
        should_quote = rng.random() < 0.3 or set(text) & set(';"')
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    for folder in map(str, range(20)):
        rows, column_order = generate_random_rows(
            rng, TRANSACTION_FILES.header
        ), rng.sample(range(7), 7)
        table = [TRANSACTION_FILES.header, *rows]
        lines = [
            ";".join(format_field(row[n] or "") for n in column_order) for row in table
        ]
        text = rng.choice(["\n", "\r\n"]).join(lines + [""] * rng.randint(0, 2))
        contents[folder] = text.encode(rng.choice(["utf-8", "utf-8-sig"]))
        expected += [(folder, *row) for row in rows]
    unreadable = {
        "empty": b"",
        "legacy_encoding": transactions_file() + "1;2;3;4;5;6;Я".encode("cp1251"),
        "commas": TRANSACTIONS_HEADER.replace(";", ",").encode(),
        "extra_column": f"{TRANSACTIONS_HEADER};note\n".encode(),
        "column_twice": TRANSACTIONS_HEADER.replace("amount", "terminal").encode(),
    }
    ragged = transactions_file("1;2", "", ";;;;;;", "1;2;3;4;5;6;7;", " ")
    contents |= {**unreadable, "ragged": ragged, "header_only": transactions_file()}

    query = files.read_transaction_files
    file_name = "transactions_01032024.txt"
    rows, errors = read(spark, tmp_path, query, file_name, contents)
    assert_same_rows(rows, [*expected, ("ragged", *[None] * 7)])
    file_errors = [(folder, "unreadable_file") for folder in unreadable]
    assert_same_rows(errors, file_errors + [("ragged", "malformed_line")] * 3)


def test_text_reader_matches_csv_module_on_generated_files(spark, data_root):
    folder, expected = str(data_root / "sf0.01"), []
    for path, _, content in read_rows(folder, "landing_files"):
        try:
            [date_str] = re.findall(r"/transactions_(\d{8})\.txt\Z", path)
            business_date = datetime.strptime(date_str, "%d%m%Y").date()
            header, *rows = csv.reader(
                content.decode("utf-8-sig").split("\n"), delimiter=";"
            )
            column_order = [header.index(name) for name in TRANSACTION_FILES.header]
        except ValueError:
            continue
        valid_rows = [row for row in rows if len(row) == len(header) == 7]
        expected += [
            (path, business_date, *(row[n] or None for n in column_order))
            for row in valid_rows
        ]
    assert expected
    assert_same_rows(files.read_transaction_files(spark, folder), expected)


def test_workbooks_round_trip_in_any_layout(spark, tmp_path):
    rng = random.Random(4)
    contents, expected = {}, []
    for folder in map(str, range(10)):
        rows, column_order = generate_random_rows(
            rng, TERMINAL_FILES.header
        ), rng.sample(range(4), 4)
        sheet = [
            [*(row[n] for n in column_order), "note"]
            for row in [TERMINAL_FILES.header, *rows]
        ]
        contents[folder] = workbook(
            sheet, [["second sheet"]], inline=rng.random() < 0.5
        )
        expected += [(folder, *row) for row in rows]
    irregular = terminals_file(
        [12, 7.0, ("Но", "вый "), ""], [], [None, None, None, None, "aside"]
    )
    unreadable = {
        "empty": b"",
        "cut_off": irregular[: len(irregular) // 2],
        "scratched": irregular[:70] + b"\0" * 20 + irregular[90:],
        "wrong_header": blacklist_file(["2024-03-01", "1"]),
    }
    contents |= {**unreadable, "odd": irregular, "header_only": terminals_file()}

    query = files.read_terminal_workbooks
    file_name = "terminals_01032024.xlsx"
    rows, errors = read(spark, tmp_path, query, file_name, contents)
    assert_same_rows(rows, [*expected, ("odd", "12", "7", "Новый ", None)])
    assert_same_rows(errors, [(folder, "unreadable_file") for folder in unreadable])


@pytest.mark.parametrize("inline", [False, True])
def test_escaped_characters_in_workbooks_are_decoded(inline):
    cases = {
        "a_x000D_b": "a\rb",
        "_x005F_x0041_": "_x0041_",
        "_xD83D__xde00_": "😀",
        "_x1": "_x1",
    }
    content = workbook([["text"], *zip(cases)], inline=inline)
    assert read_sheet_values(content, ["text"]) == [[text] for text in cases.values()]


def test_blacklist_dates_parse_from_serial_numbers_or_iso_strings(spark, tmp_path):
    dates = {
        45352: day("03-01"),
        45352.75: day("03-01"),
        1: date(1899, 12, 31),
        "2024-03-02": day("03-02"),
        **dict.fromkeys(["45352", "02.03.2024", "2024-02-30", 1e30, None]),
    }
    content = blacklist_file(*([cell, 1234567890] for cell in dates))
    query = files.read_blacklist_workbooks
    file_name = "passport_blacklist_01032024.xlsx"
    rows, _ = read(spark, tmp_path, query, file_name, {"a": content})
    assert_same_rows(
        rows, [("a", entry_date, "1234567890") for entry_date in dates.values()]
    )


LINES = [f"{n};2024-03-01 10:00:00;1,5;K;PAYMENT;SUCCESS;T1" for n in range(300)]
DELIVERY = {
    "a/data/transactions_01032024.txt": (
        transactions_file(*LINES[:2]),
        "superseded",
        None,
    ),
    "a/data/z 1+1%/transactions_01032024.txt": (
        b"\xef\xbb\xbf"
        + transactions_file(*LINES, "short", TRANSACTIONS_HEADER).replace(
            b"\n", b"\r\n"
        ),
        "staged",
        301,
    ),
    "a/data/transactions_02032024.txt": (transactions_file(), "staged", 0),
    "a/data/transactions_03032024.txt": (
        transactions_file(*LINES) + b"\xff",
        "unreadable",
        None,
    ),
    "a/data/transactions_04032024.txt": (transactions_file(*LINES), "superseded", None),
    "a/data/z/transactions_04032024.txt": (b"", "unreadable", None),
    "a/data/transactions_31022024.txt": (transactions_file(), "bad_date", None),
    "a/data/transactions_01032024.txt.bak": (transactions_file(), "ignored", None),
    "б/data/transactions_01032024.txt": (transactions_file(LINES[0]), "staged", 1),
    "б/data/terminals_01032024.xlsx": (terminals_file(["T1"], ["T1"]), "staged", 2),
    "б/data/passport_blacklist_01032024.xlsx": (
        blacklist_file([1, "1"]),
        "superseded",
        None,
    ),
    "б/data/z/passport_blacklist_01032024.xlsx": (b"no workbook", "unreadable", None),
}


@pytest.mark.parametrize("form", ["file_table", "folders"])
def test_ingestion_stages_each_file_once(spark, tmp_path, form):
    contents = {path: content for path, (content, *_) in DELIVERY.items()}
    contents["a/archive/transactions_05032024.txt"] = transactions_file(*LINES)
    if form == "folders":
        source = LandingFolders(spark, drop(tmp_path / "drop box", contents))
    else:
        source = LandingTable(
            create_df(spark, LANDING_FILES.schema, to_file_table_rows(contents))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        for _ in ("first run", "restart"):
            warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
            ingest_files(warehouse, source)

    outcomes = [(path, *outcome) for path, (_, *outcome) in DELIVERY.items()]
    landed_files_df = warehouse.read(LANDED_FILES)
    assert_same_rows(
        landed_files_df.select("file_path", "status", "row_count"), outcomes
    )
    feeds = (TRANSACTION_FILES, TERMINAL_FILES, BLACKLIST_FILES)
    assert [warehouse.read(feed.landed).count() for feed in feeds] == [302, 2, 0]
    reasons = to_multiset(warehouse.read(FILE_QUARANTINE).select("reason"))
    assert reasons == {("malformed_line",): 1, ("unreadable_file",): 3}
    expected_archived = [
        (path,) for path, status, _ in outcomes if status not in ("ignored", "bad_date")
    ]
    assert_same_rows(
        warehouse.read(ARCHIVED_FILES).select("file_path"), expected_archived
    )


def test_single_landing_folder_skips_files_for_loaded_dates(spark, tmp_path):
    old_path, new_path = (f"data/transactions_0{n}032024.txt" for n in (1, 2))
    root = drop(tmp_path / "landing", {old_path: transactions_file(LINES[0])})
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    ingest_files(warehouse, LandingFolders(spark, root))
    drop(tmp_path / "landing", {new_path: transactions_file(LINES[1])})
    source = LandingFolders(spark, root)
    new_files_df = filter_landing_files(source.listing()).where(
        f"file_path = './{new_path}'"
    )
    records_df = source.records(new_files_df, TRANSACTION_FILES)
    ingest_files(warehouse, source)
    landed_df = warehouse.read(TRANSACTION_FILES.landed).select("source_path")
    assert_same_rows(landed_df, [(f"./{old_path}",), (f"./{new_path}",)])
    # Delete the old file after it has been listed, so that any attempt to read it fails.
    (tmp_path / "landing" / old_path).unlink()
    assert records_df.count() == 1


def test_archiving_classifies_deliveries_and_is_idempotent(spark, tmp_path):
    name = "transactions_01032024.txt"
    contents = {
        f"a/archive/{name}.backup": b"one",
        f"a/data/{name}": b"one",
        f"a/data/z/{name}": b"other",
        f"b/data/{name}": b"",
    }
    folder = write_folder(tmp_path, landing_files=to_file_table_rows(contents))
    root = str(tmp_path / "warehouse")
    assert_same_rows(
        files.archive_feed_files(spark, folder, warehouse=root),
        [
            (f"a/data/{name}", f"a/archive/{name}.backup", "same", False, 3),
            (f"a/data/z/{name}", f"a/archive/{name}.backup", "changed", True, 5),
            (f"b/data/{name}", f"b/archive/{name}.backup", "new", True, 0),
        ],
    )
    assert files.archive_feed_files(spark, folder, warehouse=root).isEmpty()
