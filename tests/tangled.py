"""Generate random tables from low-cardinality domains so that edge cases occur frequently.

All names, passports, phone numbers and corrupted values are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.feed_files import (
    to_file_table_rows,
    blacklist_file,
    terminals_file,
    transactions_file,
)
from tests.support import DAWN, OPEN

CARDS = [f"K{n}" for n in range(14)]
ACCOUNTS = [f"A{n}" for n in range(12)]
CLIENTS = [f"C{n}" for n in range(12)]
TERMINALS = [f"T{n}" for n in range(8)]
PASSPORTS = [
    "11 22",
    "1122",
    "11 23",
    "112",
    "21 12",
    "55 667",
    "77",
    "89",
    "",
    "нет",
    None,
]
PHONES = [*(f"+7 {n}" for n in range(30)), "+7 000 000 00 00", "77", "", None]
CITIES = ["Ям", "Ям", "Ям", "ЯМ", "Ям ", "Ора", "Зеф", None]
DAYS = [date(2024, 3, n) for n in (10, 15, 16, 27, 28, 29, 31)] + [date(2024, 4, 1)]
EXPIRIES = [*DAYS, date(2024, 4, 4), date(2024, 5, 3), date(2024, 5, 4), *[None] * 8]
TIME_GAPS_SECONDS = [
    0,
    0,
    0.5,
    1,
    30,
    60,
    60,
    60.000001,
    120,
    300,
    300,
    600,
    1200,
    3600,
    3600.5,
]
CLOCK_RESET_TIMESTAMPS = [datetime(2000, 1, 1), datetime(1899, 1, 1)]
FILE_DAYS = [date(2024, 3, 28) + timedelta(days=n) for n in range(5)]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_replace(value, *alternatives):
        return choice(alternatives) if rng.random() < 0.07 else value

    def maybe_pad_or_null(text):
        return maybe_replace(text, None, f"{text} ", f" {text}", f"{text}\t")

    def make_client(key):
        names = (
            maybe_replace("Ли", None, ""),
            maybe_replace("Ян", None, "Ия"),
            choice(["Ос", None]),
        )
        return (
            key,
            *names,
            maybe_replace(DAYS[0], None),
            choice(PASSPORTS),
            choice(EXPIRIES),
            choice(PHONES),
        )

    def make_account(key):
        return (key, choice(EXPIRIES), maybe_replace(choice(CLIENTS), None, "C99"))

    def make_card(key):
        return (
            maybe_replace(key, f"{key} "),
            maybe_replace(choice(ACCOUNTS), None, "A99"),
        )

    def make_terminal(key):
        return (
            maybe_replace(key, None),
            maybe_replace("POS", None, "ATM"),
            choice(CITIES),
            maybe_replace("1", None, "2"),
        )

    def generate_history(keys, make_row):
        rows = []
        for key in keys:
            bounds = [DAWN, *sorted(rng.sample(DAYS, choice([0, 0, 1, 2]))), OPEN]
            for start, end in zip(bounds, bounds[1:]):
                for _ in range(maybe_replace(1, 0, 2, 2)):
                    period = (maybe_replace(start, *DAYS), maybe_replace(end, *DAYS))
                    row = (
                        *make_row(key),
                        *period,
                        maybe_replace(end != OPEN, True, False),
                    )
                    rows += [row] * maybe_replace(1, 2)
        return rows

    def generate_source_extract(keys, make_row, history_rows):
        rows = []
        for key in [*keys, *(f"{key}N" for key in keys)]:
            existing_versions = [row[:-3] for row in history_rows if row[0] == key]
            for _ in range(maybe_replace(1, 0, 2, 2)):
                _, *values, last_value = choice([*existing_versions, make_row(key)])
                raw_key = maybe_replace(
                    key, None, key + " " * 30, key + "x" * 30 + "  "
                )
                last_value = maybe_replace(
                    last_value, "y" * 30, f"{last_value}" + " " * 30
                )
                updated_at = choice(
                    [None, datetime(2024, 3, 30, 12), datetime(2020, 1, 1, 23, 59)]
                )
                rows += [
                    (raw_key, *values, last_value, None, updated_at)
                ] * maybe_replace(1, 2)
        return rows

    def generate_bursts(num_bursts, days):
        for _ in range(num_bursts):
            card_num = choice(
                [
                    CARDS[0],
                    CARDS[0],
                    choice(CARDS),
                    choice(CARDS),
                    choice([*CARDS, "K99"]),
                ]
            )
            start = datetime.combine(choice(days), datetime.min.time())
            timestamp = start + timedelta(
                minutes=choice([0, 110, 600, 630, 1425, 1435])
            )
            amount = rng.randint(8, 14)
            terminal_id = choice(TERMINALS)
            for _ in range(rng.randint(1, 12)):
                yield (
                    maybe_replace(
                        timestamp, timestamp, timestamp, None, *CLOCK_RESET_TIMESTAMPS
                    ),
                    maybe_pad_or_null(card_num),
                    maybe_replace("PAYMENT", None, "WITHDRAW"),
                    maybe_replace(Decimal(max(amount, 0)), Decimal(20), None),
                    maybe_replace(
                        choice(["REJECT", "REJECT", "SUCCESS"]), None, "reject"
                    ),
                    maybe_replace(terminal_id, None, "T99", *TERMINALS),
                )
                timestamp += timedelta(
                    seconds=min(choice(TIME_GAPS_SECONDS), choice(TIME_GAPS_SECONDS))
                )
                amount -= choice([1, 1, 1, 1, 1, 1, 1, 0])

    def make_file_path(prefix, file_date, suffix):
        name = f"{prefix}_{file_date:%d%m%Y}.{suffix}"
        edge_case_paths = (
            f"data/0/{name}",
            f"data/{name}.bak",
            f"data/{prefix}_31022024.{suffix}",
        )
        return maybe_replace(f"data/20240101/{name}", *edge_case_paths, name.upper())

    def make_feed_row(
        trans_id, timestamp, card_num, oper_type, amount, result, terminal_id, file_date
    ):
        raw_time = timestamp and str(timestamp)
        raw_amount = f"{amount},00"
        return (
            maybe_replace(
                trans_id, None, trans_id + " " * 20, trans_id * 9, trans_id[:-1] + "0"
            ),
            maybe_replace(
                raw_time,
                "вчера",
                "2024-02-30 10:00:00",
                f"{raw_time}\n",
                "2024-03-29 24:00:00",
            ),
            maybe_replace(
                raw_amount,
                None,
                "1,234.56",
                f"-{raw_amount}5 руб",
                ",",
                "9" * 40,
                f"{raw_amount}0",
            ),
            card_num,
            maybe_replace(oper_type, "PAYMENT    ", "OVERDRAFTED"),
            result,
            terminal_id,
            make_file_path("transactions", file_date, "txt"),
        )

    old_rows, new_rows = list(generate_bursts(130, DAYS[2:5])), list(
        generate_bursts(130, FILE_DAYS)
    )
    old_rows += [
        attempt
        for card_num in CARDS[:4]
        for attempt in _make_cross_midnight_guessing_rows(card_num)
    ]
    fact_rows = [
        (f"{n:04d}", *row)
        for n, row in zip(rng.sample(range(4000), len(old_rows)), old_rows)
    ]
    incoming_rows = [
        (f"{n}", *row)
        for n, row in zip(rng.sample(range(5000, 7000), len(new_rows)), new_rows)
    ]
    delivery_dates = [FILE_DAYS[n] for n in (1, 3, 4)]
    feed_rows = []
    for row in [
        *incoming_rows,
        *rng.sample(incoming_rows, 60),
        *rng.sample(fact_rows, 60),
    ]:
        delivery_date = (
            row[1].date()
            if row[1] and row[1].date() in delivery_dates
            else choice(delivery_dates)
        )
        feed_rows += [
            make_feed_row(*row, maybe_replace(delivery_date, *delivery_dates))
        ] * maybe_replace(1, 2)

    history_tables = {
        "dim_clients_hist": generate_history(
            [*CLIENTS, *(f"D{n}" for n in range(6))], make_client
        ),
        "dim_accounts_hist": generate_history(ACCOUNTS, make_account),
        "dim_cards_hist": generate_history(CARDS, make_card),
        "dim_terminals_hist": generate_history(TERMINALS, make_terminal),
    }
    base_terminals = {key: make_terminal(key) for key in [*TERMINALS, "T99"]}
    oversized_row = ("T1", "POS", "Ора", "z" * 51)
    return {
        **history_tables,
        "fact_transactions": fact_rows,
        "bank_clients": generate_source_extract(
            CLIENTS, make_client, history_tables["dim_clients_hist"]
        ),
        "bank_accounts": generate_source_extract(
            ACCOUNTS, make_account, history_tables["dim_accounts_hist"]
        ),
        "bank_cards": generate_source_extract(
            CARDS, make_card, history_tables["dim_cards_hist"]
        ),
        "transaction_feed": feed_rows,
        "terminal_feed": [
            (
                *maybe_replace(
                    choice([base_row, base_row, make_terminal(key)]), oversized_row
                ),
                make_file_path("terminals", file_date, "xlsx"),
            )
            for file_date in (FILE_DAYS[1], FILE_DAYS[2], FILE_DAYS[4])
            for key, base_row in base_terminals.items()
            for _ in range(choice([0, 1, 1, 1, 1, 2]))
        ],
        "blacklist_feed": [
            (
                maybe_replace(choice(DAYS), None),
                maybe_replace(
                    choice(PASSPORTS[: 2 + n]), None, "77" + " " * 20, "7" * 16
                ),
                make_file_path("passport_blacklist", file_date, "xlsx"),
            )
            for n, file_date in enumerate(FILE_DAYS[:4])
            for _ in range(3)
        ],
        "landing_files": _generate_landing_files(rng),
    }


def with_extreme_dates(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Append fact and feed rows in place for years 1 and 9999 and the Gregorian cutover."""
    for n, timestamp in enumerate(
        [datetime.min, datetime(1582, 10, 10), datetime(9999, 12, 30)]
    ):
        date_str = f"{timestamp.day:02}{timestamp.month:02}{timestamp.year:04}"
        for terminal_id in TERMINALS[:4]:
            card = CARDS[0]
            oper_type = "PAYMENT"
            result = "REJECT"
            fact_row = (
                f"X{n}{terminal_id}",
                timestamp,
                card,
                oper_type,
                Decimal(5),
                result,
                terminal_id,
            )
            feed_row = (
                f"Y{n}{terminal_id}",
                str(timestamp),
                "5",
                card,
                oper_type,
                result,
                terminal_id,
            )
            tables["fact_transactions"].append(fact_row)
            tables["transaction_feed"].append(
                (*feed_row, f"transactions_{date_str}.txt")
            )
        tables["terminal_feed"].append(
            ("T1", "POS", date_str, "1", f"terminals_{date_str}.xlsx")
        )
        tables["blacklist_feed"].append(
            (timestamp.date(), "77", f"passport_blacklist_{date_str}.xlsx")
        )
    return tables


def _make_cross_midnight_guessing_rows(card: str) -> list[tuple]:
    start = datetime(2024, 3, 20, 23, 58)
    results = ["REJECT", "REJECT", "REJECT", "SUCCESS"]
    return [
        (
            start + timedelta(minutes=n),
            card,
            "PAYMENT",
            Decimal(9 - n),
            result,
            TERMINALS[0],
        )
        for n, result in enumerate(results)
    ]


def _generate_landing_files(rng: random.Random) -> list[tuple]:
    """Generate landing files, most with duplicate file names and some truncated or archived."""
    writers = {
        "transactions_{}.txt": (
            transactions_file,
            ["1;;5;K1;;;T1", "2;;5;K1;;;T1", "short;line"],
        ),
        "terminals_{}.xlsx": (terminals_file, [["T1", "POS"], [2, None, "Ям"]]),
        "passport_blacklist_{}.xlsx": (blacklist_file, [[45352, "77"], [None, 89]]),
    }
    files = {}
    for _ in range(120):
        name_template, (write, rows) = rng.choice(list(writers.items()))
        name = name_template.format(rng.choice(["31032024", "01042024", "31042024"]))
        path_template = rng.choice(
            ["data/{}", "data/a/{}", "data/z/{}", "data/{}~", "archive/{}.backup"]
        )
        content = write(*rng.choices(rows, k=rng.randint(0, 3)))
        files[f"{rng.choice('ab')}/{path_template.format(name)}"] = content[
            : rng.choice([9, None, None])
        ]
    return to_file_table_rows(files)
