"""Schema definitions for the source and warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from cardsieve.functions.amounts import MONEY_TYPE


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns and layout.

    ``columns`` maps names to SQL types. A ``varchar(n)`` is stored as a plain string; its limit is
    enforced when rows are staged, so that one long value does not fail a whole load. ``computed``
    maps generated columns to the SQL expressions evaluated on write.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    computed: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_history(self) -> bool:
        """Whether this is an SCD Type 2 history table."""
        return "deleted_flg" in self.columns

    @property
    def limits(self) -> dict[str, int]:
        """The maximum length of each ``varchar`` column."""
        return {
            name: int(match[1])
            for name, sql_type in self.columns.items()
            if (match := re.fullmatch(r"varchar\((\d+)\)", sql_type))
        }

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of each column."""
        return {**self.columns, **dict.fromkeys(self.limits, "string")}

    @property
    def schema(self) -> str:
        """The Spark schema, as DDL."""
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())


# Sentinel dates for validity periods with an unknown start or an open end.
UNKNOWN_START = "DATE '1800-01-01'"
OPEN_END = "DATE '3000-01-01'"

VERSION_COLUMNS = {
    "effective_from": "date",
    "effective_to": "date",
    "deleted_flg": "boolean",
}
_HORIZON_COLUMN = {"horizon": "date"}
_AUDIT_COLUMNS = {"create_dt": "timestamp_ntz", "update_dt": "timestamp_ntz"}
_CLIENT_COLUMNS = {
    "client_id": "varchar(10)",
    "last_name": "varchar(20)",
    "first_name": "varchar(20)",
    "patronymic": "varchar(20)",
    "date_of_birth": "date",
    "passport_num": "varchar(15)",
    "passport_valid_to": "date",
    "phone": "varchar(16)",
}
_TERMINAL_COLUMNS = {
    "terminal_id": "varchar(5)",
    "terminal_type": "varchar(5)",
    "terminal_city": "varchar(20)",
    "terminal_address": "varchar(50)",
}
TRANSACTION_COLUMNS = {
    "trans_id": "varchar(12)",
    "trans_date": "timestamp_ntz",
    "card_num": "varchar(20)",
    "oper_type": "varchar(8)",
    "amt": MONEY_TYPE,
    "oper_result": "varchar(8)",
    "terminal": "varchar(5)",
}
HIT_COLUMNS = {
    "event_dt": "timestamp_ntz",
    "passport": "varchar(15)",
    "fio": "varchar(65)",
    "phone": "varchar(16)",
    "event_type": "varchar(50)",
    "report_dt": "timestamp_ntz",
}

# The bank's source tables.

BANK_CLIENTS = Table(
    "bank_clients", {**_CLIENT_COLUMNS, **_AUDIT_COLUMNS}, key=("client_id",)
)
BANK_ACCOUNTS = Table(
    "bank_accounts",
    {
        "account": "varchar(20)",
        "valid_to": "date",
        "client": "varchar(10)",
        **_AUDIT_COLUMNS,
    },
    key=("account",),
)
BANK_CARDS = Table(
    "bank_cards",
    {"card_num": "varchar(20)", "account": "varchar(20)", **_AUDIT_COLUMNS},
    key=("card_num",),
)

# Schemas of the daily feed files after staging.

TRANSACTION_FEED = Table(
    "transaction_feed",
    {
        "transaction_id": "varchar(12)",
        "transaction_date": "timestamp_ntz",
        "amount": MONEY_TYPE,
        "card_num": "varchar(20)",
        "oper_type": "varchar(8)",
        "oper_result": "varchar(8)",
        "terminal": "varchar(5)",
    },
    key=("transaction_id",),
)
TERMINAL_FEED = Table("terminal_feed", _TERMINAL_COLUMNS)
BLACKLIST_FEED = Table(
    "blacklist_feed",
    {"entry_date": "date", "passport": "varchar(15)"},
    not_null=("passport", "entry_date"),
)

# Raw file contents, one row per file.

LANDING_FILES = Table(
    "landing_files",
    {"file_path": "string", "modified_at": "timestamp_ntz", "file_bytes": "binary"},
    key=("file_path",),
)

# SCD Type 2 history tables. ``deleted_flg`` is true for superseded versions. Their partition is
# append-only, while the partition of current versions is overwritten in full.


def _history_table(name: str, columns: Mapping[str, str], key: str) -> Table:
    return Table(
        name, {**columns, **VERSION_COLUMNS}, key=(key,), partition_by=("deleted_flg",)
    )


CLIENT_HISTORY = _history_table("dim_clients_hist", _CLIENT_COLUMNS, key="client_id")
ACCOUNT_HISTORY = _history_table(
    "dim_accounts_hist",
    {"account_num": "varchar(20)", "valid_to": "date", "client": "varchar(10)"},
    key="account_num",
)
CARD_HISTORY = _history_table(
    "dim_cards_hist",
    {"cards_num": "varchar(20)", "account_num": "varchar(20)"},
    key="cards_num",
)
TERMINAL_HISTORY = _history_table(
    "dim_terminals_hist", _TERMINAL_COLUMNS, key="terminal_id"
)
HISTORIES = {
    "clients": CLIENT_HISTORY,
    "accounts": ACCOUNT_HISTORY,
    "cards": CARD_HISTORY,
    "terminals": TERMINAL_HISTORY,
}

# Insert-only fact tables. ``business_date`` is the date of the row's source file. ``horizon`` is the
# transaction date, which lets time filters prune partitions. Late rows instead use the day before
# ``business_date``, to avoid writing a small file for every past date.

TRANSACTIONS = Table(
    "fact_transactions",
    {**TRANSACTION_COLUMNS, "business_date": "date", **_HORIZON_COLUMN},
    key=("trans_id",),
    partition_by=("business_date", "horizon"),
    computed={"horizon": "greatest(business_date - 1, CAST(trans_date AS DATE))"},
)
BLACKLIST = Table(
    "fact_blacklist",
    {"passport_num": "varchar(15)", "entry_dt": "date", "business_date": "date"},
    key=("passport_num", "entry_dt"),
    partition_by=("business_date",),
)

# Report and control tables. ``horizon`` is an upper bound on a hit's event date: the batch date, or
# the last day of the event's month if the event is dated after the batch.

FRAUD_REPORT = Table(
    "fraud_report",
    {
        **HIT_COLUMNS,
        "event_date": "date",
        "batch_date": "date",
        "rule": "string",
        **_HORIZON_COLUMN,
    },
    partition_by=("batch_date", "rule", "horizon"),
    sort_by=("event_dt",),
    computed={
        "event_date": "CAST(event_dt AS DATE)",
        "horizon": "IF(date(event_dt) > batch_date, last_day(date(event_dt)), batch_date)",
    },
)
WATERMARKS = Table(
    "meta_watermarks",
    {"table_name": "varchar(30)", "max_update_dt": "timestamp_ntz"},
    key=("table_name",),
)
SYNC_LOG = Table(
    "meta_sync_log",
    {
        "entity": "string",
        "key_value": "string",
        "action": "string",
        "closed_count": "bigint",
        "opened_count": "bigint",
        "run_date": "date",
    },
)

_FILE_COLUMNS = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "digest": "string",
    "office": "string",
    "feed": "string",
    "business_date": "date",
}
_FILE_OUTCOME = {"status": "string", "row_count": "bigint"}

LOADED_FILES = Table(
    "meta_loaded_files",
    {**_FILE_COLUMNS, **_FILE_OUTCOME},
    partition_by=("business_date",),
)
LANDED_FILES = Table(
    "meta_landed_files",
    {**_FILE_COLUMNS, **_FILE_OUTCOME},
    partition_by=("business_date",),
)
ARCHIVED_FILES = Table(
    "meta_archived_files", {**_FILE_COLUMNS, "archive_path": "string"}
)
ARCHIVE_LOG = Table(
    "meta_archive_log",
    {
        "file_path": "string",
        "archive_path": "string",
        "state": "string",
        "is_kept": "boolean",
        "size_bytes": "bigint",
    },
)
FILE_QUARANTINE = Table(
    "quarantine_files",
    {
        "file_path": "string",
        "feed": "string",
        "reason": "string",
        "detail": "string",
        "business_date": "date",
    },
    partition_by=("business_date",),
)
