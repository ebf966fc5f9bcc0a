"""Settings for the warehouse jobs: locations, table names, mappings, patterns and thresholds."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from typing import Any

from cardsieve import tables
from cardsieve.operators.chains import ChainRule
from cardsieve.tables import Table

# Columns that can be added to a feed during staging, as name -> (type, SQL expression).
DERIVED_COLUMNS = {
    "file_date": ("date", "business_date"),
    "file_name": ("string", "substring_index(source_path, '/', -1)"),
}


@dataclass(frozen=True)
class Entity:
    """A bank table that is extracted in full and merged into a history table.

    ``mapping`` renames source columns to their history table names. ``changed_at`` is the change
    timestamp column. With ``null_safe``, a change to or from null also creates a new version.
    """

    name: str
    source: Table
    target: Table
    mapping: Mapping[str, str] = field(default_factory=dict)
    changed_at: str = "update_dt"
    null_safe: bool = False

    @property
    def staging(self) -> Table:
        """The staging table for valid rows from the latest extract."""
        return replace(self.source, name=f"stg_{self.name}")

    @property
    def quarantine(self) -> Table:
        """The quarantine table for unmodified rejected rows, partitioned by run date."""
        columns = {**self.source.types, "reason": "string", "run_date": "date"}
        return Table(f"quarantine_{self.name}", columns, partition_by=("run_date",))


@dataclass(frozen=True)
class Feed:
    """A daily file feed and its target fact or history table.

    ``pattern`` matches the whole base name and captures its ``ddmmyyyy`` date. ``headers`` maps
    column names to file headers where they differ. During staging, the amount columns in ``clean``
    are parsed from free-form text, the :data:`DERIVED_COLUMNS` in ``add`` are added and the columns
    in ``drop`` are dropped.
    """

    name: str
    source: Table
    target: Table
    pattern: str
    file_format: str = "workbook"
    separator: str = ";"
    headers: Mapping[str, str] = field(default_factory=dict)
    mapping: Mapping[str, str] = field(default_factory=dict)
    clean: tuple[str, ...] = ()
    add: tuple[str, ...] = ()
    drop: tuple[str, ...] = ("source_path",)
    null_safe: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in ("text", "workbook"):
            raise ValueError(
                f"feed {self.name}: unknown file format {self.file_format!r}"
            )
        if len(self.separator) != 1:
            raise ValueError(f"feed {self.name}: the separator must be one character")
        if unknown := set(self.add) - set(DERIVED_COLUMNS):
            raise ValueError(f"feed {self.name}: cannot add {sorted(unknown)}")

    @property
    def header(self) -> list[str]:
        """The expected header names, in source schema order."""
        return [self.headers.get(name, name) for name in self.source.columns]

    @property
    def delivered(self) -> Table:
        """The raw schema read from the files: date columns are typed, all others are strings."""
        columns = {
            name: "date" if sql_type == "date" else "string"
            for name, sql_type in self.source.columns.items()
        }
        return Table(self.source.name, {**columns, "source_path": "string"})

    @property
    def landed(self) -> Table:
        """The landing table for raw rows ingested from the drop folders."""
        return self._by_date("landed", self.delivered.columns)

    @property
    def staging(self) -> Table:
        """The staging table for valid, typed rows from the latest business date."""
        derived = {name: DERIVED_COLUMNS[name][0] for name in self.add}
        columns = {**self.source.columns, "source_path": "string", **derived}
        return Table(
            f"stg_{self.name}", {k: v for k, v in columns.items() if k not in self.drop}
        )

    @property
    def quarantine(self) -> Table:
        """The quarantine table for unmodified rejected rows, partitioned by business date."""
        return self._by_date(
            "quarantine", {**self.delivered.columns, "reason": "string"}
        )

    def _by_date(self, layer: str, columns: Mapping[str, str]) -> Table:
        columns = {**columns, "business_date": "date"}
        return Table(f"{layer}_{self.name}", columns, partition_by=("business_date",))


CLIENTS = Entity("clients", tables.BANK_CLIENTS, tables.CLIENT_HISTORY)
ACCOUNTS = Entity(
    "accounts", tables.BANK_ACCOUNTS, tables.ACCOUNT_HISTORY, {"account": "account_num"}
)
CARDS = Entity(
    "cards",
    tables.BANK_CARDS,
    tables.CARD_HISTORY,
    {"card_num": "cards_num", "account": "account_num"},
)
ENTITIES = (CLIENTS, ACCOUNTS, CARDS)

TRANSACTION_FILES = Feed(
    "transactions",
    tables.TRANSACTION_FEED,
    tables.TRANSACTIONS,
    pattern=r"transactions_(\d{8})\.txt",
    file_format="text",
    mapping={
        "transaction_id": "trans_id",
        "transaction_date": "trans_date",
        "amount": "amt",
    },
    clean=("amount",),
)
TERMINAL_FILES = Feed(
    "terminals",
    tables.TERMINAL_FEED,
    tables.TERMINAL_HISTORY,
    pattern=r"terminals_(\d{8})\.xlsx",
    add=("file_date",),
)
BLACKLIST_FILES = Feed(
    "blacklist",
    tables.BLACKLIST_FEED,
    tables.BLACKLIST,
    pattern=r"passport_blacklist_(\d{8})\.xlsx",
    headers={"entry_date": "date"},
    mapping={"passport": "passport_num", "entry_date": "entry_dt"},
)
FEEDS = (TRANSACTION_FILES, TERMINAL_FILES, BLACKLIST_FILES)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds and options for the fraud rules.

    ``city_limit``
        time window within which transactions in different cities are flagged
    ``chain``
        time span, length and rejection count of an amount-guessing chain
    ``chain_lookback``
        how far before the watermark a chain may start; by default it is truncated at the watermark
    ``superseded_owners``
        whether the passport rule also checks superseded account and client versions
    ``unlisted_passports``
        whether to report expired passports that were never blacklisted
    """

    city_limit: timedelta = timedelta(hours=1)
    chain: ChainRule = ChainRule()
    chain_lookback: timedelta = timedelta(0)
    superseded_owners: bool = True
    unlisted_passports: bool = False

    @property
    def reach(self) -> timedelta:
        """The lookback window before the watermark in which a transaction can still affect a hit."""
        return max(self.city_limit, self.chain_lookback)


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    ``bank`` is a folder of ``<table>.parquet`` extracts or a ``jdbc:`` URL, read with
    ``bank_options``. ``landing`` is the feed location, and ``landing_format`` is its layout:
    ``folders`` of raw files, a ``file_table`` with one file per row, or a folder of ``feed_tables``
    containing the files' rows. ``existing_tables`` gives the locations of Parquet tables used to
    seed a new warehouse. ``table_names`` overrides any source or warehouse table name.
    """

    warehouse: str
    bank: str = ""
    landing: str = ""
    landing_format: str = "folders"
    run_date: date = field(default_factory=date.today)
    bank_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    existing_tables: Mapping[str, str] = field(default_factory=dict)
    table_names: Mapping[str, str] = field(default_factory=dict)
    entities: tuple[Entity, ...] = ENTITIES
    feeds: tuple[Feed, ...] = FEEDS
    thresholds: Thresholds = Thresholds()
    dates_per_pass: int = 10

    def __post_init__(self) -> None:
        if self.dates_per_pass < 1:
            raise ValueError("dates_per_pass must be at least 1")


def load_settings(path: str | os.PathLike) -> Settings:
    """Load settings from a TOML file, using defaults for omitted keys.

    Environment variables (``$NAME``) are expanded in ``bank_options`` so that passwords can be kept
    out of the file.
    """
    with open(path, "rb") as file:
        config = tomllib.load(file)
    options = config.pop("bank_options", {})
    return Settings(
        bank_options={
            name: os.path.expandvars(str(value)) for name, value in options.items()
        },
        entities=_with_overrides(ENTITIES, config.pop("entities", {})),
        feeds=_with_overrides(FEEDS, config.pop("feeds", {})),
        thresholds=_parse_thresholds(config.pop("thresholds", {})),
        **config,
    )


def _with_overrides(
    defaults: tuple, overrides: Mapping[str, Mapping[str, Any]]
) -> tuple:
    if unknown := set(overrides) - {item.name for item in defaults}:
        raise ValueError(
            f"unknown feeds or entities in the settings: {sorted(unknown)}"
        )

    def get_overrides(name: str) -> dict[str, Any]:
        entries = overrides.get(name, {}).items()
        return {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in entries
        }

    return tuple(replace(item, **get_overrides(item.name)) for item in defaults)


def _parse_thresholds(config: dict[str, Any]) -> Thresholds:
    def parse_durations(values: Mapping[str, Any]) -> dict[str, Any]:
        return {
            name.removesuffix("_minutes"): (
                timedelta(minutes=value) if name.endswith("_minutes") else value
            )
            for name, value in values.items()
        }

    chain = ChainRule(**parse_durations(config.pop("chain", {})))
    return Thresholds(chain=chain, **parse_durations(config))
