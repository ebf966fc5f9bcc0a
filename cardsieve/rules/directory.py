"""Reference data for looking up card owners and terminal locations.

Cards, accounts and clients are joined first, so the much larger transactions table needs one join
instead of three to resolve its owners.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve import tables
from cardsieve.functions.text import full_name
from cardsieve.operators.history import get_current_versions, join_overlapping
from cardsieve.operators.skew import Lookup, skew_join
from cardsieve.session import locked_cached_property
from cardsieve.tables import VERSION_COLUMNS, Table


class ReferenceData:
    """Lazily loaded history tables and blacklist, with columns renamed for the fraud rules.

    ``read`` loads a table as a DataFrame. If terminals have a ``batch`` column, each transaction
    batch joins only to its own terminals. Blacklist entries may specify the ``first_batch`` they
    apply to.
    """

    def __init__(self, read: Callable[[Table], DataFrame]):
        self._read = read

    @cached_property
    def cards(self) -> DataFrame:
        """All card versions, with the card number trimmed."""
        cards = self._read(tables.CARD_HISTORY)
        return cards.selectExpr(
            "trim(cards_num) AS card", "account_num", *VERSION_COLUMNS
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """All account versions."""
        return self._read(tables.ACCOUNT_HISTORY).withColumnRenamed(
            "client", "client_id"
        )

    @cached_property
    def clients(self) -> DataFrame:
        """All client versions, with the full name as ``fio``."""
        return (
            self._read(tables.CLIENT_HISTORY)
            .withColumn("fio", full_name("last_name", "first_name", "patronymic"))
            .selectExpr(
                "client_id",
                "passport_num AS passport",
                "passport_valid_to",
                "fio",
                "phone",
                *VERSION_COLUMNS,
            )
        )

    @cached_property
    def terminals(self) -> DataFrame:
        """All terminal versions."""
        df = self._read(tables.TERMINAL_HISTORY)
        columns = ["terminal_id AS terminal", "terminal_city AS city"]
        return df.selectExpr(*columns, *_optional_column(df, "batch"), *VERSION_COLUMNS)

    @cached_property
    def listings(self) -> DataFrame:
        """Blacklist entries, as distinct pairs of ``passport`` and ``entry_date``."""
        df = self._read(tables.BLACKLIST)
        columns = ["passport_num AS passport", "entry_dt AS entry_date"]
        return df.selectExpr(*columns, *_optional_column(df, "first_batch"))

    @locked_cached_property
    def owners(self) -> Lookup:
        """Lookup of :attr:`current_owners` by ``card``, computed once and reused across joins."""
        return Lookup.of(self.current_owners, "card")

    @cached_property
    def current_owners(self) -> DataFrame:
        """Current card versions joined to their current account and client versions."""
        return self._behind_cards(
            get_current_versions(self.accounts), get_current_versions(self.clients)
        )

    @locked_cached_property
    def passports(self) -> Lookup:
        """Lookup of the current owners' distinct non-null passports by ``card``."""
        card_passports = self.owners.rows.where("passport IS NOT NULL").select(
            "card", "passport"
        )
        return self.owners.narrowed(card_passports.distinct())

    @cached_property
    def owners_past_and_present(self) -> DataFrame:
        """Current card versions joined to all versions of their accounts and clients."""
        return self._behind_cards(self.accounts, self.clients)

    @cached_property
    def contracts_over_time(self) -> DataFrame:
        """Joined card and account versions, with their overlapping validity period."""
        cards = self.cards.drop("deleted_flg")
        accounts = self.accounts.drop("deleted_flg")
        return join_overlapping(cards, accounts, "account_num")

    @cached_property
    def owners_over_time(self) -> DataFrame:
        """Joined card, account and client versions, with their overlapping validity period."""
        clients = self.clients.drop("deleted_flg")
        return join_overlapping(self.contracts_over_time, clients, "client_id")

    @locked_cached_property
    def cities(self) -> Lookup:
        """Lookup of distinct non-null cities by ``terminal``, from current terminal versions."""
        join_keys = ["terminal", *_optional_column(self.terminals, "batch")]
        terminals = get_current_versions(self.terminals).where(
            "terminal IS NOT NULL AND city IS NOT NULL"
        )
        return Lookup.of(terminals.select(*join_keys, "city").distinct(), *join_keys)

    @locked_cached_property
    def least_cities(self) -> Lookup:
        """:attr:`cities` reduced to ``min(city)`` per terminal, so each transaction counts once."""
        per_terminal = self.cities.rows.groupBy(*self.cities.on)
        return self.cities.narrowed(per_terminal.agg(expr("min(city) AS city")))

    def _behind_cards(self, accounts: DataFrame, clients: DataFrame) -> DataFrame:
        cards = get_current_versions(self.cards).drop(*VERSION_COLUMNS)
        contracts = skew_join(cards, accounts.drop(*VERSION_COLUMNS), ["account_num"])
        return skew_join(contracts, clients.drop(*VERSION_COLUMNS), ["client_id"])


def _optional_column(df: DataFrame, name: str) -> list[str]:
    return [name] if name in df.columns else []
