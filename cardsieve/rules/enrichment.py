"""Enrich transactions with their owner and city, and find those with missing reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.operators.activity import Activity
from cardsieve.operators.history import get_current_versions
from cardsieve.operators.skew import Lookup, skew_join
from cardsieve.rules.directory import ReferenceData


def with_current_owners(activity: Activity, reference_data: ReferenceData) -> DataFrame:
    """Return one row per transaction, current owner and current terminal version.

    Transactions with no matching owner are dropped; those with no terminal get a null ``city``.
    """
    terminal_cities = get_current_versions(reference_data.terminals).select(
        "terminal", "city"
    )
    terminals, owners = Lookup.each(
        terminal=terminal_cities, card=reference_data.current_owners
    )
    with_cities = terminals.attach(activity.rows, activity.hot_terminals, "left")
    return owners.attach(with_cities, activity.hot_cards)


def find_unmatched_transactions(
    activity: Activity, reference_data: ReferenceData
) -> DataFrame:
    """Return transactions that the rules cannot evaluate because reference data is missing.

    ``missing_link`` names the first failed join: ``card``, ``account``, ``client`` or null. If a
    card has several current versions, the one with the most complete match is used.
    """
    clients = (
        get_current_versions(reference_data.clients)
        .selectExpr("client_id", "true AS has_client")
        .distinct()
    )
    accounts = (
        skew_join(
            get_current_versions(reference_data.accounts),
            clients,
            ["client_id"],
            "left",
        )
        .groupBy("account_num")
        .agg(expr("max(IF(has_client, 3, 2)) AS links"))
    )
    cards = (
        skew_join(
            get_current_versions(reference_data.cards),
            accounts,
            ["account_num"],
            "left",
        )
        .groupBy("card")
        .agg(expr("max(coalesce(links, 1)) AS links"))
    )
    terminals = (
        get_current_versions(reference_data.terminals)
        .selectExpr("terminal", "true AS is_known")
        .distinct()
    )
    card_lookup, terminal_lookup = Lookup.each(card=cards, terminal=terminals)
    joined = card_lookup.attach(activity.rows, activity.hot_cards, "left")
    joined = terminal_lookup.attach(joined, activity.hot_terminals, "left")
    return joined.selectExpr(
        "trans_id",
        "card_num",
        "terminal",
        "get(array('card', 'account', 'client'), coalesce(links, 0)) AS missing_link",
        "is_known IS NULL AS terminal_missing",
    ).where("missing_link IS NOT NULL OR terminal_missing")
