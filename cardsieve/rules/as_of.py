"""Point-in-time fraud rules, using the dimension versions valid at each transaction's time.

The history tables' validity periods are intersected first. Transactions then need one equi-join
on card and one on terminal, with the validity period as an additional range condition.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.sql import exprs
from cardsieve.operators.activity import Activity
from cardsieve.operators.history import get_current_versions
from cardsieve.operators.proximity import find_cross_city_visits
from cardsieve.operators.skew import HotKeys, Lookup, skew_join
from cardsieve.rules.directory import ReferenceData
from cardsieve.rules.visits import build_visits

_VALIDITY_COLUMNS = ["effective_from", "effective_to"]


def with_owners_as_of(activity: Activity, reference_data: ReferenceData) -> DataFrame:
    """Join each transaction to every owner and terminal version valid at transaction time.

    Transactions without an owner are dropped; those without a terminal get a null ``city``.
    """
    terminals, owners = Lookup.each(
        terminal=reference_data.terminals.drop("deleted_flg"),
        card=reference_data.owners_over_time,
    )
    with_terminals = _join_as_of(
        terminals, activity.timeline, activity.hot_terminals, "left"
    )
    return _join_as_of(owners, with_terminals, activity.hot_cards)


def find_passport_hits(activity: Activity, reference_data: ReferenceData) -> DataFrame:
    """Find transactions whose owner's passport was blacklisted or expired at transaction time.

    Returns one row per transaction and client, with ``is_listed`` and ``is_expired`` flags.
    """
    blacklist = reference_data.listings.groupBy("passport").agg(
        expr("min(entry_date) AS listed_on")
    )
    candidates = (
        skew_join(reference_data.owners_over_time, blacklist, ["passport"], "left")
        .where("least(listed_on, passport_valid_to) < effective_to")
        .select(
            "card", "client_id", "listed_on", "passport_valid_to", *_VALIDITY_COLUMNS
        )
        .distinct()
    )
    return (
        _join_as_of(
            Lookup.of(candidates, "card"), activity.timeline, activity.hot_cards
        )
        .where("least(listed_on, passport_valid_to) <= event_date")
        .groupBy("trans_id", "client_id", "trans_date")
        .agg(
            *exprs(
                "count_if(listed_on <= event_date) > 0 AS is_listed",
                "count_if(passport_valid_to <= event_date) > 0 AS is_expired",
            )
        )
    )


def find_contract_hits(activity: Activity, reference_data: ReferenceData) -> DataFrame:
    """Find transactions on contracts expired per the current versions, as-of versions or both."""
    current_expiries = skew_join(
        get_current_versions(reference_data.cards).select("card", "account_num"),
        get_current_versions(reference_data.accounts),
        ["account_num"],
    ).selectExpr("card", "valid_to AS expired_from", "date(NULL) AS expired_until")
    as_of_expiries = reference_data.contracts_over_time.where(
        "valid_to < effective_to"
    ).selectExpr(
        "card",
        "greatest(valid_to, effective_from) AS expired_from",
        "effective_to AS expired_until",
    )
    expiries = (
        current_expiries.unionByName(as_of_expiries)
        .groupBy("card", "expired_until")
        .agg(expr("min(expired_from) AS expired_from"))
    )
    return (
        Lookup.of(expiries, "card")
        .attach(activity.timeline, activity.hot_cards)
        .where(
            "expired_from <= event_date AND coalesce(event_date < expired_until, true)"
        )
        .groupBy("trans_id", "trans_date")
        .agg(
            *exprs(
                "any(expired_until IS NULL) AS hit_current",
                "any(expired_until IS NOT NULL) AS hit_as_of",
            )
        )
    )


def find_two_city_hits(
    activity: Activity, reference_data: ReferenceData, max_gap: timedelta
) -> DataFrame:
    """Find two-city hits using as-of owners and cities, so terminal moves cause no false hits."""
    owners = reference_data.owners_over_time.where("passport IS NOT NULL")
    cities, passports = Lookup.each(
        terminal=reference_data.terminals.where("city IS NOT NULL")
        .drop("deleted_flg")
        .distinct(),
        card=owners.select("card", "passport", *_VALIDITY_COLUMNS).distinct(),
    )
    hits = find_cross_city_visits(
        build_visits(activity, passports, cities, attach=_join_as_of), max_gap
    )
    return hits.select("trans_id", "passport", "trans_date").distinct()


def _join_as_of(
    versions: Lookup, rows: DataFrame, hot: HotKeys, how: str = "inner"
) -> DataFrame:
    in_period = "effective_from <= event_date AND event_date < effective_to"
    return versions.attach(rows, hot, how, condition=in_period).drop(*_VALIDITY_COLUMNS)
