"""Build visits: transactions joined to the card owner's passport and the terminal's city."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.activity import Activity
from cardsieve.operators.proximity import Visits
from cardsieve.operators.skew import HotKeys, Lookup
from cardsieve.rules.directory import ReferenceData
from cardsieve.session import run_concurrently, materialize

_VISIT_COLUMNS = (
    "trans_id",
    "trans_date",
    "micros",
    "card",
    "passport",
    "city",
    "batch",
    "watermark",
)


def build_current_lookups(
    spark: SparkSession, reference_data: ReferenceData
) -> list[Lookup]:
    """Build the current card-to-passport and terminal-to-city lookups concurrently."""
    return run_concurrently(
        spark, [lambda: reference_data.passports, lambda: reference_data.cities]
    )


def build_current_visits(activity: Activity, reference_data: ReferenceData) -> Visits:
    """Return one visit per timestamped transaction, current passport and current terminal city."""
    return build_visits(
        activity, *build_current_lookups(activity.rows.sparkSession, reference_data)
    )


def build_visits(
    activity: Activity,
    passports: Lookup,
    cities: Lookup,
    attach: Callable[[Lookup, DataFrame, HotKeys], DataFrame] = Lookup.attach,
) -> Visits:
    """Join timestamped transactions to every matching passport and city using ``attach``."""
    hot_passports = activity.hot_holders(passports, "passport")
    with_passports = attach(passports, activity.timeline, activity.hot_cards)
    visits = attach(cities, with_passports, activity.hot_terminals)
    visits = visits.select(*(name for name in _VISIT_COLUMNS if name in visits.columns))
    if not hot_passports.exist():
        return Visits(visits)
    # Materialize because visits for hot passports are read repeatedly and separately from the rest.
    materialized = materialize(visits)
    return Visits(
        materialized.where(~hot_passports.is_hot()),
        materialized.where(hot_passports.is_hot()),
    )
