"""The four fraud detection rules.

Two rules ban a card from a given date and share a single join with the transactions. The other two
compare transactions within a time window.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsieve.functions.times import interval_sql, micros_to_timestamp
from cardsieve.operators.activity import Activity
from cardsieve.operators.chains import find_chain_members
from cardsieve.operators.proximity import find_cross_city_visits
from cardsieve.operators.skew import Lookup, skew_join
from cardsieve.rules.directory import ReferenceData
from cardsieve.rules.visits import build_current_visits
from cardsieve.session import run_concurrently, union_all
from cardsieve.settings import Thresholds

# Maps each rule to its ``event_type`` label in the report.
EVENT_TYPES = {
    "blocked_passport": "Заблокированный или просроченный паспорт",
    "invalid_contract": "Недействующий договор",
    "two_cities": "Операции в разных городах за короткое время",
    "amount_guessing": "Попытка подбора суммы",
}
ALL_RULES = tuple(EVENT_TYPES)

_OWNER_COLUMNS = ["card", "passport", "fio", "phone"]
_HIT_EXPRS = ["batch", "trans_date AS event_dt", "passport", "fio", "phone"]


def detect(
    batches: DataFrame,
    directory: ReferenceData,
    thresholds: Thresholds = Thresholds(),
    rules: Collection[str] = ALL_RULES,
) -> DataFrame:
    """Run ``rules`` on batches of transactions (see :mod:`cardsieve.rules.batches`).

    Each hit has the columns ``batch``, ``event_dt``, ``passport``, ``fio``, ``phone``, ``rule`` and
    ``event_type``.
    """
    if unknown := set(rules) - set(ALL_RULES):
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    detectors = []
    if ban_rules := [rule for rule in _BANS if rule in rules]:
        detectors.append(partial(banned_use, rules=ban_rules))
    if "two_cities" in rules:
        detectors.append(two_cities)
    if "amount_guessing" in rules:
        detectors.append(amount_guessing)
    inputs = (Activity(batches), directory, thresholds)
    hits = run_concurrently(
        batches.sparkSession, (partial(detector, *inputs) for detector in detectors)
    )
    when_clauses = " ".join(
        f"WHEN '{rule}' THEN '{label}'" for rule, label in EVENT_TYPES.items()
    )
    return union_all(hits).selectExpr(
        "*", f"CASE rule {when_clauses} END AS event_type"
    )


def passport_bans(directory: ReferenceData, thresholds: Thresholds) -> DataFrame:
    """Return ``blocked_passport`` card bans, starting at the earlier of blacklisting and expiry.

    Each blacklist entry produces one ban, and so one hit, per matching combination of versions.
    """
    include_superseded = thresholds.superseded_owners
    owners = (
        directory.owners_past_and_present
        if include_superseded
        else directory.current_owners
    )
    join_type = "left" if thresholds.unlisted_passports else "inner"
    joined = skew_join(owners, directory.listings, ["passport"], join_type)
    return joined.selectExpr("*", "least(entry_date, passport_valid_to) AS banned_from")


def contract_bans(directory: ReferenceData, _: Thresholds) -> DataFrame:
    """Return ``invalid_contract`` card bans, one per owner, starting on the contract expiry date."""
    return directory.owners.rows.selectExpr("*", "valid_to AS banned_from")


_BANS = {"blocked_passport": passport_bans, "invalid_contract": contract_bans}


def banned_use(
    activity: Activity,
    directory: ReferenceData,
    thresholds: Thresholds,
    rules: Collection[str],
) -> DataFrame:
    """Return one hit per transaction and ban from ``rules`` in effect at the transaction time."""

    def build_bans(rule: str) -> DataFrame:
        bans = _BANS[rule](directory, thresholds)
        first_batch = (
            "first_batch"
            if "first_batch" in bans.columns
            else "int(NULL) AS first_batch"
        )
        return bans.selectExpr(
            *_OWNER_COLUMNS, "banned_from", first_batch, f"'{rule}' AS rule"
        )

    bans = Lookup.of(
        union_all(map(build_bans, rules)).where("banned_from IS NOT NULL"), "card"
    )
    if not bans.fits_broadcast:
        # Shrink the lookup: nearly every contract expires, but few do before the last transaction.
        bans = Lookup.of_stored(
            bans.rows.where(col("banned_from") <= activity.latest), "card"
        )
    return (
        bans.attach(
            activity.timeline.where("trans_date >= watermark"), activity.hot_cards
        )
        .where(
            "banned_from <= trans_date AND (first_batch IS NULL OR first_batch <= batch)"
        )
        .selectExpr(*_HIT_EXPRS, "rule")
    )


def two_cities(
    activity: Activity, directory: ReferenceData, thresholds: Thresholds
) -> DataFrame:
    """Flag both transactions when a passport appears in two cities within the time limit."""
    visits = build_current_visits(activity, directory)
    cross_city = find_cross_city_visits(
        visits, thresholds.city_limit, by=["passport", "batch"]
    )
    hits = _select_reportable_hits(cross_city, "passport").withColumnRenamed(
        "passport", "used_passport"
    )
    owners = directory.owners.narrowed(
        directory.owners.rows.select(*_OWNER_COLUMNS).distinct()
    )
    return (
        owners.attach(hits, activity.hot_cards, spread_by="trans_date")
        .where("passport = used_passport")
        .selectExpr(*_HIT_EXPRS, "'two_cities' AS rule")
        .distinct()
    )


def amount_guessing(
    activity: Activity, directory: ReferenceData, thresholds: Thresholds
) -> DataFrame:
    """Flag chains of rejected attempts with decreasing amounts, including the final success."""
    candidates = activity.where(
        f"trans_date >= watermark - {interval_sql(thresholds.chain_lookback)}"
    )
    members, owners = run_concurrently(
        activity.rows.sparkSession,
        [
            lambda: find_chain_members(candidates, thresholds.chain, ["card", "batch"]),
            lambda: directory.owners,
        ],
    )
    hits = _select_reportable_hits(members.where("flagged"), "rejected")
    hits_with_owners = owners.attach(hits, activity.hot_cards, spread_by="trans_date")
    return hits_with_owners.selectExpr(*_HIT_EXPRS, "'amount_guessing' AS rule")


def _select_reportable_hits(hits: DataFrame, detail_col: str) -> DataFrame:
    """Return distinct (batch, card, time, ``detail_col``) rows at or after each batch's watermark.

    Timestamps, like names and phone numbers, are added only to this small result to avoid shuffling
    them with every transaction.
    """
    new_hits = hits.withColumn("trans_date", micros_to_timestamp("micros")).where(
        "trans_date >= watermark"
    )
    return new_hits.select("batch", "card", "trans_date", detail_col).distinct()
