"""Reports on cards, cities, clients, the blacklist and fraud hits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsieve.analytics import (
    blacklist,
    cards,
    cities,
    clients,
    guessing,
    hits,
    networks,
)
from cardsieve.queries.folder import RUN_DATE, DataFolder
from cardsieve.tables import CARD_HISTORY, CLIENT_HISTORY


def card_transaction_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each card's transactions, adding previous amount, time gap and running reject count."""
    return cards.add_sequence_features(DataFolder(spark, data_dir).activity)


def last_transaction_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's latest transaction and the time of its latest successful one."""
    return cards.get_latest_transactions(DataFolder(spark, data_dir).activity)


def double_posted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful transactions that were posted again under another id within a minute."""
    return cards.find_duplicate_postings(DataFolder(spark, data_dir).activity)


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card velocity features for each transaction, as input for rules and models."""
    return cards.compute_velocity_features(DataFolder(spark, data_dir).activity)


def decreasing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the card's longest chain of decreasing amounts from each transaction, within 20 minutes."""
    return guessing.decreasing_chains(DataFolder(spark, data_dir).activity)


def amount_guessing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping amount-guessing chains into episodes, with attempts and amount taken."""
    return guessing.build_episodes(DataFolder(spark, data_dir).activity)


def amount_guessing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the amount-guessing rule across time windows and reject count thresholds."""
    return guessing.sweep_thresholds(DataFolder(spark, data_dir).activity)


def terminal_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terminals per city by amount-guessing activity."""
    folder = DataFolder(spark, data_dir)
    return guessing.rank_terminals_by_risk(folder.activity, folder.directory)


def two_cities_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest matching transaction and the match count for each two-city hit."""
    folder = DataFolder(spark, data_dir)
    return cities.build_two_city_evidence(folder.activity, folder.directory)


def two_cities_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the two-city rule across time limits from 5 minutes to 4 hours."""
    folder = DataFolder(spark, data_dir)
    return cities.sweep_time_limits(folder.activity, folder.directory)


def daily_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transactions, rejects and turnover by day, city and operation type, with subtotals."""
    folder = DataFolder(spark, data_dir)
    return cities.build_turnover_rollup(folder.activity, folder.directory)


def client_card_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each current client's cards, including those no longer linked to their accounts."""
    folder = DataFolder(spark, data_dir)
    return clients.get_client_card_pairs(folder.read(CARD_HISTORY), folder.directory)


def card_ownership_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's ownership periods by client and passport."""
    return clients.build_ownership_timeline(DataFolder(spark, data_dir).directory)


def client_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List client attribute changes with the change date and the old and new values."""
    return clients.build_change_log(
        DataFolder(spark, data_dir).read(CLIENT_HISTORY), "client_id"
    )


def client_portfolio_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 15)
) -> DataFrame:
    """Summarize each client's accounts and cards as of ``day``."""
    return clients.summarize_portfolios(DataFolder(spark, data_dir).directory, day)


def expiry_watchlist(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Find cards whose contract or passport expires within 30 days, before they trigger hits."""
    folder = DataFolder(spark, data_dir)
    return clients.find_expiring_cards(folder.activity, folder.directory, today)


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fraud hits by day and rule, with daily totals."""
    return hits.build_daily_summary(DataFolder(spark, data_dir).hits())


def passport_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rule hit counts, timing and co-occurrence for each reported passport."""
    return hits.build_passport_profiles(DataFolder(spark, data_dir).hits())


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each passport's hits into cases, using a one-day inactivity gap."""
    return hits.sessionize_hits(DataFolder(spark, data_dir).hits())


def hit_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 hits per day and rule for manual review."""
    return hits.stratified_sample(DataFolder(spark, data_dir).hits())


def hits_missed_at_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-city and amount-guessing hits that nightly reports miss because they span midnight."""
    folder = DataFolder(spark, data_dir)
    return hits.find_cross_midnight_hits(folder.transactions, folder.directory)


def blacklist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each blacklisted passport's transaction amounts before and after it was blacklisted."""
    folder = DataFolder(spark, data_dir)
    return blacklist.compute_blacklist_exposure(folder.activity, folder.directory)


def blacklist_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose passport differs from a blacklist entry only by formatting or one digit."""
    folder = DataFolder(spark, data_dir)
    return blacklist.find_fuzzy_passport_matches(folder.directory, folder.blacklist)


def blacklist_prescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions matching a Bloom filter of blacklisted cards (no false negatives)."""
    folder = DataFolder(spark, data_dir)
    blacklisted_cards = blacklist.get_blacklisted_cards(
        folder.directory, folder.blacklist
    )
    return blacklist.prefilter_with_bloom(folder.activity, blacklisted_cards)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients linked directly or transitively by shared passports or phones."""
    return networks.build_identity_clusters(DataFolder(spark, data_dir).directory)


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each client to a blacklisted one via shared passports or phones."""
    folder = DataFolder(spark, data_dir)
    return networks.compute_blacklist_distance(folder.directory, folder.blacklist)


def terminal_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score terminals by propagating risk from blacklisted clients' cards."""
    folder = DataFolder(spark, data_dir)
    blacklisted_cards = blacklist.get_blacklisted_cards(
        folder.directory, folder.blacklist
    )
    return networks.propagate_terminal_risk(folder.activity, blacklisted_cards)


def reject_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dense core of the card-terminal graph of rejected transactions."""
    return networks.reject_core(DataFolder(spark, data_dir).activity)
