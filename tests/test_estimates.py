"""Check sketches against exact counts and evaluate models on holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from cardsieve.analytics.hits import stratified_sample
from cardsieve.queries import analysis, estimates
from cardsieve.queries.fraud_sql import FRAUD_REPORT_REBUILD
from tests.support import (
    compute_roc_auc,
    assert_same_rows,
    to_multiset,
    owners,
    make_transaction,
    run_sql,
    terminals,
    write_folder,
)

CUTOFF = datetime(2024, 3, 22)
CITIES = {"T0": "North", "T1": "North", "T2": "South", "T3": "East", "T4": None}
CARDS = [f"K{n}" for n in range(400)]
BLACKLISTED_CARDS = CARDS[::10]
# Typical amount, operation type and hour of day for each of the four card profiles.
SPENDING_PROFILES = [
    (300, "PAYMENT", 12),
    (9000, "PAYMENT", 12),
    (2000, "WITHDRAW", 15),
    (2000, "PAYMENT", 2),
]
EDGE_CASE_ROWS = [
    make_transaction("no time", None, "K1"),
    make_transaction("no card", "03-25 10:00", None, result="REJECT"),
    make_transaction("no values", "03-25 10:00", " K1 ", None, "REJECT", None, None),
    make_transaction(
        "huge", "03-25 10:00", "stranger", "9999999999999999.99", kind="REFUND"
    ),
    make_transaction("no result", "03-02 10:00", "K1", 0, None),
    make_transaction(
        "unusual", "03-10 03:00", "K4", 900_000, terminal="T3", kind="WITHDRAW"
    ),
]


def generate_transactions():
    """Yield transactions that follow each card's spending profile.

    Volume is higher on weekends, larger amounts are rejected more often, and some cards are
    repeatedly targeted by amount-guessing attacks.
    """
    rng = random.Random(7)
    for card_index, card in enumerate(CARDS):
        typical_amount, oper_type, hour = SPENDING_PROFILES[card_index % 4]
        terminal = f"T{card_index % 5}"
        for start in (datetime(2024, 3, n, hour) for n in range(1, 29)):
            for _ in range(rng.randint(0, 4 if start.weekday() > 4 else 2)):
                amount = (
                    Decimal(round(typical_amount * rng.lognormvariate(0, 0.4) * 100))
                    / 100
                )
                reject_probability = (
                    0.5 if card_index % 9 == 0 else min(float(amount) / 40_000, 0.5)
                )
                result = "REJECT" if rng.random() < reject_probability else "SUCCESS"
                timestamp = start + timedelta(minutes=rng.randrange(120))
                yield timestamp, card, oper_type, amount, result, terminal
            if rng.random() < (0.15 if card_index % 7 == 0 else 0.005):
                for n, result in enumerate(["REJECT"] * 3 + ["SUCCESS"]):
                    timestamp = start + timedelta(minutes=150 + n)
                    yield timestamp, card, oper_type, Decimal(
                        typical_amount - n
                    ), result, terminal


ROWS = [
    (str(n), *row) for n, row in enumerate(generate_transactions())
] + EDGE_CASE_ROWS


def write(folder, rows):
    return write_folder(
        folder,
        fact_transactions=rows,
        dim_terminals_hist=terminals(**CITIES) + terminals(T0="North"),
        blacklist_feed=[
            (None, card, "list")
            for card in [*BLACKLISTED_CARDS, *BLACKLISTED_CARDS, None]
        ],
        **owners({card: card for card in CARDS}),
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write(tmp_path_factory.mktemp("weeks"), ROWS)


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Write the same training data, with flipped results and extra rows from the cutoff onward."""
    flipped_results = {"SUCCESS": "REJECT", "REJECT": "SUCCESS"}
    rows = [
        (
            (*row[:5], flipped_results[row[5]], row[6])
            if row[1] and row[1] >= CUTOFF
            else row
        )
        for row in ROWS
    ]
    extra_rows = [
        make_transaction(f"more {card}", "03-22 00:00", card, result="TIMEOUT")
        for card in CARDS
    ]
    return write(tmp_path_factory.mktemp("other"), rows + extra_rows)


def test_distinct_card_counts_are_within_five_percent(spark, folder):
    cards_by_city_day = defaultdict(set)
    for _, timestamp, card, *_, terminal in ROWS:
        if timestamp and card and CITIES.get(terminal):
            cards_by_city_day[CITIES[terminal], timestamp.date()].add(card.strip())
    approx_counts = estimates.approx_distinct_cards(spark, folder).collect()
    assert_same_rows([row[:2] for row in approx_counts], cards_by_city_day)
    for city, day, daily_count, weekly_count in approx_counts:
        weekly_cards = set().union(
            *(cards_by_city_day[city, day - timedelta(days=n)] for n in range(7))
        )
        assert daily_count == pytest.approx(
            len(cards_by_city_day[city, day]), rel=0.05, abs=2
        )
        assert weekly_count == pytest.approx(len(weekly_cards), rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    amounts_by_group = defaultdict(list)
    for _, timestamp, _, oper_type, amount, result, _ in ROWS:
        if None not in (timestamp, oper_type, amount, result):
            amounts_by_group[timestamp.date(), oper_type, result].append(amount)
    quantile_rows = estimates.approx_amount_quantiles(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in quantile_rows],
        [(*k, len(v)) for k, v in amounts_by_group.items()],
    )
    for row in quantile_rows:
        amounts, count = sorted(amounts_by_group[row[:3]]), row.amount_count
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_heavy_rejecters_include_frequent_keys_and_exclude_rare_keys(spark, folder):
    rejects = [row for row in ROWS if row[5] == "REJECT"]
    exact_counts = Counter(("card", row[2].strip()) for row in rejects if row[2])
    exact_counts += Counter(("terminal", row[6]) for row in rejects if row[6])
    heavy_hitters = {
        row[:2]: row[2]
        for row in estimates.approx_heavy_rejecters(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * len(rejects)
    } <= set(heavy_hitters)
    assert all(
        exact_counts[key] == count >= 0.001 * len(rejects)
        for key, count in heavy_hitters.items()
    )


def test_prescreen_has_no_false_negatives_and_few_false_positives(spark, folder):
    flagged_rows = analysis.blacklist_prescreen(spark, folder).collect()
    cards = {row.card for row in flagged_rows}
    assert cards >= set(BLACKLISTED_CARDS) and len(cards) <= len(BLACKLISTED_CARDS) + 3
    assert_same_rows(
        flagged_rows,
        [(r[0], r[2].strip()) for r in ROWS if r[2] and r[2].strip() in cards],
    )


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    hits_df = spark.range(4005).selectExpr(
        "TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(int(id DIV 100), 0, int(id % 100)) event_dt",
        "string(id % 100) AS passport",
        "'rule' AS event_type",
    )
    sample = stratified_sample(hits_df).collect()
    assert to_multiset(row[3:] for row in sample) == {(100, 5.0): 40 * 20, (5, 1.0): 5}
    assert np.mean([int(row.passport) for row in sample]) == pytest.approx(49.5, abs=4)
    null_passport_df = hits_df.selectExpr(
        "event_dt", "string(NULL) AS passport", "event_type"
    )
    assert_same_rows(
        stratified_sample(
            hits_df.union(hits_df).union(null_passport_df).repartition(3)
        ),
        sample,
    )


def test_review_sample_covers_every_report_stratum(spark, tangled):
    _, report = run_sql(FRAUD_REPORT_REBUILD, tangled)
    events = {(hit[0], hit[1], hit[4]) for hit in report if hit[1] is not None}
    stratum_sizes = Counter((timestamp.date(), rule) for timestamp, _, rule in events)
    sample = analysis.hit_review_sample(spark, tangled).collect()
    assert len({row[:3] for row in sample} & events) == len(sample)
    sample_sizes = Counter(
        (row.event_dt.date(), row.event_type, row.stratum_size) for row in sample
    )
    assert sample_sizes == {
        (*stratum, size): min(size, 20) for stratum, size in stratum_sizes.items()
    }


def test_decline_model_beats_baselines_without_data_leakage(
    spark, folder, other_future
):
    result_df = estimates.decline_risk_model(spark, folder)
    predictions = result_df.toPandas()
    labelled_rows = [row for row in ROWS if row[1] and row[5]]
    amounts = {row[0]: float(row[4] or 0) for row in labelled_rows if row[1] >= CUTOFF}
    assert sorted(predictions.trans_id) == sorted(amounts)
    assert predictions.score.between(0, 1, inclusive="neither").all()

    def log_loss(score):
        return -np.log(np.where(predictions.is_reject, score, 1 - score)).mean()

    base_rate = np.mean(
        [row[5] == "REJECT" for row in labelled_rows if row[1] < CUTOFF]
    )
    assert log_loss(predictions.score) < 0.97 * log_loss(base_rate)
    baseline_auc = compute_roc_auc(
        predictions.is_reject, predictions.trans_id.map(amounts)
    )
    assert compute_roc_auc(predictions.is_reject, predictions.score) > baseline_auc
    perturbed_df = estimates.decline_risk_model(spark, other_future)
    assert_same_rows(perturbed_df.drop("is_reject"), result_df.drop("is_reject"))


def test_guessing_model_predicts_attacks_without_data_leakage(
    spark, folder, other_future
):
    result_df = estimates.guessing_risk_model(spark, folder)
    predictions = result_df.toPandas()
    assert sorted(predictions.card) == sorted(CARDS)
    assert compute_roc_auc(predictions.attacked, predictions.score) > 0.7
    perturbed_df = estimates.guessing_risk_model(spark, other_future)
    assert_same_rows(perturbed_df.drop("attacked"), result_df.drop("attacked"))


def test_segments_recover_spending_profiles(spark, folder):
    cards = estimates.card_behaviour_segments(spark, folder).collect()
    assert len(cards) == len(CARDS)
    profile_segment_pairs = {(CARDS.index(row.card) % 4, row.segment) for row in cards}
    assert sorted(segment for _, segment in profile_segment_pairs) == [0, 1, 2, 3]
    log_amounts = [math.log(row[4]) for row in ROWS if row[2] == "K3"]
    [night_card_features] = [row[1:4] for row in cards if row.card == "K3"]
    assert night_card_features == pytest.approx((np.mean(log_amounts), 0, 1))


def test_forecast_beats_mean_baseline_without_data_leakage(spark, folder, other_future):
    daily_counts = Counter(
        (CITIES.get(row[6]), row[1].date()) for row in ROWS if row[1]
    )
    train_counts = Counter(
        CITIES.get(row[6]) for row in ROWS if row[1] and row[1] < CUTOFF
    )
    result_df = estimates.city_volume_forecast(spark, folder)
    forecasts = result_df.collect()
    assert len(forecasts) == 3 * 7 and all(
        row.actual == daily_counts[row[:2]] for row in forecasts
    )
    baseline_error = sum(
        abs(row.actual - train_counts[row.terminal_city] / 21) for row in forecasts
    )
    assert (
        sum(abs(row.actual - row.forecast) for row in forecasts) < 0.8 * baseline_error
    )
    perturbed_df = estimates.city_volume_forecast(spark, other_future)
    assert_same_rows(perturbed_df.drop("actual"), result_df.drop("actual"))


def test_per_card_outlier_has_highest_anomaly_score(spark, folder):
    scored_rows = estimates.transaction_anomaly_scores(spark, folder).collect()
    rows_by_id = {row.trans_id: row for row in scored_rows}
    assert len(scored_rows) == len(rows_by_id) == len(ROWS)
    assert all(math.isfinite(row.score) and row.score >= 0 for row in scored_rows)
    top_anomaly = max(scored_rows, key=lambda row: row.score)
    assert (top_anomaly.trans_id, top_anomaly.main_factor) == ("unusual", "amount")
    assert rows_by_id["no card"].score == rows_by_id["huge"].score == 0
