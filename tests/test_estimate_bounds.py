"""Check the error bounds of the sketches and models on the largest generated dataset."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from cardsieve.queries import estimates
from tests.support import compute_roc_auc, run_sql

BOUNDED_QUERIES = (
    estimates.decline_risk_model,
    estimates.guessing_risk_model,
    estimates.card_behaviour_segments,
    estimates.city_volume_forecast,
    estimates.approx_distinct_cards,
    estimates.approx_amount_quantiles,
    estimates.approx_heavy_rejecters,
)
TRANSACTIONS_WITH_CITY_SQL = """(SELECT DISTINCT trans_id, terminal_city, trans_date::DATE AS day,
                     trim(card_num, ' ') AS card
              FROM fact_transactions JOIN dim_terminals_hist ON terminal = terminal_id
              WHERE NOT deleted_flg AND terminal_city IS NOT NULL AND trans_date IS NOT NULL)"""


@pytest.fixture(scope="module")
def results(spark, data_root):
    def run_query(query):
        return query, query(spark, str(data_root / "sf0.1")).toArrow().to_pandas()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(pool.map(run_query, BOUNDED_QUERIES))


@pytest.fixture(scope="module")
def exact(data_root):
    return lambda sql: run_sql(sql, data_root / "sf0.1")[1]


def test_distinct_cards(results, exact):
    exact_counts = exact(
        f"""WITH seen AS (SELECT DISTINCT terminal_city, day, card FROM {TRANSACTIONS_WITH_CITY_SQL}
                          WHERE card IS NOT NULL)
            SELECT terminal_city, days.day, count(card) FILTER (seen.day = days.day),
                   count(DISTINCT card)
            FROM (SELECT DISTINCT terminal_city, day FROM seen) days JOIN seen USING (terminal_city)
            WHERE days.day - seen.day BETWEEN 0 AND 6 GROUP BY ALL"""
    )
    approx_counts = sorted(
        results[estimates.approx_distinct_cards].itertuples(index=False)
    )
    for approx_row, exact_row in zip(approx_counts, sorted(exact_counts), strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_amount_quantiles(results, exact):
    sql = """SELECT trans_date::DATE, oper_type, oper_result, list(amt::DOUBLE ORDER BY amt)
             FROM fact_transactions WHERE amt IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {row[:3]: row[3] for row in exact(sql) if None not in row[:3]}
    for row in results[estimates.approx_amount_quantiles].itertuples(index=False):
        amounts = np.array(amounts_by_group.pop(row[:3]))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = np.flatnonzero(np.isclose(amounts, float(estimate), rtol=1e-12)) + 1
            assert (
                np.abs(ranks - quantile * len(amounts)).min()
                <= 0.005 * len(amounts) + 1
            )
    assert not amounts_by_group


def test_heavy_rejecters(results, exact):
    sql = "SELECT trim(card_num, ' '), terminal FROM fact_transactions WHERE oper_result = 'REJECT'"
    rejects = pd.DataFrame(exact(sql), columns=["card", "terminal"])
    frequencies = rejects.melt().value_counts() / len(rejects)
    heavy_hitters = results[estimates.approx_heavy_rejecters].set_index(
        ["key_type", "key_value"]
    )
    assert set(frequencies[frequencies >= 0.002].index) <= set(heavy_hitters.index)
    for key, estimate in heavy_hitters.reject_estimate.items():
        assert (
            frequencies[key] >= 0.001 >= abs(estimate / len(rejects) - frequencies[key])
        )


def test_decline_risk(results, exact):
    predictions = results[estimates.decline_risk_model]
    [(base_rate,)] = exact(
        """SELECT avg((oper_result = 'REJECT')::INT) FROM fact_transactions
           WHERE trans_date < '2024-03-22' AND oper_result IN ('REJECT', 'SUCCESS')"""
    )

    def log_loss(score):
        return -np.log(np.where(predictions.is_reject, score, 1 - score)).mean()

    assert log_loss(predictions.score) <= 0.97 * log_loss(base_rate)
    amounts = dict(
        exact("SELECT trans_id, coalesce(amt::DOUBLE, -1) FROM fact_transactions")
    )
    baseline_auc = compute_roc_auc(
        predictions.is_reject, predictions.trans_id.map(amounts)
    )
    assert compute_roc_auc(predictions.is_reject, predictions.score) > baseline_auc


def test_guessing_risk(results):
    predictions = results[estimates.guessing_risk_model]
    assert predictions.attacked.sum() >= 50
    assert compute_roc_auc(predictions.attacked, predictions.score) >= 0.58


def test_behaviour_segments(results):
    cards = results[estimates.card_behaviour_segments]
    features = cards[["mean_log_amt", "cash_share", "night_share"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(cards.segment).mean().loc[range(4)]
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert np.mean(sq_distances.argmin(axis=1) == cards.segment) >= 0.98
    assigned_sq_distances = sq_distances[np.arange(len(cards)), cards.segment]
    assert assigned_sq_distances.sum() <= 0.45 * (scaled_features.to_numpy() ** 2).sum()


def test_city_volume_forecast(results, exact):
    forecasts = results[estimates.city_volume_forecast]
    daily_means = exact(
        f"""SELECT terminal_city, count(*) / 21 FROM {TRANSACTIONS_WITH_CITY_SQL}
            WHERE day BETWEEN '2024-03-01' AND '2024-03-21' GROUP BY ALL"""
    )
    baseline_error = (
        (forecasts.actual - forecasts.terminal_city.map(dict(daily_means))).abs().sum()
    )
    assert (forecasts.actual - forecasts.forecast).abs().sum() <= 0.8 * baseline_error
