"""Sketch and model queries. Results are approximate, so tests check them against error bounds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsieve.analytics import sketches
from cardsieve.models import (
    anomalies,
    decline_risk,
    guessing_risk,
    segments,
    volume_forecast,
)
from cardsieve.queries.folder import DataFolder

# Train/test split: models are trained on data before this date and evaluated on the rest.
CUTOFF = date(2024, 3, 22)


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct card counts per city for each day and its trailing seven-day window."""
    folder = DataFolder(spark, data_dir)
    return sketches.estimate_distinct_cards(folder.activity, folder.directory)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per day, operation type and result."""
    return sketches.estimate_amount_quantiles(DataFolder(spark, data_dir).activity)


def approx_heavy_rejecters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter cards and terminals by share of all rejected transactions."""
    return sketches.find_reject_heavy_hitters(DataFolder(spark, data_dir).activity)


def decline_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the decline probability of each transaction on or after the cutoff."""
    return decline_risk.score_declines(DataFolder(spark, data_dir).activity, cutoff)


def guessing_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each card's probability of an amount-guessing attack on or after the cutoff."""
    return guessing_risk.score_cards(DataFolder(spark, data_dir).transactions, cutoff)


def card_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into four usage segments to allow per-segment thresholds."""
    return segments.segment_cards(DataFolder(spark, data_dir).activity)


def city_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual transaction counts per city for the week from the cutoff."""
    folder = DataFolder(spark, data_dir)
    return volume_forecast.forecast_city_volume(
        folder.activity, folder.directory, cutoff
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's anomaly score against its card's baseline, with the reason."""
    folder = DataFolder(spark, data_dir)
    return anomalies.score_anomalies(folder.activity, folder.directory)
