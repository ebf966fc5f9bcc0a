"""Fraud report analytics for investigators. A hit is one row of the fraud report."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cardsieve.functions.sql import exprs
from cardsieve.functions.times import epoch_micros, interval_sql, micros, time_bucket
from cardsieve.rules.batches import (
    INITIAL_WATERMARK,
    is_near_midnight,
    batch_by_day,
    batch_by_watermark,
)
from cardsieve.rules.detection import EVENT_TYPES, detect
from cardsieve.rules.directory import ReferenceData
from cardsieve.session import materialize
from cardsieve.settings import Thresholds

# Maps each rule to its event count column in the passport profile.
PROFILE_COLUMNS = {
    "blocked_passport": "passport_events",
    "invalid_contract": "contract_events",
    "two_cities": "city_events",
    "amount_guessing": "guessing_events",
}

_RULE_BITS = {rule: 1 << position for position, rule in enumerate(EVENT_TYPES)}


def build_daily_summary(hits_df: DataFrame) -> DataFrame:
    """Count hits, events, passports and first-seen passports per day and event type.

    The event type ``all`` holds the daily counts across all types.
    """
    passport_days_df = (
        hits_df.selectExpr(
            "event_dt", "passport", "explode(array(event_type, 'all')) AS event_type"
        )
        .groupBy("event_type", "passport", expr("CAST(event_dt AS DATE) AS event_date"))
        .agg(*exprs("count(*) AS hits", "count(DISTINCT event_dt) AS events"))
    )
    first_seen_expr = "min(event_date) OVER (PARTITION BY event_type, passport)"
    return (
        passport_days_df.selectExpr("*", f"event_date = {first_seen_expr} AS is_new")
        .groupBy("event_date", "event_type")
        .agg(
            *exprs(
                "sum(hits) AS hit_count",
                "sum(events) AS event_count",
                "count(passport) AS passport_count",
                "count_if(is_new AND passport IS NOT NULL) AS new_passport_count",
            )
        )
    )


def build_passport_profiles(hits_df: DataFrame) -> DataFrame:
    """Return each passport's per-rule and multi-rule event counts, time range and active days."""
    return (
        _aggregate_events(hits_df)
        .groupBy("passport")
        .agg(
            *exprs(
                *(
                    f"count_if(rules & {_RULE_BITS[rule]} > 0) AS {col_name}"
                    for rule, col_name in PROFILE_COLUMNS.items()
                ),
                "count_if(bit_count(rules) > 1) AS multi_rule_events",
                "min(event_dt) AS first_event_dt",
                "max(event_dt) AS last_event_dt",
                "count(DISTINCT CAST(event_dt AS DATE)) AS active_days",
            )
        )
    )


def sessionize_hits(
    hits_df: DataFrame, session_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Group each passport's hits into cases; a gap longer than ``session_gap`` starts a new case.

    Hits in the same time bucket of width ``session_gap`` always belong to the same case. They are
    pre-aggregated, so a task only sorts a passport's buckets, never its individual hits.
    """
    buckets_df = (
        _aggregate_events(hits_df)
        .withColumn("micros", epoch_micros("event_dt"))
        .groupBy("passport", time_bucket(micros(session_gap)).alias("cell"))
        .agg(
            *exprs(
                "min(event_dt) AS opened_at",
                "max(event_dt) AS closed_at",
                "sum(bit_count(rules)) AS hits",
                "bit_or(rules) AS rules",
            )
        )
    )
    passport_window = "PARTITION BY passport ORDER BY cell"
    gap_expr = f"opened_at - lag(closed_at) OVER ({passport_window})"
    return (
        buckets_df.selectExpr(
            "*", f"{gap_expr} > {interval_sql(session_gap)} AS after_pause"
        )
        .selectExpr(
            "*", f"1 + count_if(after_pause) OVER ({passport_window}) AS case_no"
        )
        .groupBy("passport", "case_no")
        .agg(
            *exprs(
                "min(opened_at) AS opened_at",
                "max(closed_at) AS closed_at",
                "sum(hits) AS hit_count",
                "bigint(bit_count(bit_or(rules))) AS rule_count",
            )
        )
    )


def stratified_sample(
    hits_df: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` distinct hits per day and event type, with sampling weights.

    The hits with the lowest seeded hashes are selected, so the sample does not depend on row order.
    Spark applies the per-stratum limit before the shuffle.
    """
    strata_cols = ["event_date", "event_type"]
    events_df = (
        hits_df.where("passport IS NOT NULL")
        .select("event_dt", "passport", "event_type")
        .distinct()
        .selectExpr("*", "CAST(event_dt AS DATE) AS event_date")
    )
    stratum_sizes_df = events_df.groupBy(*strata_cols).agg(
        expr("count(*) AS stratum_size")
    )
    sort_keys = f"xxhash64({seed}, event_dt, passport, event_type), event_dt, passport"
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(strata_cols)} ORDER BY {sort_keys})"
    return (
        events_df.selectExpr("*", f"{rank_expr} AS place")
        .where(f"place <= {sample_size}")
        .join(stratum_sizes_df, strata_cols)
        .selectExpr(
            "event_dt",
            "passport",
            "event_type",
            "stratum_size",
            f"stratum_size / least(stratum_size, {sample_size}) AS weight",
        )
    )


def find_cross_midnight_hits(
    transactions_df: DataFrame,
    reference_data: ReferenceData,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Find the distinct two-city and amount-guessing hits that daily batches miss at midnight.

    A hit depends only on rows within the rule's time limit, so only hits that close to midnight can
    be missed, and only rows within twice the limit are needed. These rows are evaluated both as
    daily batches and as a single batch in the same pass.
    """
    time_limit = max(thresholds.city_limit, thresholds.chain.span)
    single_batch_id = -(2**31)
    near_midnight_df = materialize(
        transactions_df.where(is_near_midnight("trans_date", 2 * time_limit))
    )
    single_batch_df = batch_by_watermark(
        near_midnight_df, [INITIAL_WATERMARK], thresholds.reach
    )
    batches_df = batch_by_day(near_midnight_df, thresholds.reach).unionByName(
        single_batch_df.withColumn("batch", lit(single_batch_id))
    )
    return (
        detect(
            batches_df, reference_data, thresholds, ["two_cities", "amount_guessing"]
        )
        .where(is_near_midnight("event_dt", time_limit))
        .groupBy("event_dt", "passport", "event_type")
        .agg(F.max("batch").alias("last_batch"))
        .where(col("last_batch") == single_batch_id)
        .drop("last_batch")
    )


def _aggregate_events(hits_df: DataFrame) -> DataFrame:
    """Return one row per passport and event time, with a ``rules`` bitmask of triggered rules."""
    when_clauses = " ".join(
        f"WHEN '{rule}' THEN {bit}" for rule, bit in _RULE_BITS.items()
    )
    return (
        hits_df.where("passport IS NOT NULL")
        .groupBy("passport", "event_dt")
        .agg(expr(f"bit_or(CASE rule {when_clauses} END) AS rules"))
    )
