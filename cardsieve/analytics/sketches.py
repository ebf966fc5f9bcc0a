"""Approximate aggregates using mergeable, bounded-size sketches to avoid shuffling transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardsieve.functions.amounts import MONEY_TYPE
from cardsieve.functions.sql import exprs
from cardsieve.operators.activity import Activity
from cardsieve.rules.directory import ReferenceData

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%.
REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Amounts below this limit retain cent precision when cast to double.
DOUBLE_PRECISION_LIMIT = 10**13
REJECT_BUCKETS = 2**13


def estimate_distinct_cards(
    activity: Activity, reference_data: ReferenceData
) -> DataFrame:
    """Estimate daily and trailing seven-day distinct card counts for each city's active days.

    The seven-day estimate is computed from the union of the daily sketches.
    """
    daily_sketches_df = (
        reference_data.cities.attach(activity.timeline, activity.hot_terminals)
        .groupBy("city", "event_date")
        .agg(expr(f"hll_sketch_agg(xxhash64(card), {REGISTER_BITS}) AS sketch"))
    )
    return (
        daily_sketches_df.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(
            *exprs("city AS terminal_city", "date_add(event_date, age) AS event_date")
        )
        .agg(
            *exprs(
                "max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS cards_day",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS cards_week",
            )
        )
        .where("cards_day IS NOT NULL")
    )


def estimate_amount_quantiles(activity: Activity) -> DataFrame:
    """Estimate amount quantiles per day, operation type and result.

    Each estimate is an actual amount from its group. Spark's quantile summary stores doubles, so
    estimates too large to retain cent precision are joined back to the original amounts.
    """
    group_cols = ["event_date", "oper_type", "oper_result"]
    amounts_df = activity.rows.dropna(subset=[*group_cols, "amt"])
    percentiles_expr = f"array({', '.join(map(str, QUANTILES.values()))})"
    estimates_df = (
        amounts_df.groupBy(*group_cols)
        .agg(
            expr("count(*) AS amount_count"),
            expr(
                f"percentile_approx(double(amt), {percentiles_expr}, {QUANTILE_ACCURACY}) AS found"
            ),
        )
        .selectExpr(
            *group_cols, "amount_count", "posexplode(found) AS (level, estimate)"
        )
    )
    large_amounts_df = (
        amounts_df.where(
            f"amt >= {DOUBLE_PRECISION_LIMIT} OR amt <= -{DOUBLE_PRECISION_LIMIT}"
        )
        .groupBy(*group_cols, expr("double(amt) AS estimate"))
        .agg(expr("min(amt) AS exact"))
    )
    amount_expr = f"coalesce(exact, try_cast(estimate AS {MONEY_TYPE}))"
    quantile_exprs = (
        f"max(IF(level = {i}, {amount_expr}, NULL)) AS {name}"
        for i, name in enumerate(QUANTILES)
    )
    joined_df = estimates_df.join(large_amounts_df, [*group_cols, "estimate"], "left")
    return joined_df.groupBy(*group_cols, "amount_count").agg(*exprs(*quantile_exprs))


def find_reject_heavy_hitters(
    activity: Activity, min_share: float = 0.0015
) -> DataFrame:
    """Find the cards and terminals that account for at least ``min_share`` of all rejects.

    The first pass counts rejects in a fixed number of hash buckets. A heavy hitter's bucket always
    meets the threshold, so the second pass only counts keys in the few buckets that do.
    """
    keys_df = (
        activity.rows.where("rejected")
        .selectExpr(
            "stack(2, 'card', card, 'terminal', terminal) AS (key_type, key_value)"
        )
        .selectExpr("*", f"pmod(hash(key_type, key_value), {REJECT_BUCKETS}) AS bucket")
    )
    bucket_counts = dict(keys_df.groupBy("bucket").count().collect())
    threshold = min_share * sum(bucket_counts.values()) / 2
    heavy_buckets = ", ".join(
        str(bucket) for bucket, count in bucket_counts.items() if count >= threshold
    )
    return (
        keys_df.where(
            f"key_value IS NOT NULL AND bucket IN ({heavy_buckets or 'NULL'})"
        )
        .groupBy("key_type", "key_value")
        .agg(expr("count(*) AS reject_estimate"))
        .where(col("reject_estimate") >= threshold)
    )
