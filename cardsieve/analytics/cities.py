"""Location analytics: turnover per city and diagnostics for the two-city rule."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.amounts import sum_amounts
from cardsieve.functions.sql import exprs
from cardsieve.functions.times import micros
from cardsieve.operators.activity import Activity
from cardsieve.operators.proximity import find_cross_city_visits, find_nearest_matches
from cardsieve.rules.directory import ReferenceData
from cardsieve.rules.visits import build_current_visits
from cardsieve.session import create_literal_df
from cardsieve.settings import Thresholds


def build_two_city_evidence(
    activity: Activity,
    reference_data: ReferenceData,
    max_gap: timedelta = Thresholds.city_limit,
) -> DataFrame:
    """Return the match count, nearest match and time gap for each visit matched in another city."""
    return find_nearest_matches(
        build_current_visits(activity, reference_data), max_gap
    ).selectExpr(
        "trans_id",
        "passport",
        "city",
        "partner_count",
        "partner.trans_id AS partner_id",
        "partner.city AS partner_city",
        "partner.micros - micros AS gap_micros",
    )


def sweep_time_limits(
    activity: Activity,
    reference_data: ReferenceData,
    limit_minutes: Sequence[int] = (5, 15, 30, 60, 120, 240),
) -> DataFrame:
    """Count the transactions and passports the two-city rule would flag under each time limit.

    The minimum gap per transaction and per passport is computed once and compared with every limit.
    """
    limits = {minutes: timedelta(minutes=minutes) for minutes in limit_minutes}
    min_gaps_df = (
        find_cross_city_visits(
            build_current_visits(activity, reference_data), *limits.values()
        )
        .selectExpr(
            "gap", "stack(2, false, trans_id, true, passport) AS (is_passport, subject)"
        )
        .groupBy("is_passport", "subject")
        .agg(expr("min(gap) AS gap"))
    )
    result_structs = ", ".join(
        f"""struct({minutes} AS limit_minutes,
                   count_if(gap <= {micros(limit)} AND NOT is_passport) AS transaction_count,
                   count_if(gap <= {micros(limit)} AND is_passport) AS passport_count)"""
        for minutes, limit in limits.items()
    )
    return min_gaps_df.agg(expr(f"array({result_structs}) AS outcomes")).selectExpr(
        "inline(outcomes)"
    )


def build_turnover_rollup(
    activity: Activity, reference_data: ReferenceData
) -> DataFrame:
    """Roll up transaction counts, reject counts and turnover by day, city and operation type.

    ``grain`` identifies the aggregation level. A terminal with several current cities is assigned
    to the one that sorts first. Subtotals are computed from the finest-grain aggregates to avoid
    rescanning the transactions.
    """
    transactions_df = activity.rows.where("trans_date IS NOT NULL")
    group_cols = ["event_date", "city", "oper_type"]
    base_agg_df = (
        reference_data.least_cities.attach(
            transactions_df, activity.hot_terminals, "left"
        )
        .groupBy(*group_cols)
        .agg(
            *exprs("count(*) AS transactions", "count_if(rejected) AS rejects"),
            sum_amounts("amt", "succeeded").alias("taken"),
        )
    )
    by_grain_df = base_agg_df.selectExpr(
        """stack(4, 'type', event_date, city, oper_type,
                    'city', event_date, city, NULL,
                    'day', event_date, NULL, NULL,
                    'total', NULL, NULL, NULL) AS (grain, event_date, city, oper_type)""",
        "transactions",
        "rejects",
        "taken",
    )
    # Unlike ROLLUP, this produces a grand total row even when the input is empty.
    empty_total_df = create_literal_df(
        base_agg_df.sparkSession, "grain string", [{"grain": "total"}]
    )
    return (
        by_grain_df.unionByName(empty_total_df, allowMissingColumns=True)
        .groupBy("grain", *group_cols)
        .agg(
            expr("coalesce(sum(transactions), 0) AS transaction_count"),
            expr("coalesce(sum(rejects), 0) AS reject_count"),
            sum_amounts("taken").alias("turnover"),
        )
    )
