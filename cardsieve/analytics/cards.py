"""Per-card analytics over transactions ordered by timestamp, then transaction ID."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from cardsieve.functions.amounts import MONEY_TOTAL_TYPE
from cardsieve.functions.sql import exprs
from cardsieve.functions.times import micros
from cardsieve.operators.activity import Activity
from cardsieve.operators.ordered import (
    MovingTotal,
    with_moving_totals,
    with_running_totals,
)
from cardsieve.operators.skew import HotKeys


def add_sequence_features(activity: Activity) -> DataFrame:
    """Compute per-card sequence numbers, previous amounts, time gaps and running reject counts."""
    running_totals = {"seq": "1", "rejects_so_far": "int(rejected)"}
    features_df = with_running_totals(
        activity.timeline, activity.hot_cards, running_totals, ["amt", "micros"]
    )
    return features_df.selectExpr(
        "trans_id",
        "card",
        "seq",
        "previous.amt AS previous_amt",
        "micros - previous.micros AS gap_micros",
        "rejects_so_far",
    )


def get_latest_transactions(activity: Activity) -> DataFrame:
    """Return each card's latest transaction, last success timestamp and transaction count."""
    return (
        activity.timeline.groupBy("card")
        .agg(
            *exprs(
                "max(struct(trans_date, trans_id, amt, oper_result, terminal)) AS latest",
                "max(IF(succeeded, trans_date, NULL)) AS last_success_at",
                "count(*) AS transaction_count",
            )
        )
        .selectExpr(
            "card",
            *(
                f"latest.{c}"
                for c in ("trans_id", "trans_date", "amt", "oper_result", "terminal")
            ),
            "last_success_at",
            "transaction_count",
        )
    )


def find_duplicate_postings(
    activity: Activity, max_gap: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find successful transactions that duplicate an earlier successful one within ``max_gap``.

    Duplicates have the same card, operation type, amount and terminal.
    """
    key_cols = ["card", "oper_type", "amt", "terminal"]
    successful_df = activity.timeline.where("succeeded").dropna(subset=key_cols)
    hot_keys = HotKeys(successful_df, key_cols, ["micros", "trans_id"])
    return (
        with_running_totals(successful_df, hot_keys, previous=["trans_id", "micros"])
        .selectExpr(
            "trans_id",
            "previous.trans_id AS previous_id",
            "card",
            "amt",
            "micros - previous.micros AS gap_micros",
        )
        .where(f"gap_micros <= {micros(max_gap)}")
    )


def compute_velocity_features(activity: Activity) -> DataFrame:
    """Compute each transaction's card velocity over trailing 20-minute, 1-hour and 1-day windows."""
    window_20m, window_1h, window_24h = (
        micros(timedelta(minutes=minutes)) for minutes in (20, 60, 24 * 60)
    )
    rolling_counts = {
        "count_20m": MovingTotal("1", window_20m),
        "count_1h": MovingTotal("1", window_1h),
        "count_24h": MovingTotal("1", window_24h),
        "rejects_20m": MovingTotal("int(rejected)", window_20m),
    }
    rolling_spend = MovingTotal("IF(succeeded, coalesce(amt, 0), 0)", window_24h)
    features_df = with_moving_totals(
        activity.timeline,
        activity.hot_cards,
        {**rolling_counts, "spent": rolling_spend},
    )
    return features_df.selectExpr(
        "trans_id", *rolling_counts, f"CAST(spent AS {MONEY_TOTAL_TYPE}) AS amt_24h"
    )
