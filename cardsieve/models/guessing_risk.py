"""Predict which cards are likely to be targeted by amount-guessing attacks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardsieve.functions.sql import exprs
from cardsieve.models.logistic import fit_logit, probability_sql
from cardsieve.operators.activity import Activity
from cardsieve.operators.chains import ChainRule, find_chain_members
from cardsieve.session import materialize

# Ratios are smoothed to avoid extreme values for cards with few transactions.
FEATURES = {
    "attacked_before": "int(any(attacked))",
    "reject_share": "ln((sum(rejects) + 1) / (sum(transactions) + 10)) + 2",
    "cash_share": "(sum(cash) + 1) / (sum(transactions) + 4)",
    "size": "sum(sizes) / (sum(transactions) + 1)",
    "use": "ln(sum(transactions)) - 3",
}

_HISTORY, _RECENT, _FUTURE = range(3)


def score_cards(
    transactions: DataFrame,
    cutoff: date,
    horizon: timedelta = timedelta(days=7),
    rule: ChainRule = ChainRule(),
) -> DataFrame:
    """Score each card used before ``cutoff`` and label whether it was ``attacked`` from then on.

    The model is trained on features up to one ``horizon`` before the cutoff, with attacks within
    that horizon as labels. It is then applied to features up to the cutoff. Chains are detected
    separately in each period, so data after the cutoff cannot leak into the scores.
    """
    period_sql = f"int(trans_date >= DATE '{cutoff - horizon}') + int(trans_date >= DATE '{cutoff}')"
    activity = Activity(transactions.selectExpr("*", f"{period_sql} AS period"))
    keys = ["card", "period"]
    attacks = (
        find_chain_members(activity, rule, keys)
        .selectExpr(*keys, "true AS attacked")
        .distinct()
    )
    behaviour = activity.timeline.groupBy(*keys).agg(
        *exprs(
            "count(*) AS transactions",
            "count_if(rejected) AS rejects",
            "count_if(oper_type = 'WITHDRAW') AS cash",
            "coalesce(sum(floor(100 * ln(1 + abs(amt))) - 700), 0) / 100 AS sizes",
        )
    )
    period_stats = materialize(
        behaviour.join(attacks, keys, "left").fillna({"attacked": False})
    )

    def build_dataset(label_period: int) -> DataFrame:
        feature_exprs = exprs(*(f"{sql} AS {name}" for name, sql in FEATURES.items()))
        features = (
            period_stats.where(f"period < {label_period}")
            .groupBy("card")
            .agg(*feature_exprs)
        )
        labels = period_stats.where(f"period = {label_period}").select(
            "card", "attacked"
        )
        return features.join(labels, "card", "left").fillna({"attacked": False})

    training_df = build_dataset(_RECENT).withColumns(
        {"label": col("attacked"), "weight": lit(1)}
    )
    logit = fit_logit(training_df, list(FEATURES))
    return build_dataset(_FUTURE).selectExpr(
        "card", "attacked", f"{probability_sql(logit)} AS score"
    )
