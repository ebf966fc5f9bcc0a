"""Predict the probability that a transaction is declined."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.models.logistic import fit_logit, probability_sql
from cardsieve.operators.activity import Activity
from cardsieve.operators.skew import Lookup
from cardsieve.session import materialize

# The features have low cardinality, so any number of transactions aggregates to a few thousand
# weighted examples and the optimiser never scans the raw transactions.
_LOG_AMOUNT_SQL = "coalesce(floor(4 * ln(1 + abs(amt))) / 4 - 7, 0)"
FEATURES = {
    "size": _LOG_AMOUNT_SQL,
    "excess_size": f"greatest({_LOG_AMOUNT_SQL} - 2, 0)",
    "no_amount": "int(coalesce(amt, 0) = 0)",
    "withdrawal": "int(oper_type <=> 'WITHDRAW')",
    "deposit": "int(oper_type <=> 'DEPOSIT')",
    "night": "int(hour(trans_date) < 6)",
}
# Smoothing pseudo-count added to the observed and expected declines of each card or terminal.
PRIOR_REJECTS = 3


def score_declines(activity: Activity, cutoff: date) -> DataFrame:
    """Train on successful and declined transactions before ``cutoff``; score those on or after it.

    A logistic regression on amount, type and time estimates the expected declines. Each card and
    terminal then adds a logit offset: the log ratio of its observed to expected declines, shrunk
    towards zero. Unseen cards and terminals get no offset.
    """
    labelled = activity.rows.where(
        "trans_date IS NOT NULL AND (rejected OR succeeded)"
    ).selectExpr("*", *(f"{sql} AS {name}" for name, sql in FEATURES.items()))
    training_data = labelled.where(f"trans_date < DATE '{cutoff}'")
    feature_groups = training_data.groupBy(*FEATURES, expr("rejected AS label"))
    logit = fit_logit(
        materialize(feature_groups.agg(expr("count(*) AS weight"))), list(FEATURES)
    )

    expected_declines = f"sum(CAST({probability_sql(logit)} AS DECIMAL(7, 6)))"
    offset_sql = f"ln((count_if(rejected) + {PRIOR_REJECTS}) / double({expected_declines} + {PRIOR_REJECTS}))"
    entity_rows = training_data.selectExpr(
        "*", "stack(2, 'card', card, 'terminal', terminal) AS (kind, id)"
    )
    offsets = Lookup.of(
        entity_rows.groupBy("kind", "id").agg(expr(f"{offset_sql} AS shift")), "id"
    )
    scored = labelled.where(f"trans_date >= DATE '{cutoff}'")
    for kind, hot_keys in (
        ("card", activity.hot_cards),
        ("terminal", activity.hot_terminals),
    ):
        entity_offsets = offsets.rows.where(f"kind = '{kind}'")
        entity_offsets = entity_offsets.selectExpr(
            f"id AS {kind}", f"shift AS {kind}_shift"
        )
        scored = offsets.narrowed(entity_offsets, kind).attach(scored, hot_keys, "left")
    score_sql = probability_sql(
        f"{logit} + coalesce(card_shift, 0) + coalesce(terminal_shift, 0)"
    )
    return scored.selectExpr(
        "trans_id", "rejected AS is_reject", f"{score_sql} AS score"
    )
