"""Transaction anomaly scoring against per-card behavior profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsieve.functions.sql import exprs
from cardsieve.operators.activity import Activity
from cardsieve.operators.skew import Lookup
from cardsieve.rules.directory import ReferenceData

# Card behavior features. Each has low cardinality, which bounds the size of a card's profile.
BEHAVIOR_FEATURES = {
    "place": "coalesce(city, '')",
    "hour": "coalesce(hour(trans_date) DIV 6, -1)",
    "type": "IF(oper_type IN ('PAYMENT', 'WITHDRAW', 'DEPOSIT'), oper_type, '')",
}
# Pseudo-count of the unit-variance prior on log amounts, for cards with little history.
AMOUNT_PRIOR_WEIGHT = 5


def score_anomalies(activity: Activity, reference_data: ReferenceData) -> DataFrame:
    """Score each transaction by its surprisal, in nats, given the card's other transactions.

    The score is the sum of ``amount_surprise``, from a log-normal model of the card's amounts, and
    the per-card surprisals of the city, time of day and transaction type. ``main_factor`` names the
    largest component. Profiles are leave-one-out, so an outlier cannot skew its own baseline.
    A transaction scores 0 if its card is null or has no other transactions.
    """
    transactions = reference_data.least_cities.attach(
        activity.rows, activity.hot_terminals, "left"
    ).selectExpr(
        "*",
        "ln(1 + abs(amt)) AS size",
        *(f"{sql} AS {name}" for name, sql in BEHAVIOR_FEATURES.items()),
    )
    moments = {
        "uses": "count(*)",
        "n": "count(size)",
        "s1": "sum(size)",
        "s2": "sum(size * size)",
    }
    profiles = (
        transactions.where("card IS NOT NULL")
        .groupBy("card", *BEHAVIOR_FEATURES)
        .agg(*exprs(*(f"{sql} AS {name}" for name, sql in moments.items())))
        .selectExpr(
            "card",
            *BEHAVIOR_FEATURES,
            *(
                f"sum({name}) OVER (PARTITION BY card) AS card_{name}"
                for name in moments
            ),
            *(
                f"sum(uses) OVER (PARTITION BY card, {name}) AS same_{name}"
                for name in BEHAVIOR_FEATURES
            ),
        )
    )
    mean = "try_divide(card_s1 - size, card_n - 1)"
    sum_squared_deviations = f"card_s2 - size * size - (card_s1 - size) * {mean}"
    variance = f"({sum_squared_deviations} + {AMOUNT_PRIOR_WEIGHT}) / (card_n - 1 + {AMOUNT_PRIOR_WEIGHT})"
    surprisals = {
        "amount": f"pow(size - {mean}, 2) * (card_n - 1) / (2 * card_n * {variance})",
        **{name: f"ln(card_uses / same_{name})" for name in BEHAVIOR_FEATURES},
    }
    component_columns = [f"{name}_surprise" for name in surprisals]
    component_exprs = [
        f"coalesce({sql}, 0) AS {name}_surprise" for name, sql in surprisals.items()
    ]
    component_structs = ", ".join(
        f"struct({name}_surprise AS part, '{name}' AS name)" for name in surprisals
    )
    return (
        Lookup.of(profiles, "card", *BEHAVIOR_FEATURES)
        .attach(transactions, activity.hot_cards, "left")
        .selectExpr("*", *component_exprs)
        .selectExpr(
            "trans_id",
            "card",
            "trans_date",
            "amt",
            "city AS terminal_city",
            *component_columns,
            f"{' + '.join(component_columns)} AS score",
            f"IF(greatest({', '.join(component_columns)}) > 0, greatest({component_structs}).name, NULL) AS main_factor",
        )
    )
