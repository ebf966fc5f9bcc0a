"""Segment cards by usage pattern."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from cardsieve.functions.sql import exprs
from cardsieve.operators.activity import Activity
from cardsieve.session import run_concurrently, materialize_and_count

FEATURES = {
    "mean_log_amt": "avg(ln(amt))",
    "cash_share": "count_if(oper_type IN ('WITHDRAW', 'DEPOSIT')) / count(*)",
    "night_share": "count_if(hour(trans_date) < 6) / count(*)",
}
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
MIN_STDDEV = 1e-12


def segment_cards(
    activity: Activity,
    num_segments: int = 4,
    min_transactions: int = 10,
    restarts: int = 4,
) -> DataFrame:
    """Cluster cards with enough positive-amount transactions by k-means on standardised features.

    k-means can converge to a poor local optimum, so the best of ``restarts`` seeded fits is kept.
    """
    cards, card_count = materialize_and_count(
        activity.timeline.where("amt > 0")
        .groupBy("card")
        .agg(
            *exprs(
                "count(*) AS uses",
                *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
            )
        )
        .where(f"uses >= {min_transactions}")
        .drop("uses")
    )
    if card_count < 2:
        return cards.withColumn("segment", lit(0))
    [stats] = cards.selectExpr(
        *(f"array(avg({c}), stddev_pop({c}))" for c in FEATURES)
    ).collect()
    standardised = [
        (col(name) - mean) / stddev if stddev > MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    vectors = cards.withColumn("features", array_to_vector(array(*standardised)))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=60, tol=2e-3, predictionCol="segment")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        cards.sparkSession, (partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")
