"""Logistic regression that is fitted with MLlib and applied as a plain SQL expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from cardsieve.session import create_literal_df

L2_PENALTY = 0.001
# Logits are clipped to this bound, which keeps probabilities strictly between 0 and 1.
MAX_LOGIT = 15


def fit_logit(training_df: DataFrame, features: Sequence[str]) -> str:
    """Fit a model using the ``label`` and ``weight`` columns and return its logit as SQL.

    One all-zero example per class is added so that empty or single-class input still produces a
    finite model. Coefficients are rounded to six decimals so that task completion order does not
    affect the scores.
    """
    columns = [*features, "label", "weight"]
    dummy_rows = [
        {**dict.fromkeys(features, 0), "label": label, "weight": 1} for label in (0, 1)
    ]
    schema = ", ".join(f"{name} double" for name in columns)
    df = training_df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    df = df.unionByName(create_literal_df(training_df.sparkSession, schema, dummy_rows))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df
    )
    model = LogisticRegression(weightCol="weight", regParam=L2_PENALTY, maxIter=30).fit(
        vectors
    )
    terms = (
        f"{coef:.6f}D * {name}" for coef, name in zip(model.coefficients, features)
    )
    return f"({model.intercept:.6f}D + {' + '.join(terms)})"


def probability_sql(logit: str) -> str:
    """Return SQL that converts a logit to a probability."""
    return f"1 / (1 + exp(-greatest(-{MAX_LOGIT}, least({MAX_LOGIT}, {logit}))))"
