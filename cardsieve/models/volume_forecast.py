"""Forecast transaction volume per city to detect incomplete or inflated data deliveries."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardsieve.operators.activity import Activity
from cardsieve.rules.directory import ReferenceData
from cardsieve.session import materialize

# Transaction count at which the city and bank-wide weekday distributions have equal weight.
POOLING_WEIGHT = 5000


def forecast_city_volume(
    activity: Activity,
    reference_data: ReferenceData,
    start: date,
    training_days: int = 21,
    days: int = 7,
) -> DataFrame:
    """Forecast ``days`` days from ``start`` for each city with transactions in the training window.

    A city's total is allocated to weekdays using a weighted average of its own distribution and
    the bank-wide one, which stabilises small cities. ``actual`` is the observed count.
    """
    training_dates = [start - timedelta(days=n + 1) for n in range(training_days)]
    forecast_dates = [start + timedelta(days=n) for n in range(days)]
    in_range = activity.rows.where(
        col("event_date").between(training_dates[-1], forecast_dates[-1])
    )
    with_city = reference_data.cities.attach(in_range, activity.hot_terminals)
    is_training = f"event_date < DATE '{start}'"
    by_weekday = ", ".join(
        f"count_if({is_training} AND weekday(event_date) = {n})" for n in range(7)
    )
    actuals = ", ".join(
        f"count_if(event_date = DATE '{day}')" for day in forecast_dates
    )
    city_counts = materialize(
        with_city.groupBy("city")
        .agg(
            expr(f"count_if({is_training}) AS total"),
            expr(f"array({by_weekday}) AS by_weekday"),
            expr(f"array({actuals}) AS actuals"),
        )
        .where("total > 0")
    )
    [global_shares] = city_counts.selectExpr(
        *(f"coalesce(sum(by_weekday[{n}]) / sum(total), 0)" for n in range(7))
    ).collect()
    weekday_occurrences = Counter(day.weekday() for day in training_dates)

    def forecast_sql(weekday: int) -> str:
        if not weekday_occurrences[weekday]:
            return f"total / {training_days}"
        share = f"(by_weekday[{weekday}] + {POOLING_WEIGHT * global_shares[weekday]}D) / (total + {POOLING_WEIGHT})"
        return f"total * {share} / {weekday_occurrences[weekday]}"

    forecast_structs = ", ".join(
        f"""struct(DATE '{day}' AS forecast_date, actuals[{n}] AS actual,
                   {forecast_sql(day.weekday())} AS forecast)"""
        for n, day in enumerate(forecast_dates)
    )
    return city_counts.selectExpr(
        "city AS terminal_city", f"inline(array({forecast_structs}))"
    )
