"""Running and moving totals per key, with hot keys split across tasks.

All windows here use expanding frames. Spark recomputes a sliding frame for each row, which is
quadratic on a hot key, so moving totals are computed as the difference of two running totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from cardsieve.functions.sql import exprs
from cardsieve.operators.skew import HotKeys


class MovingTotal(NamedTuple):
    """The sum of ``value`` from ``before`` microseconds before a row to ``after`` after it."""

    value: str
    before: int
    after: int = 0


def with_running_totals(
    df: DataFrame,
    hot_keys: HotKeys,
    totals: Mapping[str, str] | None = None,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add running totals and lagged columns per ``hot_keys.key``, ordered by ``hot_keys.order``.

    The ordering must be unique within a key. ``totals`` maps new column names to non-null SQL
    expressions, summed up to and including the current row. The ``previous`` columns of the
    preceding row are returned in a struct named ``previous``.

    Hot keys are processed in slices. Each slice is also aggregated to one summary row, which
    carries its totals and last row forward to later slices.
    """
    totals = totals or {}
    key_sql = ", ".join(hot_keys.key)
    order_sql = ", ".join(hot_keys.order)
    row_struct = f"struct({', '.join(previous or hot_keys.order)})"
    slice_window = f"PARTITION BY {key_sql}, slice ORDER BY {order_sql}"
    sliced = hot_keys.sliced(df)
    with_totals = sliced.selectExpr(
        "*",
        f"lag({row_struct}) OVER ({slice_window}) AS previous",
        *(
            f"sum({value}) OVER ({slice_window} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, value in totals.items()
        ),
    )
    if hot_keys.exist():
        key_window = f"PARTITION BY {key_sql} ORDER BY slice"
        carryover = (
            sliced.where(hot_keys.is_hot())
            .groupBy(*hot_keys.key, "slice")
            .agg(
                expr(f"max_by({row_struct}, struct({order_sql})) AS last_row"),
                *exprs(*(f"sum({value}) AS {name}" for name, value in totals.items())),
            )
            .selectExpr(
                f"struct({key_sql}, slice) AS piece",
                f"lag(last_row) OVER ({key_window}) AS carried_row",
                *(
                    f"sum({name}) OVER ({key_window}) - {name} AS carried_{name}"
                    for name in totals
                ),
            )
        )
        # Safe to broadcast at any input size: one summary per slice and at most MAX_PIECES slices.
        with_totals = (
            with_totals.selectExpr("*", f"struct({key_sql}, slice) AS piece")
            .join(broadcast(carryover), "piece", "left")
            .withColumns(
                {
                    "previous": coalesce("previous", "carried_row"),
                    **{
                        name: expr(f"{name} + coalesce(carried_{name}, 0)")
                        for name in totals
                    },
                }
            )
        )
    return with_totals.selectExpr(
        *df.columns, *totals, *(["previous"] if previous else [])
    )


def with_moving_totals(
    df: DataFrame, hot_keys: HotKeys, totals: Mapping[str, MovingTotal]
) -> DataFrame:
    """Compute moving totals per ``hot_keys.key`` over time ranges that include both bounds.

    ``hot_keys.order`` must start with ``micros`` and, together with the key, uniquely identify a
    row. The result contains those columns and the totals. Non-hot keys use a single window. For hot
    keys, a probe row at each range bound reads the running total in whichever slice contains it.
    """
    id_cols = [*hot_keys.key, *hot_keys.order]

    def running_total_sql(value: str, offset: int) -> str:
        frame_end = f"{offset} FOLLOWING" if offset >= 0 else f"{-offset} PRECEDING"
        frame = f"ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"coalesce(sum({value}) OVER (PARTITION BY {', '.join(hot_keys.key)} {frame}), 0)"

    non_hot_totals = df.where(~hot_keys.is_hot()).selectExpr(
        *id_cols,
        *(
            f"{running_total_sql(value, after)} - {running_total_sql(value, -before - 1)} AS {name}"
            for name, (value, before, after) in totals.items()
        ),
    )
    if not hot_keys.exist():
        return non_hot_totals
    return non_hot_totals.unionByName(
        _probe_totals(df.where(hot_keys.is_hot()), hot_keys, totals)
    )


def _probe_totals(
    df: DataFrame, hot_keys: HotKeys, totals: Mapping[str, MovingTotal]
) -> DataFrame:
    id_cols = [*hot_keys.key, *hot_keys.order]
    values = sorted({total.value for total in totals.values()})
    offsets = sorted(
        {
            bound
            for _, before, after in totals.values()
            for bound in (-before - 1, after)
        }
    )
    # A null shift marks the original row, which sorts before probes with the same timestamp.
    exploded = df.selectExpr(
        "*",
        f"explode(array(NULL, {', '.join(f'{offset}L' for offset in offsets)})) AS shift",
    ).selectExpr(
        *id_cols,
        "shift",
        "micros + coalesce(shift, 0) AS probed",
        *(
            f"IF(shift IS NULL, {value}, 0) AS value_{n}"
            for n, value in enumerate(values)
        ),
    )
    running_totals = with_running_totals(
        exploded,
        HotKeys(exploded, hot_keys.key, ["probed", "shift", *hot_keys.order[1:]]),
        {f"total_{n}": f"value_{n}" for n in range(len(values))},
    )

    def probe_total_sql(value: str, offset: int) -> str:
        return f"max(IF(shift = {offset}, total_{values.index(value)}, NULL))"

    differences = (
        f"{probe_total_sql(value, after)} - {probe_total_sql(value, -before - 1)} AS {name}"
        for name, (value, before, after) in totals.items()
    )
    return (
        running_totals.where("shift IS NOT NULL")
        .groupBy(*id_cols)
        .agg(*exprs(*differences))
    )
