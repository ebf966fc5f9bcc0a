"""Compute the time gap from each visit to the nearest visit in another city, without a self-join.

In time order, the nearest visit in another city is adjacent to the current run of same-city visits,
so a single sort finds it for every visit. A hot (skewed) passport is never sorted in full: it is
reduced to *boundary visits*, the first and last visit per minute and city, and those are sorted in
blocks of a few hours.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, sequence

from cardsieve.functions.sql import exprs
from cardsieve.functions.times import micros, time_bucket
from cardsieve.operators.ordered import MovingTotal, with_moving_totals
from cardsieve.operators.skew import HotKeys, Lookup, skew_join
from cardsieve.session import materialize

TIME_BUCKET_WIDTH = timedelta(minutes=1)
# Width of the time blocks that boundary visits are sorted in, as a multiple of the time limit.
LIMITS_PER_BLOCK = 6

_GAP_SQL = "least(micros - other_before, other_after - micros)"


class Visits(NamedTuple):
    """Rows with non-null ``passport``, ``city`` and ``micros``, with hot passports split out."""

    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def split(cls, df: DataFrame) -> Visits:
        """Split ``df`` into rows with ordinary passports and rows with hot passports."""
        hot_keys = HotKeys(df, ["passport"])
        return cls(
            df.where(~hot_keys.is_hot()),
            df.where(hot_keys.is_hot()) if hot_keys.exist() else None,
        )


def find_cross_city_visits(
    visits: Visits, *limits: timedelta, by: Sequence[str] = ("passport",)
) -> DataFrame:
    """Return the visits that have a visit in another city within the largest of ``limits``.

    Adds ``gap``, the time in microseconds to the nearest such visit. Use it only for comparison
    with the limits: values below the smallest limit may be approximate.
    """
    max_gap = micros(max(limits))
    bucket_width = max(micros(min(TIME_BUCKET_WIDTH, *limits)), 1)
    matches = _find_cross_city_neighbours(visits.ordinary, by, max_gap)
    if visits.hot is not None:
        matches = matches.unionByName(
            _find_cross_city_neighbours_bucketed(visits.hot, by, max_gap, bucket_width)
        )
    return matches.selectExpr(*visits.ordinary.columns, f"{_GAP_SQL} AS gap")


def find_nearest_matches(visits: Visits, limit: timedelta) -> DataFrame:
    """Count each visit's matches in other cities within ``limit`` and find the nearest one.

    Visits must be unique on ``trans_id``, ``passport`` and ``city``. Only visits with a match are
    returned, with those columns, ``micros``, ``partner_count`` and the ``partner`` struct. Ties in
    time are broken by lowest id, then city.
    """
    point_key = ["micros", "passport", "city"]
    # Matching is symmetric, so dropping unmatched visits does not affect the remaining ones.
    matches = materialize(
        find_cross_city_visits(visits, limit).select("trans_id", *point_key)
    )
    points = materialize(
        matches.groupBy(*point_key).agg(
            *exprs("min(trans_id) AS trans_id", "count(*) AS visits")
        )
    )
    match_summary = _find_nearest_points(points, limit).join(
        _count_matches(points, limit), point_key
    )
    return skew_join(matches, match_summary, point_key)


def _find_cross_city_neighbours(
    df: DataFrame, by: Sequence[str], max_gap: int
) -> DataFrame:
    """Return the rows within ``max_gap`` microseconds of a visit in another city.

    A row whose city differs from the previous row's marks a city change. The latest change so far
    gives the time ``other_before``, and the next change gives ``other_after``. Most visits have no
    neighbour within ``max_gap`` at all and are filtered out before the changes are looked up.
    """
    time_window = f"OVER (PARTITION BY {', '.join(by)} ORDER BY micros)"
    tiebreak_window = f"OVER (PARTITION BY {', '.join(by)} ORDER BY micros, last_time)"
    return (
        df.selectExpr(
            "*",
            f"lag(micros) {time_window} AS last_time",
            f"lag(city) {time_window} AS last_city",
            f"lead(micros) {time_window} AS next_time",
        )
        .where(f"least(micros - last_time, next_time - micros) <= {max_gap}")
        .selectExpr(
            *df.columns,
            f"max(IF(last_city <> city, last_time, NULL)) {tiebreak_window} AS other_before",
            f"lead(IF(last_city <> city, micros, NULL)) IGNORE NULLS {tiebreak_window} AS other_after",
        )
        .where(f"{_GAP_SQL} <= {max_gap}")
    )


def _find_cross_city_neighbours_bucketed(
    df: DataFrame, by: Sequence[str], max_gap: int, bucket_width: int
) -> DataFrame:
    """Find cross-city neighbours using only the boundary visits of each time bucket and city.

    The number of boundary visits per key and city is bounded by the time range, not the row count.
    """
    bucketed = df.withColumn("cell", time_bucket(bucket_width))
    bucket_key = ["cell", *by, "city"]
    boundaries = (
        bucketed.groupBy(*bucket_key)
        .agg(expr("array(min(micros), max(micros)) AS ends"))
        .selectExpr(*bucket_key, "explode(array_distinct(ends)) AS micros")
    )
    matched_buckets = (
        _find_cross_city_neighbours(
            _explode_overlapping_blocks(boundaries, max_gap), [*by, "block"], max_gap
        )
        .groupBy(*bucket_key)
        .agg(
            *exprs(
                "max(other_before) AS other_before", "min(other_after) AS other_after"
            )
        )
    )
    candidates = Lookup.of(matched_buckets, *bucket_key).attach(
        bucketed, HotKeys(bucketed, bucket_key)
    )
    return candidates.where(f"{_GAP_SQL} <= {max_gap}").drop("cell")


def _explode_overlapping_blocks(df: DataFrame, max_gap: int) -> DataFrame:
    """Replicate each row to every time ``block`` within ``max_gap``, including ``own_block``."""
    block_width = max(max_gap, 1) * LIMITS_PER_BLOCK
    bounds = (time_bucket(block_width, f"micros {sign} {max_gap}") for sign in "-+")
    return df.withColumns(
        {"own_block": time_bucket(block_width), "block": explode(sequence(*bounds))}
    )


def _with_last_other_city(
    df: DataFrame, window: str, value_sql: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: ``value_sql`` evaluated on the last preceding row in another city."""
    city_changed = f"lag(city) OVER ({window}) <> city"
    return df.selectExpr(
        "*",
        f"IF({city_changed}, lag({value_sql}) OVER ({window}), NULL) AS left_behind",
    ).selectExpr(
        "* EXCEPT (left_behind)",
        f"last(left_behind, true) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {output_col}",
    )


def _with_neighbours(points: DataFrame, partition_by: str) -> DataFrame:
    """Add the nearest ``earlier`` and ``later`` point in another city within the partition."""
    for name, direction in (("earlier", "ASC"), ("later", "DESC")):
        window = f"PARTITION BY {partition_by} ORDER BY micros {direction}, trans_id DESC, city DESC"
        points = _with_last_other_city(
            points, window, "struct(trans_id, city, micros)", name
        )
    return points


def _find_nearest_points(points: DataFrame, limit: timedelta) -> DataFrame:
    """Find the nearest point in another city for each point.

    Checks the same timestamp, then the same time bucket, then the boundary visits of other buckets.
    """
    bucketed = points.withColumn("cell", time_bucket(micros(TIME_BUCKET_WIDTH)))
    bucket_key = ["cell", "passport", "city"]
    boundaries = (
        bucketed.groupBy(*bucket_key)
        .agg(
            expr(
                "array(min(struct(micros, trans_id)), max(struct(micros, trans_id))) AS ends"
            )
        )
        .selectExpr(*bucket_key, "inline(array_distinct(ends))")
    )
    across_buckets = (
        _with_neighbours(
            _explode_overlapping_blocks(boundaries, micros(limit)), "passport, block"
        )
        .where("block = own_block")
        .groupBy(*bucket_key)
        .agg(
            *exprs(
                "min_by(earlier, micros) AS far_earlier",
                "max_by(later, micros) AS far_later",
            )
        )
    )
    same_time_window = (
        "PARTITION BY passport, cell, micros ORDER BY trans_id, city "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    within_bucket = _with_neighbours(bucketed, "passport, cell").selectExpr(
        "*",
        f"first(struct(trans_id, city, micros)) OVER ({same_time_window}) AS leader",
        f"nth_value(struct(trans_id, city, micros), 2) OVER ({same_time_window}) AS runner_up",
    )
    return (
        skew_join(within_bucket, across_buckets, bucket_key)
        .selectExpr(
            "*",
            """array_compact(array(IF(leader.city = city, runner_up, leader),
                                   coalesce(earlier, far_earlier),
                                   coalesce(later, far_later))) AS candidates""",
        )
        .selectExpr(
            "micros",
            "passport",
            "city",
            """array_min(transform(candidates, it -> struct(abs(it.micros - micros), it AS it))).it
               AS partner""",
        )
    )


def _count_matches(points: DataFrame, limit: timedelta) -> DataFrame:
    """Count the passport's visits within ``limit`` of each point, minus those in the same city."""
    weighted = points.selectExpr(
        "micros",
        "passport",
        "city",
        "stack(2, NULL, visits, city, -visits) AS (only_in, weight)",
    )
    totals = with_moving_totals(
        weighted,
        HotKeys(weighted, ["passport", "only_in"], ["micros", "city"]),
        {"nearby": MovingTotal("weight", micros(limit), micros(limit))},
    )
    return totals.groupBy("micros", "passport", "city").agg(
        *exprs("sum(nearby) AS partner_count")
    )
