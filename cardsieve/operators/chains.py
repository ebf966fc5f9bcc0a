"""Detect chains of decreasing amounts per card using windows instead of recursion or self-joins.

A *run* is a maximal sequence of consecutive transactions on a card in which each has a strictly
lower amount than the previous one and follows it within the rule's span. Every chain is contained
in one run, so runs are found first and the many transactions outside them are filtered out. All
steps share one sort order and are linear in the run length, which cannot exceed the run's first
amount in cents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.times import micros
from cardsieve.operators.activity import Activity
from cardsieve.operators.skew import UNCUT

BY_CARD = ("card",)


@dataclass(frozen=True)
class ChainRule:
    """Thresholds for amount guessing: a chain of decreasing amounts that ends in a success."""

    span: timedelta = timedelta(minutes=20)
    min_length: int = 4
    min_rejects: int = 3


def find_decreasing_runs(
    activity: Activity, rule: ChainRule, keys: Sequence[str] = BY_CARD
) -> DataFrame:
    """Return complete runs, including every run that could contain a chain matching ``rule``.

    Each run belongs to one ``pool``, a window partition of its card. Within a pool, ``place`` is
    the row number and ``rejects_so_far`` is the running reject count. ``run_start`` is the row
    number of the run's first row, and ``rejects_before_run`` is the reject count just before it.
    """
    slice_window = _window_spec_sql(keys, "slice")
    df = (
        activity.hot_cards.sliced(activity.timeline)
        .selectExpr(
            "*",
            f"{_is_decreasing_sql('lag', '<', slice_window, rule)} AS follows",
            f"{_is_decreasing_sql('lead', '>', slice_window, rule)} AS followed",
            f"slice <> {UNCUT} AND lag(micros) OVER ({slice_window}) IS NULL AS opens_slice",
            f"slice <> {UNCUT} AND lead(micros) OVER ({slice_window}) IS NULL AS closes_slice",
        )
        .where(
            f"follows OR followed OR opens_slice OR closes_slice OR {rule.min_length} < 2"
        )
    )
    if activity.hot_cards.exist():
        df = _merge_runs_across_slices(df, rule, keys)
    else:
        df = df.withColumnRenamed("slice", "pool")
    running_window = f"OVER ({_window_spec_sql(keys, 'pool')} ROWS UNBOUNDED PRECEDING)"
    return df.selectExpr(
        "*",
        f"count(*) {running_window} AS place",
        f"count_if(rejected) {running_window} AS rejects_so_far",
    ).selectExpr(
        *activity.timeline.columns,
        "pool",
        "place",
        "rejects_so_far",
        f"max(IF(follows, NULL, place)) {running_window} AS run_start",
        f"max(IF(follows, NULL, rejects_so_far - int(rejected))) {running_window} AS rejects_before_run",
    )


def mark_chains(
    runs: DataFrame, rule: ChainRule, keys: Sequence[str] = BY_CARD
) -> DataFrame:
    """Add flags for chains matching ``rule`` to the output of :func:`find_decreasing_runs`.

    ``in_chain``
        the row belongs to at least one chain
    ``opens_episode``
        the row starts a chain and is not part of an earlier one
    ``flagged``
        the row is a reject in a chain, or ends the longest chain from some starting transaction

    Length and reject count never decrease as a chain grows, so only the longest chain ending at
    each success needs testing. The start positions of these chains are non-decreasing, so each row
    only needs to check the next chain to end.
    """
    before_span_window = (
        f"OVER (PARTITION BY {', '.join(keys)}, pool ORDER BY micros "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {micros(rule.span) + 1} PRECEDING)"
    )
    first_position = f"greatest(run_start, max(place) {before_span_window} + 1)"
    rejects_before = (
        f"greatest(rejects_before_run, max(rejects_so_far) {before_span_window})"
    )
    ends_chain = (
        f"succeeded AND place - first_place + 1 >= {rule.min_length} "
        f"AND rejects_so_far - rejects_before >= {rule.min_rejects}"
    )
    next_start = f"lead(own_start) IGNORE NULLS OVER ({_window_spec_sql(keys, 'pool')})"
    ends_longest_chain = "own_start IS NOT NULL AND NOT own_start <=> next_start"
    in_chain = "coalesce(coalesce(own_start, next_start) <= place, false)"
    return (
        runs.selectExpr(
            "*",
            f"{first_position} AS first_place",
            f"{rejects_before} AS rejects_before",
        )
        .selectExpr("*", f"IF({ends_chain}, first_place, NULL) AS own_start")
        .selectExpr("*", f"{next_start} AS next_start")
        .selectExpr(
            *runs.columns,
            f"{in_chain} AS in_chain",
            "coalesce(own_start, next_start) <=> place AS opens_episode",
            f"rejected AND {in_chain} OR {ends_longest_chain} AS flagged",
        )
    )


def find_chain_members(
    activity: Activity, rule: ChainRule = ChainRule(), keys: Sequence[str] = BY_CARD
) -> DataFrame:
    """Return one row per transaction in any chain matching ``rule``, with its chain flags."""
    return mark_chains(find_decreasing_runs(activity, rule, keys), rule, keys).where(
        "in_chain"
    )


def _window_spec_sql(keys: Sequence[str], partition_col: str) -> str:
    return f"PARTITION BY {', '.join(keys)}, {partition_col} ORDER BY micros, trans_id"


def _is_decreasing_sql(
    offset_func: str, comparison: str, window: str, rule: ChainRule
) -> str:
    amount, time = (
        f"{offset_func}({name}) OVER ({window})" for name in ("amt", "micros")
    )
    within_span = f"abs(micros - {time}) <= {micros(rule.span)}"
    return f"coalesce(amt {comparison} {amount} AND {within_span}, false)"


def _merge_runs_across_slices(
    df: DataFrame, rule: ChainRule, keys: Sequence[str]
) -> DataFrame:
    """Assign a ``pool`` to each run of a hot card and drop runs that cannot contain a chain.

    Only the first and last runs of a slice can cross its boundaries. These are kept regardless of
    length and merged in one shared pool; all other runs stay partitioned by slice.
    """
    running_window = (
        f"OVER ({_window_spec_sql(keys, 'slice')} ROWS UNBOUNDED PRECEDING)"
    )
    fragment_window = f"OVER (PARTITION BY {', '.join(keys)}, slice, piece)"
    continues_run = _is_decreasing_sql("lag", "<", _window_spec_sql(keys, "pool"), rule)
    return (
        df.selectExpr("*", f"count_if(NOT follows) {running_window} AS piece")
        .selectExpr(
            "*",
            f"bool_or(opens_slice OR closes_slice) {fragment_window} AS at_edge",
            f"""count(*) {fragment_window} >= {rule.min_length}
                AND count_if(rejected) {fragment_window} >= {rule.min_rejects} AS promising""",
        )
        .where("at_edge OR promising")
        .selectExpr("*", f"IF(at_edge, {UNCUT}, slice) AS pool")
        .withColumn("follows", expr(f"follows OR opens_slice AND {continues_run}"))
    )
