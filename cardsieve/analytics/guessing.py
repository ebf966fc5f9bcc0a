"""Analytics for decreasing-amount chains and the amount-guessing rule."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.amounts import sum_amounts
from cardsieve.functions.sql import exprs
from cardsieve.functions.times import micros
from cardsieve.operators.activity import Activity
from cardsieve.operators.chains import (
    ChainRule,
    find_chain_members,
    find_decreasing_runs,
    mark_chains,
)
from cardsieve.rules.directory import ReferenceData


def decreasing_chains(
    activity: Activity, span: timedelta = ChainRule.span
) -> DataFrame:
    """Find the longest chain of decreasing amounts that starts at each transaction.

    A chain has at least two transactions and lasts at most ``span``.
    """
    rule = ChainRule(span, min_length=2, min_rejects=0)
    last_member_expr = f"""max(struct(place, rejects_so_far, trans_id, oper_result)) OVER (
        PARTITION BY card, pool, run_start ORDER BY micros
        RANGE BETWEEN UNBOUNDED PRECEDING AND {micros(span)} FOLLOWING)"""
    return (
        find_decreasing_runs(activity, rule)
        .selectExpr("*", f"{last_member_expr} AS last_member")
        .where("last_member.place > place")
        .selectExpr(
            "trans_id AS start_id",
            "card",
            "last_member.trans_id AS end_id",
            "last_member.oper_result AS end_result",
            "last_member.place - place + 1 AS chain_length",
            "last_member.rejects_so_far - rejects_so_far + int(rejected) AS reject_count",
        )
    )


def build_episodes(activity: Activity, rule: ChainRule = ChainRule()) -> DataFrame:
    """Merge chains that share a transaction into episodes, with attempt counts and amount taken."""
    running_window = (
        "PARTITION BY card, pool ORDER BY micros, trans_id ROWS UNBOUNDED PRECEDING"
    )
    return (
        find_chain_members(activity, rule)
        .selectExpr("*", f"count_if(opens_episode) OVER ({running_window}) AS episode")
        .groupBy("card", "pool", "episode")
        .agg(
            *exprs(
                "min_by(trans_id, place) AS first_id",
                "max_by(trans_id, place) AS last_id",
                "min(trans_date) AS started_at",
                "max(trans_date) AS ended_at",
                "count(*) AS attempt_count",
                "count_if(rejected) AS reject_count",
                "max(amt) AS first_amt",
            ),
            sum_amounts("amt", "succeeded").alias("taken_amt"),
        )
        .selectExpr("first_id", "* EXCEPT (first_id, pool, episode)")
    )


def sweep_thresholds(
    activity: Activity,
    span_minutes: Sequence[int] = (10, 20, 40),
    min_rejects: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count the transactions and cards that each combination of thresholds would flag.

    Decreasing runs are computed once with the loosest thresholds and reused for each combination.
    """
    param_grid = list(product(span_minutes, min_rejects))

    def build_rule(minutes: int, rejects: int) -> ChainRule:
        return ChainRule(timedelta(minutes=minutes), rejects + 1, rejects)

    runs_df = find_decreasing_runs(
        activity, build_rule(max(span_minutes), min(min_rejects))
    )
    for i, thresholds in enumerate(param_grid):
        runs_df = mark_chains(runs_df, build_rule(*thresholds)).selectExpr(
            *runs_df.columns, f"flagged AS by_{i}"
        )
    per_card_df = runs_df.groupBy("card").agg(
        *exprs(*(f"count_if(by_{i}) AS by_{i}" for i in range(len(param_grid))))
    )
    result_structs = ", ".join(
        f"""struct({minutes} AS span_minutes, {rejects} AS min_rejects,
                   coalesce(sum(by_{i}), 0) AS transaction_count,
                   count_if(by_{i} > 0) AS card_count)"""
        for i, (minutes, rejects) in enumerate(param_grid)
    )
    return per_card_df.agg(expr(f"array({result_structs}) AS outcomes")).selectExpr(
        "inline(outcomes)"
    )


def rank_terminals_by_risk(
    activity: Activity,
    reference_data: ReferenceData,
    rule: ChainRule = ChainRule(),
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` terminals per city by chain transaction count, then reject count."""
    members_by_terminal = find_chain_members(activity, rule).groupBy("terminal")
    terminal_counts_df = activity.timeline.groupBy("terminal").agg(
        *exprs("count(*) AS transaction_count", "count_if(rejected) AS reject_count")
    )
    # Spark applies the per-city top-N limit before the shuffle, so large cities do not cause skew.
    rank_window = (
        "PARTITION BY city ORDER BY chain_count DESC, reject_count DESC, terminal"
    )
    return (
        members_by_terminal.agg(expr("count(*) AS chain_count"))
        .join(terminal_counts_df, "terminal")
        .join(reference_data.cities.rows, "terminal")
        .selectExpr(
            "city AS terminal_city",
            f"row_number() OVER ({rank_window}) AS place",
            "terminal AS terminal_id",
            "transaction_count",
            "reject_count",
            "chain_count",
        )
        .where(f"place <= {top_n}")
    )
