"""Check chains and moving totals on finely sliced hot cards against a brute-force reference."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from cardsieve.functions.times import micros
from cardsieve.operators.activity import Activity
from cardsieve.operators.chains import ChainRule, find_chain_members
from cardsieve.operators.ordered import MovingTotal, with_moving_totals
from tests.support import INPUT_TABLES, assert_same_rows, at, create_df


def generate_attempts(card, count, break_probability):
    """Yield a card's rows in order. A low ``break_probability`` makes decreasing runs span slices."""
    rng = random.Random(card)
    timestamp = at("03-01 10:00")
    amount = 1000
    for n in range(count):
        timestamp += timedelta(minutes=rng.choice([0, 0, 1, 2, 5, 10]))
        amount += rng.choice([0, 5]) if rng.random() < break_probability else -1
        result = rng.choice(["REJECT", "REJECT", "REJECT", "SUCCESS", None])
        yield f"{card}{n:04}", timestamp, card, "PAYMENT", Decimal(amount), result, "T1"


ATTEMPTS_BY_CARD = [
    list(generate_attempts(*args))
    for args in (("a", 400, 0.005), ("b", 400, 0.2), ("c", 9, 0))
]


def compute_expected_chain_members(rows, rule):
    """Return ``(trans_id, flagged)`` for each chain member, computed by brute force."""
    members, chain_ends = set(), set()
    for start, first_row in enumerate(rows):
        chain, longest_chain = [], []
        for row in rows[start:]:
            if chain and (row[4] >= chain[-1][4] or row[1] - first_row[1] > rule.span):
                break
            chain.append(row)
            has_min_rejects = (
                sum(member[5] == "REJECT" for member in chain) >= rule.min_rejects
            )
            if (
                row[5] == "SUCCESS"
                and len(chain) >= rule.min_length
                and has_min_rejects
            ):
                longest_chain = list(chain)
        members.update(longest_chain)
        chain_ends.update(longest_chain[-1:])
    return [(row[0], row[5] == "REJECT" or row in chain_ends) for row in members]


class TestSlicedHotCards:
    @pytest.fixture(scope="class")
    @classmethod
    def activity(cls, spark, as_if_huge):
        transactions_df = create_df(
            spark, INPUT_TABLES["fact_transactions"].schema, sum(ATTEMPTS_BY_CARD, [])
        )
        activity = Activity(transactions_df)
        assert (
            activity.hot_cards.sliced(activity.rows).select("slice").distinct().count()
            > 100
        )
        return activity

    @pytest.mark.parametrize(
        "rule",
        [
            ChainRule(),
            ChainRule(timedelta(hours=5), 40, 25),
            ChainRule(timedelta(0), 1, 0),
        ],
        ids=["usual", "long", "instant"],
    )
    def test_chain_members_match_reference(self, activity, rule):
        expected = [
            member
            for rows in ATTEMPTS_BY_CARD
            for member in compute_expected_chain_members(rows, rule)
        ]
        assert expected
        assert_same_rows(
            find_chain_members(activity, rule).select("trans_id", "flagged"), expected
        )

    def test_moving_totals_include_window_bounds_and_ties(self, activity):
        preceding = timedelta(minutes=30)
        following = timedelta(minutes=2)
        expected = [
            (
                row[0],
                sum(
                    other[4]
                    for other in rows
                    if -preceding <= other[1] - row[1] <= following
                ),
            )
            for rows in ATTEMPTS_BY_CARD
            for row in rows
        ]
        total_specs = {
            "nearby": MovingTotal("amt", micros(preceding), micros(following))
        }
        result_df = with_moving_totals(
            activity.timeline, activity.hot_cards, total_specs
        )
        assert_same_rows(result_df.select("trans_id", "nearby"), expected)
