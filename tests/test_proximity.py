"""Tests comparing cross-city visit matching with a brute-force all-pairs reference."""

import random
from datetime import timedelta

import pytest

from cardsieve.functions.times import micros
from cardsieve.operators.proximity import (
    Visits,
    find_cross_city_visits,
    find_nearest_matches,
)
from tests.support import assert_same_rows, create_df

TIME_LIMITS = [timedelta(seconds=20), timedelta(minutes=3)]


def generate_random_visits():
    """Yield visits on a coarse time grid around the epoch, so ties and boundary cases are common."""
    rng = random.Random(11)
    for passport, cities in {
        "restless": "abc",
        "settled": "a" * 30 + "bc",
        "at home": "a",
    }.items():
        for n in range(500):
            event_micros = rng.randint(-1500, 1500) * 10**7 + rng.choice([0, 0, 0, 1])
            yield str(n), passport, rng.choice(cities), event_micros


ROWS = list(generate_random_visits())


def find_expected_matches(visit, max_gap):
    _, passport, city, event_micros = visit
    return sorted(
        (abs(other[3] - event_micros), other[0], other[2], other[3])
        for other in ROWS
        if other[1] == passport
        and other[2] != city
        and abs(other[3] - event_micros) <= micros(max_gap)
    )


@pytest.fixture(params=["ordinary", "hot"])
def visits(request, spark):
    df = create_df(
        spark, "trans_id string, passport string, city string, micros long", ROWS
    )
    return Visits(df) if request.param == "ordinary" else Visits(df.limit(0), hot=df)


def test_filtering_by_gap_matches_reference_for_each_time_limit(visits):
    actual_rows = find_cross_city_visits(visits, *TIME_LIMITS).collect()
    for max_gap in TIME_LIMITS:
        matched_rows = [row[:4] for row in actual_rows if row.gap <= micros(max_gap)]
        assert_same_rows(
            matched_rows,
            [visit for visit in ROWS if find_expected_matches(visit, max_gap)],
        )


def test_returns_match_count_and_nearest_match(visits):
    actual_df = find_nearest_matches(visits, TIME_LIMITS[1])
    expected = [
        (*visit[:2], len(matches), matches[0][1:])
        for visit in ROWS
        if (matches := find_expected_matches(visit, TIME_LIMITS[1]))
    ]
    assert_same_rows(
        actual_df.select("trans_id", "passport", "partner_count", "partner"), expected
    )
