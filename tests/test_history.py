"""Tests comparing SCD Type 2 merges with a row-by-row reference implementation."""

import random
from datetime import date

import pytest

from cardsieve.operators.history import apply_daily_snapshots, merge_scd2
from tests.support import DAWN, OPEN, assert_same_rows, create_df, version

SNAPSHOT_SCHEMA = "id string, a string, b string"
HISTORY_SCHEMA = (
    f"{SNAPSHOT_SCHEMA}, effective_from date, effective_to date, deleted_flg boolean"
)
DATES = [date(2024, 3, n) for n in range(1, 8)]


def apply_reference_scd2(history, snapshot, day, null_safe):
    def has_changed(old, new):
        return any(
            x != y and (null_safe or None not in (x, y))
            for x, y in zip(old[1:3], new[1:])
        )

    def should_close(old):
        return (
            old[0]
            and not old[5]
            and any(new[0] == old[0] and has_changed(old, new) for new in snapshot)
        )

    history = [(*old[:4], day, True) if should_close(old) else old for old in history]
    open_keys = {old[0] for old in history if not old[5]} - {None}
    return history + [
        (*new, day, OPEN, False) for new in snapshot if new[0] not in open_keys
    ]


@pytest.mark.parametrize("null_safe", [False, True])
def test_single_pass_matches_applying_snapshots_sequentially(spark, null_safe):
    rng = random.Random(5)

    def generate_snapshot():
        return [
            (
                key,
                rng.choice(["x", "x", "y", None]),
                rng.choice(["x", "x", "x", "y", None]),
            )
            for key in [None, *map(str, range(200))]
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
        ]

    initial_history = [
        version(*row, end=rng.choice([OPEN, OPEN, DATES[0]]))
        for row in generate_snapshot()
    ]
    snapshots = {day: generate_snapshot() for day in DATES} | {DATES[3]: []}
    history, expected = initial_history, {}
    for day, rows in snapshots.items():
        history = expected[day] = apply_reference_scd2(history, rows, day, null_safe)

    snapshot_rows = [(*row, day) for day, rows in snapshots.items() for row in rows]
    snapshots_df = create_df(
        spark, f"{SNAPSHOT_SCHEMA}, business_date date", snapshot_rows
    )
    actual_df = apply_daily_snapshots(
        create_df(spark, HISTORY_SCHEMA, initial_history),
        snapshots_df,
        DATES,
        "id",
        null_safe,
    )
    actual_rows = actual_df.collect()
    for day in DATES:
        visible_rows = [
            row
            for *row, write_date in actual_rows
            if write_date == day or write_date < day and row[-1]
        ]
        assert_same_rows(visible_rows, expected[day])


@pytest.mark.parametrize("null_safe", [False, True])
def test_merge_scd2_applies_extract_to_history(spark, null_safe):
    today = DATES[0]
    history = [
        version(key, "x", "x")
        for key in ("same", "changed", "undated", "emptied", "gone")
    ]
    source_rows = [
        ("same", "x", "x", today),
        ("changed", "y", None, today),
        ("undated", "y", "x", None),
        ("emptied", None, "x", today),
        ("new", "x", "x", None),
    ]
    null_update_versions = [
        (*version("emptied", "x", "x", end=today), "closed"),
        (*version("emptied", None, "x", start=today), "opened"),
    ]
    expected = [
        (*version("same", "x", "x"), "none"),
        (*version("changed", "x", "x", end=today), "closed"),
        (*version("changed", "y", None, start=today), "opened"),
        (*version("undated", "x", "x"), "undated"),
        (*version("gone", "x", "x"), "none"),
        (*version("new", "x", "x", start=DAWN), "opened"),
        *(
            null_update_versions
            if null_safe
            else [(*version("emptied", "x", "x"), "none")]
        ),
    ]
    extract_df = create_df(spark, f"{SNAPSHOT_SCHEMA}, changed_on date", source_rows)
    merged_df = merge_scd2(
        create_df(spark, HISTORY_SCHEMA, history), extract_df, "id", null_safe
    )
    assert_same_rows(merged_df, expected)
