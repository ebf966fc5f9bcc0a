"""Tests for weighted shard assignment and minimal data movement on rebalancing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from cardsieve.llm import queries
from cardsieve.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_topology,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import documents, make_edge_case_rows, read_texts
from tests.support import assert_same_rows, session_settings

NUM_KEYS = 40_000


def count_shard_assignments(spark, *trees):
    shard_cols = (
        shard_for_key(col("id"), tree).alias(f"tree_{n}")
        for n, tree in enumerate(trees)
    )
    return Counter(map(tuple, spark.range(NUM_KEYS).select(*shard_cols).collect()))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_is_proportional_to_shard_weights(spark):
    tree = [
        shard._replace(weight=shard.number % 5) for shard in build_uniform_topology(11)
    ]
    counts = count_shard_assignments(spark, tree)
    total_weight = sum(shard.weight for shard in tree)
    fractions = [counts[(shard.number,)] / NUM_KEYS for shard in tree]
    assert fractions == pytest.approx(
        [shard.weight / total_weight for shard in tree], rel=0.08
    )


def test_increasing_shard_weight_moves_rows_only_into_subtrees_containing_it(spark):
    before = build_uniform_topology(16)
    after = [
        shard._replace(weight=3) if shard.number == 5 else shard for shard in before
    ]
    moves = [
        pair
        for pair in count_shard_assignments(spark, before, after)
        if pair[0] != pair[1]
    ]
    assert moves
    for old_shard, new_shard in moves:
        # Each region has eight shards and each rack has four.
        subtree_size = next(
            size for size in (8, 4, 1) if old_shard // size != new_shard // size
        )
        assert new_shard // subtree_size == 5 // subtree_size


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    rows = (
        [(n, f"text {n}") for n in range(300)]
        + [(7, "hot")] * 150
        + make_edge_case_rows()
    )
    docs_df = documents(spark, rows)
    tree = build_uniform_topology(3)
    assigned_df = assign_shards(docs_df.withColumn("slot", lit("old")), tree)
    assert assigned_df.columns == [*docs_df.columns, "shard", "slot"]
    assert_contiguous_slots(assigned_df.collect())
    assert_same_rows(assigned_df.drop("shard", "slot"), docs_df)
    with session_settings(spark, {"spark.cardsieve.minPieceRows": "8"}):
        write_shards(documents(spark, rows[::-1]), tree, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        *(
            df.select("doc_id", "text", "shard", "slot")
            for df in (written_df, assigned_df)
        )
    )


def test_adding_a_shard_moves_rows_only_to_the_new_shard(spark, data_root):
    rows = queries.shard_assignment(spark, str(data_root / "sf0.01")).collect()
    encoded = [
        (doc_id, text.encode()) for doc_id, text in read_texts(data_root / "sf0.01")
    ]
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw), "key") for doc_id, raw in encoded
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16))
    destinations = [row.grown_shard for row in rows if row.grown_shard != row.shard]
    assert set(destinations) == {16} and len(destinations) == pytest.approx(
        len(rows) / 17, rel=0.4
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "b", 0)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_topologies(spark, tree):
    with pytest.raises(ValueError, match="a tree needs"):
        shard_for_key(lit(1), tree)
