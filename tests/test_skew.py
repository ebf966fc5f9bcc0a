"""Tests for distributing hot keys across tasks and broadcasting based on measured table size."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from cardsieve.operators.activity import Activity
from cardsieve.operators.skew import UNCUT, HotKeys, Lookup, skew_join
from tests.support import to_multiset, get_final_plan, session_settings

ROWS = 60_000


@pytest.fixture(scope="module", autouse=True)
def small_pieces(spark):
    with session_settings(spark, {"spark.cardsieve.minPieceRows": "100"}):
        yield


@pytest.fixture(scope="module")
def facts(spark):
    """Return skewed facts with a single timestamp, where a third of the rows share one card."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "string(id) AS trans_id",
        "IF(id % 3 = 0, 'hot', string(id % 5000)) AS card",
        "7L AS micros",
    )


@pytest.fixture(scope="module")
def hot(facts):
    return HotKeys(facts, ["card"], ["micros", "trans_id"])


@pytest.fixture(scope="module")
def lookup(facts):
    return Lookup.of(
        facts.selectExpr("card", "upper(card) AS owner").distinct(), "card"
    )


def test_hot_key_is_split_into_small_ordered_slices(facts, hot):
    sliced_df = hot.sliced(facts)
    assert sliced_df.where(f"(card = 'hot') = (slice = {UNCUT})").isEmpty()
    agg_exprs = [count("*").alias("size"), F.min("trans_id"), F.max("trans_id")]
    slice_stats = sorted(
        sliced_df.where("card = 'hot'").groupBy("slice").agg(*agg_exprs).collect()
    )
    assert sum(row.size for row in slice_stats) == ROWS // 3
    assert max(row.size for row in slice_stats) < ROWS // 20
    bounds = [bound for row in slice_stats for bound in row[2:]]
    assert bounds == sorted(bounds)


def test_uniform_distribution_has_no_hot_keys(facts):
    assert not HotKeys(facts.where("card <> 'hot'"), ["card"]).exist()


def test_detects_hot_owner_with_many_low_volume_cards(facts, lookup):
    shared_owner_lookup = lookup.narrowed(
        lookup.rows.selectExpr("card", "IF(card < '3', 'one', card) AS owner")
    )
    columns = (
        "trans_id",
        "card AS card_num",
        "localtimestamp() AS trans_date",
        "'' AS oper_result",
    )
    activity = Activity(facts.where("card <> 'hot'").selectExpr(*columns))
    hot_owners = activity.hot_holders(shared_owner_lookup, "owner")
    assert set(
        to_multiset(shared_owner_lookup.rows.where(hot_owners.is_hot()).select("owner"))
    ) == {("one",)}


def test_oversized_lookup_uses_salted_join_with_same_result(spark, facts, hot, lookup):
    broadcast_df = lookup.attach(facts, hot)
    assert "BroadcastHashJoin" in get_final_plan(broadcast_df)
    no_broadcast_conf = {
        "spark.cardsieve.broadcastBytes": str(lookup.size - 1),
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, no_broadcast_conf):
        salted_df = lookup.attach(facts, hot)
        assert "Broadcast" not in get_final_plan(salted_df)
        assert to_multiset(salted_df) == to_multiset(broadcast_df)
        assert (
            max(to_multiset(salted_df.select(spark_partition_id())).values())
            < ROWS // 4
        )


def test_aqe_splits_skewed_join_with_aggregate_on_join_key(spark, facts):
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, low_threshold_conf):
        joined_df = skew_join(facts, facts.groupBy("card").count(), ["card"])
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("card").agg(F.max("trans_id"))
        )
