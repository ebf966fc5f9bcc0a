"""Stress tests for graph operators: long paths, hubs and multi-round k-core pruning."""

import re

from cardsieve.analytics import networks
from cardsieve.operators import graphs
from cardsieve.operators.activity import Activity
from cardsieve.operators.skew import Lookup, RepeatedJoin
from cardsieve.session import materialize
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    get_final_plan,
    create_df,
    make_transaction,
    scratch_steps,
    session_settings,
)


def test_long_path_and_hub_each_form_one_component(spark):
    path = [(f"p{n:04d}", f"p{n + 1:04d}") for n in range(600)]
    hub = [(f"h{n}", "h") for n in range(600)]
    edges_df = create_df(spark, "node string, other string", path + hub + hub)
    labels = graphs.connected_components(edges_df).collect()
    assert len(labels) == 2 * 601
    assert len({row.component for row in labels}) == 2
    assert all(row.node[0] == row.component[0] for row in labels)


def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark):
    groups = ["ab", "bc", "cd", "dz", "cef", "ef", "ab", "mn", "s", "uv", "vw", "wu"]
    memberships = [(node, group) for group in groups for node in group]
    nearest_df = graphs.find_nearest_sources(
        create_df(spark, "node string, token string", memberships),
        create_df(spark, "node string", zip("zasa")),
    )
    expected = "a0a z0z s0s b1a d1z c2a e3a f3a".split()
    assert_same_rows(
        nearest_df, [(node, int(hops), source) for node, hops, source in expected]
    )


def test_long_chain_ending_in_hub_converges_in_few_iterations(spark):
    chain = [(f"p{n + offset}", f"link {n}") for n in range(500) for offset in (0, 1)]
    hub = [(f"h{n}", "hub") for n in range(3000)]
    memberships_df = create_df(
        spark, "node string, token string", [*chain, ("p500", "hub"), *hub]
    )
    with scratch_steps(spark) as scratch_paths:
        nearest_df = graphs.find_nearest_sources(
            memberships_df, create_df(spark, "node string", [("p0",)])
        )
    expected = [(f"p{n}", n, "p0") for n in range(501)] + [
        (node, 501, "p0") for node, _ in hub
    ]
    assert_same_rows(nearest_df, expected)
    assert len(scratch_paths) <= 16


def test_k_core_prunes_iteratively_and_materializes_edges_once(spark):
    cycle = [(card, terminal) for card in "12" for terminal in "12"]
    tail = [("2", "3"), ("3", "3"), ("3", "4"), ("3", "4"), ("5", "5")]
    with scratch_steps(spark) as scratch_paths:
        core_df = graphs.compute_k_core_degrees(
            create_df(spark, "card string, terminal string", cycle + tail), 2
        )
    assert_same_rows(
        core_df, [(side, node, 2) for side in ("card", "terminal") for node in "12"]
    )
    assert (
        sum("card" in spark.read.parquet(str(path)).columns for path in scratch_paths)
        == 1
    )


def test_risk_propagation_does_not_broadcast_risk_table(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        if "risk" in df.columns:
            plans.append(get_final_plan(df, whole=True))
        return materialize(df)

    monkeypatch.setattr(networks, "materialize", materialize_spy)
    transactions = [
        make_transaction(card + terminal, "03-01 10:00", card, terminal=terminal)
        for card, terminal in ("KA", "LA", "LB")
    ]
    activity = Activity(
        create_df(spark, INPUT_TABLES["fact_transactions"].schema, transactions)
    )
    risks_df = networks.propagate_terminal_risk(
        activity, create_df(spark, "card string", [("K",)]), passes=2
    )
    assert_same_rows(risks_df, [("A", 2, 0.4375), ("B", 1, 0.125)])
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_broadcast_limit_is_cumulative_across_repeated_joins(spark):
    edges_df = spark.range(30).selectExpr("id % 5 AS card", "id AS terminal")
    card_lookup = Lookup(spark.range(5).selectExpr("id AS card"), ["card"], size=80)
    with (
        session_settings(spark, {"spark.cardsieve.broadcastBytes": "200"}),
        RepeatedJoin(edges_df, "card", spread_by="terminal") as card_join,
    ):
        joined_dfs = [card_join.to(card_lookup) for _ in range(3)]
        plans = [get_final_plan(df, whole=True) for df in joined_dfs]
        assert ["Broadcast" in plan for plan in plans] == [True, True, False]
        for df in joined_dfs:
            assert_same_rows(df, edges_df)


class TestNothingBroadcast:
    def test_repeated_join_shuffles_lookups_but_not_edges(self, spark, as_if_huge):
        edges_df = spark.range(3000).selectExpr(
            "IF(id % 3 = 0, 0, id % 500) card", "id terminal"
        )
        risk_lookup = Lookup.of(
            spark.range(500).selectExpr("id AS card", "id / 500 AS risk"), "card"
        )
        with RepeatedJoin(
            materialize(edges_df), "card", spread_by="terminal"
        ) as card_join:
            for _ in range(2):
                joined_df = card_join.to(risk_lookup)
                plan = get_final_plan(joined_df, whole=True)
                assert "InMemoryTableScan" in plan and joined_df.count() == 3000
                shuffle_keys = re.findall(
                    r"hashpartitioning\(([a-z_]+).*ENSURE_REQUIREMENTS", plan
                )
                assert set(shuffle_keys) == {"right_card"}
