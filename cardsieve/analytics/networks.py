"""Graph analytics on shared client identifiers and card-terminal interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.sql import exprs
from cardsieve.operators import graphs
from cardsieve.operators.activity import Activity
from cardsieve.operators.skew import RepeatedJoin, skew_join
from cardsieve.rules.directory import ReferenceData
from cardsieve.session import materialize

# Placeholder entered for clients without a phone number.
FILLER_PHONE = "+7 000 000 00 00"

# Limits how many risk propagation passes must be recomputed after an executor is lost.
PASSES_PER_CHECKPOINT = 3


def get_identity_tokens(directory: ReferenceData) -> DataFrame:
    """Return each client's current and past passports and phones as ``(node, token)`` rows."""
    return directory.clients.selectExpr(
        "client_id AS node",
        f"""explode(array('passport ' || nullif(passport, ''),
                          'phone ' || nullif(nullif(phone, ''), '{FILLER_PHONE}'))) AS token""",
    ).where("token IS NOT NULL")


def build_identity_clusters(directory: ReferenceData) -> DataFrame:
    """Cluster clients linked by shared passports or phones, labeled by the minimum client ID."""
    memberships_df = graphs.find_shared_memberships(get_identity_tokens(directory))
    components_df = materialize(graphs.connected_components(memberships_df))
    clusters_df = components_df.groupBy("component").agg(
        *exprs("min(node) AS head", "count(*) AS members")
    )
    linked_clients_df = skew_join(
        components_df, clusters_df, ["component"]
    ).withColumnRenamed("node", "client_id")
    return (
        directory.clients.select("client_id")
        .distinct()
        .join(linked_clients_df, "client_id", "left")
        .selectExpr(
            "client_id",
            "coalesce(head, client_id) AS cluster_id",
            "coalesce(members, 1) AS cluster_size",
        )
    )


def compute_blacklist_distance(
    directory: ReferenceData, passports_df: DataFrame
) -> DataFrame:
    """Compute the hop count to the nearest client who has ever held a blacklisted passport.

    Each hop is a shared passport or phone number.
    """
    blacklist_df = passports_df.select("passport").distinct()
    sources_df = skew_join(directory.clients, blacklist_df, ["passport"], "left_semi")
    distances_df = graphs.find_nearest_sources(
        get_identity_tokens(directory), sources_df.selectExpr("client_id AS node")
    )
    return distances_df.selectExpr(
        "node AS client_id", "hops", "source AS nearest_client_id"
    )


def propagate_terminal_risk(
    activity: Activity, risky_cards_df: DataFrame, passes: int = 10
) -> DataFrame:
    """Propagate risk scores from ``risky_cards_df`` through the bipartite card-terminal graph.

    In each pass, a terminal's risk is the mean risk of its cards. A card's risk is then the average
    of its seed score (1 if risky, otherwise 0) and the mean risk of its terminals.
    """
    edges_df = _edges(activity.rows).distinct()
    edges_df = skew_join(
        edges_df, risky_cards_df.selectExpr("card", "1D AS seed"), ["card"], "left"
    )
    edges_df = materialize(edges_df.fillna({"seed": 0.0}))

    def aggregate_terminal_risk(df: DataFrame, risk_col: str) -> DataFrame:
        agg_exprs = exprs("count(*) AS card_count", f"avg({risk_col}) AS risk")
        return df.groupBy("terminal").agg(*agg_exprs)

    # Every pass recomputes all card and terminal scores, so neither table is broadcast.
    terminal_risk_df = aggregate_terminal_risk(edges_df, "seed")
    with (
        RepeatedJoin(edges_df, "terminal", spread_by="card") as terminal_join,
        RepeatedJoin(edges_df, "card", spread_by="terminal") as card_join,
    ):
        for remaining_passes in reversed(range(passes - 1)):
            card_risk_df = (
                terminal_join.to_shuffled(terminal_risk_df)
                .groupBy("card")
                .agg(expr("(max(seed) + avg(risk)) / 2 AS card_risk"))
            )
            terminal_risk_df = aggregate_terminal_risk(
                card_join.to_shuffled(card_risk_df), "card_risk"
            )
            if remaining_passes % PASSES_PER_CHECKPOINT == 0:
                terminal_risk_df = materialize(terminal_risk_df)
    return terminal_risk_df


def reject_core(activity: Activity, min_degree: int = 3) -> DataFrame:
    """Return the k-core (k = ``min_degree``) of the card-terminal graph of rejected transactions."""
    core_df = graphs.compute_k_core_degrees(
        _edges(activity.rows.where("rejected")), min_degree
    )
    return core_df.selectExpr(
        "side AS node_type", "node AS node_id", "degree AS core_degree"
    )


def _edges(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.select("card", "terminal").dropna()
