"""Graph algorithms on edge tables. Each iteration is materialized to shared storage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cardsieve.functions.sql import exprs
from cardsieve.operators.skew import Lookup, RepeatedJoin, row_bytes_sql, skew_join
from cardsieve.session import (
    materialize,
    materialize_and_count,
    materialize_and_sum,
    union_all,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(node, other)`` edges with a representative of its ``component``.

    Each iteration merges every node into the node with the smallest hash within two hops and
    contracts the graph. Hashes change between iterations, so even a sequentially numbered path
    shrinks by a constant factor and the number of iterations is logarithmic.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    graph = materialize(symmetric_edges.distinct())
    remaining_edges = True
    contractions = []
    while remaining_edges:
        rank = "struct(xxhash64({0}, {1}) AS draw, {0} AS node)"
        node_rank, neighbour_rank = (
            rank.format(col, len(contractions)) for col in ("node", "other")
        )
        one_hop_min = graph.groupBy(expr("node AS other")).agg(
            expr(f"min(least({node_rank}, {neighbour_rank})) AS best")
        )
        contraction = materialize(
            skew_join(graph, one_hop_min, ["other"])
            .groupBy("node")
            .agg(expr("min(best).node AS component"))
        )
        contractions.append(contraction)
        for _ in ("node", "other"):
            graph = skew_join(graph, contraction, ["node"]).selectExpr(
                "other AS node", "component AS other"
            )
        graph, remaining_edges = materialize_and_count(
            graph.where("node <> other").distinct()
        )

    def propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
        label_mapping = later.selectExpr(
            "node AS component", "component AS merged_into"
        )
        return skew_join(earlier, label_mapping, ["component"], "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )

    return reduce(propagate_labels, reversed(contractions))


def find_shared_memberships(memberships: DataFrame) -> DataFrame:
    """Return the distinct ``(node, token)`` rows whose token is shared by multiple nodes.

    ``other`` is the token's smallest node. The ``(node, other)`` edges give the same connectivity
    as all pairs within each token, using only one row per member.
    """
    shared_tokens = (
        memberships.groupBy("token")
        .agg(*exprs("min(node) AS other", "max(node) AS last_node"))
        .where("other <> last_node")
        .drop("last_node")
    )
    return skew_join(memberships, shared_tokens, ["token"]).distinct()


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Nodes that share a token are one hop apart; ties go to the smallest source. The search runs on
    the bipartite node-token graph after contracting non-branching paths into weighted edges. In
    each iteration, only vertices that just improved propagate distances to their neighbours.
    """
    source_vertices = sources.selectExpr(
        "'n' || node AS vertex", "0L AS distance", "node AS source", "true AS improved"
    )
    distances, frontier = _materialize_and_measure(
        source_vertices.distinct(), "improved"
    )
    edges = find_shared_memberships(memberships).selectExpr(
        "stack(2, 'n' || node, 't' || token, 't' || token, 'n' || node) AS (tail, head)"
    )
    paths = _contract_chains(materialize(edges), junctions=distances.select("vertex"))
    with RepeatedJoin(
        paths.select("tail", "vertex", "length"), "vertex", "tail"
    ) as path_join:
        while frontier.size:
            candidates = path_join.to(frontier).selectExpr(
                "tail AS vertex", "distance + length AS distance", "source", "improved"
            )
            # Existing entries win ties, so only a strictly better candidate counts as improved.
            closest = (
                candidates.unionByName(distances.withColumn("improved", lit(False)))
                .groupBy("vertex")
                .agg(expr("min(struct(distance, source, improved)) AS closest"))
            )
            distances, frontier = _materialize_and_measure(
                closest.select("vertex", "closest.*"), "improved"
            )
    return distances.where("startswith(vertex, 'n')").selectExpr(
        "substr(vertex, 2) AS node", "int(distance DIV 2) AS hops", "source"
    )


def _contract_chains(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """Find the end ``vertex`` and ``length`` of the chain starting at each ``(tail, head)`` edge.

    A chain passes through degree-2 vertices that are not in ``junctions``. Pointer jumping doubles
    the unfinished paths in each iteration. If an iteration finishes none, the rest are cycles.
    """
    interior_vertices = (
        edges.groupBy(expr("tail AS vertex"))
        .agg(*exprs("count(*) AS degree", "min(head) AS one", "max(head) AS other"))
        .where("degree = 2")
        .join(junctions, "vertex", "left_anti")
    )
    initial_paths = skew_join(
        edges.selectExpr("*", "head AS vertex"), interior_vertices, ["vertex"], "left"
    )
    initial_paths = initial_paths.selectExpr(
        "tail", "head", "vertex", "IF(one = tail, other, one) AS onward", "1L AS length"
    )
    is_unfinished = "int(onward IS NOT NULL)"
    (paths, unfinished_count), previous_count = (
        materialize_and_sum(initial_paths, is_unfinished),
        0,
    )
    while unfinished_count not in (0, previous_count):
        successors = paths.selectExpr(
            "tail AS vertex",
            "head AS onward",
            "struct(vertex, onward, length) AS sequel",
        )
        doubled = skew_join(paths, successors, ["vertex", "onward"]).selectExpr(
            "tail",
            "head",
            "sequel.vertex",
            "sequel.onward",
            "length + sequel.length AS length",
        )
        extended = paths.where("onward IS NULL").unionByName(doubled)
        previous_count = unfinished_count
        paths, unfinished_count = materialize_and_sum(extended, is_unfinished)
    return paths.where("onward IS NULL")


def compute_k_core_degrees(edges: DataFrame, min_degree: int) -> DataFrame:
    """Compute the k-core by repeatedly removing nodes with fewer than ``min_degree`` distinct edges.

    ``edges`` has two columns, one for each side of a bipartite graph. The result has ``side`` (the
    name of the node's column), ``node`` and its ``degree`` within the core. Edges are never
    rewritten: each iteration decrements the degrees of the removed nodes' neighbours.
    """
    edges, (left, right) = materialize(edges.distinct()), edges.columns
    degree_deltas = edges.selectExpr(
        f"stack(2, '{left}', {left}, '{right}', {right}) AS (side, vertex)",
        "1L AS degree",
    )

    def get_decrements(
        edge_join: RepeatedJoin, pruned: Lookup, side: str, other_side: str
    ) -> DataFrame:
        removed_nodes = pruned.rows.where(f"side = '{side}'").selectExpr(
            f"vertex AS {side}"
        )
        removed_edges = edge_join.to(Lookup(removed_nodes, [side], pruned.size))
        return removed_edges.selectExpr(
            f"'{other_side}' AS side", f"{other_side} AS vertex", "-1L AS degree"
        )

    with RepeatedJoin(edges, left, right) as left_join, RepeatedJoin(
        edges, right, left
    ) as right_join:
        while True:
            # Previously removed nodes have a negative sum; degree-0 nodes have no edges to remove.
            summed = degree_deltas.groupBy("side", "vertex").agg(
                expr("sum(degree) AS degree")
            )
            degrees, pruned = _materialize_and_measure(
                summed.where("degree > 0"), f"degree < {min_degree}"
            )
            if not pruned.size:
                return degrees.withColumnRenamed("vertex", "node")
            decrements = get_decrements(left_join, pruned, left, right), get_decrements(
                right_join, pruned, right, left
            )
            degree_deltas = union_all(
                [degrees.where(f"degree >= {min_degree}"), *decrements]
            )


def _materialize_and_measure(
    vertices: DataFrame, condition: str
) -> tuple[DataFrame, Lookup]:
    """Materialize the rows and, in the same pass, size those matching the SQL ``condition``."""
    materialized, size_bytes = materialize_and_sum(
        vertices, f"IF({condition}, {row_bytes_sql(vertices)}, 0)"
    )
    return materialized, Lookup(materialized.where(condition), ["vertex"], size_bytes)
