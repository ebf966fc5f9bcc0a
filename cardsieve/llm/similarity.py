"""Near-duplicate clustering: connected components of the similarity edges found by MinHash LSH.

A single LSH bucket may hold a third of the corpus, so its pairs are never fully enumerated:

1. Texts with identical shingle sets are deduplicated into one node.
2. Each node is assigned to its most similar bucket leader, by the b-bit estimate, and compared
   with it. This resolves groups of near-duplicates in linear time.
3. Buckets that still contain multiple clusters are split into block pairs that cover all node
   pairs except those within the largest cluster. Members with an estimated match in another
   cluster are then compared.

Comparisons are exact and run on groups of bounded size. Each returns only a spanning forest.
A node's ``label`` is its current cluster id; an unlabelled node uses its own id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from cardsieve.functions.sql import exprs
from cardsieve.llm.corpus import (
    CHUNK_BYTES,
    Columns,
    attach,
    map_batches,
    materialize_lookup,
    apply_text_udf,
    repartition_by_key,
)
from cardsieve.llm.minhash import SKETCH_SCHEMA, MinHash
from cardsieve.llm.words import counts_to_offsets, split_by_weight
from cardsieve.operators.graphs import connected_components
from cardsieve.operators.skew import skew_join
from cardsieve.session import (
    materialize,
    materialize_and_count,
    materialize_and_sum,
    union_all,
)

# Target texts per block. Blocks hold fewer when texts exceed LONG_TEXT_THRESHOLD shingles.
BLOCK_TEXTS = 512
LONG_TEXT_THRESHOLD = 512


class SimilarityClusters(NamedTuple):
    """The result of :func:`cluster_similar_texts`. Both DataFrames are materialized.

    ``units`` has one row per input row: all input columns except the text, plus ``n_words``,
    ``n_shingles`` and a unique ``node``. ``linked`` has the rows in multi-member clusters:
    ``node``, the key columns, ``n_words`` and ``first``, the cluster's minimum key as a struct.
    """

    units: DataFrame
    linked: DataFrame


def cluster_similar_texts(
    units: DataFrame,
    key_columns: Sequence[str],
    minhash: MinHash,
    min_words: int = 1,
    block_texts: int = BLOCK_TEXTS,
) -> SimilarityClusters:
    """Cluster ``units`` by ``text`` similarity. ``key_columns`` must determine the text.

    Texts with fewer than ``min_words`` words are never linked. ``units`` is read twice: once to
    sketch all texts and once to fetch those that share a bucket. ``block_texts`` only affects
    task size.
    """
    passthrough_columns = [name for name in units.columns if name != "text"]
    is_eligible = col("n_words") >= max(min_words, 1)
    sketches = materialize(
        units.select(
            *passthrough_columns,
            apply_text_udf(minhash.sketch, SKETCH_SCHEMA).alias("sketch"),
        )
        .selectExpr(
            *passthrough_columns, "sketch.*", "monotonically_increasing_id() AS node"
        )
        .withColumn("bands", when(is_eligible, col("bands")))
    )
    eligible = sketches.where(is_eligible)
    duplicates = materialize_lookup(_label_identical_sets(eligible), ["node"])
    redundant_nodes = duplicates.narrowed(
        duplicates.rows.where("node <> label").select("node")
    )
    members = materialize(
        _find_shared_buckets(attach(eligible, redundant_nodes, "left_anti"))
    )

    colliding = sketches.join(members.select("node").distinct(), "node", "left_semi")
    texts = attach(
        units, materialize_lookup(colliding.select(*key_columns, "node"), key_columns)
    ).select("node", "text")
    load_sql = (
        f"greatest(n_shingles / {LONG_TEXT_THRESHOLD}, 1) / {block_texts} AS load"
    )
    candidates = materialize(
        texts.dropDuplicates(["node"]).join(
            eligible.selectExpr("node", "signature", "bands", load_sql), "node"
        )
    )

    leader_groups = _group_by_leader(members, candidates, minhash)
    labels = _resolve_roots(_verify_links(leader_groups, candidates, minhash))
    block_candidates = _filter_block_candidates(
        _build_block_pairs(members, labels, candidates), candidates, minhash
    )
    labels = _merged(labels, _verify_links(block_candidates, candidates, minhash))

    roots = labels.selectExpr("label AS node", "label")
    labels = union_all(
        [labels, roots, _remap_labels(duplicates.rows, labels).drop("moved")]
    ).distinct()
    linked = _with_first_member(
        sketches.select("node", *key_columns, "n_words").join(labels, "node"),
        key_columns,
    )
    return SimilarityClusters(
        sketches.select(*passthrough_columns, "n_words", "n_shingles", "node"),
        materialize(linked),
    )


def _label_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return nodes with duplicate shingle sets, labelled with the minimum node id for each set."""
    dedup_key = ["digest", "checksum"]
    duplicates = (
        sketches.groupBy(*dedup_key)
        .agg(*exprs("min(node) AS label", "count(*) AS n_copies"))
        .where("n_copies > 1")
    )
    return skew_join(sketches, duplicates, dedup_key).select("node", "label")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, node)`` rows for multi-node buckets, with the minimum node as leader."""
    entries = sketches.selectExpr("node", "explode(bands) AS bucket")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(*exprs("min(node) AS leader", "count(*) AS n_members"))
        .where("n_members > 1")
    )
    return skew_join(entries, shared_buckets, ["bucket"])


def _group_by_leader(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Group nodes into blocks by their most similar leader, adding the leader to each block."""
    leader_pairs = members.where("node <> leader").select("node", "leader").distinct()
    leaders = candidates.selectExpr("node AS leader", "signature AS leader_signature")
    with_signatures = leader_pairs.join(
        candidates.select("node", "signature", "load"), "node"
    )
    assignments = (
        skew_join(with_signatures, leaders, ["leader"])
        .withColumn("estimate", expr(minhash.estimate("signature", "leader_signature")))
        .where(col("estimate") >= minhash.least_estimate())
        .groupBy("node", "load")
        .agg(expr("max_by(leader, struct(estimate, -leader)) AS leader"))
    )
    assignments = materialize(assignments)
    block_counts = assignments.groupBy("leader").agg(expr("ceil(sum(load)) AS blocks"))
    member_rows = skew_join(assignments, block_counts, ["leader"]).selectExpr(
        "leader", "pmod(xxhash64(node), blocks) AS block", "node"
    )
    leader_rows = block_counts.selectExpr(
        "leader", "explode(sequence(0, blocks - 1)) AS block", "leader AS node"
    )
    return member_rows.unionByName(leader_rows).selectExpr(
        "xxhash64(leader, block) AS group", "node", "node AS label"
    )


def _build_block_pairs(
    members: DataFrame, labels: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Split each multi-cluster bucket into blocks and assign a ``group`` to each block pair.

    Blocks with an index below ``minor`` hold the members outside the largest cluster and are paired
    with every block. Blocks of the largest cluster are not paired with each other.
    """
    labelled = (
        members.join(candidates.select("node", "load"), "node")
        .join(labels, "node", "left")
        .selectExpr("bucket", "node", "load", "coalesce(label, node) AS label")
    )
    mixed_buckets = (
        labelled.groupBy("bucket", "label")
        .agg(expr("sum(load) AS load"))
        .groupBy("bucket")
        .agg(
            *exprs(
                "count(*) AS n_classes",
                "max_by(label, struct(load, label)) AS largest",
                "ceil(max(load)) AS major",
                "ceil(sum(load) - max(load)) AS minor",
            )
        )
        .where("n_classes > 1")
    )
    # Fractional sums are order-dependent; materialize to keep block counts stable on task retries.
    block_pairs = skew_join(
        labelled, materialize(mixed_buckets), ["bucket"]
    ).selectExpr(
        "bucket",
        "node",
        "label",
        "IF(label = largest, minor + pmod(hash(node), major), pmod(hash(node), minor)) AS own",
        "explode(sequence(0, IF(label = largest, minor, minor + major) - 1)) AS met",
    )
    return block_pairs.withColumn(
        "group", expr("xxhash64(bucket, least(own, met), greatest(own, met))")
    )


def _filter_block_candidates(
    block_pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members that have an estimated match from another cluster in the paired block.

    A pair counts only in its first shared bucket, to avoid fetching its texts once per band.
    """
    with_signatures = materialize(block_pairs).join(
        candidates.select("node", "signature", "bands"), "node"
    )
    shared_bucket_cases = " ".join(
        f"WHEN a.bands[{band}] = b.bands[{band}] THEN a.bands[{band}]"
        for band in range(minhash.banding()[0])
    )
    join_condition = (
        "a.group = b.group AND a.met = b.own AND a.label <> b.label"
        f" AND {minhash.estimate('a.signature', 'b.signature')} >= {minhash.least_estimate()}D"
        f" AND CASE {shared_bucket_cases} END = a.bucket"
    )
    matched = with_signatures.alias("a").join(
        with_signatures.alias("b"), expr(join_condition), "left_semi"
    )
    return matched.select("group", "node", "label")


def _verify_links(
    groups: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare full shingle sets per ``group`` and link each label to its component's minimum."""

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in split_by_weight(batch["bytes"].to_numpy(), CHUNK_BYTES):
                members = batch["members"][chunk]
                labels, texts = members.flatten().flatten()
                offsets = counts_to_offsets(members.value_lengths().to_numpy())
                adjacency_matrices = minhash.similar(texts, offsets)
                roots = np.concatenate(
                    [
                        offset + _find_component_roots(matrix)
                        for offset, matrix in zip(offsets, adjacency_matrices)
                    ]
                )
                yield {"node": labels, "other": labels.take(roots)}

    texts = groups.join(candidates.select("node", "text"), "node")
    aggregations = exprs(
        "sort_array(collect_list(struct(label, text))) members",
        "sum(octet_length(text)) bytes",
    )
    grouped = repartition_by_key(texts, "group").groupBy("group").agg(*aggregations)
    return map_batches(grouped, compare_groups, "node long, other long").where(
        "node <> other"
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum vertex in each vertex's component of a small undirected graph."""
    roots = np.full(len(adjacency), -1)
    for vertex in range(len(adjacency)):
        frontier = [vertex] if roots[vertex] < 0 else []
        while len(frontier):
            roots[frontier] = vertex
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _resolve_roots(forest: DataFrame) -> DataFrame:
    """Label each node with its root, given edges from each node to one parent with a lower id."""
    labels, n_updated = materialize_and_count(
        forest.withColumnRenamed("other", "label")
    )
    while n_updated:
        labels, n_updated = materialize_and_sum(
            _remap_labels(labels, labels), "int(moved)"
        )
    return labels.select("node", "label")


def _merged(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge clusters whose labels are connected by ``edges``."""
    edges, n_edges = materialize_and_count(edges)
    if not n_edges:
        return labels
    components = connected_components(edges).withColumnRenamed("component", "label")
    return materialize(
        _remap_labels(labels, components).drop("moved").unionByName(components)
    )


def _remap_labels(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each label that appears as a node in ``mapping`` with that node's label."""
    replacements = mapping.selectExpr("node AS label", "label AS new_label")
    return skew_join(labels, replacements, ["label"], "left").selectExpr(
        "node", "coalesce(new_label, label) AS label", "new_label IS NOT NULL AS moved"
    )


def _with_first_member(labelled: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    first_members = (
        labelled.groupBy("label")
        .agg(
            *exprs(
                f"min(struct({', '.join(key_columns)})) AS first",
                "count(*) AS n_members",
            )
        )
        .where("n_members > 1")
    )
    return skew_join(labelled, first_members, ["label"]).drop("label", "n_members")
