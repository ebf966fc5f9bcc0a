"""Sharding by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child is scored as ``ln(u) / weight``, where ``u`` is a hash of the key and the
child's name, and the highest score is selected. Selection probability is proportional to weight,
and a child's score is independent of its siblings. When weights change, rows therefore move only
into subtrees that gained weight or out of subtrees that lost weight. Adding a region only moves
rows into that region.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    from_json,
    lit,
    ln,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from cardsieve.llm.corpus import bind_once
from cardsieve.operators.ordered import with_running_totals
from cardsieve.operators.skew import HotKeys
from cardsieve.session import materialize

TOPOLOGY_LEVELS = ("region", "rack", "number")


class Shard(NamedTuple):
    """A leaf of the topology. A rack's or region's weight is the sum of its shard weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_topology(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards 0 to ``n_shards - 1``, filling racks and regions in order."""
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null keys are assigned like any other value."""
    active_shards = [shard for shard in shards if shard.weight > 0]
    if not active_shards or len({shard.number for shard in shards}) < len(shards):
        raise ValueError(
            "a tree needs a shard with weight, and shard numbers must differ"
        )
    schema = "int"
    for _ in TOPOLOGY_LEVELS:
        schema = f"array<struct<name string, weight double, below {schema}>>"
    subtree = from_json(
        lit(json.dumps(_build_subtrees(active_shards, TOPOLOGY_LEVELS))), schema
    )
    for _ in TOPOLOGY_LEVELS:
        subtree = bind_once(
            subtree,
            lambda children: _select_child(key.cast("string"), children)["below"],
        )
    return subtree


def assign_shards(docs: DataFrame, shards: Sequence[Shard]) -> DataFrame:
    """Add each row's ``shard``, derived from ``doc_id``, and its ``slot`` within that shard.

    Slots are consecutive from 0, in a pseudorandom order determined only by the rows. Each shard
    is numbered in slices rather than in a single task. Rows with the same id, including null, get
    the same shard but distinct slots. The text does not affect the shard. Existing ``shard`` and
    ``slot`` columns are replaced, and all other columns pass through.
    """
    sharded = materialize(
        docs.drop("shard", "slot").select(
            struct("*").alias("row"),
            shard_for_key(col("doc_id"), shards).alias("shard"),
            expr("xxhash64(doc_id) AS draw"),
            expr("xxhash64(string(struct(*))) AS content"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    hot_keys = HotKeys(sharded, ["shard"], ["draw", "content", "copy"])
    ranked = with_running_totals(sharded, hot_keys, {"rank": "1"})
    return ranked.selectExpr("row.*", "shard", "rank - 1 AS slot")


def write_shards(docs: DataFrame, shards: Sequence[Shard], output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard."""
    sorted_docs = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], path: str = ""
) -> Any:
    if not levels:
        return shards[0].number
    children = defaultdict(list)
    for shard in shards:
        children[f"{path}/{getattr(shard, levels[0])}"].append(shard)
    return [
        {
            "name": name,
            "weight": sum(shard.weight for shard in child_shards),
            "below": _build_subtrees(child_shards, levels[1:], name),
        }
        for name, child_shards in children.items()
    ]


def _select_child(key: Column, children: Column) -> Column:
    def score_child(child: Column, index: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["name"]), 12) + 0.5) / 2.0**52
        return struct(
            (ln(uniform) / child["weight"]).alias("draw"), index.alias("place")
        )

    return children[array_max(transform(children, score_child))["place"]]
