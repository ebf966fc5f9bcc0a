"""Near-duplicate detection using b-bit MinHash, with every match verified on full shingle sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.sql import exprs
from cardsieve.llm.corpus import (
    DOC_KEY,
    MAX_DOC_ID,
    attach,
    select_keyed_rows,
    select_keyed_texts,
    materialize_lookup,
)
from cardsieve.llm.minhash import MinHash
from cardsieve.llm.similarity import BLOCK_TEXTS, cluster_similar_texts
from cardsieve.session import temporary_steps


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the minimum ID in the row's connected component of similar documents, and a
    row is kept if that is its own ID. A null text or a text without words has no shingles and
    matches nothing. A row with a null ID is kept, with a null component, unless it is connected to
    a row that has an ID. Duplicate rows all get the same result.
    """
    doc_nodes, components = cluster_similar_texts(
        select_keyed_texts(docs), DOC_KEY, minhash, block_texts=block_texts
    )
    min_id_expr = f"coalesce(nullif(first.doc, {MAX_DOC_ID}), doc_id)"
    return (
        doc_nodes.join(components.select("node", "first"), "node", "left")
        .selectExpr("doc_id", "n_shingles", f"{min_id_expr} AS component_id")
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The group's first document is retained; if its row is duplicated, only one copy is kept. Null
    texts and texts without words belong to no group, so they are all retained.
    """
    with temporary_steps(docs.sparkSession, keep_last=True):
        components = cluster_similar_texts(
            select_keyed_texts(docs), DOC_KEY, minhash
        ).linked
        duplicate_lookup = materialize_lookup(
            components.groupBy(*DOC_KEY)
            .agg(
                *exprs(
                    "bool_or(first = struct(doc, variant)) AS is_first",
                    "count(*) AS n_rows",
                )
            )
            .where("NOT is_first OR n_rows > 1")
            .drop("n_rows"),
            DOC_KEY,
        )
    deduplicated = attach(select_keyed_rows(docs), duplicate_lookup, "left_anti")
    canonical_keys = duplicate_lookup.rows.where("is_first")
    if not canonical_keys.isEmpty():
        canonical_copies = attach(
            select_keyed_rows(docs),
            duplicate_lookup.narrowed(canonical_keys),
            "left_semi",
        )
        canonical_row = expr("min_by(row, xxhash64(string(row))) AS row")
        deduplicated = deduplicated.unionByName(
            canonical_copies.groupBy(*DOC_KEY).agg(canonical_row)
        )
    return deduplicated.select("row.*")
