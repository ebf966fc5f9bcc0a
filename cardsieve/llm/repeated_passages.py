"""Substring deduplication: remove near-duplicate paragraphs and copied passages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, octet_length

from cardsieve.llm.corpus import (
    DOC_KEY,
    TextJoiner,
    select_keyed_texts,
    materialize_lookup,
)
from cardsieve.llm.minhash import MinHash
from cardsieve.llm.similarity import cluster_similar_texts
from cardsieve.llm.winnowing import Winnowing, remove_repeats
from cardsieve.llm.words import NON_WHITESPACE
from cardsieve.session import temporary_steps

MIN_WORDS = 50

# 15 LSH bands of 4 MinHash values each.
PARAGRAPH_MINHASH = MinHash(hashes=64, miss_rate=1e-3)


def find_paragraph_clusters(
    docs: DataFrame, minhash: MinHash = PARAGRAPH_MINHASH, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return paragraphs that have near duplicates, clustered into connected components.

    Paragraphs are split on line feeds and must have at least ``min_words`` words. Each row has the
    document key, the zero-based ``paragraph`` index, ``n_words``, and ``first``: the key and index
    of the earliest paragraph in the cluster.
    """
    paragraphs = (
        select_keyed_texts(docs)
        .selectExpr(*DOC_KEY, r"posexplode(split(text, '\n')) AS (paragraph, text)")
        .where(octet_length("text") >= 2 * min_words - 1)
    )
    clusters = cluster_similar_texts(
        paragraphs, [*DOC_KEY, "paragraph"], minhash, min_words
    )
    return clusters.linked.drop("node").distinct()


def deduplicate_passages(
    docs: DataFrame, minhash: MinHash = PARAGRAPH_MINHASH, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``text`` with duplicate passages removed.

    Only the first paragraph of each cluster from :func:`find_paragraph_clusters` is kept. Paragraph
    similarity misses passages pasted into other text, so any run of at least ``min_words`` words
    that also starts at an earlier position is removed too. Both kinds of duplicate are detected in
    the original text and removed together, so that neither splits the other into fragments too
    short to detect.

    ``n_removed_paragraphs`` counts the paragraphs dropped from clusters, ``n_removed_words`` counts
    all removed words, and ``changed`` flags rows with any removal. Other texts are unchanged,
    except that null becomes an empty string. Duplicate rows are treated as one document and are
    not deduplicated against each other.
    """
    with temporary_steps(docs.sparkSession, keep_last=True):
        removals = materialize_lookup(
            find_paragraph_clusters(docs, minhash, min_words)
            .where("struct(doc, variant, paragraph) > first")
            .groupBy(*DOC_KEY)
            .agg(collect_list("paragraph").alias("dropped")),
            DOC_KEY,
        )
    texts = (
        TextJoiner(select_keyed_texts(docs))
        .ready_for(removals)
        .attach(removals, "left")
    )
    cleaned = remove_repeats(
        texts, Winnowing(NON_WHITESPACE, min_words), "dropped"
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(coalesce(array_size(dropped), 0)) AS n_removed_paragraphs",
        "n_removed AS n_removed_words",
    )
    return cleaned.withColumn("changed", col("n_removed_words") > 0)
