"""Benchmark decontamination: detect documents that overlap with test items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsieve.functions.sql import exprs
from cardsieve.llm.corpus import DOC_KEY, attach, select_keyed_rows, materialize_lookup
from cardsieve.llm.phrase_index import PhraseIndex
from cardsieve.session import temporary_steps

WINDOW_WORDS = 10
_ROW_KEY = ["segment", "ordinal"]


def compute_contamination(
    index: PhraseIndex,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each indexed row matches word n-grams from ``benchmark_df``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``item_ids`` (distinct
    ids of the matched items, ascending) and ``contaminated``. Null text on either side has no words.
    An item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``. Duplicate rows
    and rows with a null id each get the result for their own text.
    """
    hits_df = (
        index.occurrences(benchmark_df, window, slop)
        .selectExpr(
            *_ROW_KEY, "item_id", "explode(sequence(start, `end` - 1)) AS position"
        )
        .groupBy(*_ROW_KEY)
        .agg(
            *exprs(
                "size(collect_set(position)) AS n_hit",
                "collect_set(item_id) AS item_ids",
            )
        )
    )
    return (
        index.documents()
        .join(hits_df, _ROW_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(coalesce(n_hit, 0)) AS n_hit",
            "sort_array(coalesce(item_ids, array())) AS item_ids",
            "n_hit IS NOT NULL AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows of ``docs`` that match a word n-gram from ``benchmark_df``, keeping all columns."""
    with temporary_steps(docs.sparkSession, keep_last=True):
        index = PhraseIndex.build(docs)
        hits_df = (
            index.occurrences(benchmark_df, window, slop).select(*_ROW_KEY).distinct()
        )
        contaminated = materialize_lookup(
            index.documents().join(hits_df, _ROW_KEY).select(*DOC_KEY).distinct(),
            DOC_KEY,
        )
    return attach(select_keyed_rows(docs), contaminated, "left_anti").select("row.*")
