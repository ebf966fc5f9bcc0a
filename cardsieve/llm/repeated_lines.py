"""Line deduplication: remove lines that occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, when

from cardsieve.llm.corpus import (
    DOC_KEY_EXPRS,
    TEXT_EXPR,
    TextJoiner,
    select_keyed_texts,
)
from cardsieve.llm.winnowing import Winnowing, remove_repeats

LINE_CHARACTER = r"[^\n\r]"
MIN_LINES = 1


def deduplicate_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = 0
) -> DataFrame:
    """Remove duplicate lines and return ``doc_id``, ``text`` and ``n_removed_lines`` per row.

    By default, a line is removed if it occurs in an earlier document or earlier in the same one.
    Set ``min_words`` to keep short coincidental matches: a run of duplicate lines is kept if it has
    fewer words in total. ``min_lines`` requires that many lines to repeat in the same order.

    Lines are matched exactly, by hash. CR and LF both end a line, and empty lines neither count
    nor break a run. Null text is returned as an empty string. Duplicate rows are treated as one
    document and are not deduplicated against each other.
    """
    winnowing = Winnowing(LINE_CHARACTER, min_lines, min_words)
    cleaned = remove_repeats(TextJoiner(select_keyed_texts(docs)), winnowing)
    return cleaned.selectExpr("doc_id", "text", "n_removed AS n_removed_lines")


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = 0
) -> DataFrame:
    """Remove duplicate lines as in :func:`deduplicate_lines`, preserving all input columns.

    Documents with all lines removed are dropped. Documents with none removed are unchanged, even
    if their text is null or empty. For the rest, ``n_chars`` is recomputed if present.
    """
    texts = TextJoiner(
        docs.selectExpr(*DOC_KEY_EXPRS, f"{TEXT_EXPR} AS text", "struct(*) AS row")
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    is_unchanged = col("n_removed") == 0
    has_text = col("text") != ""
    output_rows = when(is_unchanged, array("row")).when(has_text, array(updated_row))
    winnowing = Winnowing(LINE_CHARACTER, min_lines, min_words)
    # Drop rows via inline(): filtering on the new text would make Spark compute it twice.
    return remove_repeats(texts, winnowing).select(inline(output_rows))
