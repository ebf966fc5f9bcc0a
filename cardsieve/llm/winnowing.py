"""Substring deduplication: use winnowing to remove token runs that occur earlier in the corpus.

Each window of ``min_run`` tokens selects its minimum k-gram hash as its fingerprint (Schleimer,
Wilkerson and Aiken, 2003). Identical windows select the same fingerprint, so no duplicate is
missed, and adjacent windows usually share one, which keeps the shuffle small. Positions are joined
on fingerprint, and each is extended left and right to cover the windows that selected it.
Extensions are matched by hash rather than pairwise, so even a run shared by a third of the corpus
costs one row per occurrence. They are compared window by window only when a fingerprint has
differing extensions. Overlapping windows are merged into runs of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, expr, lit, when

from cardsieve.functions.sql import exprs
from cardsieve.llm.corpus import (
    DOC_KEY,
    Columns,
    TextJoiner,
    attach,
    iter_chunks,
    map_batches,
    materialize_lookup,
    apply_text_udf,
)
from cardsieve.llm.words import (
    WordSpans,
    counts_to_offsets,
    hash_windows,
    lists,
    counts_to_group_ids,
)
from cardsieve.operators.skew import skew_join
from cardsieve.session import materialize, temporary_steps

POSITION_BITS = 32

_POSITION = "struct(doc, variant, place)"
_CONTENT_KEY = ["content", "fingerprint"]


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints texts and removes repeated token runs.

    Tokens are runs of the regex class ``character``, and k-grams are half of ``min_run`` long.
    Adjacent repeats merge into one run, which is removed if it has at least ``min_words`` words.
    """

    character: str
    min_run: int
    min_words: int = 0

    def __post_init__(self) -> None:
        if self.min_run < 1:
            raise ValueError("a run needs at least one token")

    def _select(self, tokens: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return window starts, each window's selected k-gram position, and all k-gram hashes."""
        gram_size = (self.min_run + 1) // 2
        gram_hashes, _ = hash_windows(tokens.hashes(), tokens.bounds, gram_size)
        positions = np.arange(len(gram_hashes))
        rolling_min = gram_hashes >> POSITION_BITS << POSITION_BITS | positions.view(
            np.uint64
        )
        width = 1
        grams_per_window = self.min_run - gram_size + 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        starts = positions[
            positions + self.min_run <= np.repeat(tokens.bounds[1:], tokens.counts)
        ]
        return (
            starts,
            (rolling_min[starts] % 2**POSITION_BITS).view(np.int64),
            gram_hashes.view(np.int64),
        )

    def fingerprints(self, texts: pa.Array) -> Columns:
        """Return the position (``place``) and hash of every selected k-gram in each text."""
        tokens = WordSpans.of(texts, self.character)
        _, selected, gram_hashes = self._select(tokens)
        selected = selected[np.diff(selected, prepend=-1) > 0]
        offsets = np.searchsorted(selected, tokens.bounds)
        positions = selected - np.repeat(tokens.bounds[:-1], np.diff(offsets))
        return {
            "place": lists(positions.astype(np.int32), offsets),
            "fingerprint": lists(gram_hashes[selected], offsets),
        }

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Extend the fingerprint at each of a text's ``places`` to the windows that select it.

        ``windows`` holds the hashes of these consecutive windows, starting at ``place``.
        """
        for sub_batch in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            tokens = WordSpans.of(sub_batch["text"], self.character)
            starts, selected, gram_hashes = self._select(tokens)
            is_anchored = np.isin(
                selected,
                _to_global_positions(tokens, sub_batch["places"]),
                kind="table",
            )
            starts = starts[is_anchored]
            selected = selected[is_anchored]
            window_hashes, _ = hash_windows(
                tokens.hashes(), tokens.bounds, self.min_run
            )
            group_starts = np.flatnonzero(np.diff(selected, prepend=-1))
            row_indices = counts_to_group_ids(tokens.counts)[starts[group_starts]]
            yield {
                **{name: sub_batch[name].take(row_indices) for name in DOC_KEY},
                "place": starts[group_starts] - tokens.bounds[row_indices],
                "fingerprint": gram_hashes[selected[group_starts]],
                "windows": lists(
                    window_hashes[starts].view(np.int64),
                    np.append(group_starts, len(starts)),
                ),
            }

    def cut(
        self,
        texts: pa.Array,
        starts: pa.Array,
        ends: pa.Array,
        paragraph_indices: pa.Array,
    ) -> Iterator[tuple | None]:
        """Yield each cleaned text and the number of tokens removed.

        Removes the token runs from ``starts`` to ``ends`` and the listed paragraphs.
        """
        tokens = WordSpans.of(texts, self.character)
        runs = np.array(
            [_to_global_positions(tokens, starts), _to_global_positions(tokens, ends)]
        )
        if self.min_words:
            byte_ranges = tokens.starts[runs[0]], tokens.ends[runs[1] - 1]
            start_word, end_word = np.searchsorted(
                WordSpans.of(texts).starts, byte_ranges
            )
            runs = runs[:, end_word - start_word >= self.min_words]
        start_counts, end_counts = (
            np.bincount(positions, minlength=len(tokens.starts) + 1)
            for positions in runs
        )
        is_removed = (np.cumsum(start_counts - end_counts)[:-1] > 0) | _paragraph_mask(
            tokens, texts, paragraph_indices
        )
        offset = 0
        for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            token_slice = slice(*tokens.bounds[row : row + 2])
            spans = (
                tokens.starts[token_slice] - offset,
                tokens.ends[token_slice] - offset,
            )
            yield (
                (
                    _remove_token_runs(text, *spans, is_removed[token_slice]),
                    is_removed[token_slice].sum(),
                )
                if text
                else None
            )
            offset += len(text) + 1


def remove_repeats(
    texts: TextJoiner, winnowing: Winnowing, paragraphs_column: str | None = None
) -> DataFrame:
    """Remove repeated runs from ``text``, keeping the first occurrence of each.

    ``n_removed`` counts the removed tokens. ``paragraphs_column`` optionally names a column with
    zero-based indices of additional newline-delimited paragraphs to remove. The texts are shuffled
    at most once, regardless of the size of the lookups joined back to them.
    """
    result_type = pa.struct({"text": pa.string(), "n_removed": pa.int64()})

    def remove_runs(
        texts: pa.Array, starts: pa.Array, ends: pa.Array, paragraph_indices: pa.Array
    ) -> pa.Array:
        texts = texts.cast(pa.string())
        chunk_results = (
            winnowing.cut(
                texts[chunk], starts[chunk], ends[chunk], paragraph_indices[chunk]
            )
            for chunk in iter_chunks(texts)
        )
        return pa.concat_arrays([pa.array(rows, result_type) for rows in chunk_results])

    paragraph_indices = (
        col(paragraphs_column) if paragraphs_column else lit(None).cast("array<int>")
    )
    affected_text = when(
        col("starts").isNull() & paragraph_indices.isNull(), ""
    ).otherwise(col("text"))
    removal_result = arrow_udf(remove_runs, "text string, n_removed long")(
        affected_text, "starts", "ends", paragraph_indices
    )
    column_updates = {
        "text": coalesce("shortened.text", "text"),
        "n_removed": expr("coalesce(shortened.n_removed, 0)"),
    }
    spark = texts.rows.sparkSession
    with temporary_steps(spark, keep_last=True):
        anchors = materialize_lookup(_find_anchors(texts.rows, winnowing), DOC_KEY)
    texts = texts.ready_for(anchors)
    with temporary_steps(spark, keep_last=True):
        runs = materialize_lookup(
            _find_repeated_runs(texts.attach(anchors).rows, winnowing), DOC_KEY
        )
    cleaned = texts.attach(runs, "left").rows.withColumn("shortened", removal_result)
    return cleaned.withColumns(column_updates).drop(
        "starts", "ends", "shortened", "salt"
    )


def _find_anchors(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return each document's positions (``places``) of fingerprints duplicated in the corpus."""
    fingerprint_expr = apply_text_udf(
        winnowing.fingerprints, "place array<int>, fingerprint array<long>"
    )
    fingerprints = materialize(
        texts.select(*DOC_KEY, fingerprint_expr.alias("found")).select(
            *DOC_KEY, "found.*"
        )
    )
    positions = fingerprints.selectExpr(
        *DOC_KEY, "inline(arrays_zip(place, fingerprint))"
    )
    duplicates = (
        positions.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    anchors = attach(positions, materialize_lookup(duplicates, ["fingerprint"]))
    return anchors.groupBy(*DOC_KEY).agg(collect_set("place").alias("places"))


def _find_repeated_runs(anchored_texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return each document's ``starts`` and ``ends`` of previously seen runs, merging overlaps."""
    schema = "doc long, variant long, place int, fingerprint long, windows array<long>"
    extended = map_batches(
        anchored_texts.select(*DOC_KEY, "text", "places"), winnowing.extend, schema
    )
    extensions = materialize(
        extended.selectExpr(
            "*", "xxhash64(windows) AS content", "size(windows) AS n_windows"
        )
    )
    first_occurrences = materialize(
        _get_first_occurrences(extensions, "first(windows) AS windows")
    )

    ambiguous_fingerprints = (
        first_occurrences.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    windows = (
        skew_join(first_occurrences, ambiguous_fingerprints, ["fingerprint"])
        .selectExpr("first.*", "fingerprint", "posexplode(windows) AS (step, content)")
        .selectExpr(
            *DOC_KEY,
            "place + step AS place",
            "fingerprint",
            "content",
            "1 AS n_windows",
        )
    )
    run_sql = f"struct(place, place + n_windows + {winnowing.min_run - 1} AS end)"
    return (
        _get_later_occurrences(extensions, first_occurrences)
        .unionByName(_get_later_occurrences(windows, _get_first_occurrences(windows)))
        .groupBy(*DOC_KEY)
        .agg(expr(f"collect_set({run_sql}) AS runs"))
        .selectExpr(
            *DOC_KEY,
            "sort_array(runs.place) AS opened",
            "sort_array(runs.end) AS closed",
        )
        .selectExpr(
            *DOC_KEY,
            "filter(opened, (place, n) -> coalesce(get(closed, n - 1) < place, true)) AS starts",
            "filter(closed, (place, n) -> coalesce(get(opened, n + 1) > place, true)) AS ends",
        )
    )


def _get_first_occurrences(
    occurrences: DataFrame, *extra_aggregations: str
) -> DataFrame:
    aggregations = exprs(
        f"min({_POSITION}) AS first", "count(*) AS n_occurrences", *extra_aggregations
    )
    return occurrences.groupBy(*_CONTENT_KEY).agg(*aggregations)


def _get_later_occurrences(
    occurrences: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    duplicates = first_occurrences.where("n_occurrences > 1").select(
        *_CONTENT_KEY, "first"
    )
    later_occurrences = skew_join(occurrences, duplicates, _CONTENT_KEY).where(
        f"{_POSITION} > first"
    )
    return later_occurrences.select(*DOC_KEY, "place", "n_windows")


def _to_global_positions(tokens: WordSpans, positions: pa.ListArray) -> np.ndarray:
    """Convert per-text token positions to positions in the batch's flattened token array."""
    counts = positions.value_lengths().fill_null(0).to_numpy()
    return positions.flatten().to_numpy() + np.repeat(tokens.bounds[:-1], counts)


def _paragraph_mask(
    tokens: WordSpans, texts: pa.Array, paragraph_indices: pa.ListArray
) -> np.ndarray:
    """Return a boolean mask of the tokens in the paragraphs listed for each text."""
    paragraph_offsets = counts_to_offsets(
        pc.count_substring(texts, "\n").to_numpy() + 1
    )
    counts = paragraph_indices.value_lengths().fill_null(0).to_numpy()
    is_listed = np.zeros(paragraph_offsets[-1], bool)
    is_listed[
        paragraph_indices.flatten().to_numpy()
        + np.repeat(paragraph_offsets[:-1], counts)
    ] = True
    return is_listed[
        np.searchsorted(np.flatnonzero(tokens.data == ord("\n")), tokens.starts)
    ]


def _remove_token_runs(
    text: bytes, starts: np.ndarray, ends: np.ndarray, is_removed: np.ndarray
) -> bytes:
    """Remove token runs, keeping whichever adjacent separator has more newlines.

    Both separators are dropped for a run at the start or end of the text.
    """
    gap_starts = np.append(0, ends)
    gap_ends = np.append(starts, len(text))
    run_boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    segments, cursor = [], 0
    for run_start, run_end in run_boundaries.reshape(-1, 2):
        segments.append(text[cursor : gap_starts[run_start]])
        if run_start > 0 and run_end < len(starts):
            separators = (
                text[gap_starts[i] : gap_ends[i]] for i in (run_start, run_end)
            )
            segments.append(
                max(separators, key=lambda separator: separator.count(b"\n"))
            )
        cursor = gap_ends[run_end]
    return b"".join([*segments, text[cursor:]])
