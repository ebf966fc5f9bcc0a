"""Quality filtering: two hard rules, then boosted trees over each document's statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from cardsieve.llm.boosting import GradientBoosting, TreeEnsemble
from cardsieve.llm.corpus import Columns, bounded_sample, apply_text_udf, report
from cardsieve.llm.words import (
    GOLDEN_GAMMA,
    WordSpans,
    hash_windows,
    counts_to_group_ids,
    sum_by_group,
)

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = (b".", b"!", b"?", b'"')

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Monotone constraint on the score per feature: -1 non-increasing, 1 non-decreasing, 0 none.
MONOTONE_CONSTRAINTS = {
    "length": 1,
    "word_length": 0,
    "line_length": 0,
    "short_word_share": 0,
    "digit_share": 0,
    "punctuation_share": 0,
    "finished_line_share": 0,
    "capital_share": -1,
    "exclamation_share": -1,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "stutter_share": -1,
}

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityFilter:
    """Keeps documents that pass the hard rules and score at least ``min_score``.

    The rules reject text with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of its words in repeated trigrams. Words are split on ASCII whitespace.
    Null or empty text has no words and is rejected. Each row is evaluated on its own text only.
    """

    forest: TreeEnsemble
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        boosting: GradientBoosting = GradientBoosting(),
    ) -> QualityFilter:
        """Fit on at most ``max_examples`` documents with a binary ``quality`` in ``labels``.

        Null labels, labels without a document and IDs with conflicting labels are excluded. With
        no training examples, every score is 0.5 and only the hard rules apply.
        """
        consistent_labels = (
            labels.where("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(expr("avg(int(quality)) AS label"))
            .where("label IN (0, 1)")
        )
        sampled_labels = broadcast(bounded_sample(consistent_labels, max_examples))
        features = apply_text_udf(
            statistics, ", ".join(f"{name} double" for name in MONOTONE_CONSTRAINTS)
        )
        examples = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .select("doc_id", "label", features.alias("features"))
            .groupBy("doc_id", "label")
            .agg(F.min("features").alias("features"))
            .select("doc_id", "label", "features.*")
            .toArrow()
            .sort_by("doc_id")
        )
        constraints = list(MONOTONE_CONSTRAINTS.values())
        return cls(
            boosting.fit(
                _build_feature_matrix(examples),
                examples["label"].to_numpy(),
                constraints,
            )
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``score``."""
        return report(docs, self._verdict())

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, preserving all columns."""
        return docs.where(self._verdict()["kept"])

    def _verdict(self) -> Column:
        count_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
        return apply_text_udf(
            self._judge,
            f"{count_schema}, base_failed boolean, kept boolean, score double",
        )

    def _judge(self, texts: pa.Array) -> Columns:
        stats = statistics(texts)
        n_words = stats["n_words"]
        is_repetitive = (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        fails_rules = (n_words < self.min_words) | is_repetitive
        score = self.forest.probabilities(_build_feature_matrix(stats))
        passes_filter = ~fails_rules & (score >= self.min_score)
        return {
            **stats,
            "base_failed": fails_rules,
            "kept": passes_filter,
            "score": score,
        }


def statistics(texts: pa.Array) -> Columns:
    """Compute :data:`COUNT_COLUMNS` and the features in :data:`MONOTONE_CONSTRAINTS` per text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than
    once in the text.
    """
    words = WordSpans.of(texts)
    hashes = words.hashes()
    raw = texts.cast(pa.binary()).to_pylist()
    histograms = np.array(
        [np.bincount(np.frombuffer(text, "u1"), minlength=256) for text in raw]
    )
    n_lines, n_dup_lines, n_punctuated_lines = np.array(
        [_line_counts(text) for text in raw]
    ).T

    def count_bytes(characters: bytes) -> np.ndarray:
        return histograms[:, list(characters)].sum(axis=1)

    def per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(words.counts, 1)

    def per_char(characters: bytes) -> np.ndarray:
        return count_bytes(characters) / np.maximum(word_chars, 1)

    def per_line(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(n_lines, 1)

    lengths = words.ends - words.starts
    word_chars = sum_by_group(lengths, words.bounds) - count_bytes(
        bytes(range(0x80, 0xC0))
    )
    n_repeat_words = sum_by_group(_repeated_window_mask(hashes, words), words.bounds)
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": count_bytes(SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "length": np.log1p(words.counts),
        "word_length": per_word(word_chars),
        "line_length": per_line(words.counts),
        "short_word_share": per_word(sum_by_group(lengths <= 3, words.bounds)),
        "digit_share": per_char(string.digits.encode()),
        "punctuation_share": per_char(string.punctuation.encode()),
        "finished_line_share": per_line(n_punctuated_lines),
        "capital_share": per_char(string.ascii_uppercase.encode()),
        "exclamation_share": per_word(count_bytes(b"!")),
        "symbol_share": per_word(count_bytes(SYMBOLS)),
        "dup_line_share": per_line(n_dup_lines),
        "repeat_word_share": per_word(n_repeat_words),
        "stutter_share": per_word(sum_by_group(repeats_previous, words.bounds)),
    }


def _line_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_punctuated = sum(line.rstrip().endswith(SENTENCE_ENDS) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_punctuated


def _repeated_window_mask(
    hashes: np.ndarray, words: WordSpans, width: int = 3
) -> np.ndarray:
    window_hashes, is_full = hash_windows(hashes, words.bounds, width)
    starts = np.flatnonzero(is_full)
    salted_hashes = (
        window_hashes + counts_to_group_ids(words.counts).view(np.uint64) * GOLDEN_GAMMA
    )[starts]
    order = np.argsort(salted_hashes)
    dup_indices = np.flatnonzero(np.diff(salted_hashes[order]) == 0)
    repeat_starts = starts[order[np.concatenate([dup_indices, dup_indices + 1])]]
    mask = np.zeros(len(hashes), bool)
    mask[repeat_starts[:, None] + np.arange(width)] = True
    return mask


def _build_feature_matrix(columns: Columns | pa.Table) -> np.ndarray:
    return np.column_stack(
        [np.asarray(columns[name], float) for name in MONOTONE_CONSTRAINTS]
    )
