"""Test document statistics against a reference, and boosted trees on held-out labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from cardsieve.llm import queries
from cardsieve.llm.boosting import GradientBoosting
from cardsieve.llm.quality import QualityFilter
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    generate_random_words,
    read_texts,
)
from tests.support import assert_same_rows, create_df

LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_quality(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    stats = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *stats, failed


def test_filter_falls_back_to_rules_without_usable_labels(spark):
    words = generate_random_words(random.Random(1), 60)
    boundary_cases = [
        words[:49],
        words[:50],
        words[:45] + words[:15],
        words[:44] + words[:16],
    ]
    texts = [*map(" ".join, boundary_cases), "a #\n\n \na #\na #\r\n \n<b>|\na #"]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    docs = documents(spark, rows)
    labels = create_df(
        spark, LABELS_SCHEMA, [(1, 0), (1, 1), (2, None), (None, 0), (777, 0)]
    )
    quality_filter = QualityFilter.train(docs, labels)
    expected = [compute_expected_quality(*row) for row in rows]
    assert_same_rows(
        quality_filter.judge(docs), [(*row, not row[-1], 0.5) for row in expected]
    )
    assert_same_rows(quality_filter.keep(docs), documents(spark, rows[1:3]))


def test_query_statistics_match_reference_on_generated_documents(spark, data_root):
    result = queries.quality_verdicts(spark, str(data_root / "sf0.01")).collect()
    expected = [
        compute_expected_quality(*row) for row in read_texts(data_root / "sf0.01")
    ]
    assert_same_rows([row[:7] for row in result], expected)
    assert not any(row.kept and row.base_failed for row in result)


def test_filter_separates_low_and_high_quality_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = queries.read_table(spark, data_dir)
    labels = queries.read_table(spark, data_dir, "labels")
    quality_filter = QualityFilter.train(
        docs, labels.where("doc_id % 2 = 0"), max_examples=500
    )
    held_out_df = (
        quality_filter.judge(docs)
        .where("NOT base_failed AND doc_id % 2 = 1")
        .join(labels, "doc_id")
    )
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.03


def test_filter_handles_higher_order_functions_and_invalid_utf8(spark):
    # Deliberately include the byte 0xFF, which is invalid UTF-8.
    text_expr = "array_join(transform(sequence(0, id), n -> concat('a', string(X'FF'))), ' ') AS text"
    docs = spark.range(2).selectExpr("id AS doc_id", text_expr)
    result = QualityFilter.train(docs, create_df(spark, LABELS_SCHEMA, [])).judge(docs)
    assert_same_rows(result.select("n_words", "word_chars"), [(1, 2), (2, 4)])


def test_gradient_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(size=(3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = GradientBoosting().fit(features[:2000], labels[:2000], [0, 0, 0])
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.98


@pytest.mark.parametrize("direction", [-1, 0, 1])
def test_monotonic_constraint_holds_for_non_monotonic_labels(direction):
    features = np.random.default_rng(1).uniform(size=(2000, 2))
    labels = np.sin(14 * features[:, 0]) + features[:, 1] > 0.5
    model = GradientBoosting(trees=30).fit(features, labels, [direction, 0])
    grid = np.stack(np.meshgrid(*[np.linspace(0, 1, 60)] * 2), axis=2)
    deltas = np.diff(model.probabilities(grid.reshape(-1, 2)).reshape(60, 60), axis=1)
    assert (deltas.max() > 1e-12, deltas.min() < -1e-12) == (
        direction >= 0,
        direction <= 0,
    )
