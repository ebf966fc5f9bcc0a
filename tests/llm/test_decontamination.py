"""Test the positional index and contamination report against a brute-force scan."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cardsieve.llm import queries
from cardsieve.llm.decontamination import compute_contamination, drop_contaminated
from cardsieve.llm.phrase_index import PhraseIndex
from tests.llm.corpora import ASCII_LOWER, documents, make_edge_case_rows, read_texts
from tests.support import assert_same_rows, create_df, session_settings

ITEMS_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def windows(items, width):
    for item_id, text in items:
        words = terms(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            yield item_id, start, tuple(words[start : start + width])


def compute_expected_matches(rows, items, width, slop):
    for doc_id, text in rows:
        words = terms(text)
        for item_id, item_start, phrase in windows(items, width):
            for start in (i for i, word in enumerate(words) if word == phrase[0]):
                n_matched = 0
                for end, word in enumerate(
                    words[start : start + len(phrase) + slop], start + 1
                ):
                    n_matched += word == phrase[n_matched]
                    if n_matched == len(phrase):
                        yield doc_id, item_id, item_start, start, end, end - start == n_matched
                        break


def compute_expected_report(rows, items, width):
    item_ids_by_phrase = defaultdict(set)
    for item_id, _, phrase in windows(items, width):
        item_ids_by_phrase[phrase].add(item_id)
    lengths = set(map(len, item_ids_by_phrase))
    for doc_id, text in rows:
        words = terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_phrase.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        yield doc_id, len(words), len(hit_positions), tuple(sorted(matched_ids)), bool(
            hit_positions
        )


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Index a small-vocabulary corpus whose phrases overlap, repeat and span documents."""
    rng = random.Random(2)
    words = ["a ", "A,", "b-", "c\n", "É_", "7 "]

    def generate_texts(count, max_words):
        return [
            "".join(rng.choices(words, k=rng.randint(0, max_words)))
            for _ in range(count)
        ]

    rows = list(enumerate(generate_texts(30, 30))) + make_edge_case_rows()
    items = list(enumerate(generate_texts(12, 9))) + [
        (20, None),
        (21, "?"),
        (22, "absent"),
        (None, "ONE"),
    ]
    items += [(23, "holds twice")] * 2
    index_path = str(tmp_path_factory.mktemp("index") / "postings")
    PhraseIndex.build(documents(spark, rows), index_path, segment_bytes=600)
    return rows, items, PhraseIndex.open(spark, index_path)


@pytest.mark.parametrize(("slop", "broadcast"), [(0, "10m"), (2, "-1")])
def test_phrase_and_proximity_search_match_brute_force(spark, crowded, slop, broadcast):
    rows, items, index = crowded
    expected = list(compute_expected_matches(rows, items, 4, slop))
    assert {match[-1] for match in expected} == {True, not slop}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        matches = index.search(
            create_df(spark, ITEMS_SCHEMA, items), 4, slop, block_words=20
        )
        assert_same_rows(matches, expected)


@pytest.mark.parametrize("n_items", [0, None])
def test_contamination_report_matches_brute_force(spark, crowded, n_items):
    rows, items, index = crowded
    report = compute_contamination(
        index, create_df(spark, ITEMS_SCHEMA, items[:n_items]), window=4
    ).collect()
    actual = [(*row[:3], tuple(row.item_ids), row.contaminated) for row in report]
    assert_same_rows(actual, compute_expected_report(rows, items[:n_items], 4))


def test_segment_spans_multiple_arrow_batches(spark, crowded):
    rows, items, _ = crowded
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "200"}):
        index = PhraseIndex.build(documents(spark, rows).coalesce(1))
        report = compute_contamination(
            index, create_df(spark, ITEMS_SCHEMA, items), window=4
        ).collect()
    actual = [(*row[:3], tuple(row.item_ids), row.contaminated) for row in report]
    assert_same_rows(actual, compute_expected_report(rows, items, 4))
    assert index.documents().select("segment").distinct().count() == 1


def test_segment_rolls_over_at_size_limit(spark):
    docs = spark.range(100, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('a ', 500) AS text"
    )
    segments = (
        PhraseIndex.build(docs, segment_bytes=10_000)
        .documents()
        .groupBy("segment")
        .count()
    )
    sizes = [size for _, size in segments.collect()]
    assert sum(sizes) == 100
    assert max(sizes) <= 20


def test_only_contaminated_rows_are_dropped(spark):
    items = create_df(
        spark, ITEMS_SCHEMA, [(1, "Table holds: TWICE"), (2, "without an id")]
    )
    clean_rows = [
        row for row in make_edge_case_rows() if not (row[1] or "").startswith("a ")
    ]
    result = drop_contaminated(documents(spark, make_edge_case_rows()), items)
    assert_same_rows(result, documents(spark, clean_rows))


def test_query_matches_brute_force_on_generated_documents(spark, data_root):
    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    data_dir = data_root / "sf0.01"
    report = compute_expected_report(
        read_texts(data_dir), read_texts(data_dir, "benchmark"), 10
    )
    expected = [
        (*counts, len(ids), hash_ids(ids), contaminated)
        for *counts, ids, contaminated in report
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, str(data_dir)), expected)
