"""Test line and passage deduplication against a sequential reference implementation."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import length

from cardsieve.llm import queries
from cardsieve.llm.repeated_lines import deduplicate_lines, drop_repeated_lines
from cardsieve.llm.repeated_passages import deduplicate_passages
from tests.llm import corpora
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    edited,
    make_edge_case_rows,
    generate_random_words,
)
from tests.support import assert_same_rows, get_final_plan, session_settings

LINE_PATTERN = re.compile(r"[^\n\r]+")


def assert_lines_match(result, rows, width):
    distinct_rows = corpora.deduplicate_and_sort(rows)
    lines = {row: LINE_PATTERN.findall(row[1] or "") for row in distinct_rows}
    retained_lines = dict(
        zip(distinct_rows, corpora.remove_repeated_ngrams(lines.values(), width))
    )
    expected = [
        (row[0], tuple(retained_lines[row]), len(lines[row]) - len(retained_lines[row]))
        for row in rows
    ]
    assert any(n_removed for *_, n_removed in expected)
    actual = [
        (doc_id, tuple(LINE_PATTERN.findall(text)), n_removed)
        for doc_id, text, n_removed in result.collect()
    ]
    assert_same_rows(actual, expected)


def assert_passages_match(result, rows):
    paragraphs = {
        row: (row[1] or "").split("\n") for row in corpora.deduplicate_and_sort(rows)
    }
    candidates = [
        (row, i)
        for row, doc_paragraphs in paragraphs.items()
        for i, paragraph in enumerate(doc_paragraphs)
        if len(WORD_PATTERN.findall(paragraph)) >= 50
    ]
    roots = corpora.compute_jaccard_components(
        [corpora.shingles(paragraphs[row][i], 5) for row, i in candidates]
    )
    duplicates = [candidate for i, candidate in enumerate(candidates) if roots[i] != i]
    words = {row: WORD_PATTERN.findall(row[1] or "") for row in paragraphs}
    removed_positions = dict(
        zip(words, corpora.find_repeated_positions(words.values(), 50))
    )
    for row, index in duplicates:
        start = len(WORD_PATTERN.findall(" ".join(paragraphs[row][:index])))
        removed_positions[row].update(
            range(start, start + len(WORD_PATTERN.findall(paragraphs[row][index])))
        )
    retained_words = {
        row: [w for i, w in enumerate(tokens) if i not in removed_positions[row]]
        for row, tokens in words.items()
    }

    def build_expected_row(row):
        n_removed = len(WORD_PATTERN.findall(row[1] or "")) - len(retained_words[row])
        return (
            row[0],
            tuple(retained_words[row]),
            sum(doc == row for doc, _ in duplicates),
            n_removed,
            n_removed > 0,
        )

    actual = [
        (doc_id, tuple(WORD_PATTERN.findall(text)), *rest)
        for doc_id, text, *rest in result
    ]
    assert_same_rows(actual, map(build_expected_row, rows))


@pytest.mark.parametrize(("width", "broadcast"), [(1, "10m"), (3, "-1"), (6, "10m")])
def test_removes_only_later_occurrences_of_line_sequences(spark, width, broadcast):
    rng = random.Random(width)
    lines = ["a\n", "b b\n", "ç\r\n", " \n\n"]
    texts = [
        "".join(rng.choices(lines, k=rng.randint(0, 4 * width))) for _ in range(40)
    ]
    rows = (
        list(enumerate(texts))
        + make_edge_case_rows()
        + [(500, "\n".join(map(str, range(30_000))) * 2)]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        assert_lines_match(
            deduplicate_lines(documents(spark, rows), width), rows, width
        )


def test_line_query_matches_reference_on_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_lines_match(
        queries.line_dedup(spark, str(data_dir)), corpora.read_texts(data_dir), 1
    )


def test_removes_one_and_two_line_duplicates_unless_below_min_words(spark):
    # Synthetic test data.
    long_line = " ".join(generate_random_words(random.Random(4), 64))
    original = f"{long_line}\nAll rights reserved.\nThank you.\nYes."
    texts = [
        original,
        f"a\n{long_line}\nb",
        "c\nAll rights reserved.",
        "Thank you.\nYes.\nd",
        "e\nYes.",
    ]
    docs = documents(spark, enumerate(texts))
    expected = [(0, original, 0), (1, "a\nb", 1), (2, "c", 1), (3, "d", 2)]
    assert_same_rows(deduplicate_lines(docs), [*expected, (4, "e", 1)])
    assert_same_rows(
        deduplicate_lines(docs, min_words=3), [*expected, (4, "e\nYes.", 0)]
    )


def test_preserves_schema_and_drops_only_documents_emptied_by_deduplication(spark):
    def create_docs_with_length(rows):
        return documents(spark, rows).withColumn("n_chars", length("text").cast("long"))

    block = "a\nb\nc"
    unchanged = [(1, block), (1, block), (5, None), (6, ""), (8, "d\ne\n\n")]
    before = [
        (2, block),
        (3, f"x\n{block}\n\ny\n"),
        (4, f"{block}\nz"),
        (None, f"é\n{block}\n"),
    ]
    before += [(7, "a\nb\n\n"), (9, "b\nf")]
    after = [(3, "x\n\ny\n"), (4, "z"), (9, "f"), (None, "é")]
    deduplicated_df = drop_repeated_lines(create_docs_with_length(unchanged + before))
    assert deduplicated_df.dtypes == create_docs_with_length([]).dtypes
    assert_same_rows(deduplicated_df, create_docs_with_length(unchanged + after))


@pytest.mark.parametrize("broadcast_bytes", [2**20, 200, 0])
def test_removes_near_duplicate_paragraphs_and_exact_duplicate_passages(
    spark, broadcast_bytes
):
    rng = random.Random(5)
    paragraph = generate_random_words(rng, 150)
    passage = generate_random_words(rng, 50)
    short_passage = generate_random_words(rng, 49)

    def join_paragraphs(*paragraphs):
        return "\n".join(" ".join(words) for words in paragraphs)

    def embed_in_random_text(words):
        return join_paragraphs(
            generate_random_words(rng, 70) + words + generate_random_words(rng, 40)
        )

    texts = [
        join_paragraphs(generate_random_words(rng, 10), paragraph),
        join_paragraphs(
            edited(rng, paragraph, 1), ["stays"], edited(rng, paragraph, 2)
        ),
        join_paragraphs(edited(rng, paragraph, 25)),
        *(
            embed_in_random_text(words)
            for words in (passage, passage, short_passage, short_passage)
        ),
        join_paragraphs(passage[:20], passage[20:]),
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    with session_settings(
        spark, {"spark.cardsieve.broadcastBytes": str(broadcast_bytes)}
    ):
        deduplicated_df = deduplicate_passages(documents(spark, rows))
        result = deduplicated_df.collect()
    assert ("Bucketed: true" in get_final_plan(deduplicated_df)) == (
        broadcast_bytes < 2**20
    )
    assert_passages_match(result, rows)
    text_by_id = {row.doc_id: row.text for row in result}
    assert [
        doc_id
        for doc_id, original in enumerate(texts)
        if text_by_id[doc_id] != original
    ] == [1, 4, 7]
    assert (text_by_id[1], text_by_id[7]) == ("stays", "")


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_removes_entire_duplicate_spanning_long_and_short_paragraphs(
    spark, broadcast_bytes
):
    # Synthetic test data.
    rng = random.Random(6)
    paragraphs = [
        generate_random_words(rng, n_words) for n_words in (12, 150, 30, 60, 8)
    ]
    original = "\n\n".join(map(" ".join, paragraphs))
    similar = " ".join([*paragraphs[1][:-1], "edited"])
    texts = [
        original,
        original,
        f"before\n{original}\nafter",
        f"\nown\n\n{similar}\nwords",
    ]
    with session_settings(
        spark, {"spark.cardsieve.broadcastBytes": str(broadcast_bytes)}
    ):
        result = deduplicate_passages(documents(spark, enumerate(texts))).collect()
    expected = [
        (0, original, 0, 0, False),
        (1, "", 2, 260, True),
        (2, "before\nafter", 2, 260, True),
        (3, "\nown\n\nwords", 1, 150, True),
    ]
    assert_same_rows(result, expected)


def test_passage_query_matches_reference_on_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.001"
    result = queries.passage_dedup(spark, str(data_dir)).collect()
    assert_passages_match(result, corpora.read_texts(data_dir))
