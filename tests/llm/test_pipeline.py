"""Test the pipeline end to end, and every query on empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cardsieve.llm import queries
from cardsieve.llm.pieces import load_piece_model
from tests.llm.corpora import (
    edited,
    make_edge_case_rows,
    generate_random_words,
    write_corpus,
)
from tests.support import assert_same_rows, run_ahead

COLUMNS = {
    "run": "ids n_tokens decoded_sha256",
    "passage_dedup": "text n_removed_paragraphs n_removed_words changed",
    "near_duplicates": "n_shingles component_id kept",
    "secret_scan": "n_assign n_access n_hex base_sha256 spans n_model",
    "line_dedup": "text n_removed_lines",
    "benchmark_contamination": "n_words n_hit n_items items_sha256 contaminated",
    "quality_verdicts": "n_words word_chars n_symbols n_dup_lines n_repeat_words"
    " base_failed kept score",
    "language_id": "held_out lang_pred score",
    "shard_assignment": "size text_crc32 law shard slot grown_shard",
    "pii_pseudonyms": "text n_pseudonyms pseudonyms",
    "piece_round_trip": "n_tokens ids_sha256 decoded_sha256",
}


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"))

    def run_query(name):
        result = getattr(corpus_pipeline if name == "run" else queries, name)(
            spark, data_dir
        )
        return result.columns, result.collect()

    with run_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", COLUMNS)
def test_empty_input_returns_no_rows_with_expected_columns(on_empty_tables, name):
    assert on_empty_tables[name].result() == (["doc_id", *COLUMNS[name].split()], [])


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(7)

    def make_line(n_words=120):
        return " ".join(generate_random_words(rng, n_words))

    footer = "\n".join(make_line(6) for _ in range(3))
    benchmark_item = make_line(15)
    body = make_line()
    clean_rows = [(n, make_line()) for n in range(20)] + [
        (20, f"{make_line()}\n{footer}"),
        (None, make_line()),
    ]
    low_quality_rows = [(n, make_line().replace(" ", "### ")) for n in range(30, 42)]
    docs = [
        *clean_rows,
        *low_quality_rows,
        *make_edge_case_rows(),
        clean_rows[0],
        (50, f"{body}\n{footer}"),
        (51, " ".join(edited(rng, clean_rows[1][1].split(), 1))),
        (52, f"{make_line()} {benchmark_item} {make_line()}"),
    ]
    labels = (
        [(n, 1) for n in range(10)] + [(n, 0) for n in range(30, 40)] + [(11, None)]
    )
    data_dir = write_corpus(tmp_path, docs, labels, [(1, benchmark_item), (2, None)])
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(load_piece_model().decode(encoded_df), [*clean_rows, (50, body)])
