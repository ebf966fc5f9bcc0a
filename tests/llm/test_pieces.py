"""Test the backtracking encoder and the decoder against the SentencePiece library."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardsieve.llm import queries
from cardsieve.llm.pieces import load_piece_model
from tests.llm.corpora import documents, make_edge_case_rows, read_texts
from tests.support import assert_same_rows, create_df

FRAGMENTS = st.sampled_from(
    [*" ▁\n\r-=.aeinst", "    ", "ing", "the", "====", "<s>", "ß", "漢"]
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(st.lists(FRAGMENTS | st.text(max_size=4), max_size=40).map("".join))
def test_encode_and_decode_match_sentencepiece_on_arbitrary_text(model, library, text):
    ids = model.encode_texts(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text)]
    assert model.decode_ids(ids).to_pylist() == library.decode(ids.to_pylist())


def test_encode_matches_sentencepiece_on_all_pieces_and_tied_merges(model, library):
    runs = [
        f"{char * count}{suffix}"
        for char in " -a\r"
        for count in range(70)
        for suffix in ("", "x")
    ]
    texts = [
        *model.rules.pieces,
        *(f"\n{piece * 2}" for piece in model.rules.pieces),
        *runs,
    ]
    assert model.encode_texts(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_on_special_ids_and_invalid_utf8(model, library):
    def to_byte_ids(*values):
        return [model.byte_ids[value] for value in values]

    word_id = library.piece_to_id("▁a")
    sequences = [
        [1, word_id, word_id, 2],
        [0, word_id],
        to_byte_ids(0xE2, 0x96) + [word_id],
        to_byte_ids(0x20, 0xFF),
        [],
        [1],
    ]
    assert model.decode_ids(pa.array(sequences)).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


def test_edge_case_rows_round_trip(spark, library):
    model = load_piece_model()
    encoded_df = model.encode(documents(spark, make_edge_case_rows()))
    expected = [
        (doc_id, tuple(library.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        [(doc_id, tuple(ids)) for doc_id, ids in encoded_df.collect()], expected
    )
    assert_same_rows(
        model.decode(encoded_df),
        [(doc_id, library.decode(list(ids))) for doc_id, ids in expected],
    )
    invalid_df = create_df(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [None, -1, 32_000])]
    )
    assert_same_rows(
        model.decode(invalid_df), [(1, ""), (2, library.decode([0, 0, 0]))]
    )


def test_query_matches_sentencepiece_on_generated_documents(spark, data_root, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text)
        outputs = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
        )

    result = queries.piece_round_trip(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        result, [build_expected_row(*row) for row in read_texts(data_root / "sf0.01")]
    )
