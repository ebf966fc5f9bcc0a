"""BPE encoding and decoding that exactly match the SentencePiece library."""

from __future__ import annotations

import copy
import os
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from sentencepiece import SentencePieceProcessor

from cardsieve.llm.automaton import SEPARATOR_CODE_POINT
from cardsieve.llm.backtracking import MergeRules
from cardsieve.llm.corpus import Columns, apply_text_udf, report
from cardsieve.llm.words import (
    counts_to_offsets,
    lists,
    split_by_weight,
    concat_ranges,
    strings,
    get_utf8_buffers,
)

# SentencePiece represents a space with this marker, so it cannot distinguish the two.
SPACE_MARKER = "▁"

# Use large chunks, because each distinct word is encoded only once per chunk.
CHUNK_BYTES = 2**20

# Each invalid UTF-8 byte decodes to one replacement character.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)

# Detects unsupported models that normalise text, strip spaces or do not merge by priority.
PROBE_TEXT = "  Unbelievably   ﬁne,\tＡ 12345 é́ \U0010fffd <s>\n" + " " * 21


@dataclass(frozen=True)
class PieceModel:
    """A BPE tokenizer: merge ``rules``, each token's decoded bytes, and the 256 byte fallback IDs.

    Encoding adds no BOS or EOS token. A null text or ID list is treated as empty, and each row is
    processed independently, regardless of its ``doc_id``.
    """

    rules: MergeRules
    surfaces: list[bytes]
    byte_ids: list[int]

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row's text, returning ``doc_id`` and the token ``ids``."""

        def encode_batch(texts: pa.Array) -> Columns:
            return {"ids": self.encode_texts(texts)}

        return report(docs, apply_text_udf(encode_batch, "ids array<int>", CHUNK_BYTES))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

        Invalid IDs decode as the unknown token.
        """

        def decode(ids: pa.Array) -> pa.Array:
            chunks = split_by_weight(ids.value_lengths().to_numpy(), CHUNK_BYTES)
            return pa.concat_arrays([self.decode_ids(ids[chunk]) for chunk in chunks])

        text = arrow_udf(decode, "string")(expr("coalesce(ids, array())"))
        return encoded.select("doc_id", text.alias("text"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each row in one pass, returning ``doc_id``, ``ids`` and ``decoded``."""

        def round_trip_batch(texts: pa.Array) -> Columns:
            ids = self.encode_texts(texts)
            return {"ids": ids, "decoded": self.decode_ids(ids)}

        return report(
            docs,
            apply_text_udf(
                round_trip_batch, "ids array<int>, decoded string", CHUNK_BYTES
            ),
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch within a task."""
        words, text_offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return lists(ids.values, ids.offsets.to_numpy()[text_offsets])

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        """Decode a batch within a task, stripping the leading space added during encoding."""
        flat_ids = ids.flatten().fill_null(self.rules.unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self.rules.unknown,
        )
        offsets = counts_to_offsets(ids.value_lengths().to_numpy())
        raw_texts = pc.binary_join(
            lists(self._surface_array.take(flat_ids), offsets), b""
        ).to_pylist()
        texts = []
        for raw, (start, end) in zip(raw_texts, pairwise(offsets)):
            first_nonempty_id = next(
                (id_ for id_ in flat_ids[start:end] if self.surfaces[id_]), None
            )
            if first_nonempty_id not in (self.rules.unknown, self.byte_ids[ord(" ")]):
                raw = raw.removeprefix(b" ")
            texts.append(_decode_utf8(raw))
        return pa.array(texts, pa.string())

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self.surfaces, pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token IDs, using byte fallback for out-of-vocabulary characters."""
        data, word_offsets = get_utf8_buffers(
            pc.binary_join_element_wise(words, "", "\n")
        )
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        ).copy()
        word_offsets = np.searchsorted(char_offsets, word_offsets)
        code_points[word_offsets[1:] - 1] = SEPARATOR_CODE_POINT
        starts, piece_ids = self.rules.split(code_points)
        is_unknown = piece_ids == self.rules.unknown
        counts = np.where(is_unknown, np.diff(char_offsets)[starts], 1) * (
            code_points[starts] != SEPARATOR_CODE_POINT
        )
        ids = np.repeat(piece_ids, counts)
        fallback_indices = concat_ranges(char_offsets[starts], counts * is_unknown)
        ids[ids == self.rules.unknown] = np.take(self.byte_ids, data[fallback_indices])
        return lists(
            ids, counts_to_offsets(counts)[np.searchsorted(starts, word_offsets)]
        )


def load_piece_model(
    name: str = "piece_bpe_32k.model", model_dir: str | None = None
) -> PieceModel:
    """Load a model file on the driver from ``model_dir``, which defaults to ``$TOKENIZER_DIR``.

    It must be a BPE model with byte fallback and no text normalisation; other models are rejected.
    """
    path = os.path.join(model_dir or os.environ["TOKENIZER_DIR"], name)
    processor = SentencePieceProcessor(model_file=path)
    special_token_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    pieces = [
        (
            ""
            if any(check(id_) for check in special_token_checks)
            else processor.id_to_piece(id_).replace(SPACE_MARKER, " ")
        )
        for id_ in range(processor.get_piece_size())
    ]
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    special_surfaces = {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
    special_surfaces[processor.unk_id()] = processor.decode(
        [processor.unk_id()]
    ).encode()
    rules = MergeRules(
        pieces, processor.get_score(list(range(len(pieces)))), processor.unk_id()
    )
    surfaces = [
        special_surfaces.get(id_, piece.encode()) for id_, piece in enumerate(pieces)
    ]
    model = PieceModel(rules, surfaces, byte_ids)
    # Validate a copy, so the model is serialized to executors without its large search tables.
    probe_ids = replace(model, rules=copy.deepcopy(rules)).encode_texts(
        pa.array([PROBE_TEXT])
    )
    spans_words = any(" " in piece.lstrip(" ") for piece in pieces)
    covers_all_chars = set("".join(pieces)) <= set(pieces)
    if (
        spans_words
        or not covers_all_chars
        or probe_ids[0].as_py() != processor.encode(PROBE_TEXT)
    ):
        raise ValueError(
            f"{path} is not a plain word-wise BPE model with byte fallback"
        )
    return model


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces, returning the words and per-text offsets.

    No piece crosses these boundaries. Non-empty texts are first prefixed with a space.
    """
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    unescaped = pc.replace_substring(texts, SPACE_MARKER, " ")
    data, offsets = get_utf8_buffers(pc.binary_join_element_wise(prefix, unescaped, ""))
    is_space = data == ord(" ")
    is_word_start = is_space & ~np.roll(is_space, 1)
    is_word_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_word_start)
    return strings(data, np.append(starts, len(data))), np.searchsorted(starts, offsets)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(INVALID_BYTE_REPLACEMENTS)
