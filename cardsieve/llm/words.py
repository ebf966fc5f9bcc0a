"""Vectorized tokenization and hashing of text batches within a task, operating on UTF-8 bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NON_WHITESPACE = r"[^\x20\x09-\x0D]"

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to a group index for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_by_group(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each group of consecutive values. Empty groups sum to 0."""
    is_non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(is_non_empty), dtype)
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=dtype
    )
    return sums


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose weight, excluding the last element, is below ``limit``."""
    chunk_ids = counts_to_offsets(weights)[:-1] // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of an Arrow string or binary array."""
    _, offset_buffer, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and group offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build Arrow strings from UTF-8 bytes and offsets; the inverse of :func:`get_utf8_buffers`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) // 8
    block_starts = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    remaining_bytes = np.repeat(ends, block_counts) - block_starts
    blocks = uint64_view[block_starts] & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    block_hashes = mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(block_hashes)])
    return np.diff(prefix_sums[counts_to_offsets(block_counts)])


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hash starting at each element, and a mask of the full-width windows.

    Windows are truncated at group boundaries. The polynomial hash is computed from prefix sums,
    so its cost is independent of ``width``.
    """
    count = len(hashes)
    positions = np.arange(len(hashes))
    ends = np.minimum(positions + width, np.repeat(offsets[1:], np.diff(offsets)))
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(hashes * np.cumprod(np.full(count, GOLDEN_GAMMA)))
    )
    window_hashes = (prefix_sums[ends] - prefix_sums[:-1]) * np.cumprod(
        np.full(count, GOLDEN_GAMMA_INVERSE)
    )
    return mix64(window_hashes), ends - positions == width


@dataclass(frozen=True)
class WordSpans:
    """Words in a batch of texts, stored as byte spans of ``data`` and grouped by ``bounds``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_class: str = NON_WHITESPACE) -> WordSpans:
        """Tokenize non-null texts into runs of characters matching the regex ``char_class``.

        The class must match all non-ASCII characters and must not match a newline.
        """
        data, text_offsets = get_utf8_buffers(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        match_char = re.compile(char_class).match
        lookup_table = (
            bytes(match_char(chr(code)) is not None for code in range(128))
            + b"\1" * 128
        )
        is_word_byte = np.frombuffer(data.tobytes().translate(lookup_table), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, is_word_byte, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return strings(
            self.data[self.inside], counts_to_offsets(self.ends - self.starts)
        )
