"""A character-level CNN that scores a text span in its context."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cardsieve.llm.boosting import sigmoid
from cardsieve.llm.words import counts_to_offsets

# Input layout in characters: left context, a window of the candidate, right context.
BEFORE, STRETCH, AFTER = 24, 40, 8
INPUT_LENGTH = BEFORE + STRETCH + AFTER

# A character id is its ASCII code, plus INSIDE within the candidate. Non-ASCII is encoded as "?".
INSIDE = 128
EMBEDDING, KERNEL, FILTERS, HIDDEN = 10, 5, 32, 24
INPUTS_PER_STEP = 64
INPUTS_PER_PASS = 512


class Snippet(NamedTuple):
    """A candidate span with its surrounding context."""

    before: str
    candidate: str
    after: str


def encode(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Return the character ids of each model input and the number of inputs per snippet.

    Long candidates are not truncated, but split into windows that share the same context.
    """
    rows, lengths, counts = [], [], []
    for before, candidate, after in snippets:
        last_start = max(len(candidate) - STRETCH, 0)
        starts = [*range(0, last_start, STRETCH), last_start]
        for window in (candidate[start : start + STRETCH] for start in starts):
            rows.append(
                (before[-BEFORE:].rjust(BEFORE) + window + after[:AFTER]).ljust(
                    INPUT_LENGTH
                )
            )
            lengths.append(len(window))
        counts.append(len(starts))
    codes = np.frombuffer("".join(rows).encode("ascii", "replace"), np.uint8).reshape(
        -1, INPUT_LENGTH
    )
    offsets = np.arange(INPUT_LENGTH) - BEFORE
    is_inside = (offsets >= 0) & (offsets < np.array(lengths)[:, None])
    return codes + is_inside * np.uint8(INSIDE), np.array(counts, np.int64)


class _Activations(NamedTuple):
    patches: np.ndarray
    maps: np.ndarray
    shares: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


class CharCnn(NamedTuple):
    """A network with embedding, convolution, pooling and two dense layers.

    Each filter is pooled twice: max pooling over the whole input detects an indicative prefix or
    context word, and mean pooling over the candidate measures how random the characters look.
    """

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return each snippet's logit, taken as the maximum over its windows."""
        char_ids, counts = encode(snippets)
        logits = np.zeros(len(char_ids))
        for start in range(0, len(char_ids), INPUTS_PER_PASS):
            batch = slice(start, start + INPUTS_PER_PASS)
            logits[batch] = self.forward(char_ids[batch]).logits
        return np.maximum.reduceat(logits, counts_to_offsets(counts)[:-1])

    def forward(self, char_ids: np.ndarray) -> _Activations:
        """Run a forward pass and return the activations of every layer."""
        embedded = self.embedding[char_ids]
        n_positions = INPUT_LENGTH - KERNEL + 1
        patches = np.concatenate(
            [embedded[:, n : n + n_positions] for n in range(KERNEL)], axis=2
        )
        feature_maps = np.maximum(patches @ self.kernel + self.kernel_bias, 0)
        candidate_mask = (char_ids[:, KERNEL // 2 :][:, :n_positions] >= INSIDE).astype(
            feature_maps.dtype
        )
        pool_weights = candidate_mask / np.maximum(
            candidate_mask.sum(axis=1, keepdims=True), 1
        )
        pooled = np.hstack(
            [feature_maps.max(axis=1), (pool_weights[:, None] @ feature_maps)[:, 0]]
        )
        hidden = np.maximum(pooled @ self.dense + self.dense_bias, 0)
        logits = hidden @ self.output + self.output_bias
        return _Activations(patches, feature_maps, pool_weights, pooled, hidden, logits)

    def gradients(self, char_ids: np.ndarray, labels: np.ndarray) -> CharCnn:
        """Compute the gradient of the mean log loss with respect to each weight array."""
        patches, feature_maps, pool_weights, pooled, hidden, logits = self.forward(
            char_ids
        )
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_maxima, d_means = np.hsplit(d_hidden @ self.dense.T, 2)
        d_maps = pool_weights[:, :, None] * d_means[:, None]
        d_maps[
            np.arange(len(feature_maps))[:, None],
            feature_maps.argmax(axis=1),
            np.arange(FILTERS),
        ] += d_maxima
        d_maps *= feature_maps > 0
        d_embedded = np.zeros((*char_ids.shape, EMBEDDING), feature_maps.dtype)
        for shift, d_patch in enumerate(
            np.split(d_maps @ self.kernel.T, KERNEL, axis=2)
        ):
            d_embedded[:, shift : shift + d_patch.shape[1]] += d_patch
        d_embedding_columns = [
            np.bincount(char_ids.ravel(), column, 2 * INSIDE)
            for column in d_embedded.reshape(-1, EMBEDDING).T
        ]
        return CharCnn(
            embedding=np.column_stack(d_embedding_columns),
            kernel=(patches.transpose(0, 2, 1) @ d_maps).sum(axis=0),
            kernel_bias=d_maps.sum(axis=(0, 1)),
            dense=pooled.T @ d_hidden,
            dense_bias=d_hidden.sum(axis=0),
            output=d_logits @ hidden,
            output_bias=d_logits.sum(keepdims=True),
        )


def init_char_cnn(rng: np.random.Generator, dtype: type = np.float32) -> CharCnn:
    """Create a network with random weights, using He initialization for ReLU activations."""

    def init_layer(fan_in: int, *output_dims: int) -> tuple[np.ndarray, np.ndarray]:
        return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, *output_dims)), np.zeros(
            output_dims or 1
        )

    embedding = rng.normal(0, 0.3, (2 * INSIDE, EMBEDDING))
    layers = (
        *init_layer(KERNEL * EMBEDDING, FILTERS),
        *init_layer(2 * FILTERS, HIDDEN),
        *init_layer(HIDDEN),
    )
    return CharCnn(*(weights.astype(dtype) for weights in (embedding, *layers)))


def fit(
    snippets: Sequence[Snippet],
    labels: np.ndarray,
    steps: int = 600,
    learning_rate: float = 0.02,
) -> CharCnn:
    """Train with Adam on random mini-batches, using linear learning rate decay and a fixed seed."""
    rng = np.random.default_rng(0)
    char_ids, counts = encode(snippets)
    labels = np.repeat(labels, counts).astype(np.float32)
    model = init_char_cnn(rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    for step in range(1, steps + 1):
        batch = rng.integers(len(char_ids), size=INPUTS_PER_STEP)
        gradients = model.gradients(char_ids[batch], labels[batch])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
