"""Byte-pair encoding using backtracking search instead of iterative merging.

Merging symbols by priority produces the unique token sequence in which every adjacent pair is
compatible, meaning that re-encoding the pair's characters yields the same two tokens. The search
builds that sequence from left to right. It tries tokens from longest to shortest and backtracks to
the previous token when none is valid. Only one compatible sequence can reach a given position, so
failed positions are recorded in a bitfield and never retried.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from cardsieve.llm.automaton import NO_MATCH, Automaton, find_longest_prefix

# Size of the pair compatibility cache (a prime).
CACHE_SLOTS = 2_000_003

# Below this many active searches, a vectorized step costs more than advancing each one separately.
SEARCHES_PER_STEP = 64


class MergeRules:
    """A vocabulary's ``pieces`` indexed by token id (empty for special ids) and merge ``scores``.

    ``unknown`` is the token id used for any single out-of-vocabulary character.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], unknown_id: int):
        ids = {piece: id_ for id_, piece in enumerate(pieces) if piece}
        self.pieces, self.unknown = pieces, unknown_id
        self.scores = {piece: scores[id_] for piece, id_ in ids.items()}
        self.lengths = np.array([max(len(piece), 1) for piece in pieces], np.int32)
        self.shorter = np.array(
            [find_longest_prefix(piece[:-1], ids) for piece in pieces], np.int32
        )
        self._automaton = Automaton.of(ids)

    def split(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``code_points`` and return the tokens' start offsets and ids."""
        longest_matches = self._automaton.longest_matches(code_points)
        return _BacktrackingSearch(
            self, np.where(longest_matches == NO_MATCH, self.unknown, longest_matches)
        ).run()

    def compatible(self, left: int, right: int) -> bool:
        """Return whether re-encoding the characters of two tokens yields the same two tokens."""
        pair_key = left * len(self.pieces) + right
        entry = self._verdicts[pair_key % CACHE_SLOTS]
        if entry >> 1 != pair_key:
            texts = [self.pieces[id_] for id_ in (left, right) if id_ != self.unknown]
            entry = 2 * pair_key + (self._merged("".join(texts)) == texts)
            self._verdicts[pair_key % CACHE_SLOTS] = entry
        return entry & 1 == 1

    def all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply :meth:`compatible` element-wise to two arrays of token ids."""
        vocab_size = len(self.pieces)
        pair_keys = left.astype(np.int64) * vocab_size + right
        entries = np.asarray(self._verdicts)[pair_keys % CACHE_SLOTS]
        is_miss = entries >> 1 != pair_keys
        missing_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
        entries[is_miss] = np.take(
            [
                self.compatible(*divmod(key, vocab_size))
                for key in missing_keys.tolist()
            ],
            inverse,
        )
        return entries & 1 == 1

    @cached_property
    def _verdicts(self) -> array:
        return array("q", [-1]) * CACHE_SLOTS

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to the text of up to two tokens: highest score first, leftmost on ties."""
        get_score, symbols = self.scores.get, list(text)
        scores = [
            get_score(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        while scores and (best_score := max(scores)) > -math.inf:
            i = scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols


class _BacktrackingSearch:
    """Search state for one text, with one search per segment whose boundaries no token crosses.

    For each position, ``trying`` holds the current candidate token and ``before`` the previous token.
    """

    def __init__(self, rules: MergeRules, longest_matches: np.ndarray):
        self.rules, self.trying = rules, longest_matches
        self.before = np.full(len(longest_matches), NO_MATCH, np.int32)
        self.failed = np.zeros(len(longest_matches) // 8 + 1, np.uint8)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Advance all searches in vectorized steps, then finish the last few sequentially."""
        offsets = np.arange(len(self.trying))
        max_ends = np.maximum.accumulate(offsets + self.rules.lengths[self.trying])
        limit = 1 + offsets[max_ends == offsets + 1]
        position = np.append(0, limit)[:-1]
        self.before[position] = self.rules.unknown
        while len(position) >= SEARCHES_PER_STEP:
            position = self._step(position, limit)
            position, limit = position[position < limit], limit[position < limit]
        for search in zip(position.tolist(), limit.tolist()):
            self._finish(*search)
        has_failed = np.unpackbits(
            self.failed, count=len(offsets), bitorder="little"
        ).view(bool)
        starts = np.flatnonzero((self.before != NO_MATCH) & ~has_failed)
        return starts, self.trying[starts]

    def _step(self, position: np.ndarray, limit: np.ndarray) -> np.ndarray:
        rules = self.rules
        candidates = self.trying
        previous = self.before
        failed = self.failed
        token = candidates[position]
        end = position + rules.lengths[token]
        is_valid = failed[end >> 3] >> (end & 7) & 1 == 0
        is_valid[is_valid] = rules.all_compatible(
            previous[position[is_valid]], token[is_valid]
        )
        has_next = is_valid & (end < limit)
        previous[end[has_next]] = token[has_next]
        position = np.where(is_valid, end, position)
        rejected = np.flatnonzero(~is_valid)
        while len(rejected):
            candidates[position[rejected]] = shorter = rules.shorter[
                candidates[position[rejected]]
            ]
            rejected = rejected[shorter == NO_MATCH]
            failed_positions = position[rejected]
            np.bitwise_or.at(
                failed,
                failed_positions >> 3,
                (1 << (failed_positions & 7)).astype(np.uint8),
            )
            position[rejected] -= rules.lengths[previous[failed_positions]]
        return position

    def _finish(self, position: int, limit: int) -> None:
        tables = (
            self.trying,
            self.before,
            self.failed,
            self.rules.lengths,
            self.rules.shorter,
        )
        candidates, previous, failed, lengths, shorter = map(memoryview, tables)
        while True:
            token = candidates[position]
            end = position + lengths[token]
            is_viable = not failed[end >> 3] >> (end & 7) & 1
            if is_viable and self.rules.compatible(previous[position], token):
                if end == limit:
                    return
                position, previous[end] = end, token
                continue
            while shorter[candidates[position]] == NO_MATCH:
                failed[position >> 3] |= 1 << (position & 7)
                position -= lengths[previous[position]]
            candidates[position] = shorter[candidates[position]]
