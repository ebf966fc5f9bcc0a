"""An Aho-Corasick automaton that finds the longest pattern starting at every position."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# A sentinel outside the Unicode range, so no match can span it.
SEPARATOR_CODE_POINT = 0x110000
NO_MATCH = -1

SEGMENT_LENGTH = 250


def find_longest_prefix(text: str, ids: Mapping[str, int]) -> int:
    """Return the id of the longest prefix of ``text`` found in ``ids``, or :data:`NO_MATCH`."""
    while text and text not in ids:
        text = text[:-1]
    return ids.get(text, NO_MATCH)


@dataclass(frozen=True)
class Automaton:
    """A right-to-left automaton whose states are pattern suffixes; state 0 is the empty suffix.

    States are ordered by ``depth``, and each is reached from its ``parent`` by a transition on
    ``code``. A state's ``failure`` link is its longest proper prefix that is also a state, and its
    ``match`` is the id of its longest prefix that is a pattern.
    """

    depth: np.ndarray
    parent: np.ndarray
    code: np.ndarray
    failure: np.ndarray
    match: np.ndarray

    @classmethod
    def of(cls, patterns: Mapping[str, int]) -> Automaton:
        """Build the automaton from a mapping of non-empty patterns to ids."""
        suffixes = {
            pattern[n:] for pattern in patterns for n in range(len(pattern) + 1)
        }
        states = {
            suffix: state for state, suffix in enumerate(sorted(suffixes, key=len))
        }

        def build_state(suffix: str) -> tuple[int, ...]:
            failure = find_longest_prefix(suffix[:-1], states)
            match = find_longest_prefix(suffix, patterns)
            return (
                len(suffix),
                states[suffix[1:]],
                ord(suffix[:1] or "\0"),
                failure,
                match,
            )

        return cls(*np.array(list(map(build_state, states)), np.int32).T.copy())

    def longest_matches(self, code_points: np.ndarray) -> np.ndarray:
        """Return the id of the longest pattern starting at each position of ``code_points``.

        A state depends on at most as many characters as the longest pattern has, so the text is
        split into segments that overlap by that length and are scanned in one vectorized pass.
        """
        (columns, transitions, char_matches), max_depth = self._tables, int(
            self.depth[-1]
        )
        n_segments = len(code_points) // SEGMENT_LENGTH + 1
        padded = np.pad(
            columns[code_points],
            (0, n_segments * SEGMENT_LENGTH + max_depth - len(code_points)),
        )
        states = np.zeros(n_segments, transitions.dtype)
        history = []
        for offset in reversed(range(SEGMENT_LENGTH + max_depth)):
            states = transitions[padded[offset::SEGMENT_LENGTH][:n_segments], states]
            history.append(states)
        states = np.column_stack(history[::-1][:SEGMENT_LENGTH]).ravel()[
            : len(code_points)
        ]
        return np.where(states > 0, self.match[states], char_matches[code_points])

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The column index per code point, the transition table and the single-character matches.

        Transitions are indexed by column and state. Characters that appear in no multi-character
        pattern share column 0, which always transitions to the empty state.
        """
        alphabet = np.union1d(
            self.code[self.depth > 1], self.code[self.parent[self.depth == 2]]
        )
        columns = np.zeros(SEPARATOR_CODE_POINT + 1, np.int32)
        char_matches = np.full(SEPARATOR_CODE_POINT + 1, NO_MATCH, np.int32)
        columns[alphabet] = np.arange(1, len(alphabet) + 1)
        char_matches[self.code[self.depth == 1]] = self.match[self.depth == 1]
        transitions = np.zeros(
            (len(alphabet) + 1, len(self.code)), np.min_scalar_type(len(self.code))
        )
        for depth in range(self.depth[-1] + 1):
            level, children = (
                np.flatnonzero(self.depth == d) for d in (depth, depth + 1)
            )
            transitions[:, level] = transitions[:, self.failure[level]]
            transitions[columns[self.code[children]], self.parent[children]] = children
        transitions[0] = 0
        return columns, transitions, char_matches
