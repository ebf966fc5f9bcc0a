"""Secret detection using three regex rules and a character-level CNN for ambiguous candidates."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardsieve.llm import char_cnn
from cardsieve.llm.boosting import sigmoid
from cardsieve.llm.char_cnn import AFTER, BEFORE, CharCnn, Snippet
from cardsieve.llm.corpus import Columns, bounded_sample, apply_text_udf, report

MAX_EXAMPLES = 20_000
MODEL_RULE_NAME = "model"


class Rule(NamedTuple):
    """A regex rule that extracts the last capture group of each leftmost ``pattern`` match.

    The captured text must have at least ``min_length`` characters and, if the ``sign`` regex is
    set, contain a match for it.
    """

    kind: str
    pattern: str
    min_length: int
    sign: str = ""


class Span(NamedTuple):
    """A half-open range of code points in a text, plus the start offset of the full match."""

    kind: str
    start: int
    end: int
    match_start: int


# Matches of these rules are always reported.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 20),
    Rule("hex", r"([0-9a-f]{24,})", 24),
)

# Matches of these rules are reported only if the model classifies them as secrets: values of
# credential-like keys, passwords in URLs, and long tokens with a digit or camelCase boundary.
CANDIDATE_RULES = (
    Rule(
        MODEL_RULE_NAME,
        r"""(?i)(?:pass|pwd|key|auth|credential|secret|token)\w{0,20}["']? *[:=]>? *["']?"""
        r"""([!#-&(-+\--:<-~]+)""",
        6,
    ),
    Rule(MODEL_RULE_NAME, r"://[\w.%-]*:([!-.0-?A-~]+)@", 4),
    Rule(
        MODEL_RULE_NAME,
        r"([\w+/-][\w+/.-]{14,}[\w+/-]=*)",
        16,
        sign=r"[0-9]|[a-z][A-Z]",
    ),
)


def find_spans(texts: pa.Array, rules: Sequence[Rule]) -> list[list[Span]]:
    """Return the matching spans for each text, sorted by start offset and then by rule order.

    Arrow's linear-time regex engine prefilters the texts before ``re`` extracts the offsets.
    """
    spans = [[] for _ in range(len(texts))]
    for kind, pattern, min_length, required_pattern in rules:
        regex = re.compile(pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, required_pattern or pattern)
        ).to_pylist():
            for match in regex.finditer(texts[row].as_py()):
                candidate = match[regex.groups]
                if len(candidate) >= min_length and re.search(
                    required_pattern, candidate
                ):
                    spans[row].append(
                        Span(kind, *match.span(regex.groups), match.start())
                    )
    return [sorted(text_spans, key=lambda span: span.start) for text_spans in spans]


def extract_snippets(
    texts: pa.Array, spans: Sequence[Sequence[Span]]
) -> Iterator[list[Snippet]]:
    """Yield each text's spans as snippets that include the model's context window."""
    for scalar, text_spans in zip(texts, spans):
        text = scalar.as_py() if text_spans else ""
        yield [
            Snippet(
                text[max(start - BEFORE, 0) : start],
                text[start:end],
                text[end : end + AFTER],
            )
            for _, start, end, _ in text_spans
        ]


@dataclass(frozen=True)
class SecretScanner:
    """A secret classifier: a CNN, its Platt scaling parameters and a probability threshold."""

    network: CharCnn
    slope: float
    intercept: float
    threshold: float

    @classmethod
    def train(
        cls, findings: DataFrame, recall: float = 0.98, max_examples: int = MAX_EXAMPLES
    ) -> SecretScanner:
        """Train a scanner on at most ``max_examples`` labelled findings.

        Each finding has a ``candidate``, its ``before`` and ``after`` context, and an ``is_secret``
        label. Rows missing the candidate or label are dropped. A quarter of the candidates is held
        out for calibration. The threshold is 0.5, lowered if necessary to reach the target
        ``recall`` on new secrets from the same distribution as the holdout set.
        """
        examples = findings.where(
            "candidate <> '' AND is_secret IS NOT NULL"
        ).selectExpr(
            f"right(coalesce(before, ''), {BEFORE}) AS before",
            "candidate",
            f"left(coalesce(after, ''), {AFTER}) AS after",
            "boolean(is_secret) AS is_secret",
            "pmod(hash(candidate), 4) = 0 AS held_out",
        )
        rows = bounded_sample(examples.distinct(), max_examples).collect()

        def get_split(held_out: bool) -> tuple[list[Snippet], np.ndarray]:
            split_rows = [row for row in rows if row.held_out == held_out]
            labels = np.array([row.is_secret for row in split_rows])
            if len(set(labels)) < 2:
                raise ValueError(
                    "too few secrets or harmless findings to fit and to calibrate"
                )
            return [Snippet(*row[:3]) for row in split_rows], labels

        snippets, labels = get_split(held_out=True)
        network = char_cnn.fit(*get_split(held_out=False))
        logits = network.logits(snippets)
        slope, intercept = fit_platt_scaling(logits, labels)
        recall_threshold = find_recall_threshold(
            sigmoid(slope * logits[labels] + intercept), recall
        )
        return cls(network, slope, intercept, min(recall_threshold, 0.5))

    def chances(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the calibrated probability that each snippet's candidate is a secret."""
        return sigmoid(self.slope * self.network.logits(snippets) + self.intercept)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Scan documents for secrets and return each row's ``doc_id`` and ``findings``.

        Findings are sorted by start offset, then by kind in :data:`RULES` order. The CNN adds
        findings of kind ``model`` unless they are contained in an earlier finding. Null or empty
        texts have no findings. Rows are scanned independently, regardless of their id.

        Each finding has ``kind``, ``start``, ``end``, ``chance`` and ``match_start`` fields.
        ``start`` is the offset of the secret itself, while ``match_start`` is the offset of the
        full match, which for an assignment begins at the key.
        """
        finding_schema = (
            "kind string, start long, end long, chance double, match_start long"
        )
        return report(
            docs,
            apply_text_udf(self._scan, f"findings array<struct<{finding_schema}>>"),
        )

    def _scan(self, texts: pa.Array) -> Columns:
        spans = find_spans(texts, RULES + CANDIDATE_RULES)
        snippets = [
            snippet
            for text_snippets in extract_snippets(texts, spans)
            for snippet in text_snippets
        ]
        probabilities = iter(self.chances(snippets).tolist())
        scored_by_text = (
            zip(text_spans, islice(probabilities, len(text_spans)))
            for text_spans in spans
        )
        return {
            "findings": [
                list(self._reported(scored_spans)) for scored_spans in scored_by_text
            ]
        }

    def _reported(self, scored_spans: Iterator[tuple[Span, float]]) -> Iterator[tuple]:
        max_end = 0
        for span, probability in scored_spans:
            if span.kind != MODEL_RULE_NAME or (
                probability >= self.threshold and span.end > max_end
            ):
                max_end = max(max_end, span.end)
                yield span.kind, span.start, span.end, probability, span.match_start


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map logits to calibrated log odds, using Newton's method."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design @ coefficients)
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probabilities))
    return float(coefficients[0]), float(coefficients[1])


def find_recall_threshold(positive_scores: np.ndarray, recall: float) -> float:
    """Return the highest threshold in ``positive_scores`` that meets ``recall`` on new secrets.

    A new secret scores below the k-th lowest of n scores with probability k / (n + 1). Returns 0
    if there are too few positive examples to guarantee the target recall.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    rank = math.floor((1 - recall) * (len(positive_scores) + 1))
    return float(np.sort(positive_scores)[rank - 1]) if rank else 0.0
