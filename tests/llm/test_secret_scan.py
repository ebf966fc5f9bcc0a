"""Test the detection rules against a reference, and the character CNN on unseen findings.

All credentials in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from cardsieve.llm import char_cnn, queries
from cardsieve.llm.boosting import sigmoid
from cardsieve.llm.char_cnn import Snippet
from cardsieve.llm.secret_examples import (
    SNIPPET_SCHEMA,
    generate_synthetic_findings,
    build_seed_findings,
)
from cardsieve.llm.secret_scan import (
    SecretScanner,
    fit_platt_scaling,
    find_recall_threshold,
)
from tests.llm.corpora import documents, make_edge_case_rows, read_texts
from tests.support import assert_same_rows, create_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_expected_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@pytest.fixture(scope="module")
def scanner(spark, data_root):
    return SecretScanner.train(
        build_seed_findings(queries.read_table(spark, data_root / "sf0.001"))
    )


def test_rule_spans_match_reference(spark, scanner):
    texts = [
        f"🙂é Token = '{'ab12' * 6}' and {'f' * 23} then {'e' * 24}",
        'PASSWD:short secret=token=abcdef "ApiKey" : "abc.def" toKen=abcdefg ſecret=abcdefg',
        f"AKIA{'A' * 15} xAKIA{'1' * 30}z api_key=AKIA{'B' * 16} password\t=abcdefg",
        "token=abcdef " * 3000 + "0" * 50_000,
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    result = scanner.scan(documents(spark, rows)).collect()
    rule_spans = [
        (doc_id, tuple(f[:3] for f in findings if f.kind != "model"))
        for doc_id, findings in result
    ]
    assert_same_rows(
        rule_spans, [(doc_id, find_expected_spans(text)) for doc_id, text in rows]
    )


def test_model_detects_secrets_missed_by_rules(spark, scanner):
    secrets = [
        "ghp_Zk3Vq8LmT1xR7bYw2NcJ5hUa9PdE4sGf6OiQ",
        "Tr0ub4dor&3x",
        "q7W!zR2m$Lp9",
    ]
    text = (
        f"please use {secrets[0]} for the build, with pwd={secrets[1]} or else"
        f" mysql://admin:{secrets[2]}@server. Request 123e4567-e89b-12d3-a456-426614174000 called"
        " getDefaultCacheManager on order 4111111111111111 today"
    )
    findings = scanner.scan(documents(spark, [(1, text)])).first().findings
    assert [(f.kind, text[f.start : f.end]) for f in findings] == [
        ("model", s) for s in secrets
    ]


def test_model_has_high_recall_and_is_calibrated_on_unseen_findings(scanner):
    findings = generate_synthetic_findings([], 3000, seed=99)
    labels = np.array([finding[-1] for finding in findings])
    probabilities = scanner.chances([Snippet(*finding[:3]) for finding in findings])
    predictions = probabilities >= scanner.threshold
    assert predictions[labels].mean() >= 0.97 and predictions[~labels].mean() <= 0.03
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.015)


def test_same_value_is_classified_by_context(scanner):
    value = "9f8a7c31d2e4b6a05c1d"
    snippets = [Snippet(f"and {prefix}", value, " ") for prefix in ("pwd=", "commit ")]
    password_score, commit_score = scanner.chances(snippets)
    assert password_score > scanner.threshold > commit_score


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = char_cnn.init_char_cnn(rng, np.float64)
    inputs, _ = char_cnn.encode(
        [Snippet(*row[:3]) for row in generate_synthetic_findings([], 4)]
    )
    labels = np.arange(len(inputs)) % 2

    def compute_loss(name, delta):
        logits = (
            network._replace(**{name: getattr(network, name) + delta})
            .forward(inputs)
            .logits
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(inputs, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        difference = compute_loss(name, step) - compute_loss(name, -step)
        assert difference == pytest.approx(2 * np.sum(gradient * step), rel=1e-3)


def test_platt_scaling_and_recall_threshold():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 5, 20_000)
    labels = rng.uniform(size=len(logits)) < sigmoid(0.4 * logits - 1)
    assert fit_platt_scaling(logits, labels) == pytest.approx((0.4, -1), abs=0.05)
    assert find_recall_threshold(np.arange(1, 100) / 100, recall=0.95) == 0.05
    assert find_recall_threshold(np.array([0.9, 0.8]), recall=0.95) == 0


def test_rejects_single_class_training_data(spark):
    rows = [(None, f"value{n}", None, True) for n in range(20)] + [
        ("", None, "", False)
    ]
    with pytest.raises(ValueError, match="too few"):
        SecretScanner.train(
            create_df(spark, f"{SNIPPET_SCHEMA}, is_secret boolean", rows)
        )


def test_query_assignment_spans_include_key(spark, scanner, tmp_path, monkeypatch):
    monkeypatch.setattr(SecretScanner, "train", lambda _: scanner)
    text = f"🙂 Token = '{'ab12' * 6}' passwd:short AKIA{'A' * 16}SECRET=abcdef"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    row = queries.secret_scan(spark, str(tmp_path)).first()
    expected = ["assign:2:35", "hex:11:35", "access:50:76", "assign:70:83"]
    assert row[1:5] == (
        2,
        1,
        1,
        hashlib.sha256(",".join(expected).encode()).hexdigest(),
    )
    assert [
        span for span in row.spans.split(",") if span.startswith(tuple(SECRET_RULES))
    ] == expected


def test_query_preserves_rule_spans_with_few_false_positives(spark, data_root):
    result = {
        row.doc_id: row
        for row in queries.secret_scan(spark, data_root / "sf0.01").collect()
    }
    for doc_id, text in read_texts(data_root / "sf0.01"):
        spans, row = find_expected_spans(text, whole_matches=True), result[doc_id]
        expected = ["{}:{}:{}".format(*span) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in SECRET_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(SECRET_RULES))
        ] == expected
    assert sum(row.n_assign for row in result.values()) > 5
    assert sum(row.n_model > 0 for row in result.values()) <= 5
