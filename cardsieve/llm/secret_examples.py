"""Labelled training data to bootstrap the secret scanner before any findings are triaged.

Real credentials cannot be shipped, so secrets and hard negatives are randomly generated from
well-known formats and embedded in corpus text. None of the generated values is a real credential.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.llm.char_cnn import AFTER, BEFORE
from cardsieve.llm.corpus import TEXT_EXPR, Columns, bounded_sample, apply_text_udf
from cardsieve.llm.secret_scan import RULES, find_spans, extract_snippets
from cardsieve.session import materialize

SNIPPET_SCHEMA = "before string, candidate string, after string"

# In a template, <name:min-max> expands to that many characters from the named alphabet, <word> to
# a word and <Word> to a capitalised word.
ALPHABETS = {
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "upper": string.digits + string.ascii_uppercase,
    "alnum": string.digits + string.ascii_letters,
    "url": string.digits + string.ascii_letters + "-_",
    "base": string.digits + string.ascii_letters + "+/",
    "any": string.digits + string.ascii_letters + "!#$%&*?^~",
    "mark": "!#$%&*",
    "star": "*",
    "x": "x",
}
_TEMPLATE_FIELD_PATTERN = re.compile(r"<(\w+)(?::(\d+)(?:-(\d+))?)?>")

# Publicly documented access token formats, which are secrets in any context.
TOKEN_TEMPLATES = (
    "ghp_<alnum:36>",
    "glpat-<url:20>",
    "xoxb-<digit:11-13>-<digit:11-13>-<alnum:24>",
    "sk_live_<alnum:24-34>",
    "sk-<alnum:32-48>",
    "AIza<url:35>",
    "ASIA<upper:16>",
    "hf_<alnum:34>",
    "npm_<alnum:36>",
    "SG.<url:22>.<url:43>",
    "eyJ<url:17-33>.eyJ<url:20-40>.<url:43>",
    "<base:40>",
    "<base:22-42>==",
    "<alnum:20-48>",
)
# Values that are secrets when they appear in SECRET_CONTEXTS.
PASSWORD_TEMPLATES = (
    "<any:8-20>",
    "<alnum:8-18>",
    "<Word><digit:2-4><mark:1>",
    "<hex:16-40>",
    "<HEX:16-40>",
)
# Placeholders that are benign even in SECRET_CONTEXTS.
PLACEHOLDER_TEMPLATES = (
    "${<word>_<word>}",
    "your_<word>_here",
    "<word>.<word>()",
    "<x:6-30>",
    "<star:6-30>",
)
# Long tokens that are benign in prose and in NEUTRAL_CONTEXTS.
HARD_NEGATIVE_TEMPLATES = (
    "<hex:8>-<hex:4>-<hex:4>-<hex:4>-<hex:12>",
    "<hex:16-40>",
    "<HEX:16-40>",
    "<digit:16>",
    "<digit:16-24>",
    "<digit:4>-<digit:4>-<digit:4>-<digit:4>",
    "<digit:4>-<digit:2>-<digit:2>T<digit:6>Z",
    "<digit:2-3>.<digit:3>.<digit:2-3>.<digit:3>/<digit:2>",
    "<word>-<word>-<digit:1>.<digit:1-2>.<digit:1-2>",
    "<word><Word><Word><Word>",
    "<Word><Word><Word><digit:0-2>",
    "<word>_<word>_<word><digit:1-4>",
    "<word><word><word>.<digit:1-4>",
    "<word><digit:1-2>.<word>.com",
    "/<word>/<word><digit:1-4>/<word>.<word>",
    "//www.<word>.org/<word>/<digit:2-6>",
    "IMG_<digit:8>_<digit:6>.jpg",
)

# A context is the (prefix, suffix) pair around a value.
PROSE_CONTEXT = (" ", " ")
SECRET_CONTEXTS = (
    (" pwd=", " "),
    ("\nDB_PASS=", "\n"),
    (' access_key = "', '" '),
    (' "auth": "', '", '),
    (" credentials: ", "\n"),
    (" password: ", " "),
    ("\nSECRET_KEY = '", "'\n"),
    (" Authorization: Bearer ", " "),
    (" <word>://<word>:", "@<word>"),
)
NEUTRAL_CONTEXTS = (
    PROSE_CONTEXT,
    (" ", ". "),
    ("\n", " "),
    (" <word>.<digit:2>@", " "),
    (" ", "@<word>"),
    (" id=", " "),
    (" commit ", " "),
    (" checksum: ", "\n"),
    (' <word> = "', '" '),
)
# Benign keys that resemble credential keys, and their typical values.
BENIGN_KEY_CONTEXTS = (
    (" author: ", " "),
    (" keywords: ", ", "),
    (" sort_key=", " "),
    (" key: ", " "),
)
BENIGN_VALUE_TEMPLATES = ("<word><word>", "<Word><word>", "<word>_<word>")

# Common technical words that supplement the corpus vocabulary.
COMMON_WORDS = (
    "account admin build cache client config data default example factory file get handler index"
    " local mail main manager module name query read release request server service test user value"
).split()

# Each entry is (templates, contexts, is_secret, sampling weight).
EXAMPLE_SPECS = (
    (TOKEN_TEMPLATES, (*NEUTRAL_CONTEXTS, *SECRET_CONTEXTS), True, 0.3),
    (PASSWORD_TEMPLATES, SECRET_CONTEXTS, True, 0.15),
    (PLACEHOLDER_TEMPLATES, SECRET_CONTEXTS, False, 0.08),
    (BENIGN_VALUE_TEMPLATES, BENIGN_KEY_CONTEXTS, False, 0.05),
    (HARD_NEGATIVE_TEMPLATES, NEUTRAL_CONTEXTS, False, 0.3),
    (HARD_NEGATIVE_TEMPLATES, (PROSE_CONTEXT,), False, 0.12),
)


def build_seed_findings(
    docs: DataFrame, n_synthetic: int = 8_000, max_docs: int = 1_000
) -> DataFrame:
    """Return ``n_synthetic`` generated findings plus assignments and access keys from ``docs``.

    At most ``max_docs`` documents are sampled. The sample also supplies context and vocabulary for
    the synthetic findings; an empty corpus supplies neither but still yields enough training data.
    """
    sample = materialize(
        bounded_sample(docs.selectExpr("doc_id", f"{TEXT_EXPR} AS text"), max_docs)
    )
    excerpts = sample.selectExpr(
        f"substring(text, length(text) div 2, {2 * (BEFORE + AFTER)})"
    )
    examples = generate_synthetic_findings(
        sorted(row[0] for row in excerpts.collect()), n_synthetic
    )
    synthetic_table = pa.table(
        list(zip(*examples)), names=["before", "candidate", "after", "is_secret"]
    )
    confirmed = apply_text_udf(
        _extract_confirmed_secrets, f"found array<struct<{SNIPPET_SCHEMA}>>"
    ).alias("rules")
    return docs.sparkSession.createDataFrame(synthetic_table).unionByName(
        sample.select(confirmed).selectExpr("inline(rules.found)", "true AS is_secret")
    )


def generate_synthetic_findings(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[tuple]:
    """Generate ``(before, candidate, after, is_secret)`` rows with context from ``excerpts``."""
    rng = random.Random(seed)
    vocabularies = (
        COMMON_WORDS,
        re.findall("[a-z]{3,}", " ".join(excerpts)) or COMMON_WORDS,
    )

    def render_field(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if name in ALPHABETS:
            length = rng.randint(int(min_length), int(max_length or min_length))
            return "".join(rng.choices(ALPHABETS[name], k=length))
        word = rng.choice(rng.choice(vocabularies))
        return word.capitalize() if name == "Word" else word

    def render_template(template: str) -> str:
        return _TEMPLATE_FIELD_PATTERN.sub(render_field, template)

    def sample_context() -> str:
        # Include some secret and benign neighbouring tokens, which must not affect the prediction.
        if rng.random() < 0.2:
            return render_template(
                f"{rng.choice(TOKEN_TEMPLATES + PASSWORD_TEMPLATES + HARD_NEGATIVE_TEMPLATES)} <word>"
            )
        if excerpts and rng.random() < 0.8:
            return rng.choice(excerpts)
        return render_template(rng.choice(["", "<Word> <word> <word> <word>"]))

    findings = []
    for templates, contexts, is_secret, _ in rng.choices(
        EXAMPLE_SPECS, [spec[-1] for spec in EXAMPLE_SPECS], k=count
    ):
        before, after = map(render_template, rng.choice(contexts))
        candidate = render_template(rng.choice(templates))
        findings.append(
            (sample_context() + before, candidate, after + sample_context(), is_secret)
        )
    return findings


def _extract_confirmed_secrets(texts: pa.Array) -> Columns:
    """Extract high-confidence rule matches, excluding bare hex strings, which may be checksums."""
    spans = find_spans(texts, [rule for rule in RULES if rule.kind != "hex"])
    return {"found": list(extract_snippets(texts, spans))}
