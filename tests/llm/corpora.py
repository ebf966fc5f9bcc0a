"""Small synthetic corpora and reference implementations for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Collection, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df, read_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc variant row result node label first places n_removed shortened kept score n_words"
    " bands key_hash draw content copy rank slice features ids findings dropped a.b"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "one",
    "ÄÖ x   İstanbul ſ K 漢字かな 🙂 é \x00 \x1c\x85 ▁ �",
    "x" * 70_000,
    "same " * 400,
    "123 456 ... ---",
)


def documents(spark, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Create a three-partition ``(doc_id, text)`` DataFrame with extra columns that may collide."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        create_df(spark, "doc_id long, text string", rows)
        .repartition(3)
        .select("*", *extra_columns)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a duplicate row and null ids."""
    duplicate_row = (first_id + 100, "a row that the table holds twice")
    null_id_rows = [(None, None), (None, "a text without an id")]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        *null_id_rows,
    ]


def generate_random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate random words of 2 to 11 characters from ``alphabet``."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def edited(rng: random.Random, words: Sequence[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` of them replaced by random words."""
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        generate_random_words(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def shingles(text: str | None, ngram_size: int) -> set[tuple[str, ...]]:
    """Return the distinct lowercased word n-grams; a text shorter than one n-gram is one shingle."""
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + ngram_size])
        for i in range(max(len(words) - ngram_size + 1, bool(words)))
    }


def compute_jaccard_components(sets: Sequence[set]) -> list[int]:
    """Label each set with its connected component's lowest index, by all-pairs Jaccard >= 0.8."""
    roots = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            roots[i] != roots[j]
            and left
            and 4 * len(right) <= 5 * len(left) <= 6.25 * len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= 80 * (len(left) + len(right) - overlap):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return roots


def find_repeated_positions(
    sequences: Iterable[Sequence[str]], ngram_size: int
) -> list[set[int]]:
    """Return, for each sequence, the token positions covered by previously seen n-grams."""
    seen, results = set(), []
    for tokens in sequences:
        positions = set()
        for start in range(len(tokens) - ngram_size + 1):
            ngram = tuple(tokens[start : start + ngram_size])
            if ngram in seen:
                positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        results.append(positions)
    return results


def remove_repeated_ngrams(
    sequences: Collection[Sequence[str]], ngram_size: int
) -> list[list[str]]:
    """Return each sequence without the tokens covered by previously seen n-grams."""
    return [
        [token for i, token in enumerate(tokens) if i not in positions]
        for tokens, positions in zip(
            sequences, find_repeated_positions(sequences, ngram_size)
        )
    ]


def deduplicate_and_sort(
    rows: Iterable[tuple[int | None, str | None]],
) -> list[tuple[int | None, str | None]]:
    """Return the distinct rows sorted by id, nulls last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0))


def read_texts(folder: Path, table: str = "documents") -> list[tuple[int, str | None]]:
    """Read the ``(id, text)`` pairs from a generated table."""
    return [row[:2] for row in read_rows(folder, table)]


def write_corpus(folder: Path, docs=(), labels=(), items=()) -> str:
    """Write ``(doc_id, text)``, ``(doc_id, quality)`` and ``(item_id, text)`` rows as Parquet."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [
                (doc_id, text, None, None, len(text) if text else None)
                for doc_id, text in docs
            ],
        ),
        "labels": ({"doc_id": long_type, "quality": pa.int32()}, labels),
        "benchmark": ({"item_id": long_type, "text": string_type}, items),
    }
    for name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
