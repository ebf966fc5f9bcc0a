"""Compare the corpus queries that are expressible in plain SQL with their reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from cardsieve.llm import queries
from tests.llm.corpora import EDGE_CASE_TEXTS, read_texts, write_corpus
from tests.support import assert_same_rows, read_reference_sql


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.benchmark_contamination]
)
def test_matches_reference_sql(spark, data_root, tmp_path, query):
    docs = [*read_texts(data_root / "sf0.001"), *enumerate(EDGE_CASE_TEXTS * 2, 9000)]
    items = [
        *read_texts(data_root / "sf0.001", "benchmark"),
        (90, "One!"),
        (100, "123"),
        (7, None),
    ]
    folder = write_corpus(tmp_path, docs, items=items)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(read_reference_sql(query))
        result = query(spark, folder)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
