"""Helpers for building small test datasets and comparing query results."""

from __future__ import annotations

import importlib
import importlib.util
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve import tables
from cardsieve.settings import ENTITIES, FEEDS
from cardsieve.tables import Table

DAWN, OPEN = date(1800, 1, 1), date(3000, 1, 1)

INPUT_TABLES = {
    table.name: table
    for table in (
        Table(tables.TRANSACTIONS.name, tables.TRANSACTION_COLUMNS),
        *tables.HISTORIES.values(),
        *(entity.source for entity in ENTITIES),
        *(feed.delivered for feed in FEEDS),
        tables.LANDING_FILES,
    )
}
_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write tuples, given in the input table's column order, to a single Parquet file."""
    types = INPUT_TABLES[table_name].types
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in types.items()}
    )
    records = [dict(zip(types, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_folder(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    assert set(rows) <= set(INPUT_TABLES)
    for name in INPUT_TABLES:
        write_rows(folder / f"{name}.parquet", name, rows.get(name, ()))
    return str(folder)


def read_rows(folder: str | Path, table_name: str) -> list[tuple]:
    """Read a table from a data folder as a list of tuples."""
    table = pq.read_table(Path(folder) / f"{table_name}.parquet")
    return [tuple(row.values()) for row in table.to_pylist()]


def create_df(spark, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def run_ahead(request, compute: Callable[[str], object]) -> Iterator[dict[str, Future]]:
    """Submit ``compute(name)`` for every selected test that uses the calling fixture.

    Yields futures keyed by the tests' ``name`` parameter. Query planning dominates the runtime
    on small inputs, so running the queries concurrently is much faster.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {name: pool.submit(compute, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, folder: str | Path) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against a data folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_reference_sql(query) -> str | None:
    """Return a built-in query's reference SQL from its sibling ``_sql`` module, if any."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to an unordered multiset, rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, reporting a sample of any differences."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"unexpected: {extra[:4]}\nmissing: {missing[:4]}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> int:
    """Assert that ``result`` matches DuckDB's output for ``sql`` and return the row count."""
    columns, expected = run_sql(sql, folder)
    assert result.columns == columns
    assert_same_rows(result, expected)
    return len(expected)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC from score ranks, giving ties half credit."""
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def get_final_plan(rows: DataFrame, whole: bool = False) -> str:
    """Execute a DataFrame and return its final adaptive (AQE) physical plan.

    Set ``whole`` to also return the initial plans, including those of cached DataFrames.
    """
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return plan if whole else plan.split("== Initial Plan ==")[0]


@contextmanager
def scratch_steps(spark) -> Iterator[set[Path]]:
    """Yield a set that is filled on exit with the intermediate table paths the block wrote."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    new_paths = set()
    existing_paths = set(checkpoint_dir.glob("cardsieve-step-*"))
    yield new_paths
    new_paths |= set(checkpoint_dir.glob("cardsieve-step-*")) - existing_paths


@contextmanager
def session_settings(spark, conf: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def at(text: str) -> datetime:
    """Parse ``MM-dd HH:mm[:ss[.f]]`` as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def day(text: str) -> date:
    """Parse ``MM-dd`` as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def make_transaction(
    trans_id, time, card, amt=100, result="SUCCESS", terminal="T1", kind="PAYMENT"
):
    """Build a row for the transactions fact table."""
    amount = None if amt is None else Decimal(amt)
    return (trans_id, time and at(time), card, kind, amount, result, terminal)


def version(*values, start=DAWN, end=OPEN) -> tuple:
    """Build an SCD2 history row, flagged as deleted unless it is open-ended."""
    return (*values, start, end, end != OPEN)


def client(client_id, passport, expires=None, phone=None, **period) -> tuple:
    """A version of a client whose name is made up for the tests."""
    return version(
        client_id, "Last", "First", None, None, passport, expires, phone, **period
    )


def owners(
    passports: Mapping[str, str | None], expires=None, contracts=None
) -> dict[str, list]:
    """Build history tables from a card-to-passport map, with one account and client per card."""
    expires, contracts = expires or {}, contracts or {}
    return {
        "dim_cards_hist": [version(card, f"A{card}") for card in passports],
        "dim_accounts_hist": [
            version(f"A{c}", contracts.get(c), f"C{c}") for c in passports
        ],
        "dim_clients_hist": [
            client(f"C{c}", p, expires.get(c)) for c, p in passports.items()
        ],
    }


def terminals(**cities: str | None) -> list[tuple]:
    """Build a current terminal history row for each ``terminal_id=city`` argument."""
    return [
        version(terminal, "POS", city, "Street") for terminal, city in cities.items()
    ]
