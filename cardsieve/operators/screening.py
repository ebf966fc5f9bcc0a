"""Cast source rows and enforce key and length constraints, which Parquet tables do not enforce.

A row that violates a constraint gets the first ``reason`` that applies:

``null_id``       a key column is null
``null_value``    another required column is null
``bad_date``      a timestamp is present but is not strictly valid ``yyyy-MM-dd HH:mm:ss[.ffffff]``
``bad_amount``    an amount is missing or cannot be parsed
``too_long``      a string exceeds its length limit, ignoring trailing spaces
``key_conflict``  rows with the same key differ after casting
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, struct, xxhash64

from cardsieve.functions.amounts import MONEY_TYPE, parse_amount
from cardsieve.functions.sql import exprs
from cardsieve.functions.text import trim_excess_spaces
from cardsieve.functions.times import parse_timestamp
from cardsieve.operators.skew import Lookup, skew_join
from cardsieve.tables import Table


def validate_rows(
    rows: DataFrame, table: Table, clean: Collection[str] = ()
) -> DataFrame:
    """Add ``record``, the row cast to the schema of ``table``, and ``reason``, null if it is valid.

    The source columns are preserved for the quarantine table. ``clean`` lists the amount columns
    to parse from free-form text; any other amount must be a plain number.
    """
    source_types = dict(rows.dtypes)
    string_timestamp_cols = [
        name
        for name, sql_type in table.columns.items()
        if sql_type == "timestamp_ntz" and source_types[name] == "string"
    ]

    def cast_column(name: str) -> Column:
        if name in clean:
            return parse_amount(name)
        if name in string_timestamp_cols:
            return parse_timestamp(name)
        if name in table.limits:
            return trim_excess_spaces(name, table.limits[name])
        return expr(f"try_cast({name} AS {table.columns[name]})")

    amount_cols = [
        name for name, sql_type in table.columns.items() if sql_type == MONEY_TYPE
    ]
    checks_by_reason = {
        "null_id": [f"{name} IS NULL" for name in table.key],
        "null_value": [f"{name} IS NULL" for name in table.not_null],
        "bad_date": [
            f"{name} IS NOT NULL AND record.{name} IS NULL"
            for name in string_timestamp_cols
        ],
        "bad_amount": [f"record.{name} IS NULL" for name in amount_cols],
        "too_long": [
            f"length(record.{name}) > {limit}" for name, limit in table.limits.items()
        ],
    }
    cases = [
        f"WHEN {' OR '.join(checks)} THEN '{name}'"
        for name, checks in checks_by_reason.items()
        if checks
    ]
    reason_sql = f"CASE {' '.join(cases)} END" if cases else "string(NULL)"
    record = struct(*(cast_column(name).alias(name) for name in table.columns))
    return rows.withColumn("record", record).withColumn("reason", expr(reason_sql))


def settle_keys(
    screened: DataFrame,
    table: Table,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
    invalid_rows_compete: bool = False,
) -> DataFrame:
    """Deduplicate validated rows by key (``key_value``) and the ``within`` columns.

    ``conflict`` is true if the key's valid rows differ; with ``invalid_rows_compete``, invalid rows
    are compared too. If the key is ``accepted``, ``record`` holds its single typed row.
    ``valid_rows`` and ``invalid_rows`` are row counts including duplicates, and each ``carry``
    column takes its minimum over the valid rows. Rows differ if and only if their minimum and
    maximum differ, so a plain aggregation suffices and duplicates are combined before the shuffle.
    """
    candidate_sql = (
        "record" if invalid_rows_compete else "IF(reason IS NULL, record, NULL)"
    )
    return (
        screened.groupBy(*within, _key_value(table))
        .agg(
            *exprs(
                f"min({candidate_sql}) AS record",
                f"NOT min({candidate_sql}) <=> max({candidate_sql}) AS conflict",
                "count_if(reason IS NULL) AS valid_rows",
                "count(reason) AS invalid_rows",
                *(f"min(IF(reason IS NULL, {name}, NULL)) AS {name}" for name in carry),
            )
        )
        .selectExpr("*", "valid_rows > 0 AND NOT conflict AS accepted")
    )


def resolve_materialized_keys(
    screened: DataFrame,
    table: Table,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate like :func:`settle_keys`, for input that yields the same rows on every read.

    A first pass counts rows per key hash. A unique hash implies a unique key, so those rows are
    resolved without a shuffle; only the rest are sorted and shuffled. Falls back to shuffling all
    rows if there are too many duplicate hashes to broadcast.
    """
    key_cols = [*within, _key_value(table)]
    hashed = screened.withColumn("key_hash", xxhash64(*key_cols))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().where("count > 1").select("key_hash")
    )
    duplicate_lookup = Lookup.of(duplicate_hashes, "key_hash")
    if not duplicate_lookup.fits_broadcast:
        return settle_keys(screened, table, within, carry)
    unique_rows, possible_duplicates = (
        hashed.join(broadcast(duplicate_lookup.rows), "key_hash", how)
        for how in ("left_anti", "left_semi")
    )
    resolved = unique_rows.select(
        *key_cols,
        *exprs(
            *(
                f"IF(reason IS NULL, {name}, NULL) AS {name}"
                for name in ("record", *carry)
            ),
            "false AS conflict",
            "bigint(reason IS NULL) AS valid_rows",
            "bigint(reason IS NOT NULL) AS invalid_rows",
            "reason IS NULL AS accepted",
        ),
    )
    return settle_keys(possible_duplicates, table, within, carry).unionByName(resolved)


def get_rejected_rows(
    screened: DataFrame,
    table: Table,
    rejected_keys: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return invalid rows, plus valid rows in ``rejected_keys`` with ``refusal`` as the reason."""
    keyed = screened.select("*", _key_value(table))
    return (
        skew_join(keyed, rejected_keys, ["key_value", *within], "left")
        .withColumn("reason", coalesce("reason", "refusal"))
        .where("reason IS NOT NULL")
        .drop("key_value", "refusal")
    )


def get_rejected_rows_for_keys(
    rows: DataFrame, table: Table, keys: DataFrame, clean: Collection[str] = ()
) -> DataFrame:
    """Like :func:`get_rejected_rows`, but take raw ``rows`` and validate only those in ``keys``.

    ``keys`` must also list every key that has an invalid row, including the null key, with a null
    ``refusal``.
    """
    keyed = validate_rows(rows, table, clean).select(*rows.columns, _key_value(table))
    join_keys = [
        "key_value",
        *(name for name in keys.columns if name not in ("key_value", "refusal")),
    ]
    return (
        validate_rows(skew_join(keyed, keys, join_keys, nulls_equal=True), table, clean)
        .withColumn("reason", coalesce("reason", "refusal"))
        .where("reason IS NOT NULL")
    )


def _key_value(table: Table) -> Column:
    [key] = table.key
    return expr(f"record.{key} AS key_value")
