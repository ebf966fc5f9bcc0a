"""Reference SQL (DuckDB dialect) for :mod:`cardsieve.queries.quality`."""

from __future__ import annotations

from collections.abc import Sequence

from cardsieve.queries import shared_sql as shared

_LIMITS = {
    "bank_clients": shared.CLIENT_LIMITS,
    "bank_accounts": shared.ACCOUNT_LIMITS,
    "bank_cards": shared.CARD_LIMITS,
    "transaction_feed": shared.TRANSACTION_LIMITS,
    "terminal_feed": shared.TERMINAL_LIMITS,
    "blacklist_feed": {"passport": 15},
}
_KEYS = [
    ("bank_clients", "client_id"),
    ("bank_accounts", "account"),
    ("bank_cards", "card_num"),
    ("transaction_feed", "transaction_id"),
]

SOURCE_EMPTINESS_CHECK = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) = 0 AS is_empty FROM {table}"
    for table in _LIMITS
)

DQ_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {"source_path" if "feed" in table else "''"} AS source_path,
               {key} AS key_value, count(*) AS row_count, count(DISTINCT t) AS variant_count
        FROM {table} t WHERE {key} IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
    for table, key in _KEYS
)

DQ_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, null_count = 0 AS passed FROM {table}"""
    for table, column in [
        *_KEYS,
        ("blacklist_feed", "passport"),
        ("blacklist_feed", "entry_date"),
    ]
)

DQ_TEXT_LENGTH = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS char_limit,
               count(*) FILTER (n > {limit}) AS too_long_count, max(n)::INT AS max_length
        FROM (SELECT length(rtrim({column}, ' ')) AS n FROM {table})"""
    for table, limits in _LIMITS.items()
    for column, limit in limits.items()
)

CLEAN_AMOUNTS = f"""
SELECT transaction_id, amount, {shared.CLEANED_AMOUNT} AS cleaned, {shared.PARSED_AMOUNT} AS amt,
       CASE WHEN NOT regexp_matches(cleaned, '[0-9]') THEN 'missing'
            WHEN cleaned LIKE '%.%.%' THEN 'malformed'
            WHEN amt IS NULL THEN 'overflow' ELSE 'ok' END AS status
FROM transaction_feed"""

TRANSACTIONS_LOAD_AUDIT = f"""
WITH {shared.TRANSACTION_LOAD_CTES},
files AS (
    SELECT file_date, source_path, count(*) AS rows_read, count(fault) AS invalid_rows
    FROM judged GROUP BY ALL),
ids AS (
    SELECT file_date, sum(copies) FILTER (conflict) AS conflicts,
           sum(copies - 1) FILTER (NOT conflict) AS repeats, count(*) FILTER (NOT conflict) AS kept
    FROM variants GROUP BY ALL),
gains AS (SELECT file_date, count(*) AS gained, sum(amt) AS amt FROM added GROUP BY ALL)
SELECT files.*, coalesce(conflicts, 0)::BIGINT AS conflict_rows,
       coalesce(repeats, 0)::BIGINT AS repeat_rows,
       coalesce(kept, 0) - coalesce(gained, 0) AS known_rows, coalesce(gained, 0) AS added_rows,
       coalesce(amt, 0)::DECIMAL(38, 2) AS added_amt
FROM files LEFT JOIN ids USING (file_date) LEFT JOIN gains USING (file_date)"""

_CHANGED_COLUMNS = ", ".join(
    f"if(v.{column} IS DISTINCT FROM f.{column}, '{column}', NULL)"
    for column in shared.TRANSACTION_COLUMNS.split(", ")[1:]
)

FEED_FACT_RECONCILIATION = f"""
WITH {shared.TRANSACTION_LOAD_CTES}
SELECT DISTINCT trans_id, file_date, concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns,
       f.amt AS fact_amt, v.amt AS feed_amt
FROM valid v JOIN fact_transactions f USING (trans_id) WHERE changed_columns <> ''"""

LATE_TRANSACTIONS = f"""
WITH {shared.TRANSACTION_LOAD_CTES},
timed AS (SELECT *, trans_date::DATE AS event_date FROM judged WHERE trans_date IS NOT NULL)
SELECT file_date, event_date, (file_date - event_date)::INT AS days_late,
       ['early', 'on_time', 'late'][sign(days_late) + 2] AS timing,
       count(*) AS row_count, count(DISTINCT transaction_id) AS id_count
FROM timed GROUP BY file_date, event_date"""

HISTORY_INTEGRITY_AUDIT = f"""
WITH versions AS (
    SELECT *, row_number() OVER () AS id FROM (
        SELECT 'clients' AS entity, client_id AS key_value, {shared.VERSION_COLUMNS} FROM dim_clients_hist
        UNION ALL SELECT 'accounts', account_num, {shared.VERSION_COLUMNS} FROM dim_accounts_hist
        UNION ALL SELECT 'cards', cards_num, {shared.VERSION_COLUMNS} FROM dim_cards_hist
        UNION ALL SELECT 'terminals', terminal_id, {shared.VERSION_COLUMNS} FROM dim_terminals_hist)),
periods AS MATERIALIZED (FROM versions WHERE effective_from < effective_to),
sizes AS (
    SELECT entity, key_value, count(*) AS version_count, count(*) FILTER (NOT deleted_flg) AS open
    FROM versions GROUP BY ALL),
problems AS (
    SELECT entity, key_value, if(open = 0, 'no_current', 'several_current') AS problem
    FROM sizes WHERE open <> 1
    UNION SELECT entity, key_value, 'inverted' FROM versions WHERE effective_from > effective_to
    UNION SELECT entity, key_value, 'flag_mismatch' FROM versions
    WHERE (NOT deleted_flg) <> (effective_to = DATE '3000-01-01')
    UNION SELECT entity, key_value, 'overlap'
          FROM periods a JOIN periods b USING (entity, key_value)
    WHERE a.id <> b.id AND a.effective_from < b.effective_to AND b.effective_from < a.effective_to
    UNION SELECT entity, key_value, 'gap' FROM periods a JOIN periods b USING (entity, key_value)
    WHERE b.effective_to > a.effective_to
    GROUP BY entity, key_value, a.effective_to HAVING min(b.effective_from) > a.effective_to)
SELECT entity, key_value, problem, version_count
FROM problems JOIN sizes USING (entity, key_value)"""


def _build_drift_sql(entity: str, attributes: Sequence[str]) -> str:
    columns = ", ".join(["key_value", *attributes])
    history = f"dim_{entity}_hist h ({columns})"
    source = f"bank_{entity} b ({columns})"
    deleted_keys_sql = f"""SELECT '{entity}' AS entity, key_value, 'vanished' AS kind, '' AS column_name
        FROM {history} ANTI JOIN {source} USING (key_value) WHERE NOT deleted_flg"""
    null_change_queries = (
        f"""SELECT '{entity}', key_value, if(b.{column} IS NULL, 'to_null', 'from_null'), '{column}'
            FROM {history} JOIN {source} USING (key_value)
            WHERE NOT deleted_flg AND (h.{column} IS NULL) <> (b.{column} IS NULL)"""
        for column in attributes
    )
    return " UNION ".join([deleted_keys_sql, *null_change_queries])


BANK_HISTORY_DRIFT = f"""
{_build_drift_sql("clients", shared.CLIENT_ATTRIBUTES)}
UNION {_build_drift_sql("accounts", ["valid_to", "client"])}
UNION {_build_drift_sql("cards", ["account_num"])}"""
