"""Reference SQL (DuckDB dialect) for :mod:`cardsieve.queries.loads`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from cardsieve.queries import shared_sql as shared
from cardsieve.queries.shared_sql import (
    VERSION_COLUMNS,
    change_condition,
    trim_to_limits,
    too_long,
)


def _accepted(table: str, limits: Mapping[str, int]) -> str:
    key = next(iter(limits))
    return f"""SELECT * FROM (SELECT DISTINCT {trim_to_limits(limits)} FROM {table})
        QUALIFY count(*) OVER (PARTITION BY {key}) = 1
            AND {key} IS NOT NULL AND NOT {too_long(limits)}"""


def _merged(
    history_table: str, source_sql: str, key: str, attributes: Sequence[str]
) -> str:
    """Build SQL for all versions after an SCD2 merge, with each row's outcome in ``change``."""
    columns = ", ".join([key, *attributes])
    return f"""
WITH offered ({columns}, create_dt, update_dt) AS ({source_sql}),
compared AS (
    SELECT h.*, s.update_dt::DATE AS changed_on,
           CASE WHEN NOT h.deleted_flg AND {change_condition(attributes)}
                THEN if(s.update_dt IS NULL, 'undated', 'closed') ELSE 'none' END AS change
    FROM {history_table} h LEFT JOIN offered s USING ({key}))
SELECT {columns}, effective_from, if(change = 'closed', changed_on, effective_to) AS effective_to,
       deleted_flg OR change = 'closed' AS deleted_flg, change
FROM compared
UNION ALL
SELECT {columns}, coalesce(update_dt::DATE, DATE '1800-01-01'), DATE '3000-01-01', false, 'opened'
FROM offered
WHERE {key} NOT IN (SELECT {key} FROM compared WHERE NOT deleted_flg AND change <> 'closed')"""


def _build_sync_log_sql(
    entity: str, limits: Mapping[str, int], merged_sql: str, history_key: str
) -> str:
    table, key = f"bank_{entity}", next(iter(limits))
    return f"""
SELECT '{entity}' AS entity, b.{key} AS key_value,
       CASE WHEN count(a.{key}) = 0 OR count(*) FILTER (change = 'undated') > 0 THEN 'rejected'
            WHEN count(*) FILTER (change = 'closed') > 0 THEN 'changed'
            WHEN count(*) FILTER (change = 'opened') > 0 THEN 'added'
            ELSE 'unchanged' END AS action,
       count(*) FILTER (change = 'closed') AS closed_count,
       count(*) FILTER (change = 'opened') AS opened_count
FROM (SELECT DISTINCT {shared.cut(key, limits[key])} AS {key} FROM {table}) b
LEFT JOIN ({_accepted(table, limits)}) a ON a.{key} = b.{key}
LEFT JOIN ({merged_sql}) m ON m.{history_key} = b.{key}
WHERE b.{key} IS NOT NULL GROUP BY b.{key}"""


BANK_TABLE_EXTRACT = _accepted("bank_clients", shared.CLIENT_LIMITS)

_MERGED_CLIENTS = _merged(
    "dim_clients_hist", BANK_TABLE_EXTRACT, "client_id", shared.CLIENT_ATTRIBUTES
)
_MERGED_ACCOUNTS = _merged(
    "dim_accounts_hist",
    _accepted("bank_accounts", shared.ACCOUNT_LIMITS),
    "account_num",
    ["valid_to", "client"],
)
_MERGED_CARDS = _merged(
    "dim_cards_hist",
    _accepted("bank_cards", shared.CARD_LIMITS),
    "cards_num",
    ["account_num"],
)

CLIENTS_HISTORY_MERGE = f"SELECT * EXCLUDE (change) FROM ({_MERGED_CLIENTS})"
ACCOUNTS_HISTORY_MERGE = f"SELECT * EXCLUDE (change) FROM ({_MERGED_ACCOUNTS})"
CARDS_HISTORY_MERGE = f"SELECT * EXCLUDE (change) FROM ({_MERGED_CARDS})"

BANK_SNAPSHOT_SYNC = f"""
{_build_sync_log_sql("clients", shared.CLIENT_LIMITS, _MERGED_CLIENTS, "client_id")}
UNION ALL {_build_sync_log_sql("accounts", shared.ACCOUNT_LIMITS, _MERGED_ACCOUNTS, "account_num")}
UNION ALL {_build_sync_log_sql("cards", shared.CARD_LIMITS, _MERGED_CARDS, "cards_num")}"""

TRANSACTIONS_FACT_LOAD = f"WITH {shared.TRANSACTION_LOAD_CTES} SELECT * FROM added"

TRANSACTIONS_QUARANTINE = f"""
WITH {shared.TRANSACTION_LOAD_CTES}
SELECT file_date, transaction_id, transaction_date, amount, card_num, oper_type, oper_result,
       terminal, coalesce(fault, 'key_conflict') AS reason
FROM judged j
WHERE fault IS NOT NULL OR EXISTS (
    SELECT 1 FROM variants v
    WHERE conflict AND v.file_date = j.file_date
      AND v.trans_id = {shared.cut("j.transaction_id", 12)})"""

BLACKLIST_FACT_LOAD = f"""
SELECT {shared.cut("passport", 15)} AS passport_num, entry_date AS entry_dt,
       min(file_date) AS file_date
FROM ({shared.BLACKLIST_FILES})
WHERE entry_date IS NOT NULL AND length(rtrim(passport, ' ')) <= 15 GROUP BY ALL"""

_TERMINAL_COLUMNS = ", ".join(shared.TERMINAL_LIMITS)
_STAGED_TERMINAL_CTES = f"""
lists AS ({shared.TERMINAL_FILES}),
staged AS (
    SELECT {trim_to_limits(shared.TERMINAL_LIMITS)} FROM lists
    WHERE NOT {too_long(shared.TERMINAL_LIMITS)}),
calendar AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS step
    FROM lists GROUP BY file_date)"""

STAGING_REPLACE = f"""
WITH {_STAGED_TERMINAL_CTES}
SELECT {_TERMINAL_COLUMNS}, file_date FROM staged WHERE file_date = (SELECT max(file_date) FROM lists)"""

# Each recursive step holds the full history after applying one more terminal snapshot. A sentinel
# row with a null deleted_flg keeps the recursion going while the history is empty.
TERMINAL_STATE_CTES = f"""{_STAGED_TERMINAL_CTES},
states AS (
    SELECT 0::BIGINT AS step, {_TERMINAL_COLUMNS}, {VERSION_COLUMNS}
    FROM (SELECT * FROM dim_terminals_hist UNION ALL BY NAME SELECT NULL AS deleted_flg)
    UNION ALL
    SELECT * FROM (
        WITH compared AS (
            SELECT h.*, c.file_date, NOT h.deleted_flg AND EXISTS (
                SELECT 1 FROM staged s
                WHERE s.file_date = c.file_date AND s.terminal_id = h.terminal_id
                  AND {change_condition(list(shared.TERMINAL_LIMITS))}) AS closes
            FROM states h JOIN calendar c ON c.step = h.step + 1)
        SELECT step + 1, {_TERMINAL_COLUMNS}, effective_from, if(closes, file_date, effective_to),
               deleted_flg OR closes
        FROM compared
        UNION ALL
        SELECT step + 1, {_TERMINAL_COLUMNS}, file_date, DATE '3000-01-01', false
        FROM staged s JOIN (SELECT DISTINCT step, file_date FROM compared) USING (file_date)
        WHERE NOT EXISTS (
            SELECT 1 FROM compared h
            WHERE h.terminal_id = s.terminal_id AND NOT h.deleted_flg AND NOT h.closes)))"""

TERMINALS_HISTORY_LOAD = f"""
WITH RECURSIVE {TERMINAL_STATE_CTES}
SELECT {_TERMINAL_COLUMNS}, {VERSION_COLUMNS} FROM states
WHERE deleted_flg IS NOT NULL AND step = (SELECT count(*) FROM calendar)"""

TERMINALS_HISTORY_REBUILD = f"""
WITH {_STAGED_TERMINAL_CTES},
held AS (
    SELECT DISTINCT {_TERMINAL_COLUMNS}, step FROM lists JOIN calendar USING (file_date)
    WHERE terminal_id IS NOT NULL),
series AS (
    SELECT {_TERMINAL_COLUMNS}, min(step) AS first_step, max(step) AS last_step
    FROM (SELECT *, step - rank() OVER (PARTITION BY {_TERMINAL_COLUMNS} ORDER BY step) AS n FROM held)
    GROUP BY {_TERMINAL_COLUMNS}, n)
SELECT {_TERMINAL_COLUMNS}, opened.file_date AS effective_from,
       coalesce(ended.file_date, DATE '3000-01-01') AS effective_to,
       ended.file_date IS NOT NULL AS deleted_flg
FROM series
JOIN calendar opened ON opened.step = first_step
LEFT JOIN calendar ended ON ended.step = last_step + 1"""

FEED_WATERMARKS = f"""
SELECT table_name, coalesce(latest, DATE '1900-01-01')::TIMESTAMP AS max_update_dt FROM (VALUES
    ('stg_transactions', (SELECT max(file_date) FROM ({shared.TRANSACTION_FILES}))),
    ('stg_terminals', (SELECT max(file_date) FROM ({shared.TERMINAL_FILES}))),
    ('stg_blacklist', (SELECT max(file_date) FROM ({shared.BLACKLIST_FILES}))),
    ('stg_clients', NULL), ('stg_accounts', NULL), ('stg_cards', NULL)) t (table_name, latest)"""


def _build_feed_summary_sql(
    feed: str, file_spec: tuple[str, str, str], rejected: str, added: str
) -> str:
    return f"""
SELECT file_date AS business_date, '{feed}' AS feed, 1::BIGINT AS files_staged,
       paths - 1 AS files_superseded, 0::BIGINT AS files_unreadable,
       (SELECT count(*) FROM ({shared.select_latest_file_rows(*file_spec)}) r WHERE r.file_date = f.file_date)
           AS rows_read,
       (SELECT count(*) FROM ({rejected}) r WHERE r.file_date = f.file_date) AS rows_rejected,
       (SELECT count(*) FROM ({added}) r WHERE r.file_date = f.file_date) AS rows_added,
       (SELECT count(*) FROM ({added}) r WHERE r.file_date = f.file_date AND unexamined)
           AS rows_unexamined
FROM (SELECT file_date, count(DISTINCT source_path) AS paths
      FROM ({shared.select_dated_rows(*file_spec)}) GROUP BY file_date) f"""


FEED_LOAD_SUMMARY = " UNION ALL ".join(
    [
        _build_feed_summary_sql(
            "transactions",
            ("transaction_feed", "transactions", "txt"),
            rejected=TRANSACTIONS_QUARANTINE,
            added=f"""SELECT file_date, coalesce(trans_date < file_date, true) AS unexamined
                      FROM ({TRANSACTIONS_FACT_LOAD})""",
        ),
        _build_feed_summary_sql(
            "terminals",
            ("terminal_feed", "terminals", "xlsx"),
            rejected=f"FROM ({shared.TERMINAL_FILES}) WHERE {too_long(shared.TERMINAL_LIMITS)}",
            added="SELECT NULL::DATE AS file_date, false AS unexamined",
        ),
        _build_feed_summary_sql(
            "blacklist",
            ("blacklist_feed", "passport_blacklist", "xlsx"),
            rejected=f"""FROM ({shared.BLACKLIST_FILES})
                WHERE passport IS NULL OR entry_date IS NULL OR {too_long({"passport": 15})}""",
            added=f"SELECT file_date, false AS unexamined FROM ({BLACKLIST_FACT_LOAD})",
        ),
    ]
)
