"""Reference SQL (DuckDB dialect) for :mod:`cardsieve.queries.runs`."""

from cardsieve.queries import loads_sql, shared_sql
from cardsieve.queries.fraud_sql import HIT_CTES

DAILY_FRAUD_RUN = f"""
WITH RECURSIVE {shared_sql.TRANSACTION_LOAD_CTES}, {loads_sql.TERMINAL_STATE_CTES},
cards AS ({loads_sql.CARDS_HISTORY_MERGE}),
accounts AS ({loads_sql.ACCOUNTS_HISTORY_MERGE}),
clients AS ({loads_sql.CLIENTS_HISTORY_MERGE}),
nights AS (
    SELECT batch,
           (SELECT coalesce(max(file_date), DATE '1900-01-01') FROM judged WHERE file_date <= batch)
               AS watermark,
           (SELECT count(*) FROM calendar WHERE file_date <= batch) AS step
    FROM (SELECT file_date AS batch FROM judged
          UNION SELECT file_date FROM lists
          UNION SELECT file_date FROM ({shared_sql.BLACKLIST_FILES}))),
seen AS (
    SELECT {shared_sql.TRANSACTION_COLUMNS}, batch, watermark
    FROM (SELECT *, DATE '0001-01-01' AS file_date FROM fact_transactions UNION ALL FROM added)
    JOIN nights ON file_date <= batch AND trans_date >= watermark - 1),
terminals AS (SELECT states.*, batch FROM states JOIN nights USING (step)),
listings AS (
    SELECT passport_num AS passport, entry_dt AS entry_date, batch
    FROM ({loads_sql.BLACKLIST_FACT_LOAD}) JOIN nights ON file_date <= batch),
{HIT_CTES}
SELECT event_dt, passport, fio, phone, event_type, TIMESTAMP '2024-04-04' AS report_dt,
       batch AS batch_date
FROM hits QUALIFY batch = min(batch) OVER (PARTITION BY event_dt, passport, event_type)"""

_HISTORY_COUNTS = (
    "count(*) AS row_count, count(*) FILTER (NOT deleted_flg) AS current_count"
)

DAILY_RUN_RESTART = f"""
SELECT 'dim_clients_hist' AS table_name, {_HISTORY_COUNTS} FROM ({loads_sql.CLIENTS_HISTORY_MERGE})
UNION ALL SELECT 'dim_accounts_hist', {_HISTORY_COUNTS} FROM ({loads_sql.ACCOUNTS_HISTORY_MERGE})
UNION ALL SELECT 'dim_cards_hist', {_HISTORY_COUNTS} FROM ({loads_sql.CARDS_HISTORY_MERGE})
UNION ALL SELECT 'dim_terminals_hist', {_HISTORY_COUNTS} FROM ({loads_sql.TERMINALS_HISTORY_LOAD})
UNION ALL SELECT 'fact_transactions', count(*) + (SELECT count(*) FROM fact_transactions), NULL
          FROM ({loads_sql.TRANSACTIONS_FACT_LOAD})
UNION ALL SELECT 'fact_blacklist', count(*), NULL FROM ({loads_sql.BLACKLIST_FACT_LOAD})
UNION ALL SELECT 'fraud_report', count(*), NULL FROM ({DAILY_FRAUD_RUN})"""
