"""Reference SQL (DuckDB dialect) for the final results of :mod:`cardsieve.queries.streams`."""

from cardsieve.queries import loads_sql
from cardsieve.queries import shared_sql as shared

STREAM_TERMINALS_HISTORY = loads_sql.TERMINALS_HISTORY_LOAD

STREAM_TRANSACTIONS_INGEST = f"""
WITH {shared.build_validation_ctes(shared.select_dated_rows("transaction_feed", "transactions", "txt"))}
SELECT * FROM valid ANTI JOIN fact_transactions USING (trans_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY trans_id
    ORDER BY file_date, trans_date NULLS FIRST, amt, card_num NULLS FIRST, oper_type NULLS FIRST,
             oper_result NULLS FIRST, terminal NULLS FIRST)"""

STREAM_BLOCKED_PASSPORT_ALERTS = f"""
WITH {shared.OWNERS_CTE}
SELECT DISTINCT trans_id, passport, entry_date, trans_date AS event_dt
FROM fact_transactions JOIN owners ON card = trim(card_num, ' ')
JOIN blacklist_feed USING (passport)
WHERE entry_date IS NOT NULL AND (entry_date <= trans_date OR passport_valid_to <= trans_date)"""

STREAM_INVALID_CONTRACT_ALERTS = f"""
WITH {shared.OWNERS_CTE}
SELECT trans_id, account_num, client_id, trans_date AS event_dt, amt, min(valid_to) AS valid_to
FROM fact_transactions JOIN owners ON card = trim(card_num, ' ')
WHERE owners.valid_to <= trans_date GROUP BY ALL"""

STREAM_TWO_CITIES_ALERTS = f"""
WITH {shared.VISIT_CTES}
SELECT DISTINCT trans_id, passport, trans_date AS event_dt
FROM visits v SEMI JOIN visits other ON {shared.visit_pair_condition()}"""

STREAM_AMOUNT_GUESSING_ALERTS = f"""
WITH RECURSIVE {shared.TIMELINE_CTE}, {shared.CHAIN_CTES}
SELECT trans_id, card, trans_date AS event_dt, amt, oper_result FROM members WHERE flagged"""

STREAM_TERMINAL_REJECT_WINDOWS = """
SELECT terminal, window_start, count(*) AS transaction_count,
       count(*) FILTER (oper_result = 'REJECT') AS reject_count,
       coalesce(sum(amt) FILTER (oper_result = 'REJECT'), 0)::DECIMAL(38, 2) AS rejected_amt
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, trans_date)
                - to_minutes(unnest([0, 10])) AS window_start
      FROM fact_transactions WHERE terminal IS NOT NULL AND trans_date IS NOT NULL)
GROUP BY terminal, window_start
HAVING reject_count >= 3 AND 2 * reject_count >= transaction_count"""
