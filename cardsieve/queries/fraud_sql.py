"""Plain SQL (DuckDB dialect) equivalents of :mod:`cardsieve.queries.fraud`."""

from __future__ import annotations

from cardsieve.queries.shared_sql import CHAIN_CTES, OWNERS_CTE, visit_pair_condition
from cardsieve.rules.detection import EVENT_TYPES

# Defines ``hits``. The enclosing query must provide ``seen`` (transactions with their ``batch`` and
# ``watermark``), ``cards``, ``accounts``, ``clients``, ``terminals`` and ``listings``. In the last
# two, a null ``batch`` matches every batch.
HIT_CTES = f"""
holders AS (
    SELECT trim(k.cards_num, ' ') AS card, a.valid_to, p.passport_num AS passport,
           p.passport_valid_to, p.phone, NOT (a.deleted_flg OR p.deleted_flg) AS is_current,
           concat(p.last_name, ' ', p.first_name, ' ', p.patronymic) AS fio
    FROM cards k JOIN accounts a USING (account_num) JOIN clients p ON p.client_id = a.client
    WHERE NOT k.deleted_flg),
uses AS (SELECT * FROM seen JOIN holders ON card = trim(card_num, ' ')),
visits AS (
    SELECT u.*, terminal_city AS city FROM uses u JOIN terminals t ON terminal_id = terminal
    WHERE is_current AND NOT t.deleted_flg AND coalesce(t.batch = u.batch, true)),
timeline AS (
    SELECT *, row_number() OVER (PARTITION BY batch, card ORDER BY trans_date, trans_id) AS seq
    FROM (SELECT *, trim(card_num, ' ') AS card FROM seen WHERE trans_date >= watermark)),
{CHAIN_CTES},
hits (batch, event_dt, passport, fio, phone, event_type) AS (
    SELECT * FROM (
        SELECT u.batch, trans_date, passport, fio, phone, '{EVENT_TYPES["blocked_passport"]}'
        FROM uses u JOIN listings l USING (passport)
        WHERE trans_date >= watermark AND coalesce(l.batch = u.batch, true)
          AND (entry_date <= trans_date OR passport_valid_to <= trans_date)
        UNION ALL
        SELECT batch, trans_date, passport, fio, phone, '{EVENT_TYPES["invalid_contract"]}'
        FROM uses WHERE is_current AND trans_date >= watermark AND valid_to <= trans_date
        UNION ALL
        SELECT DISTINCT batch, trans_date, passport, fio, phone, '{EVENT_TYPES["two_cities"]}'
        FROM visits v SEMI JOIN visits other ON other.batch = v.batch AND {visit_pair_condition()}
        WHERE trans_date >= watermark
        UNION ALL
        SELECT batch, trans_date, passport, fio, phone, '{EVENT_TYPES["amount_guessing"]}'
        FROM (SELECT DISTINCT batch, card, trans_date, oper_result FROM members WHERE flagged)
        JOIN holders USING (card) WHERE is_current))"""


def _build_report_sql(
    transactions_sql: str, extra_columns: str, condition: str = "true"
) -> str:
    return f"""
WITH RECURSIVE seen AS ({transactions_sql}),
cards AS (FROM dim_cards_hist), accounts AS (FROM dim_accounts_hist),
clients AS (FROM dim_clients_hist),
terminals AS (SELECT *, NULL::DATE AS batch FROM dim_terminals_hist),
listings AS (
    SELECT DISTINCT passport, entry_date, NULL::DATE AS batch FROM blacklist_feed
    WHERE entry_date IS NOT NULL),
{HIT_CTES}
SELECT event_dt, passport, fio, phone, event_type, {extra_columns} FROM hits WHERE {condition}"""


def _build_report_since_sql(watermark: str, rule: str | None = None) -> str:
    return _build_report_sql(
        f"SELECT *, DATE '{watermark}' AS batch, batch AS watermark FROM fact_transactions",
        "TIMESTAMP '2024-04-04' AS report_dt",
        f"event_type = '{EVENT_TYPES[rule]}'" if rule else "true",
    )


RULE_BLOCKED_PASSPORT = _build_report_since_sql("1900-01-01", "blocked_passport")
RULE_INVALID_CONTRACT = _build_report_since_sql("1900-01-01", "invalid_contract")
RULE_TWO_CITIES = _build_report_since_sql("1900-01-01", "two_cities")
RULE_AMOUNT_GUESSING = _build_report_since_sql("1900-01-01", "amount_guessing")
FRAUD_REPORT_REBUILD = _build_report_since_sql("1900-01-01")
FRAUD_REPORT_INCREMENTAL = _build_report_since_sql("2024-03-28")

FRAUD_REPORT_BACKFILL = _build_report_sql(
    """SELECT t.*, batch, batch AS watermark
       FROM (SELECT DISTINCT trans_date::DATE AS batch FROM fact_transactions) nights
       JOIN fact_transactions t ON t.trans_date::DATE BETWEEN batch - 1 AND batch
       WHERE batch >= DATE '1900-01-01'""",
    "(batch + 1)::TIMESTAMP AS report_dt, batch AS batch_date",
)

ENRICH_TRANSACTIONS = f"""
WITH {OWNERS_CTE}
SELECT trans_id, trans_date, card, amt, oper_result, account_num, valid_to, client_id, passport,
       fio, phone, terminal_city
FROM fact_transactions
JOIN owners ON card = trim(card_num, ' ')
LEFT JOIN dim_terminals_hist ON terminal_id = terminal AND NOT deleted_flg"""

UNMATCHED_TRANSACTIONS = """
SELECT trans_id, card_num, terminal,
       CASE WHEN count(k.cards_num) = 0 THEN 'card'
            WHEN count(a.account_num) = 0 THEN 'account'
            WHEN count(p.client_id) = 0 THEN 'client' END AS missing_link,
       count(m.terminal_id) = 0 AS terminal_missing
FROM fact_transactions
LEFT JOIN dim_cards_hist k ON trim(k.cards_num, ' ') = trim(card_num, ' ') AND NOT k.deleted_flg
LEFT JOIN dim_accounts_hist a ON a.account_num = k.account_num AND NOT a.deleted_flg
LEFT JOIN dim_clients_hist p ON p.client_id = a.client AND NOT p.deleted_flg
LEFT JOIN dim_terminals_hist m ON m.terminal_id = terminal AND NOT m.deleted_flg
GROUP BY trans_id, card_num, terminal HAVING missing_link IS NOT NULL OR terminal_missing"""


def _as_of_condition(alias: str) -> str:
    return f"{alias}.effective_from <= trans_date AND trans_date < {alias}.effective_to"


_TRANSACTIONS_AS_OF_CTE = f"""
uses AS (
    SELECT trans_id, trans_date, terminal, a.account_num, a.valid_to, p.client_id,
           p.passport_num AS passport, p.passport_valid_to, p.phone,
           concat(p.last_name, ' ', p.first_name, ' ', p.patronymic) AS fio
    FROM fact_transactions
    JOIN dim_cards_hist k ON trim(k.cards_num, ' ') = trim(card_num, ' ') AND {_as_of_condition("k")}
    JOIN dim_accounts_hist a ON a.account_num = k.account_num AND {_as_of_condition("a")}
    JOIN dim_clients_hist p ON p.client_id = a.client AND {_as_of_condition("p")})"""

ENRICH_TRANSACTIONS_AS_OF = f"""
WITH {_TRANSACTIONS_AS_OF_CTE}
SELECT trans_id, trans_date, account_num, valid_to, client_id, passport, fio, phone, terminal_city
FROM uses LEFT JOIN dim_terminals_hist m ON terminal_id = terminal AND {_as_of_condition("m")}"""

RULE_PASSPORT_AS_OF = f"""
WITH {_TRANSACTIONS_AS_OF_CTE}
SELECT trans_id, client_id, trans_date,
       coalesce(bool_or(entry_date <= trans_date), false) AS is_listed,
       coalesce(bool_or(passport_valid_to <= trans_date), false) AS is_expired
FROM uses LEFT JOIN blacklist_feed USING (passport)
GROUP BY trans_id, client_id, trans_date HAVING is_listed OR is_expired"""

RULE_CONTRACT_AS_OF = f"""
SELECT trans_id, trans_date,
       bool_or(NOT k.deleted_flg AND NOT a.deleted_flg) AS hit_current,
       bool_or({_as_of_condition("k")} AND {_as_of_condition("a")}) AS hit_as_of
FROM fact_transactions
JOIN dim_cards_hist k ON trim(k.cards_num, ' ') = trim(card_num, ' ')
JOIN dim_accounts_hist a USING (account_num)
WHERE valid_to <= trans_date GROUP BY trans_id, trans_date HAVING hit_current OR hit_as_of"""

RULE_TWO_CITIES_AS_OF = f"""
WITH {_TRANSACTIONS_AS_OF_CTE},
visits AS (
    SELECT uses.*, terminal_city AS city
    FROM uses JOIN dim_terminals_hist m ON terminal_id = terminal AND {_as_of_condition("m")})
SELECT DISTINCT trans_id, passport, trans_date
FROM visits v SEMI JOIN visits other ON {visit_pair_condition()}"""
