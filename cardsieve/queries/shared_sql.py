"""CTEs and expressions shared by the reference SQL queries (DuckDB dialect)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

OWNERS_CTE = """
owners AS (
    SELECT trim(k.cards_num, ' ') AS card, a.account_num, a.valid_to, p.client_id,
           p.passport_num AS passport, p.passport_valid_to, p.phone,
           concat(p.last_name, ' ', p.first_name, ' ', p.patronymic) AS fio
    FROM dim_cards_hist k
    JOIN dim_accounts_hist a USING (account_num)
    JOIN dim_clients_hist p ON p.client_id = a.client
    WHERE NOT (k.deleted_flg OR a.deleted_flg OR p.deleted_flg))"""

VISIT_CTES = f"""{OWNERS_CTE},
visits AS (
    SELECT DISTINCT trans_id, trans_date, passport, terminal_city AS city
    FROM fact_transactions
    JOIN owners ON card = trim(card_num, ' ')
    JOIN dim_terminals_hist ON terminal_id = terminal AND NOT deleted_flg
    WHERE trans_date IS NOT NULL AND passport IS NOT NULL AND terminal_city IS NOT NULL)"""

TIMELINE_CTE = """
timeline AS (
    SELECT *, trim(card_num, ' ') AS card, 0 AS batch,
           row_number() OVER (PARTITION BY trim(card_num, ' ') ORDER BY trans_date, trans_id) AS seq
    FROM fact_transactions
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL)"""

VERSION_COLUMNS = "effective_from, effective_to, deleted_flg"


def visit_pair_condition(minutes: int = 60) -> str:
    """Build the join condition for visits ``v`` and ``other``.

    Visits match if they share a passport, are in different cities and are at most ``minutes`` apart.
    """
    return f"""other.passport = v.passport AND other.city <> v.city
        AND abs(epoch_us(other.trans_date) - epoch_us(v.trans_date)) <= {minutes * 60_000_000}"""


def falls(minutes: int = 20) -> str:
    """Build the recursive ``falls`` CTE.

    It holds every sequence of decreasing amounts in ``timeline`` spanning at most ``minutes``.
    """
    return f"""
falls AS (
    SELECT batch, card, seq AS head, seq AS tail, trans_date AS began, trans_date AS ended, amt,
           oper_result, (oper_result IS NOT DISTINCT FROM 'REJECT')::BIGINT AS rejects
    FROM timeline
    UNION ALL
    SELECT f.batch, f.card, f.head, n.seq, f.began, n.trans_date, n.amt,
           n.oper_result, f.rejects + (n.oper_result IS NOT DISTINCT FROM 'REJECT')::BIGINT
    FROM falls f JOIN timeline n ON n.batch = f.batch AND n.card = f.card AND n.seq = f.tail + 1
    WHERE n.amt < f.amt AND n.trans_date <= f.began + INTERVAL {minutes} MINUTE)"""


CHAIN_CTES = f"""{falls()},
chains AS (
    SELECT batch, card, head, max(tail) AS tail FROM falls
    WHERE tail - head >= 3 AND rejects >= 3 AND oper_result = 'SUCCESS' GROUP BY ALL),
members AS (
    SELECT t.*, bool_or(t.oper_result = 'REJECT' OR t.seq = c.tail) AS flagged,
           bool_and(t.seq = c.head) AS opens
    FROM timeline t
    JOIN chains c ON c.batch = t.batch AND c.card = t.card AND t.seq BETWEEN c.head AND c.tail
    GROUP BY ALL)"""


def cut(column: str, limit: int) -> str:
    """Build an expression that trims trailing spaces beyond the column's length limit."""
    return f"left({column}, {limit}) || rtrim(substr({column}, {limit + 1}), ' ')"


def trim_to_limits(limits: Mapping[str, int]) -> str:
    """Build a select list of all columns, trimming trailing spaces beyond each length limit."""
    return f"* REPLACE ({', '.join(f'{cut(c, limit)} AS {c}' for c, limit in limits.items())})"


def too_long(limits: Mapping[str, int]) -> str:
    """Build a predicate that is true if any column exceeds its length limit, and never null."""
    conditions = " OR ".join(
        f"length(rtrim({c}, ' ')) > {limit}" for c, limit in limits.items()
    )
    return f"coalesce({conditions}, false)"


def select_dated_rows(table: str, prefix: str, suffix: str) -> str:
    """Build SQL for feed rows with a valid file name, adding the ``file_date`` parsed from it."""
    date_expr = (
        f"regexp_extract(source_path, '(^|/){prefix}_([0-9]{{8}})[.]{suffix}$', 2)"
    )
    return f"""SELECT *, try_strptime({date_expr}, '%d%m%Y')::DATE AS file_date
        FROM {table} WHERE file_date IS NOT NULL"""


def select_latest_file_rows(table: str, prefix: str, suffix: str) -> str:
    """Build SQL for the feed rows with the maximum ``source_path`` per ``file_date``."""
    return f"""SELECT * FROM ({select_dated_rows(table, prefix, suffix)})
        QUALIFY source_path = max(source_path) OVER (PARTITION BY file_date)"""


def change_condition(columns: Sequence[str]) -> str:
    """Build a predicate that detects changes between history version ``h`` and source row ``s``.

    Only columns that are non-null on both sides can count as changed.
    """
    return f"({' OR '.join(f'h.{column} <> s.{column}' for column in columns)})"


CLEANED_AMOUNT = (
    "regexp_replace(replace(coalesce(amount, ''), ',', '.'), '[^0-9.]', '', 'g')"
)
PARSED_AMOUNT = f"""CASE WHEN regexp_full_match({CLEANED_AMOUNT}, '[0-9]+[.]?[0-9]*|[.][0-9]+')
    THEN try_cast(try_cast(regexp_extract('0' || {CLEANED_AMOUNT}, '0*([0-9]+[.]?[0-9]{{0,3}})', 1)
                           AS DECIMAL(38, 3)).round(2) AS DECIMAL(18, 2)) END"""
PARSED_TIMESTAMP = """CASE WHEN regexp_full_match(transaction_date,
        '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?')
    THEN try_cast(transaction_date AS TIMESTAMP) END"""
TRANSACTION_COLUMNS = (
    "trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal"
)
TRANSACTION_LIMITS = {
    "transaction_id": 12,
    "card_num": 20,
    "oper_type": 8,
    "oper_result": 8,
    "terminal": 5,
}
TERMINAL_LIMITS = {
    "terminal_id": 5,
    "terminal_type": 5,
    "terminal_city": 20,
    "terminal_address": 50,
}
CLIENT_LIMITS = {
    "client_id": 10,
    "last_name": 20,
    "first_name": 20,
    "patronymic": 20,
    "passport_num": 15,
    "phone": 16,
}
ACCOUNT_LIMITS = {"account": 20, "client": 10}
CARD_LIMITS = {"card_num": 20, "account": 20}
CLIENT_ATTRIBUTES = [
    "last_name",
    "first_name",
    "patronymic",
    "date_of_birth",
    "passport_num",
    "passport_valid_to",
    "phone",
]


def build_validation_ctes(source_sql: str) -> str:
    """Build the transaction validation CTEs.

    ``judged`` holds all feed rows with any rejection reason in ``fault``; ``valid`` holds the typed
    rows that pass validation.
    """
    return f"""
judged AS (
    SELECT *, {PARSED_TIMESTAMP} AS trans_date, {PARSED_AMOUNT} AS amt,
           CASE WHEN transaction_id IS NULL THEN 'null_id'
                WHEN transaction_date IS NOT NULL AND trans_date IS NULL THEN 'bad_date'
                WHEN amt IS NULL THEN 'bad_amount'
                WHEN {too_long(TRANSACTION_LIMITS)} THEN 'too_long' END AS fault
    FROM ({source_sql})),
valid AS (
    SELECT {TRANSACTION_COLUMNS}, file_date
    FROM (SELECT {trim_to_limits(TRANSACTION_LIMITS)}, {cut('transaction_id', 12)} AS trans_id
          FROM judged WHERE fault IS NULL))"""


TRANSACTION_FILES = select_latest_file_rows("transaction_feed", "transactions", "txt")
TERMINAL_FILES = select_latest_file_rows("terminal_feed", "terminals", "xlsx")
BLACKLIST_FILES = select_latest_file_rows(
    "blacklist_feed", "passport_blacklist", "xlsx"
)

TRANSACTION_LOAD_CTES = f"""{build_validation_ctes(TRANSACTION_FILES)},
variants AS (
    SELECT *, count(*) OVER (PARTITION BY file_date, trans_id) > 1 AS conflict
    FROM (SELECT *, count(*) AS copies FROM valid GROUP BY ALL)),
added AS (
    SELECT {TRANSACTION_COLUMNS}, file_date FROM variants ANTI JOIN fact_transactions USING (trans_id)
    WHERE NOT conflict QUALIFY file_date = min(file_date) OVER (PARTITION BY trans_id))"""
