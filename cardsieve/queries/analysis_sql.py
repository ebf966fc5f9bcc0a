"""Plain SQL (DuckDB dialect) equivalents of :mod:`cardsieve.queries.analysis`."""

from cardsieve.queries.fraud_sql import FRAUD_REPORT_BACKFILL, FRAUD_REPORT_REBUILD
from cardsieve.queries.shared_sql import (
    CHAIN_CTES,
    CLIENT_ATTRIBUTES,
    OWNERS_CTE,
    TIMELINE_CTE,
    VISIT_CTES,
    falls,
    visit_pair_condition,
)
from cardsieve.rules.detection import EVENT_TYPES

_REJECT_COUNT = "count(*) FILTER (oper_result = 'REJECT')"
_SUCCESSFUL_AMOUNT = (
    "coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(38, 2)"
)

CARD_TRANSACTION_SEQUENCE = f"""
WITH {TIMELINE_CTE}
SELECT trans_id, card, seq, lag(amt) OVER w AS previous_amt,
       epoch_us(trans_date) - epoch_us(lag(trans_date) OVER w) AS gap_micros,
       {_REJECT_COUNT} OVER w AS rejects_so_far
FROM timeline WINDOW w AS (PARTITION BY card ORDER BY seq)"""

LAST_TRANSACTION_PER_CARD = f"""
WITH {TIMELINE_CTE}
SELECT card, trans_id, trans_date, amt, oper_result, terminal,
       max(if(oper_result = 'SUCCESS', trans_date, NULL)) OVER w AS last_success_at,
       count(*) OVER w AS transaction_count
FROM timeline WINDOW w AS (PARTITION BY card) QUALIFY seq = transaction_count"""

DOUBLE_POSTED_TRANSACTIONS = f"""
WITH {TIMELINE_CTE}
SELECT trans_id, lag(trans_id) OVER w AS previous_id, card, amt,
       epoch_us(trans_date) - epoch_us(lag(trans_date) OVER w) AS gap_micros
FROM timeline
WHERE oper_result = 'SUCCESS' AND oper_type IS NOT NULL AND amt IS NOT NULL AND terminal IS NOT NULL
WINDOW w AS (PARTITION BY card, oper_type, amt, terminal ORDER BY seq)
QUALIFY gap_micros <= 60000000"""

CARD_VELOCITY_FEATURES = f"""
WITH {TIMELINE_CTE}
SELECT trans_id, count(*) OVER burst AS count_20m, count(*) OVER last_hour AS count_1h,
       count(*) OVER last_day AS count_24h, {_REJECT_COUNT} OVER burst AS rejects_20m,
       coalesce(sum(if(oper_result = 'SUCCESS', amt, 0)) OVER last_day, 0)::DECIMAL(38, 2)
           AS amt_24h
FROM timeline
WINDOW burst AS (PARTITION BY card ORDER BY trans_date RANGE INTERVAL 20 MINUTE PRECEDING),
       last_hour AS (PARTITION BY card ORDER BY trans_date RANGE INTERVAL 1 HOUR PRECEDING),
       last_day AS (PARTITION BY card ORDER BY trans_date RANGE INTERVAL 24 HOUR PRECEDING)"""

DECREASING_CHAINS = f"""
WITH RECURSIVE {TIMELINE_CTE}, {falls()}
SELECT a.trans_id AS start_id, f.card, z.trans_id AS end_id, z.oper_result AS end_result,
       tail - head + 1 AS chain_length, rejects AS reject_count
FROM falls f
JOIN timeline a ON a.card = f.card AND a.seq = head
JOIN timeline z ON z.card = f.card AND z.seq = tail
WHERE tail > head QUALIFY tail = max(tail) OVER (PARTITION BY f.card, head)"""

AMOUNT_GUESSING_EPISODES = f"""
WITH RECURSIVE {TIMELINE_CTE}, {CHAIN_CTES}
SELECT arg_min(trans_id, seq) AS first_id, card, arg_max(trans_id, seq) AS last_id,
       min(trans_date) AS started_at, max(trans_date) AS ended_at, count(*) AS attempt_count,
       {_REJECT_COUNT} AS reject_count, arg_min(amt, seq) AS first_amt, {_SUCCESSFUL_AMOUNT} AS taken_amt
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY card ORDER BY seq) AS episode FROM members)
GROUP BY card, episode"""

AMOUNT_GUESSING_SWEEP = f"""
WITH RECURSIVE {TIMELINE_CTE}, {falls(40)},
grid AS (
    SELECT span_minutes, unnest([2, 3, 4]) AS min_rejects
    FROM unnest([10, 20, 40]) s (span_minutes)),
chains AS (
    SELECT span_minutes, min_rejects, card, head, max(tail) AS tail
    FROM falls JOIN grid ON rejects >= min_rejects AND ended <= began + to_minutes(span_minutes)
    WHERE oper_result = 'SUCCESS' GROUP BY ALL),
flagged AS (
    FROM chains JOIN timeline USING (card)
    WHERE seq = tail OR seq BETWEEN head AND tail AND oper_result = 'REJECT')
SELECT span_minutes, min_rejects, count(DISTINCT trans_id) AS transaction_count,
       count(DISTINCT card) AS card_count
FROM grid LEFT JOIN flagged USING (span_minutes, min_rejects) GROUP BY ALL"""

TERMINAL_RISK_RANKING = f"""
WITH RECURSIVE {TIMELINE_CTE}, {CHAIN_CTES},
counts AS (
    SELECT terminal AS terminal_id, count(*) AS transaction_count, {_REJECT_COUNT} AS reject_count,
           count(*) FILTER (trans_id IN (SELECT trans_id FROM members)) AS chain_count
    FROM timeline GROUP BY terminal),
places AS (SELECT DISTINCT terminal_city, terminal_id FROM dim_terminals_hist WHERE NOT deleted_flg)
SELECT terminal_city,
       row_number() OVER (PARTITION BY terminal_city
                          ORDER BY chain_count DESC, reject_count DESC, terminal_id)::INT AS place,
       terminal_id, transaction_count, reject_count, chain_count
FROM counts JOIN places USING (terminal_id)
WHERE chain_count > 0 AND terminal_city IS NOT NULL QUALIFY place <= 10"""

TWO_CITIES_EVIDENCE = f"""
WITH {VISIT_CTES}
SELECT v.trans_id, v.passport, v.city, count(*) OVER w AS partner_count,
       other.trans_id AS partner_id, other.city AS partner_city,
       epoch_us(other.trans_date) - epoch_us(v.trans_date) AS gap_micros
FROM visits v JOIN visits other ON {visit_pair_condition()}
WINDOW w AS (PARTITION BY v.trans_id, v.passport, v.city)
QUALIFY row_number() OVER (w ORDER BY abs(gap_micros), other.trans_id, other.city) = 1"""

TWO_CITIES_LIMIT_SWEEP = f"""
WITH {VISIT_CTES},
gaps AS (
    SELECT v.trans_id, v.passport,
           min(abs(epoch_us(other.trans_date) - epoch_us(v.trans_date))) AS gap
    FROM visits v JOIN visits other ON {visit_pair_condition(240)} GROUP BY ALL)
SELECT limit_minutes, count(DISTINCT trans_id) AS transaction_count,
       count(DISTINCT passport) AS passport_count
FROM unnest([5, 15, 30, 60, 120, 240]) limits (limit_minutes)
LEFT JOIN gaps ON gap <= limit_minutes * 60000000::BIGINT GROUP BY ALL"""

DAILY_TURNOVER_ROLLUP = f"""
WITH located AS (
    SELECT *, trans_date::DATE AS event_date,
           (SELECT min(terminal_city) FROM dim_terminals_hist
            WHERE terminal_id = terminal AND NOT deleted_flg) AS city
    FROM fact_transactions WHERE trans_date IS NOT NULL)
SELECT CASE grouping(event_date, city, oper_type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'city' WHEN 3 THEN 'day' ELSE 'total' END AS grain,
       event_date, city, oper_type, count(*) AS transaction_count, {_REJECT_COUNT} AS reject_count,
       {_SUCCESSFUL_AMOUNT} AS turnover
FROM located GROUP BY ROLLUP (event_date, city, oper_type)"""

CLIENT_CARD_PAIRS = """
SELECT client_id, cards_num, bool_or(NOT k.deleted_flg) AS is_current
FROM dim_cards_hist k
JOIN dim_accounts_hist a USING (account_num)
JOIN dim_clients_hist p ON client_id = client
WHERE NOT (a.deleted_flg OR p.deleted_flg) GROUP BY ALL"""

CARD_OWNERSHIP_TIMELINE = """
WITH pieces AS (
    SELECT struct_pack(card := trim(cards_num, ' '), client_id, passport := passport_num) AS holder,
           greatest(k.effective_from, a.effective_from, p.effective_from) AS period_from,
           least(k.effective_to, a.effective_to, p.effective_to) AS period_to
    FROM dim_cards_hist k
    JOIN dim_accounts_hist a USING (account_num)
    JOIN dim_clients_hist p ON client_id = client
    WHERE period_from < period_to),
beginnings AS (
    SELECT holder, period_from FROM pieces p ANTI JOIN pieces q
    ON q.holder = p.holder AND q.period_from < p.period_from AND p.period_from <= q.period_to),
endings AS (
    SELECT holder, period_to FROM pieces p ANTI JOIN pieces q
    ON q.holder = p.holder AND q.period_from <= p.period_to AND p.period_to < q.period_to)
SELECT holder.card, holder.client_id, holder.passport, period_from, min(period_to) AS period_to
FROM beginnings JOIN endings USING (holder) WHERE period_from < period_to GROUP BY ALL"""

CLIENT_CHANGE_LOG = " UNION ".join(
    f"""SELECT client_id, b.effective_from AS change_date, '{name}' AS column_name,
               a.{name}::VARCHAR AS old_value, b.{name}::VARCHAR AS new_value
        FROM dim_clients_hist a JOIN dim_clients_hist b USING (client_id)
        WHERE a.effective_from < a.effective_to AND a.effective_to = b.effective_from
          AND b.effective_from < b.effective_to AND a.{name} IS DISTINCT FROM b.{name}"""
    for name in CLIENT_ATTRIBUTES
)

_AS_OF_CONDITION = (
    "effective_from <= DATE '2024-03-15' AND DATE '2024-03-15' < effective_to"
)

CLIENT_PORTFOLIO_AS_OF = f"""
SELECT client_id, count(DISTINCT account_num) AS account_count,
       count(DISTINCT account_num) FILTER (valid_to <= DATE '2024-03-15') AS expired_account_count,
       count(DISTINCT trim(cards_num, ' ')) AS card_count
FROM (FROM dim_clients_hist WHERE {_AS_OF_CONDITION}) p
LEFT JOIN (FROM dim_accounts_hist WHERE {_AS_OF_CONDITION}) a ON client = client_id
LEFT JOIN (FROM dim_cards_hist WHERE {_AS_OF_CONDITION}) k USING (account_num)
GROUP BY client_id"""

EXPIRY_WATCHLIST = f"""
WITH {OWNERS_CTE},
expiring AS (
    SELECT card, client_id, reason, min(expiry) AS expires_on
    FROM (SELECT card, client_id, unnest(['contract', 'passport']) AS reason,
                 unnest([valid_to, passport_valid_to]) AS expiry FROM owners)
    WHERE expiry BETWEEN DATE '2024-04-04' AND DATE '2024-05-03' GROUP BY ALL)
SELECT expiring.*, count(trans_id) AS transaction_count, max(trans_date) AS last_used_at
FROM expiring LEFT JOIN fact_transactions ON trim(card_num, ' ') = card GROUP BY ALL"""

FRAUD_DAILY_SUMMARY = f"""
WITH doubled AS (
    SELECT event_dt, event_dt::DATE AS event_date, passport, unnest([event_type, 'all']) AS kind
    FROM ({FRAUD_REPORT_REBUILD}))
SELECT event_date, kind AS event_type, count(*) AS hit_count,
       count(DISTINCT struct_pack(event_dt, passport)) AS event_count,
       count(DISTINCT passport) AS passport_count,
       count(DISTINCT passport) FILTER (event_date = debut) AS new_passport_count
FROM (SELECT *, min(event_date) OVER (PARTITION BY kind, passport) AS debut FROM doubled)
GROUP BY ALL"""

_EVENTS_CTE = f"""
events AS (
    SELECT DISTINCT passport, event_dt, event_type FROM ({FRAUD_REPORT_REBUILD})
    WHERE passport IS NOT NULL)"""

PASSPORT_FRAUD_PROFILE = f"""
WITH {_EVENTS_CTE}
SELECT passport,
       count(*) FILTER (event_type = '{EVENT_TYPES["blocked_passport"]}') AS passport_events,
       count(*) FILTER (event_type = '{EVENT_TYPES["invalid_contract"]}') AS contract_events,
       count(*) FILTER (event_type = '{EVENT_TYPES["two_cities"]}') AS city_events,
       count(*) FILTER (event_type = '{EVENT_TYPES["amount_guessing"]}') AS guessing_events,
       count(DISTINCT event_dt) FILTER (together > 1) AS multi_rule_events,
       min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt,
       count(DISTINCT event_dt::DATE) AS active_days
FROM (SELECT *, count(*) OVER (PARTITION BY passport, event_dt) AS together FROM events)
GROUP BY passport"""

FRAUD_CASES = f"""
WITH {_EVENTS_CTE},
marked AS (
    SELECT *, coalesce(event_dt > lag(event_dt) OVER w + INTERVAL 24 HOUR, true) AS opens
    FROM events WINDOW w AS (PARTITION BY passport ORDER BY event_dt)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY passport ORDER BY event_dt) AS case_no
    FROM marked)
SELECT passport, case_no, min(event_dt) AS opened_at, max(event_dt) AS closed_at,
       count(*) AS hit_count, count(DISTINCT event_type) AS rule_count
FROM numbered GROUP BY ALL"""

HITS_MISSED_AT_MIDNIGHT = f"""
SELECT event_dt, passport, event_type FROM ({FRAUD_REPORT_REBUILD})
EXCEPT SELECT event_dt, passport, event_type FROM ({FRAUD_REPORT_BACKFILL})"""

BLACKLIST_EXPOSURE = f"""
WITH {OWNERS_CTE},
listed AS (
    SELECT passport, min(entry_date) AS listed_on FROM blacklist_feed
    WHERE entry_date IS NOT NULL
      AND passport IN (SELECT passport_num FROM dim_clients_hist WHERE NOT deleted_flg)
    GROUP BY passport),
moved AS (
    SELECT DISTINCT passport, trans_id, trans_date, amt
    FROM fact_transactions JOIN owners ON card = trim(card_num, ' ') WHERE oper_result = 'SUCCESS')
SELECT passport, listed_on, count(*) FILTER (trans_date < listed_on) AS count_before,
       coalesce(sum(amt) FILTER (trans_date < listed_on), 0)::DECIMAL(38, 2) AS amt_before,
       count(*) FILTER (trans_date >= listed_on) AS count_after,
       coalesce(sum(amt) FILTER (trans_date >= listed_on), 0)::DECIMAL(38, 2) AS amt_after
FROM listed LEFT JOIN moved USING (passport) GROUP BY ALL"""

BLACKLIST_NEAR_MATCHES = """
WITH held AS (
    SELECT DISTINCT client_id, passport_num, regexp_replace(passport_num, '[^0-9]', '', 'g') AS ours
    FROM dim_clients_hist WHERE NOT deleted_flg),
listed AS (
    SELECT DISTINCT passport AS listed_passport,
           regexp_replace(passport, '[^0-9]', '', 'g') AS theirs
    FROM blacklist_feed)
SELECT client_id, passport_num, listed_passport, levenshtein(ours, theirs)::INT AS distance
FROM held JOIN listed ON length(theirs) BETWEEN length(ours) - 1 AND length(ours) + 1
WHERE ours <> '' AND theirs <> '' AND passport_num <> listed_passport AND distance <= 1"""

_CLUSTER_CTES = """
tokens AS (
    SELECT client_id, 'passport' AS kind, passport_num AS token FROM dim_clients_hist
    WHERE passport_num <> ''
    UNION SELECT client_id, 'phone', phone FROM dim_clients_hist
    WHERE phone NOT IN ('', '+7 000 000 00 00')),
links AS (
    SELECT DISTINCT a.client_id, b.client_id AS neighbour
    FROM tokens a JOIN tokens b USING (kind, token) WHERE a.client_id <> b.client_id),
reach AS (
    SELECT client_id AS origin, client_id FROM dim_clients_hist
    UNION SELECT origin, neighbour FROM reach JOIN links USING (client_id)),
clusters AS (
    SELECT client_id, min(origin) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY ALL)"""

IDENTITY_CLUSTERS = f"WITH RECURSIVE {_CLUSTER_CTES} SELECT * FROM clusters"

BLACKLIST_LINK_DISTANCE = f"""
WITH RECURSIVE {_CLUSTER_CTES},
walks AS (
    SELECT client_id, 0 AS hops, client_id AS nearest_client_id FROM dim_clients_hist
    WHERE passport_num IN (SELECT passport FROM blacklist_feed)
    UNION SELECT neighbour, hops + 1, nearest_client_id
    FROM walks JOIN links USING (client_id) JOIN clusters USING (client_id)
    WHERE hops < cluster_size)
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, nearest_client_id) = 1"""

_EDGES = """SELECT DISTINCT trim(card_num, ' ') AS card, terminal FROM fact_transactions
    WHERE card_num IS NOT NULL AND terminal IS NOT NULL"""

TERMINAL_RISK_PROPAGATION = f"""
WITH RECURSIVE {OWNERS_CTE},
edges AS (
    SELECT *, (card IN (SELECT card FROM owners JOIN blacklist_feed USING (passport)))::DOUBLE
              AS seed
    FROM ({_EDGES})),
passes AS (
    SELECT 1 AS pass, *, avg(seed) OVER (PARTITION BY terminal) AS risk FROM edges
    UNION ALL
    SELECT pass + 1, card, terminal, seed, avg(card_risk) OVER (PARTITION BY terminal)
    FROM (SELECT *, seed / 2 + avg(risk) OVER (PARTITION BY card) / 2 AS card_risk
          FROM passes WHERE pass < 10))
SELECT terminal, count(*) AS card_count, max(risk) AS risk
FROM passes WHERE pass = 10 GROUP BY ALL"""

# Compute the 3-core: each iteration keeps the edges whose endpoints both have degree >= 3, until no
# more edges are pruned.
REJECT_CORE = f"""
WITH RECURSIVE steps AS (
    SELECT card, terminal, true AS strong, false AS settled
    FROM ({_EDGES} AND oper_result = 'REJECT')
    UNION ALL
    SELECT card, terminal, kept, bool_and(kept) OVER ()
    FROM (SELECT *, least(count(*) OVER (PARTITION BY card),
                          count(*) OVER (PARTITION BY terminal)) >= 3 AS kept
          FROM steps WHERE strong AND NOT settled))
SELECT node_type, node_id, count(*) AS core_degree
FROM (SELECT unnest(['card', 'terminal']) AS node_type, unnest([card, terminal]) AS node_id
      FROM steps WHERE settled)
GROUP BY ALL"""
