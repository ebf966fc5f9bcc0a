"""DuckDB SQL reference implementations of selected corpus queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_SQL}, '[^\x20\x09-\x0D]+')"
_TERMS_SQL = rf"regexp_extract_all({_LOWERCASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATES = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM placed WHERE next_word IS NOT NULL OR n_words = 1),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

BENCHMARK_CONTAMINATION = f"""
WITH
texts AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, words[start:start + width - 1] AS phrase
    FROM items, range(1, len(words) - width + 2) AS starts(start) WHERE width > 0),
phrases AS (
    SELECT doc_id, start, words[start:start + width - 1] AS phrase
    FROM (SELECT *, generate_subscripts(words, 1) AS start FROM texts),
         (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM phrases JOIN windows USING (phrase))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
