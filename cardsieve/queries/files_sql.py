"""DuckDB SQL equivalents of the :mod:`cardsieve.queries.files` queries that need no parsing."""

_FEED_FILE_CTES = """
named AS (
    SELECT *, split_part(file_path, '/', 1) AS office, split_part(file_path, '/', -1) AS name
    FROM landing_files WHERE regexp_matches(file_path, '^[^/]*/data/')),
feed_files AS (
    SELECT *, try_strptime(regexp_extract(name, '[0-9]{8}'), '%d%m%Y')::DATE AS business_date,
           CASE WHEN name SIMILAR TO 'transactions_[0-9]{8}[.]txt' THEN 'transactions'
                WHEN name SIMILAR TO 'terminals_[0-9]{8}[.]xlsx' THEN 'terminals'
                WHEN name SIMILAR TO 'passport_blacklist_[0-9]{8}[.]xlsx' THEN 'blacklist'
           END AS feed
    FROM named WHERE feed IS NOT NULL AND business_date IS NOT NULL)"""

FEED_DELIVERY_CALENDAR = f"""
WITH {_FEED_FILE_CTES},
expected AS (
    SELECT DISTINCT office, business_date,
           unnest(['transactions', 'terminals', 'blacklist']) AS feed
    FROM feed_files)
SELECT office, business_date, feed, count(file_path) AS file_count, max(file_path) AS chosen_path,
       dense_rank() OVER (PARTITION BY office ORDER BY business_date)::INT AS load_order
FROM expected LEFT JOIN feed_files USING (office, business_date, feed)
GROUP BY office, business_date, feed"""

ARCHIVE_FEED_FILES = f"""
WITH {_FEED_FILE_CTES},
moves AS (SELECT *, office || '/archive/' || name || '.backup' AS archive_path FROM feed_files)
SELECT m.file_path, archive_path,
       CASE WHEN kept.file_path IS NULL THEN 'new'
            WHEN kept.file_bytes = m.file_bytes THEN 'same' ELSE 'changed' END AS state,
       m.file_path = max(m.file_path) OVER (PARTITION BY archive_path) AS is_kept,
       octet_length(m.file_bytes) AS size_bytes
FROM moves m LEFT JOIN landing_files kept ON kept.file_path = archive_path"""
