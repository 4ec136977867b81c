"""DuckDB reference queries for the manifest jobs, used by tests to verify the Spark output."""

from fareloom.plans.supporting.sql import FILE_TEXT_SQL

LATEST_EVENTS_SQL = """
SELECT DISTINCT ON (url) * FROM manifest_log ORDER BY logged_at DESC, log_id DESC
"""

MANIFEST_ENTRIES_SQL = f"""
SELECT url, local_path, size_bytes, sha256,
       strftime(make_timestamp(epoch_us(logged_at)), '%Y-%m-%dT%H:%M:%SZ') AS downloaded_at
FROM ({LATEST_EVENTS_SQL}) WHERE event_kind = 'record'
"""

ARCHIVE_CHANGES_SQL = f"""
WITH files AS (
    SELECT DISTINCT ON (url) url, octet_length(content) AS size_bytes, sha256(content) AS sha256,
           sha256(content[1:1048576]) AS hash_1mb
    FROM source_archives ORDER BY fetched_at DESC, fetch_id DESC
)
SELECT coalesce(files.url, noted.url) AS url,
       CASE WHEN files.url IS NULL THEN 'missing' WHEN noted.url IS NULL THEN 'new'
            WHEN files.sha256 = noted.sha256 THEN 'unchanged' ELSE 'changed' END AS status,
       files.size_bytes, files.sha256, files.hash_1mb,
       coalesce(files.size_bytes = noted.size_bytes, false) AS same_size
FROM files FULL JOIN ({MANIFEST_ENTRIES_SQL}) AS noted ON files.url = noted.url
"""

REGISTRY_ENTRIES_SQL = rf"""
WITH files AS (
    SELECT file_name, {FILE_TEXT_SQL} AS body FROM support_files WHERE dataset = 'registry'
),
entries AS (
    SELECT file_name, listed.key AS url, listed.value AS entry,
           listed.value ->> 'downloaded_at' AS stated
    FROM files, json_each(if(json_valid(body), body, NULL)) AS listed
)
SELECT file_name, url, coalesce(entry ->> 'path', entry ->> 'local') AS local_path,
       (entry ->> 'size')::BIGINT AS size_bytes, entry ->> 'sha256' AS sha256,
       entry ->> 'hash_1mb' AS hash_1mb,
       if(regexp_matches(stated, '(Z|[+-]\d\d:\d\d)$'), stated, stated || 'Z')::TIMESTAMPTZ
           AS downloaded_at
FROM entries
"""

FORM_TOKENS_SQL = r"""
SELECT form_id,
       regexp_extract_all(html, 'id="__VIEWSTATE"\s+value="([^"]*)"', 1)[1] AS viewstate,
       regexp_extract_all(html, 'id="__VIEWSTATEGENERATOR"\s+value="([^"]*)"', 1)[1]
           AS viewstate_generator,
       regexp_extract_all(html, 'id="__EVENTVALIDATION"\s+value="([^"]*)"', 1)[1]
           AS event_validation,
       CASE WHEN viewstate IS NULL THEN '__VIEWSTATE'
            WHEN viewstate_generator IS NULL THEN '__VIEWSTATEGENERATOR'
            WHEN event_validation IS NULL THEN '__EVENTVALIDATION' END AS first_missing
FROM form_pages
"""

FORM_FIELD_NAMES_SQL = """
WITH pages AS (
    SELECT form_id, regexp_extract_all(
               html, '(?i)<input[^>]+type=["'']checkbox["''][^>]+name=["'']([A-Z0-9_]+)["'']', 1
           ) AS found,
           coalesce(len(found), 0) = 0 AS is_fallback,
           if(is_fallback, ['YEAR', 'MONTH', 'UNIQUE_CARRIER', 'UNIQUE_CARRIER_NAME'], found)
               AS names
    FROM form_pages
),
mentions AS (
    SELECT form_id, is_fallback, unnest(names) AS field_name, generate_subscripts(names, 1) AS place
    FROM pages
)
SELECT form_id, (row_number() OVER (PARTITION BY form_id ORDER BY min(place)))::INT AS ordinal,
       field_name, is_fallback
FROM mentions GROUP BY form_id, field_name, is_fallback
"""
