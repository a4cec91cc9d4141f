"""DuckDB reference SQL for the queries in ``locations``."""

from contactweave.plans.shared_sql import (
    DOCUMENTS,
    ENTRIES,
    FIELDS,
    IS_PLAIN_TEXT,
    NEWEST_FIRST,
    PLACE,
    first_per_key_sql,
    parse_elements_sql,
    wording,
)

FLAG_ARRAY_LOCATIONS = """
SELECT doc_id, username, location, starts_with(location, '[') AS location_is_array
FROM contact_documents WHERE location IS NOT NULL"""

PARSE_LOCATION_ARRAYS = f"""
SELECT doc_id, username,
       list_transform(elements, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN struct_pack(
           city := e ->> '$.city', country := e ->> '$.country',
           state := e ->> '$.state', "default" := e ->> '$.default') END) AS parsed_location,
       CAST(len(elements) AS INTEGER) AS entry_count
FROM {parse_elements_sql("contact_documents")} WHERE elements IS NOT NULL"""

NORMALISE_LOCATIONS = f"SELECT doc_id, entry_index, username, {FIELDS} FROM {ENTRIES}"

NORMALISE_LOCATIONS_KEEP_TEXT = f"""
SELECT *, false AS from_text FROM ({NORMALISE_LOCATIONS})
UNION ALL
SELECT doc_id, 0, username, NULL, NULL, NULL, location, true FROM contact_documents WHERE {IS_PLAIN_TEXT}"""

LOCATION_SHAPES = f"""
SELECT CASE WHEN location IS NULL THEN 'missing'
            WHEN trim(location, ' ') = '' THEN 'blank'
            WHEN len(elements) = 0 THEN 'empty_array'
            WHEN elements IS NOT NULL THEN 'array'
            WHEN starts_with(location, '[') THEN 'bad_array'
            WHEN left(ltrim(location, ' '), 1) IN ('[', '{{') THEN 'skipped_json'
            ELSE 'text' END AS shape,
       count(*) AS document_count, CAST(coalesce(sum(len(elements)), 0) AS BIGINT) AS entry_count,
       count(*) / (SELECT count(*) FROM contact_documents) AS document_share
FROM {parse_elements_sql("contact_documents")} GROUP BY shape"""

CURRENT_USER_LOCATIONS = f"""
SELECT username, doc_id, entry_index, updated_at, {FIELDS},
       count(*) OVER (PARTITION BY username) AS candidate_count
FROM {ENTRIES} WHERE username IS NOT NULL AND coalesce({FIELDS}) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY username ORDER BY {NEWEST_FIRST}) = 1"""

LATEST_DOCUMENTS = f"""
SELECT name_key, doc_id, username, full_name, location, summary, updated_at,
       count(*) OVER (PARTITION BY name_key) AS document_count
FROM {DOCUMENTS} WHERE username IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY updated_at DESC NULLS LAST, doc_id DESC) = 1"""

LOCATION_HISTORY = f"""
WITH moments AS (
    SELECT *, ({PLACE}) IS DISTINCT FROM lag(({PLACE})) OVER (PARTITION BY username ORDER BY updated_at) AS moved
    FROM {first_per_key_sql(ENTRIES, "username, updated_at", NEWEST_FIRST, PLACE)}
    WHERE username IS NOT NULL AND updated_at IS NOT NULL
), numbered AS (
    SELECT *, count_if(moved) OVER (PARTITION BY username ORDER BY updated_at) AS period FROM moments
)
SELECT username, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY username ORDER BY period) AS valid_to,
       {PLACE}, count(*) AS document_count
FROM numbered GROUP BY username, period, {PLACE}"""

RESOLVE_TEXT_LOCATIONS = f"""
WITH votes AS (
    SELECT {wording("original_location")} AS text, {PLACE}, count(*) AS support
    FROM {ENTRIES} WHERE country IS NOT NULL GROUP BY ALL
), winners AS (
    SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY text ORDER BY support DESC, {PLACE}) = 1
)
SELECT doc_id, location, {PLACE}, coalesce(support, 0) AS support
FROM contact_documents LEFT JOIN winners ON text = {wording("location")}
WHERE {IS_PLAIN_TEXT}"""

COMPLETE_PARTIAL_LOCATIONS = f"""
WITH entries AS {ENTRIES}, places AS (
    SELECT DISTINCT city, state, country FROM entries WHERE city <> '' AND state <> '' AND country <> ''
)
SELECT e.doc_id, e.entry_index, e.city,
       CASE WHEN count(p.city) = 1 THEN min(p.state) ELSE e.state END AS state,
       CASE WHEN count(p.city) = 1 THEN min(p.country) ELSE e.country END AS country,
       count(p.city) AS candidate_count,
       CASE count(p.city) WHEN 0 THEN 'unknown' WHEN 1 THEN 'filled' ELSE 'ambiguous' END AS status
FROM entries e LEFT JOIN places p
  ON p.city = e.city AND coalesce(p.state = e.state, true) AND coalesce(p.country = e.country, true)
WHERE e.city <> '' AND (e.state IS NULL OR e.country IS NULL)
GROUP BY e.doc_id, e.entry_index, e.city, e.state, e.country"""
