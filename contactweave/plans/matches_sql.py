"""DuckDB reference SQL for the queries in ``matches``."""

from contactweave.plans.shared_sql import (
    CURRENT_BY_KEY,
    DOCUMENTS,
    ENTRIES,
    FIELDS,
    LINKED_CONTACTS,
    LOCATED,
    MATCHED_ENTRIES,
    MATCHES,
    NEWEST_FIRST,
    PLACE,
    PROFILES,
    TARGET,
    clean_name_sql,
    first_per_key_sql,
    lower,
)

LINK_CONTACTS_TO_PROFILES = f"""
SELECT m.id AS becm_id, m.account_id AS becm_account_id, m.enriched_contact_id AS becm_enriched_contact_id,
       m.origin AS becm_origin, m.created_at AS becm_created_at,
       b.enriched_contact_id AS ecsp_enriched_contact_id, b.social_profile_id AS ecsp_social_profile_id,
       b.linked_at AS ecsp_linked_at,
       p.id AS sp_id, p.username AS sp_username, p.full_name AS sp_full_name, p.company AS sp_company,
       p.job_title AS sp_job_title, p.updated_at AS sp_updated_at
FROM {LINKED_CONTACTS}"""

PREVIEW_LINKED_CONTACTS = f"""
SELECT m.id AS becm_id, m.enriched_contact_id AS becm_enriched_contact_id, p.id AS sp_id,
       CASE WHEN length(p.username) > 20 THEN left(p.username, 17) || '...' ELSE p.username END AS sp_username,
       CASE WHEN length(p.full_name) > 20 THEN left(p.full_name, 17) || '...' ELSE p.full_name END AS sp_full_name
FROM {LINKED_CONTACTS} ORDER BY m.id, p.id LIMIT 10"""

MATCH_CHAIN_ROWS = f"""
SELECT m.id AS becm_id, m.account_id AS becm_account_id, m.enriched_contact_id AS becm_enriched_contact_id,
       p.id AS sp_id, p.username AS sp_username, d.doc_id AS mongo_doc_id, d.username AS mongo_username,
       d.location AS mongo_location, starts_with(d.location, '[') AS mongo_location_is_array
FROM {MATCHES}"""

MATCH_CHAIN_COUNT = f"SELECT count(*) AS match_count FROM {MATCHES}"

ESTIMATE_MATCH_COUNT = f"""
SELECT (SELECT count(*) FROM contact_mapping) AS mapping_rows,
       (SELECT count(location) FROM contact_documents) AS located_documents,
       ({MATCH_CHAIN_COUNT}) AS match_estimate"""

_STAGE_COUNTS = """count(*) AS row_count, count(DISTINCT m.id) AS mapping_count,
       count(DISTINCT m.enriched_contact_id) AS contact_count"""
_MAPPING_BRIDGE_JOIN = "contact_mapping m JOIN contact_profile_bridge b ON b.enriched_contact_id = m.enriched_contact_id"
_LINKED_DOCUMENTS_JOIN = (
    f"{LINKED_CONTACTS} JOIN {DOCUMENTS} d ON d.name_key = p.name_key"
)

MATCH_FUNNEL = f"""
SELECT 1 AS stage_no, 'mapped' AS stage, {_STAGE_COUNTS} FROM contact_mapping m
UNION ALL SELECT 2, 'bridged', {_STAGE_COUNTS} FROM {_MAPPING_BRIDGE_JOIN}
UNION ALL SELECT 3, 'profiled', {_STAGE_COUNTS} FROM {LINKED_CONTACTS}
UNION ALL SELECT 4, 'documented', {_STAGE_COUNTS} FROM {_LINKED_DOCUMENTS_JOIN}
UNION ALL SELECT 5, 'located', {_STAGE_COUNTS} FROM {MATCHES}"""

UNMATCHED_CONTACTS = f"""
SELECT id, account_id, enriched_contact_id,
       CASE WHEN enriched_contact_id IS NULL THEN 'not_enriched'
            WHEN id NOT IN (SELECT m.id FROM {_MAPPING_BRIDGE_JOIN}) THEN 'no_link'
            WHEN id NOT IN (SELECT m.id FROM {LINKED_CONTACTS}) THEN 'no_profile'
            WHEN id NOT IN (SELECT m.id FROM {LINKED_CONTACTS} WHERE p.username IS NOT NULL) THEN 'no_username'
            WHEN id NOT IN (SELECT m.id FROM {_LINKED_DOCUMENTS_JOIN}) THEN 'no_document'
            ELSE 'no_location' END AS reason
FROM contact_mapping WHERE id NOT IN (SELECT m.id FROM {MATCHES})"""

TOP_MATCH_FANOUT = f"""
WITH names AS (
    SELECT *, linked_rows * document_rows AS match_rows
    FROM (SELECT p.name_key, count(*) AS linked_rows FROM {LINKED_CONTACTS} GROUP BY ALL)
    JOIN (SELECT name_key, count(*) AS document_rows FROM {LOCATED} GROUP BY ALL) USING (name_key)
)
SELECT name_key, CAST(row_number() OVER (ORDER BY match_rows DESC, name_key) AS INTEGER) AS rank_no,
       linked_rows, document_rows, match_rows, match_rows / sum(match_rows) OVER () AS match_share
FROM names QUALIFY rank_no <= 100"""

PUBLISH_MATCHED_DATA = """
SELECT d.doc_id, m.id, m.account_id, m.enriched_contact_id, d.username, d.location,
       t.social_profile_user_name, t.city
FROM contact_mapping m JOIN contact_documents d ON d.id = m.id JOIN profile_target t ON t.id = m.id"""

MATCH_PROFILES_TO_DOCUMENTS = f"""
SELECT p.source, p.id AS profile_id, d.doc_id, p.username AS profile_username, d.username AS document_username,
       p.username = d.username AS same_spelling
FROM (SELECT 'social_profile' AS source, id, username FROM social_profile
      UNION ALL SELECT 'contact_profile_alt', id, username FROM contact_profile_alt) p
JOIN {LOCATED} d ON d.name_key = {lower("p.username")}"""

SAMPLE_MATCHES_FOR_REVIEW = f"""
WITH pairs AS (
    SELECT CASE WHEN p.username = d.username THEN 'exact' ELSE 'case_only' END AS stratum,
           p.id AS profile_id, d.doc_id, md5(p.id || ':' || d.doc_id) AS ticket
    FROM {PROFILES} p JOIN {LOCATED} d USING (name_key)
), best AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY stratum, profile_id ORDER BY ticket, doc_id) = 1
)
SELECT *, count(*) OVER (PARTITION BY stratum) AS stratum_profiles
FROM best QUALIFY row_number() OVER (PARTITION BY stratum ORDER BY ticket, profile_id) <= 100"""

NEAR_NAME_MATCHES = f"""
WITH names AS (
    SELECT name_key, count(*) AS document_count FROM {DOCUMENTS} WHERE username IS NOT NULL GROUP BY ALL
), orphans AS (
    SELECT id, name_key FROM {PROFILES} ANTI JOIN names USING (name_key) WHERE length(name_key) >= 5
), cuts AS (
    SELECT name_key, left(name_key, position) AS head, substr(name_key, position + skipped + 1) AS tail
    FROM (SELECT name_key FROM names UNION SELECT name_key FROM orphans),
         range(length(name_key) + 1) AS positions(position), range(2) AS skips(skipped)
)
SELECT DISTINCT o.id AS profile_id, n.name_key AS document_name, o.name_key AS profile_name, n.document_count
FROM (SELECT * FROM orphans JOIN cuts USING (name_key)) o
JOIN (SELECT * FROM names JOIN cuts USING (name_key)) n USING (head, tail)"""

SUGGEST_MISSING_LINKS = f"""
SELECT m.enriched_contact_id, p.id AS social_profile_id, count(*) AS evidence_rows,
       EXISTS (SELECT 1 FROM contact_profile_bridge b JOIN social_profile s ON s.id = b.social_profile_id
               WHERE b.enriched_contact_id = m.enriched_contact_id) AS contact_has_links
FROM {TARGET} t JOIN contact_mapping m ON m.id = t.id JOIN {PROFILES} p ON p.name_key = t.name_key
WHERE m.enriched_contact_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM contact_profile_bridge b
                  WHERE b.enriched_contact_id = m.enriched_contact_id AND b.social_profile_id = p.id)
GROUP BY m.enriched_contact_id, p.id"""

NAMES_TO_REFETCH = f"""
WITH wanted AS (
    SELECT p.name_key, count(DISTINCT m.enriched_contact_id) AS contact_count, count(DISTINCT m.id) AS mapping_count
    FROM {LINKED_CONTACTS} WHERE {clean_name_sql("p.username")} NOT IN ('', 'private-member') GROUP BY ALL
), placed AS (
    SELECT name_key, max(updated_at) AS last_placed_at FROM {ENTRIES} WHERE coalesce({PLACE}) IS NOT NULL GROUP BY ALL
)
SELECT name_key,
       CASE WHEN placed.name_key IS NOT NULL THEN 'outdated'
            WHEN name_key IN (SELECT name_key FROM {DOCUMENTS}) THEN 'no_place' ELSE 'no_document' END AS reason,
       last_placed_at, contact_count, mapping_count
FROM wanted LEFT JOIN placed USING (name_key) WHERE (last_placed_at >= DATE '2025-01-01') IS NOT TRUE"""

UNCLAIMED_USER_NAMES = f"""
SELECT name_key, count(*) AS document_count, count(location) AS located_count, max(updated_at) AS last_updated_at
FROM {DOCUMENTS} ANTI JOIN (
    SELECT name_key FROM {PROFILES} UNION SELECT {lower("username")} FROM contact_profile_alt) USING (name_key)
WHERE name_key IS NOT NULL GROUP BY name_key"""

USER_NAME_COLLISIONS = f"""
SELECT name_key, count(DISTINCT id) AS profile_count, count(DISTINCT username) AS spelling_count,
       min(id) AS first_profile_id, count(DISTINCT enriched_contact_id) AS contact_count
FROM {PROFILES} LEFT JOIN contact_profile_bridge ON social_profile_id = id
WHERE name_key IS NOT NULL GROUP BY name_key HAVING profile_count > 1"""

CONTACT_LOCATIONS = f"""
WITH reached AS (SELECT DISTINCT m.enriched_contact_id, b.social_profile_id, e.* FROM {MATCHED_ENTRIES})
SELECT enriched_contact_id, social_profile_id, doc_id, {FIELDS}
FROM (SELECT DISTINCT enriched_contact_id FROM contact_mapping WHERE enriched_contact_id IS NOT NULL)
LEFT JOIN {first_per_key_sql("reached", "enriched_contact_id", NEWEST_FIRST + ", social_profile_id")}
USING (enriched_contact_id)"""

CONTACTS_BY_PLACE = f"""
SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country'
            ELSE 'total' END AS grain,
       country, state, city, count(DISTINCT m.enriched_contact_id) AS contact_count
FROM {MATCHED_ENTRIES} WHERE coalesce({PLACE}) IS NOT NULL GROUP BY ROLLUP (country, state, city)"""

ACCOUNT_COVERAGE = f"""
WITH placed AS (
    SELECT DISTINCT m.id, m.account_id, e.country FROM {MATCHED_ENTRIES} WHERE e.country <> ''
), top AS (
    SELECT account_id, country FROM placed GROUP BY account_id, country
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, country) = 1
), accounts AS (
    SELECT account_id, count(*) AS mapping_count, count(enriched_contact_id) AS enriched_count,
           count(*) FILTER (id IN (SELECT m.id FROM {MATCHES})) AS matched_count,
           count(*) FILTER (id IN (SELECT id FROM placed)) AS placed_count
    FROM contact_mapping GROUP BY account_id
)
SELECT a.*, placed_count / mapping_count AS placed_share, top.country AS top_country
FROM accounts a LEFT JOIN top ON top.account_id IS NOT DISTINCT FROM a.account_id"""

_NEIGHBOURS = f"""profiles AS {PROFILES}, links AS (
    SELECT DISTINCT enriched_contact_id, id FROM contact_profile_bridge JOIN profiles ON id = social_profile_id
), neighbours AS (
    SELECT DISTINCT a.id, b.id AS other FROM links a JOIN links b USING (enriched_contact_id)
)"""

_CLUSTERS = f"""{_NEIGHBOURS}, edges AS (
    SELECT * FROM neighbours
    UNION SELECT a.id, b.id FROM profiles a JOIN profiles b USING (name_key) WHERE name_key <> ''
), reachable(id, origin) AS (
    SELECT id, id FROM profiles
    UNION SELECT other, origin FROM reachable JOIN edges USING (id) WHERE origin < other
), members AS (
    SELECT * FROM profiles JOIN (SELECT id, min(origin) AS cluster_id FROM reachable GROUP BY id) USING (id)
)"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {_CLUSTERS}
SELECT id AS profile_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM members"""

MERGED_IDENTITIES = f"""
WITH RECURSIVE {_CLUSTERS}, offered AS (
    SELECT cluster_id, e.* FROM (SELECT DISTINCT cluster_id, name_key FROM members WHERE name_key <> '')
    JOIN {ENTRIES} e USING (name_key)
), records AS (
    SELECT cluster_id, count(DISTINCT id) AS profile_count, count(DISTINCT enriched_contact_id) AS contact_count,
           any_value(full_name ORDER BY updated_at DESC NULLS LAST, id) AS full_name,
           any_value(company ORDER BY updated_at DESC NULLS LAST, id) AS company
    FROM members LEFT JOIN links USING (id) GROUP BY cluster_id
)
SELECT records.*, {PLACE}
FROM records LEFT JOIN {first_per_key_sql("offered", "cluster_id", NEWEST_FIRST, PLACE)} USING (cluster_id)"""

SPREAD_LOCATIONS = f"""
WITH RECURSIVE {_NEIGHBOURS}, located AS (
    SELECT p.id AS source, {FIELDS} FROM profiles p JOIN {CURRENT_BY_KEY} USING (name_key)
), nearest(id, source, hops) USING KEY (id) AS (
    SELECT source, source, 0 FROM located
    UNION ALL
    SELECT other, min(source), min(hops) + 1 FROM nearest JOIN neighbours USING (id)
    WHERE other NOT IN (SELECT id FROM recurring.nearest) GROUP BY other
)
SELECT id AS profile_id, source AS source_profile_id, hops, {FIELDS}
FROM profiles LEFT JOIN nearest USING (id) LEFT JOIN located USING (source)"""
