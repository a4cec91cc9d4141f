"""DuckDB reference SQL for the queries in ``transfers``."""

from contactweave.plans.shared_sql import (
    ENTRIES,
    EXPORTED_DOCUMENTS,
    LINKED_CONTACTS,
    lower,
)

COPY_RELATIONAL_TABLE = "SELECT * FROM contact_profile_alt"

READ_KEYLESS_TABLE = "SELECT * FROM update_staging"

READ_DOCUMENT_EXPORT = f"SELECT doc_id, username, full_name, location, updated_at FROM {EXPORTED_DOCUMENTS}"

MATCH_EXPORT_TO_CONTACTS = f"""
SELECT m.id AS becm_id, m.account_id AS becm_account_id, p.id AS sp_id, p.username AS sp_username,
       d.doc_id AS mongo_doc_id, d.username AS mongo_username, d.location AS mongo_location,
       d.updated_at AS mongo_updated_at, starts_with(d.location, '[') AS mongo_location_is_array,
       line ->> '$.followers' AS mongo_followers, line ->> '$.fetch' AS mongo_fetch,
       CASE WHEN json_type(line, '$.skills') = 'ARRAY'
             AND list_has_all(['VARCHAR', 'NULL'], json_type(line, '$.skills[*]'))
            THEN line ->> '$.skills[*]' END AS mongo_skills,
       CASE WHEN json_type(line, '$.verified') = 'BOOLEAN' THEN (line ->> '$.verified') = 'true' END AS mongo_verified,
       CASE WHEN json_type(line, '$.rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(line ->> '$.rating' AS DOUBLE) END AS mongo_rating
FROM {LINKED_CONTACTS} JOIN {EXPORTED_DOCUMENTS} d ON {lower("d.username")} = p.name_key
WHERE d.location IS NOT NULL"""

EXPORT_CONTACT_DOCUMENTS = """
WITH contacts AS (
    SELECT enriched_contact_id, count(*) AS mapping_count, count(DISTINCT account_id) AS account_count
    FROM contact_mapping WHERE enriched_contact_id IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT enriched_contact_id, list(struct_pack(id, username) ORDER BY id) AS found
    FROM (SELECT DISTINCT enriched_contact_id, social_profile_id FROM contact_profile_bridge)
    JOIN social_profile ON id = social_profile_id GROUP BY ALL
)
SELECT contacts.*, coalesce(found, []) AS profiles FROM contacts LEFT JOIN listed USING (enriched_contact_id)"""

PUBLISH_LOCATIONS_BY_COUNTRY = f"""
SELECT nullif(country, '') AS country, count(*) AS entry_count, count(DISTINCT doc_id) AS document_count,
       count(DISTINCT city) AS city_count
FROM {ENTRIES} GROUP BY 1"""
