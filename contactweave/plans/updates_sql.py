"""DuckDB reference SQL for the queries in ``updates``."""

from contactweave.plans.shared_sql import (
    CURRENT_BY_KEY,
    CURRENT_BY_NAME,
    DOCUMENTS,
    ENTRIES,
    EXPORTED_DOCUMENTS,
    FIELDS,
    NEWEST_FIRST,
    PROFILES,
    TARGET,
    explode_entries_sql,
    first_per_key_sql,
    lower,
    updated_target_sql,
)

_NAME_JOIN_CONDITION = "u.username = t.social_profile_user_name"
_TARGET_LOCATION_COLUMNS = "t.city, t.country, t.state, t.original_location"
_UPDATE_LOCATION_COLUMNS = "u.city, u.country, u.state, u.original_location"

ENRICH_ALL_PROFILES = f"SELECT t.id, {_UPDATE_LOCATION_COLUMNS} FROM profile_target t LEFT JOIN {ENTRIES} u ON {_NAME_JOIN_CONDITION}"

ENRICH_ONE_PROFILE = f"""{ENRICH_ALL_PROFILES}
WHERE t.id = (SELECT min(id) FROM profile_target WHERE social_profile_user_name = 'quilmira-dovreth')"""

ENRICH_IGNORING_CASE = f"""
SELECT t.id, u.doc_id, u.entry_index, {_UPDATE_LOCATION_COLUMNS}, {_NAME_JOIN_CONDITION} AS same_spelling
FROM {TARGET} t LEFT JOIN {ENTRIES} u USING (name_key)"""

_UPDATES_FOR_ALL_NAMES = f"""(
    SELECT username, {FIELDS} FROM (SELECT DISTINCT social_profile_user_name AS username FROM profile_target)
    LEFT JOIN {CURRENT_BY_NAME} USING (username))"""

STAGED_LOCATION_UPDATE = updated_target_sql(
    _UPDATES_FOR_ALL_NAMES, _NAME_JOIN_CONDITION
)

STAGED_LOCATION_UPDATE_KEEP = updated_target_sql(
    CURRENT_BY_NAME,
    _NAME_JOIN_CONDITION,
    f", u.hit IS NOT NULL AND ({_UPDATE_LOCATION_COLUMNS}) IS DISTINCT FROM ({_TARGET_LOCATION_COLUMNS}) AS changed",
)

UPDATE_DRY_RUN = f"""
SELECT *, CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'blanked' ELSE 'replaced' END AS effect
FROM (SELECT id, unnest(string_split('{FIELDS}', ', ')) AS column_name,
             unnest([{_TARGET_LOCATION_COLUMNS}]) AS old_value, unnest([{_UPDATE_LOCATION_COLUMNS}]) AS new_value
      FROM profile_target t JOIN ({STAGED_LOCATION_UPDATE}) u USING (id))
WHERE old_value IS DISTINCT FROM new_value"""

APPLY_STAGED_UPDATES = updated_target_sql(
    f"""(SELECT * FROM update_staging
         QUALIFY row_number() OVER (PARTITION BY social_profile_user_name ORDER BY {FIELDS}) = 1)""",
    "u.social_profile_user_name = t.social_profile_user_name",
)

BACKFILL_LOCATIONS_IN_PLACE = updated_target_sql(
    CURRENT_BY_KEY,
    f"u.name_key = CASE WHEN coalesce({_TARGET_LOCATION_COLUMNS}) IS NULL THEN {lower('t.social_profile_user_name')} END",
)

INCREMENTAL_LOCATION_SYNC = f"""
WITH recent AS (SELECT * FROM {ENTRIES} WHERE updated_at > TIMESTAMP '2025-10-01 00:00:00')
SELECT t.id, {_UPDATE_LOCATION_COLUMNS}, u.doc_id, u.updated_at
FROM profile_target t JOIN {first_per_key_sql("recent", "username", NEWEST_FIRST)} u ON {_NAME_JOIN_CONDITION}
WHERE ({_UPDATE_LOCATION_COLUMNS}) IS DISTINCT FROM ({_TARGET_LOCATION_COLUMNS})"""

SYNC_FROM_EXPORT = updated_target_sql(
    first_per_key_sql(
        explode_entries_sql(EXPORTED_DOCUMENTS),
        "username",
        "updated_at DESC NULLS LAST, line_id DESC, entry_index",
    ),
    _NAME_JOIN_CONDITION,
    ", u.line_id AS source_line_id",
)

UPSERT_PROFILES = """
WITH newer AS (
    SELECT a.id, a.username, a.full_name, a.company, a.job_title, a.updated_at,
           CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM contact_profile_alt a LEFT JOIN social_profile s ON s.id = a.id
    WHERE s.id IS NULL OR a.updated_at > s.updated_at OR (a.updated_at IS NOT NULL AND s.updated_at IS NULL)
)
SELECT * FROM newer UNION ALL SELECT *, 'kept' FROM social_profile ANTI JOIN newer USING (id)"""

APPLY_DOCUMENT_CHANGES = """
WITH last_changes AS (
    SELECT * FROM document_changes
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1
), applied AS (
    SELECT c.* FROM last_changes c LEFT JOIN contact_documents d USING (doc_id)
    WHERE d.updated_at IS NULL OR d.updated_at <= c.changed_at
)
SELECT doc_id, username, location, changed_at AS updated_at, change_id AS last_change_id
FROM applied WHERE change_type <> 'delete'
UNION ALL
SELECT doc_id, username, location, updated_at, NULL FROM contact_documents ANTI JOIN applied USING (doc_id)"""

CLEAN_BRIDGE_LINKS = """
SELECT enriched_contact_id, social_profile_id, min(linked_at) AS linked_at FROM contact_profile_bridge
WHERE enriched_contact_id IS NOT NULL AND social_profile_id IN (SELECT id FROM social_profile) GROUP BY ALL"""

PURGE_UNUSED_RECORDS = f"""
WITH links AS (
    SELECT *, (linked_at < TIMESTAMP '2025-07-01') IS NOT TRUE
              OR (enriched_contact_id IN (SELECT enriched_contact_id FROM contact_mapping)) IS TRUE AS stays
    FROM contact_profile_bridge
), people AS (
    SELECT *, (updated_at < TIMESTAMP '2025-07-01') IS NOT TRUE
              OR (id IN (SELECT social_profile_id FROM links WHERE stays)) IS TRUE AS stays
    FROM {PROFILES}
), names AS (SELECT name_key FROM people WHERE stays UNION SELECT name_key FROM {TARGET})
SELECT 'contact_profile_bridge' AS source, enriched_contact_id, social_profile_id, NULL AS doc_id, linked_at AS saved_at
FROM links WHERE NOT stays
UNION ALL SELECT 'social_profile', NULL, id, NULL, updated_at FROM people WHERE NOT stays
UNION ALL SELECT 'contact_documents', NULL, NULL, doc_id, updated_at FROM {DOCUMENTS}
WHERE updated_at < TIMESTAMP '2025-07-01' AND (id IN (SELECT id FROM contact_mapping)) IS NOT TRUE
  AND (name_key IN (SELECT name_key FROM names)) IS NOT TRUE"""
