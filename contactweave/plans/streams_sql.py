"""DuckDB reference SQL for the final output of the queries in ``streams``."""

from contactweave.plans.shared_sql import (
    EXPORTED_DOCUMENTS,
    FIELDS,
    MATCHES,
    explode_entries_sql,
    first_per_key_sql,
    updated_target_sql,
    parse_elements_sql,
)

_CHANGED_ENTRIES = explode_entries_sql(
    "(SELECT DISTINCT * FROM document_changes WHERE change_type <> 'delete')"
)

STREAM_EXPORT_LOCATIONS = f"""
SELECT line_id, entry_index, doc_id, username, {FIELDS} FROM {explode_entries_sql(EXPORTED_DOCUMENTS)}"""

STREAM_ENRICH_PROFILES = f"""
SELECT c.change_id, c.entry_index, t.id, c.changed_at, c.city, c.country, c.state, c.original_location
FROM {_CHANGED_ENTRIES} c JOIN profile_target t ON t.social_profile_user_name = c.username"""

STREAM_LOCATION_UPDATE = updated_target_sql(
    first_per_key_sql(
        _CHANGED_ENTRIES, "username", "changed_at DESC, change_id DESC, entry_index"
    ),
    "u.username = t.social_profile_user_name",
    ", u.change_id AS last_change_id",
)

STREAM_LOCATION_MOVES = f"""
SELECT change_id, doc_id, changed_at, lag(city) OVER history AS from_city, lag(country) OVER history AS from_country,
       city AS to_city, country AS to_country
FROM {first_per_key_sql(_CHANGED_ENTRIES, "change_id", "entry_index", "city, country")}
WINDOW history AS (PARTITION BY doc_id ORDER BY changed_at, change_id)
QUALIFY row_number() OVER history > 1 AND (from_city, from_country) IS DISTINCT FROM (city, country)"""

STREAM_FEED_HEALTH = f"""
SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS delivery_count,
       count(DISTINCT change_id) AS change_count,
       count(DISTINCT change_id) FILTER (change_type = 'delete') AS delete_count,
       count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 600 SECONDS) AS late_count,
       count(DISTINCT change_id) FILTER (starts_with(location, '[') AND elements IS NULL) AS bad_array_count
FROM {parse_elements_sql("document_changes")} GROUP BY ALL"""

STREAM_MATCH_COUNTS = f"""
SELECT account_id, count(DISTINCT id) AS mapping_count, count(DISTINCT matched_id) AS matched_count,
       count(matched_id) AS match_count
FROM contact_mapping LEFT JOIN (SELECT m.id AS matched_id FROM {MATCHES}) ON matched_id = id GROUP BY ALL"""

STREAM_LINK_ARRIVALS = """
SELECT m.id AS mapping_id, b.social_profile_id, b.linked_at, m.enriched_contact_id, m.created_at
FROM contact_mapping m
JOIN (SELECT DISTINCT * FROM contact_profile_bridge WHERE social_profile_id IS NOT NULL) b USING (enriched_contact_id)
WHERE b.linked_at BETWEEN m.created_at - INTERVAL 168 HOURS AND m.created_at + INTERVAL 168 HOURS"""
