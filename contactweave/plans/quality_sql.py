"""DuckDB reference SQL for the exact (non-approximate) queries in ``quality``."""

from contactweave.plans.shared_sql import (
    DOCUMENTS,
    ENTRIES,
    EXPORTED_OBJECTS,
    LOCATED,
    PLACE,
    PROFILES,
    clean_name_sql,
    lower,
)

_SOURCES = (
    "contact_mapping",
    "contact_profile_bridge",
    "social_profile",
    "contact_profile_alt",
    "profile_target",
    "contact_documents",
)
_UNION_ALL = "\nUNION ALL"


def _source_profile_sql(source: str, relation: str) -> str:
    return f"""
SELECT '{source}' AS source, (SELECT count(*) FROM {relation}) AS row_count,
       CAST(count(*) AS INTEGER) AS column_count, string_agg(column_name, ', ') AS column_names
FROM (DESCRIBE SELECT * FROM {relation})"""


def _column_profiles_sql(source: str) -> str:
    return f"""
SELECT '{source}' AS source, column_name, (SELECT count(*) FROM {source}) AS row_count,
       (SELECT count(*) FROM {source}) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (value = '') END AS empty_count,
       CASE WHEN column_type = 'VARCHAR' THEN CAST(max(length(value)) AS INTEGER) END AS max_length
FROM (DESCRIBE SELECT * FROM {source})
LEFT JOIN (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {source})
           ON COLUMNS(*) INTO NAME column_name VALUE value) USING (column_name)
GROUP BY column_name, column_type"""


def _key_audit_sql(
    join_name: str, left: str, left_key: str, right: str, right_key: str
) -> str:
    return f"""
(WITH l AS (SELECT {left_key} AS key FROM {left}), r AS (SELECT {right_key} AS key FROM {right})
 SELECT '{join_name}' AS link,
        (SELECT count(*) FROM l WHERE key IS NULL) AS left_null_rows,
        (SELECT count(*) FROM r WHERE key IS NULL) AS right_null_rows,
        (SELECT count(key) FROM l ANTI JOIN r USING (key)) AS left_unmatched_rows,
        (SELECT count(key) FROM r ANTI JOIN l USING (key)) AS right_unmatched_rows,
        (SELECT count(DISTINCT key) FROM l SEMI JOIN r USING (key)) AS shared_keys,
        (SELECT count(*) FROM (SELECT key FROM l GROUP BY key HAVING count(*) > 1)
         JOIN (SELECT key FROM r GROUP BY key HAVING count(*) > 1) USING (key)) AS many_to_many_keys,
        (SELECT count(*) FROM l JOIN r USING (key)) AS pair_count)"""


def _match_rule_counts_sql(rule: str, key_expr: str) -> str:
    return f"""
SELECT '{rule}' AS match_rule, count(DISTINCT t.id) AS matched_targets,
       count(DISTINCT d.doc_id) AS matched_documents, count(*) AS pair_count
FROM (SELECT id, {key_expr} AS key FROM (SELECT id, social_profile_user_name AS username FROM profile_target)) t
JOIN (SELECT doc_id, {key_expr} AS key FROM {LOCATED}) d USING (key)"""


PROFILE_SOURCES = _UNION_ALL.join(
    [
        *[_source_profile_sql(source, source) for source in _SOURCES],
        _source_profile_sql(
            "located_documents",
            "(SELECT *, location LIKE '[%' AS location_is_array FROM contact_documents WHERE location IS NOT NULL)",
        ),
    ]
)

PROFILE_COLUMNS = _UNION_ALL.join(map(_column_profiles_sql, _SOURCES))

INFER_DOCUMENT_FIELDS = rf"""
WITH members AS (
    SELECT member.key AS field_name,
           CASE WHEN member.type = 'NULL' THEN NULL
                WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('ARRAY', 'OBJECT', 'BOOLEAN') THEN lower(member.type)
                WHEN regexp_full_match(member.value, '-?\d+') THEN 'long' ELSE 'double' END AS kind
    FROM {EXPORTED_OBJECTS}, json_each(line) AS member
)
SELECT field_name, count(*) AS present_count, count(*) - count(kind) AS null_count,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds,
       CASE WHEN count(DISTINCT kind) = 1 THEN kinds WHEN kinds = 'double,long' THEN 'double'
            ELSE 'string' END AS merged_kind
FROM members GROUP BY field_name"""

AUDIT_JOIN_KEYS = _UNION_ALL.join(
    _key_audit_sql(*join_spec)
    for join_spec in [
        (
            "mapping_bridge",
            "contact_mapping",
            "enriched_contact_id",
            "contact_profile_bridge",
            "enriched_contact_id",
        ),
        (
            "bridge_profile",
            "contact_profile_bridge",
            "social_profile_id",
            "social_profile",
            "id",
        ),
        ("profile_document", PROFILES, "name_key", DOCUMENTS, "name_key"),
        (
            "target_document",
            "profile_target",
            "social_profile_user_name",
            "contact_documents",
            "username",
        ),
        ("document_mapping", "contact_documents", "id", "contact_mapping", "id"),
    ]
)

COMPARE_MATCH_RULES = _UNION_ALL.join(
    [
        _match_rule_counts_sql("exact", "username"),
        _match_rule_counts_sql("lower", lower("username")),
        _match_rule_counts_sql("cleaned", clean_name_sql("username")),
    ]
)

COMPARE_PROFILE_TABLES = """
SELECT id, CASE WHEN a.id IS NULL THEN 'only_main' WHEN s.id IS NULL THEN 'only_alt' ELSE 'different' END AS status,
       CASE WHEN status = 'different' THEN concat_ws(', ',
           CASE WHEN s.username IS DISTINCT FROM a.username THEN 'username' END,
           CASE WHEN s.full_name IS DISTINCT FROM a.full_name THEN 'full_name' END,
           CASE WHEN s.company IS DISTINCT FROM a.company THEN 'company' END,
           CASE WHEN s.job_title IS DISTINCT FROM a.job_title THEN 'job_title' END) END AS differing_columns,
       s.username AS main_username, a.username AS alt_username
FROM social_profile s FULL JOIN contact_profile_alt a USING (id)
WHERE differing_columns IS DISTINCT FROM ''"""

LOCATION_CONFLICTS = f"""
SELECT social_profile_user_name, target_rows, count(*) AS entry_count,
       count(DISTINCT ({PLACE})) AS place_count, count(DISTINCT country) AS country_count
FROM (SELECT social_profile_user_name, count(*) AS target_rows FROM profile_target GROUP BY ALL)
JOIN {ENTRIES} ON username = social_profile_user_name
WHERE coalesce({PLACE}) IS NOT NULL GROUP BY ALL HAVING place_count > 1"""
