"""Shared fragments of the DuckDB reference SQL that the Spark queries are tested against.

DuckDB's JSON parser is strict. Single quotes, trailing text after an array and duplicate keys, which Spark
accepts in a location, are therefore tested only in Spark.
"""

FIELDS = "city, country, state, original_location"
PLACE = "city, country, state"
IS_PLAIN_TEXT = "left(trim(location, ' '), 1) NOT IN ('', '[', '{')"


def lower(expr: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB's ``lower`` lacks the dotted capital I and final sigma rules."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r"\p{Mn}.:''"
    final_sigma = (
        f"([{cased}][{ignorable}]*)Σ([{ignorable}]*(?:[^{cased}{ignorable}]|$))"
    )
    return rf"lower(replace(regexp_replace({expr}, '{final_sigma}', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))"


def clean_name_sql(name_expr: str) -> str:
    """Build SQL that trims a username, strips a leading ``@``, lowercases it and normalises it to NFC."""
    stripped = f"regexp_replace(trim({name_expr}, ' ' || chr(9)), '^@', '')"
    return f"nfc_normalize({lower(stripped)})"


def wording(expr: str) -> str:
    """Build SQL that trims and lowercases location text for matching."""
    return lower(f"trim({expr}, ' ')")


def parse_elements_sql(relation: str) -> str:
    """Build a subquery that parses ``location`` into ``elements``, null unless it is an array of objects or nulls."""
    return f"""(
    SELECT * EXCLUDE (found),
           CASE WHEN len(list_filter(found, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) = 0
                THEN found END AS elements
    FROM (SELECT *, json_extract(CASE WHEN starts_with(location, '[') AND json_valid(location)
                                      THEN location END, '$[*]') AS found
          FROM {relation}))"""


def explode_entries_sql(relation: str) -> str:
    """Build a subquery that explodes each location array into one row per entry."""
    return f"""(
    SELECT * EXCLUDE (elements, element, position), CAST(position - 1 AS INTEGER) AS entry_index,
           element ->> '$.city' AS city, element ->> '$.country' AS country,
           element ->> '$.state' AS state, element ->> '$.default' AS original_location
    FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
          FROM {parse_elements_sql(relation)}))"""


def json_field_text_sql(key: str) -> str:
    """Build SQL that extracts a JSON field from ``line`` as text.

    Unicode escapes in nested values are masked because DuckDB would otherwise decode them.
    """
    masked = r"regexp_replace(line, '\\(u)|(\\.)', '\2⟦\1⟧', 'g')"
    nested = rf"replace(replace({masked} ->> '$.{key}', '⟦u⟧', '\u'), '⟦⟧', '')"
    return f"CASE WHEN json_type(line, '$.{key}') IN ('ARRAY', 'OBJECT') THEN {nested} ELSE line ->> '$.{key}' END"


def first_per_key_sql(
    relation: str, key: str, order_by: str, fields: str = FIELDS
) -> str:
    """Build a subquery that keeps the first row per key by ``order_by``, ignoring rows with all ``fields`` null."""
    return f"""(
    SELECT * FROM {relation} WHERE coalesce({fields}) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"""


def updated_target_sql(
    updates: str, join_condition: str, extra_columns: str = ""
) -> str:
    """Build a query that returns each target row ``t`` with the location from its matching update ``u``, if any."""
    fields = ", ".join(
        f"CASE WHEN u.hit THEN u.{name} ELSE t.{name} END AS {name}"
        for name in FIELDS.split(", ")
    )
    return f"""
SELECT t.id, t.social_profile_user_name, {fields}, t.created_at{extra_columns}
FROM profile_target t LEFT JOIN (SELECT *, true AS hit FROM {updates}) u ON {join_condition}"""


NEWEST_FIRST = "updated_at DESC NULLS LAST, doc_id DESC, entry_index"
DOCUMENTS = f"(SELECT *, {lower('username')} AS name_key FROM contact_documents)"
LOCATED = f"(SELECT * FROM {DOCUMENTS} WHERE location IS NOT NULL)"
PROFILES = f"(SELECT *, {lower('username')} AS name_key FROM social_profile)"
TARGET = (
    f"(SELECT *, {lower('social_profile_user_name')} AS name_key FROM profile_target)"
)
ENTRIES = explode_entries_sql(DOCUMENTS)
CURRENT_BY_NAME = first_per_key_sql(ENTRIES, "username", NEWEST_FIRST)
CURRENT_BY_KEY = first_per_key_sql(ENTRIES, "name_key", NEWEST_FIRST)

LINKED_CONTACTS = f"""contact_mapping m
JOIN contact_profile_bridge b ON b.enriched_contact_id = m.enriched_contact_id
JOIN {PROFILES} p ON p.id = b.social_profile_id"""
MATCHES = f"{LINKED_CONTACTS} JOIN {LOCATED} d ON d.name_key = p.name_key"
MATCHED_ENTRIES = f"{LINKED_CONTACTS} JOIN {ENTRIES} e ON e.name_key = p.name_key"

EXPORTED_OBJECTS = """(
    SELECT * FROM (SELECT line_id, CASE WHEN json_valid(raw_line) THEN raw_line END AS line FROM document_export)
    WHERE json_type(line) = 'OBJECT')"""
EXPORTED_DOCUMENTS = rf"""(
    SELECT line_id, line, line ->> '$._id' AS doc_id, {json_field_text_sql("userName")} AS username,
           {json_field_text_sql("fullName")} AS full_name, {json_field_text_sql("location")} AS location,
           CASE WHEN regexp_full_match(line ->> '$.updatedAt', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(line ->> '$.updatedAt', '%Y-%m-%dT%H:%M:%SZ') END AS updated_at
    FROM {EXPORTED_OBJECTS} WHERE json_type(line, '$._id') = 'VARCHAR')"""
