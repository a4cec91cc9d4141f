"""The data model: default table names, shared column names and streaming source schemas.

An address-book entry (mapping) references an enriched contact, the bridge table links contacts to social
profiles, and the documents are saved profile pages looked up by username. The target is the
table whose location columns are kept in sync with the documents.
"""

MAPPING = "contact_mapping"
BRIDGE = "contact_profile_bridge"
PROFILES = "social_profile"
ALT_PROFILES = "contact_profile_alt"
TARGET = "profile_target"
STAGING = "update_staging"
DOCUMENTS = "contact_documents"
EXPORT = "document_export"
CHANGES = "document_changes"
REVIEWS = "match_reviews"

CONTACT_ID = "enriched_contact_id"
PROFILE_ID = "social_profile_id"
TARGET_NAME = "social_profile_user_name"
NAME_KEY = "name_key"
RUN_ID = "run_id"

# Placeholders that the profile site shows when a username is hidden.
PLACEHOLDER_NAMES = ("private-member",)

PERSON_FIELDS = ("username", "full_name", "company", "job_title")
PLACE_FIELDS = ("city", "country", "state")
LOCATION_FIELDS = (*PLACE_FIELDS, "original_location")

MAPPING_SCHEMA = "id bigint, account_id bigint, enriched_contact_id bigint, origin string, created_at timestamp_ntz"
BRIDGE_SCHEMA = (
    "enriched_contact_id bigint, social_profile_id bigint, linked_at timestamp_ntz"
)
EXPORT_SCHEMA = "line_id bigint, file_name string, raw_line string"
CHANGES_SCHEMA = (
    "change_id bigint, change_type string, doc_id string, username string, location string, "
    "changed_at timestamp_ntz, received_at timestamp_ntz"
)
