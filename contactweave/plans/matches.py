"""Queries that match contacts, profiles and documents."""

from pyspark.sql import DataFrame, SparkSession

from contactweave.jobs.matching import (
    count_matches,
    match_profile_tables,
    publish_matches,
)
from contactweave.operators import chain, contacts, identities, matching
from contactweave.operators.profiling import truncate_strings
from contactweave.operators.sampling import review_sample
from contactweave.operators.similarity import near_names
from contactweave.operators.upkeep import stale_names
from contactweave.plans import JOIN_CHAIN_TABLES, load_tables
from contactweave.schema import (
    ALT_PROFILES,
    BRIDGE,
    DOCUMENTS,
    MAPPING,
    PROFILES,
    TARGET,
)
from contactweave.sources.catalog import Catalog


def link_contacts_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join address-book entries to their links and profiles, prefixing each column by source table."""
    return chain.linked_contacts(
        *load_tables(spark, data_dir, MAPPING, BRIDGE, PROFILES)
    )


def preview_linked_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten linked contacts, with long strings truncated."""
    preview = chain.first_linked_contacts(
        *load_tables(spark, data_dir, MAPPING, BRIDGE, PROFILES)
    )
    return truncate_strings(
        preview.select(
            "becm_id",
            "becm_enriched_contact_id",
            "sp_id",
            "sp_username",
            "sp_full_name",
        )
    )


def match_chain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches between address-book entries and documents that have a location."""
    return chain.match_rows(*load_tables(spark, data_dir, *JOIN_CHAIN_TABLES))


def match_chain_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the join chain's matches after producing a source report and two previews."""
    return count_matches(Catalog(spark, data_dir))


def estimate_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the match count without running the full join."""
    return chain.match_size(*load_tables(spark, data_dir, *JOIN_CHAIN_TABLES))


def match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each step of the join chain."""
    return chain.funnel(*load_tables(spark, data_dir, *JOIN_CHAIN_TABLES))


def unmatched_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address-book entries dropped by the join chain, with the reason for each."""
    return chain.unmatched_entries(*load_tables(spark, data_dir, *JOIN_CHAIN_TABLES))


def top_match_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 user names by match count, to help identify placeholders and duplicates."""
    return chain.top_names(*load_tables(spark, data_dir, *JOIN_CHAIN_TABLES))


def publish_matched_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return entries, documents and target rows joined by id."""
    return publish_matches(Catalog(spark, data_dir)).select(
        "doc_id",
        "id",
        "account_id",
        "enriched_contact_id",
        "username",
        "location",
        "social_profile_user_name",
        "city",
    )


def match_profiles_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match profiles from both profile tables to documents that have a location."""
    return match_profile_tables(Catalog(spark, data_dir))


def sample_matches_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 exact matches and 100 that differ only in case."""
    return review_sample(*load_tables(spark, data_dir, PROFILES, DOCUMENTS))


def near_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document user names at an edit distance of one from an unmatched profile's user name."""
    return near_names(*load_tables(spark, data_dir, PROFILES, DOCUMENTS))


def suggest_missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest links implied by the target's user names but missing from the bridge table."""
    return matching.missing_links(
        *load_tables(spark, data_dir, MAPPING, BRIDGE, PROFILES, TARGET)
    )


def names_to_refetch(
    spark: SparkSession, data_dir: str, fresh_from: str = "2025-01-01"
) -> DataFrame:
    """Return user names linked from address books that have no recent document with a place."""
    return stale_names(*load_tables(spark, data_dir, *JOIN_CHAIN_TABLES), fresh_from)


def unclaimed_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user names that have documents but no profile."""
    return matching.unclaimed_names(
        *load_tables(spark, data_dir, DOCUMENTS, PROFILES, ALT_PROFILES)
    )


def user_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user names shared by multiple profiles, ignoring case."""
    return matching.shared_names(*load_tables(spark, data_dir, BRIDGE, PROFILES))


def contact_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current location per enriched contact."""
    return contacts.current_contact_locations(
        *load_tables(spark, data_dir, *JOIN_CHAIN_TABLES)
    )


def contacts_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct contacts by city, state and country, with a grand total."""
    return contacts.contacts_per_place(
        *load_tables(spark, data_dir, *JOIN_CHAIN_TABLES)
    )


def account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report enrichment, match and location coverage for each account's address book."""
    return contacts.coverage_per_account(
        *load_tables(spark, data_dir, *JOIN_CHAIN_TABLES)
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster profiles into identities by shared contacts and user names."""
    return identities.cluster_profiles(*load_tables(spark, data_dir, BRIDGE, PROFILES))


def merged_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record per identity."""
    return identities.master_records(
        *load_tables(spark, data_dir, BRIDGE, PROFILES, DOCUMENTS)
    )


def spread_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's location, falling back to that of the nearest linked profile."""
    return identities.borrow_locations(
        *load_tables(spark, data_dir, BRIDGE, PROFILES, DOCUMENTS)
    )
