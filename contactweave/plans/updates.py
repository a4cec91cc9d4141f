"""Queries that enrich profiles and update stored tables."""

from pyspark.sql import DataFrame, SparkSession

from contactweave.jobs import enrichment, merging, sync
from contactweave.operators.matching import left_join_entries
from contactweave.operators.updates import flag_changed, planned_changes
from contactweave.plans import load_table, load_tables
from contactweave.schema import DOCUMENTS, LOCATION_FIELDS, TARGET, TARGET_NAME
from contactweave.sources.catalog import Catalog


def enrich_one_profile(
    spark: SparkSession, data_dir: str, user_name: str = "quilmira-dovreth"
) -> DataFrame:
    """Return every location in one user's documents, along with that user's profile ID."""
    return enrichment.enrich_profile(Catalog(spark, data_dir), user_name)


def enrich_all_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join target profiles to their locations on exact username, then write and return the output table."""
    return enrichment.enrich_profiles(Catalog(spark, data_dir))


def enrich_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join target profiles to their locations on case-insensitive username, including each location's source."""
    target, documents = load_tables(spark, data_dir, TARGET, DOCUMENTS)
    return left_join_entries(
        target.select("id", TARGET_NAME),
        documents.select("doc_id", "username", "location"),
        ignore_case=True,
    ).selectExpr(
        "id",
        "doc_id",
        "entry_index",
        *LOCATION_FIELDS,
        f"{TARGET_NAME} = username as same_spelling",
    )


def staged_location_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and return the target, setting the location columns to null where no location is found."""
    return sync.sync_locations(Catalog(spark, data_dir), blank_missing=True)


def staged_location_update_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and return the target with changed rows flagged, keeping existing values where no location is found."""
    return flag_changed(
        sync.sync_locations(Catalog(spark, data_dir)),
        load_table(spark, data_dir, TARGET),
    )


def update_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that ``staged_location_update`` would change, without writing anything."""
    return planned_changes(
        *load_tables(spark, data_dir, TARGET, DOCUMENTS), blank_missing=True
    )


def apply_staged_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates staged by earlier runs and return the target."""
    return sync.apply_staging(Catalog(spark, data_dir))


def backfill_locations_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing locations, then overwrite and return the target."""
    return sync.backfill_locations(Catalog(spark, data_dir))


def incremental_location_sync(
    spark: SparkSession, data_dir: str, since: str = "2025-10-01 00:00:00"
) -> DataFrame:
    """Sync the documents updated after ``since`` and return the changes made to the target."""
    return sync.sync_recent_documents(Catalog(spark, data_dir), since)


def sync_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync locations from raw export lines and return the target."""
    return sync.sync_export(Catalog(spark, data_dir))


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alternate profiles into the main profile table and return the result."""
    return merging.merge_profiles(Catalog(spark, data_dir))


def apply_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the document collection and return the result."""
    merged = merging.merge_changes(Catalog(spark, data_dir))
    return merged.select(
        "doc_id", "username", "location", "updated_at", "last_change_id"
    )


def clean_bridge_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine null, orphaned and duplicate links and return the cleaned bridge table."""
    return merging.clean_bridge(Catalog(spark, data_dir))


def purge_unused_records(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-07-01 00:00:00"
) -> DataFrame:
    """Move unused links, profiles and documents older than ``cutoff`` to the archive and read them back."""
    return merging.purge_unused(Catalog(spark, data_dir), cutoff)
