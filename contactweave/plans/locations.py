"""Queries on document locations."""

from pyspark.sql import DataFrame, SparkSession

from contactweave.jobs.profiling import validate_locations
from contactweave.operators import history, locations, places
from contactweave.plans import load_table
from contactweave.schema import DOCUMENTS, LOCATION_FIELDS
from contactweave.sources.catalog import Catalog

_ENTRY_COLUMNS = ("doc_id", "entry_index", "username", *LOCATION_FIELDS)


def flag_array_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that have a location, flagging locations that look like JSON arrays."""
    return locations.located_documents(_load_documents(spark, data_dir))


def parse_location_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid JSON location array into an array of structs."""
    return locations.parsed_documents(_load_documents(spark, data_dir))


def normalise_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per structured location."""
    return locations.location_entries(_load_documents(spark, data_dir)).select(
        *_ENTRY_COLUMNS
    )


def normalise_locations_keep_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per structured or plain-text location."""
    return locations.entries_and_texts(_load_documents(spark, data_dir)).select(
        *_ENTRY_COLUMNS, "from_text"
    )


def location_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by location format and quarantine those that cannot be parsed."""
    return validate_locations(Catalog(spark, data_dir))


def current_user_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current location for each user name, for use in updates."""
    current = locations.current_entries(load_table(spark, data_dir, DOCUMENTS))
    return current.select(
        "username",
        "doc_id",
        "entry_index",
        "updated_at",
        *LOCATION_FIELDS,
        "candidate_count"
    )


def latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest document per user to prevent join fan-out."""
    columns = ("doc_id", "username", "full_name", "location", "summary", "updated_at")
    return locations.newest_documents(
        load_table(spark, data_dir, DOCUMENTS).select(*columns)
    )


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's location history as validity periods."""
    return history.location_periods(load_table(spark, data_dir, DOCUMENTS))


def resolve_text_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each plain-text location to a place using structured entries with matching text."""
    return places.resolve_texts(load_table(spark, data_dir, DOCUMENTS))


def fuzzy_resolve_text_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each misspelt plain-text location to the most similar known location text."""
    return places.resolve_misspelt_texts(load_table(spark, data_dir, DOCUMENTS))


def complete_partial_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries with a missing state or country, filling it in where exactly one place matches."""
    return places.complete_entries(load_table(spark, data_dir, DOCUMENTS))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, DOCUMENTS).select(
        "doc_id", "username", "location"
    )
