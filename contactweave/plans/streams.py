"""Streaming queries that process all available input and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from contactweave.sources.catalog import Catalog
from contactweave.streaming import changes, contacts, exports


def stream_export_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract structured locations from incoming export lines."""
    return exports.stream_export(Catalog(spark, data_dir))


def stream_enrich_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate profile update records from the document change feed."""
    return changes.stream_update_records(Catalog(spark, data_dir))


def stream_location_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply location updates from the change feed and return the target table."""
    return changes.stream_locations(Catalog(spark, data_dir))


def stream_location_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change events that alter a document's city or country."""
    return changes.stream_moves(Catalog(spark, data_dir))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of duplicate, late, delete and malformed change events."""
    return changes.stream_health(Catalog(spark, data_dir))


def stream_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of address-book entries and matches per account."""
    return contacts.stream_account_matches(Catalog(spark, data_dir))


def stream_link_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join address-book entries to the profile links created within a week of them."""
    return contacts.stream_new_links(Catalog(spark, data_dir))
