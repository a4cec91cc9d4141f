"""Data profiling and quality checks to run on the sources before a sync."""

from pyspark.sql import DataFrame, SparkSession

from contactweave.jobs import profiling
from contactweave.operators import audits, sketches
from contactweave.operators.export_lines import discover_fields
from contactweave.plans import load_table, load_tables
from contactweave.schema import (
    ALT_PROFILES,
    BRIDGE,
    DOCUMENTS,
    EXPORT,
    MAPPING,
    PROFILES,
    TARGET,
)
from contactweave.sources.catalog import Catalog


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and columns of each source."""
    return profiling.profile_sources(Catalog(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, distinct and empty-string counts and the maximum string length for each source column."""
    return profiling.profile_columns(Catalog(spark, data_dir))


def infer_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and value types of the exported documents."""
    return discover_fields(load_table(spark, data_dir, EXPORT))


def audit_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, unmatched rows and many-to-many fan-out for each join key."""
    return audits.audit_links(
        *load_tables(spark, data_dir, MAPPING, BRIDGE, PROFILES, TARGET, DOCUMENTS)
    )


def compare_match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match counts for exact, lowercased and cleaned usernames."""
    return audits.compare_name_rules(*load_tables(spark, data_dir, TARGET, DOCUMENTS))


def compare_profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the main and alternate profile tables."""
    return audits.compare_profiles(
        *load_tables(spark, data_dir, PROFILES, ALT_PROFILES)
    )


def location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target usernames whose documents contain conflicting locations."""
    return audits.conflicting_locations(
        *load_tables(spark, data_dir, TARGET, DOCUMENTS)
    )


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each join key."""
    return profiling.estimate_distinct_keys(Catalog(spark, data_dir))


def frequent_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contacts, profiles and usernames that are frequent enough to cause join skew."""
    return profiling.find_frequent_keys(Catalog(spark, data_dir))


def approx_name_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of usernames shared by each pair of sources."""
    return profiling.estimate_name_overlap(Catalog(spark, data_dir))


def approx_fanout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of documents per username, entries per document and location length."""
    return sketches.fanout_quantiles(load_table(spark, data_dir, DOCUMENTS))
