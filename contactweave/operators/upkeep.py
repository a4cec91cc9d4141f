"""Data quality checks for source issues that cause dropped or duplicate rows during matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactweave.functions.locations import any_not_null, parse_entries
from contactweave.functions.names import cleaned_name
from contactweave.functions.times import parse_timestamp_ntz
from contactweave.operators.chain import (
    count_entries_per_contact,
    link_ends,
    profile_names,
)
from contactweave.operators.locations import with_name_key
from contactweave.operators.skew import lookup, sample
from contactweave.schema import (
    CONTACT_ID,
    NAME_KEY,
    PLACE_FIELDS,
    PLACEHOLDER_NAMES,
    PROFILE_ID,
)


def validate_links(bridge: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the earliest link time, row count and ``fault`` for each contact-profile pair in the bridge table.

    The fault is ``no_contact`` or ``no_profile`` for a null id, ``unknown_profile`` for a profile that does
    not exist, ``repeated`` for a valid but duplicated pair, and null otherwise.
    """
    pairs = bridge.groupBy(CONTACT_ID, PROFILE_ID).agg(
        F.min("linked_at").alias("linked_at"), F.count("*").alias("row_count")
    )
    known_profiles = profiles.select(
        F.col("id").alias(PROFILE_ID), F.lit(True).alias("is_known")
    )
    fault = (
        F.when(F.isnull(CONTACT_ID), "no_contact")
        .when(F.isnull(PROFILE_ID), "no_profile")
        .when(F.isnull("is_known"), "unknown_profile")
        .when(F.col("row_count") > 1, "repeated")
    )
    return lookup(pairs, known_profiles, PROFILE_ID, rows_sample=sample(bridge)).select(
        *pairs.columns, fault.alias("fault")
    )


def stale_names(
    mapping: DataFrame,
    bridge: DataFrame,
    profiles: DataFrame,
    documents: DataFrame,
    fresh_from: str,
    placeholders: Sequence[str] = PLACEHOLDER_NAMES,
) -> DataFrame:
    """Return the user names to refetch, with the reason and the number of affected address-book entries.

    A name is included if entries link to it and it has ``no_document``, ``no_place`` in any of its documents,
    or only ``outdated`` places, whose timestamps are null or earlier than ``fresh_from``.
    """
    has_place = F.exists(
        parse_entries("location"),
        lambda entry: any_not_null([entry[field] for field in PLACE_FIELDS]),
    )
    document_stats = (
        with_name_key(documents)
        .withColumn("has_place", has_place)
        .groupBy(NAME_KEY)
        .agg(
            F.count_if("has_place").alias("placed"),
            F.expr("max(if(has_place, updated_at, null)) as last_placed_at"),
        )
    )
    fetchable_profiles = profiles.filter(
        ~cleaned_name("username").isin("", *placeholders)
    )
    linked_names = (
        lookup(
            link_ends(bridge), profile_names(fetchable_profiles), PROFILE_ID, "inner"
        )
        .drop(PROFILE_ID)
        .distinct()
    )
    reference_counts = (
        lookup(
            linked_names,
            count_entries_per_contact(mapping),
            CONTACT_ID,
            "inner",
            rows_sample=sample(bridge),
        )
        .groupBy(NAME_KEY)
        .agg(
            F.count("*").alias("contact_count"), F.sum("entries").alias("mapping_count")
        )
    )
    reason = (
        F.when(F.isnull("placed"), "no_document")
        .when(F.col("placed") == 0, "no_place")
        .otherwise("outdated")
    )
    return (
        reference_counts.join(document_stats, NAME_KEY, "left")
        .filter(
            F.isnull("last_placed_at")
            | (F.col("last_placed_at") < parse_timestamp_ntz(fresh_from))
        )
        .select(
            NAME_KEY,
            reason.alias("reason"),
            "last_placed_at",
            "contact_count",
            "mapping_count",
        )
    )
