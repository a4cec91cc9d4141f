"""Retention rules that identify expired, unreferenced links, profiles and documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.names import name_key
from contactweave.functions.times import parse_timestamp_ntz
from contactweave.operators.skew import lookup, sample
from contactweave.schema import CONTACT_ID, PROFILE_ID, TARGET_NAME
from contactweave.scratch import materialise

RETAIN_FLAG = "_stays"


def flag_retained_rows(
    mapping: DataFrame,
    bridge: DataFrame,
    profiles: DataFrame,
    target: DataFrame,
    documents: DataFrame,
    cutoff: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the bridge, profiles and documents, each with a ``RETAIN_FLAG`` column.

    A row is retained unless it is known to predate the cutoff. Rows referenced by an address book, a target row or
    another retained row are also retained. Deleting the rest therefore changes no flag, so a purge is safe to resume.
    Retained rows are stored separately from the rest, so either set can be read on its own.
    """
    links = _flag_referenced(
        _flag_unexpired(bridge, "linked_at", cutoff),
        F.col(CONTACT_ID),
        mapping.select(CONTACT_ID),
    )
    linked_ids = links.filter(RETAIN_FLAG).select(PROFILE_ID)
    flagged_profiles = _flag_referenced(
        _flag_unexpired(profiles, "updated_at", cutoff),
        F.col("id"),
        linked_ids,
        is_primary_key=True,
    )
    names = (
        flagged_profiles.filter(RETAIN_FLAG)
        .select(name_key("username"))
        .union(target.select(name_key(TARGET_NAME)))
    )
    # Most documents match on user name, so only those not yet retained are joined again on id.
    by_name = _flag_referenced(
        _flag_unexpired(documents, "updated_at", cutoff), name_key("username"), names
    )
    by_id = _flag_referenced(
        by_name.filter(~F.col(RETAIN_FLAG)), F.col("id"), mapping.select("id")
    )
    return links, flagged_profiles, by_name.filter(RETAIN_FLAG).unionByName(by_id)


def _flag_unexpired(rows: DataFrame, timestamp_col: str, cutoff: str) -> DataFrame:
    return rows.withColumn(
        RETAIN_FLAG,
        F.coalesce(F.col(timestamp_col) >= parse_timestamp_ntz(cutoff), F.lit(True)),
    )


def _flag_referenced(
    rows: DataFrame, key: Column, references: DataFrame, is_primary_key: bool = False
) -> DataFrame:
    """Also retain rows whose key is in ``references``. A primary key is never skewed, so it is not sampled."""
    referenced_keys = (
        references.toDF("_key").distinct().withColumn("_used", F.lit(True))
    )
    key_sample = (rows.limit(0) if is_primary_key else sample(rows)).select(
        key.alias("_key")
    )
    joined = lookup(
        rows.withColumn("_key", key), referenced_keys, "_key", rows_sample=key_sample
    )
    flagged = joined.withColumn(
        RETAIN_FLAG, F.col(RETAIN_FLAG) | F.isnotnull("_used")
    ).drop("_key", "_used")
    return materialise(flagged, split_by=RETAIN_FLAG)
