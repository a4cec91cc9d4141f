"""Direct matching between sources on id or user name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactweave.functions.names import name_key
from contactweave.operators.chain import get_valid_links, profile_names
from contactweave.operators.columns import (
    validate_join_keys,
    disambiguate_columns,
    union_all,
)
from contactweave.operators.locations import (
    located_documents,
    location_entries,
    with_name_key,
)
from contactweave.operators.skew import lookup, skew_join, sample
from contactweave.schema import (
    CONTACT_ID,
    LOCATION_FIELDS,
    NAME_KEY,
    PROFILE_ID,
    TARGET_NAME,
)
from contactweave.scratch import materialise_for_reuse


def match_on_id(
    mapping: DataFrame, documents: DataFrame, target: DataFrame
) -> DataFrame:
    """Inner join the three sources on ``id``, keeping all columns under unique names."""
    validate_join_keys(mapping, "id", documents, "id")
    validate_join_keys(mapping, "id", target, "id")
    mapping, documents, target = disambiguate_columns(
        {"mapping": mapping, "document": documents, "target": target}, shared="id"
    )
    return lookup(documents, mapping.join(target, "id"), "id", "inner")


def match_profiles(
    profile_tables: Mapping[str, DataFrame], documents: DataFrame
) -> DataFrame:
    """Join profiles from all given tables to documents that have a location, on case-insensitive user name."""
    profiles = union_all(
        df.select(
            F.lit(source).alias("source"), F.col("id").alias("profile_id"), "username"
        )
        for source, df in profile_tables.items()
    )
    located = located_documents(documents).select("doc_id", "username")
    return skew_join(
        with_name_key(profiles).withColumnRenamed("username", "profile_username"),
        with_name_key(located).withColumnRenamed("username", "document_username"),
        NAME_KEY,
    ).selectExpr(
        "source",
        "profile_id",
        "doc_id",
        "profile_username",
        "document_username",
        "profile_username = document_username as same_spelling",
    )


def left_join_entries(
    target: DataFrame, documents: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Left join target rows to the documents' location entries on user name.

    All columns from both sides are carried through the join, so select only the required ones first.
    """

    def with_join_key(df: DataFrame, username_col: str) -> DataFrame:
        return (
            with_name_key(df, username_col)
            if ignore_case
            else df.withColumnRenamed(username_col, TARGET_NAME)
        )

    documents = with_join_key(documents, "username")
    return skew_join(
        with_join_key(target.drop(*LOCATION_FIELDS), TARGET_NAME),
        location_entries(documents),
        NAME_KEY if ignore_case else TARGET_NAME,
        keep_unmatched=True,
        right_sample=location_entries(sample(documents)),
    ).drop(NAME_KEY)


def update_records(target: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each target row's id and user name with every location for that exact user name."""
    joined = left_join_entries(
        target.select("id", TARGET_NAME), documents.select("username", "location")
    )
    return joined.select("id", TARGET_NAME, *LOCATION_FIELDS)


def get_profile_by_user_name(target: DataFrame, user_name: str) -> DataFrame:
    """Return the target row with this user name, breaking ties by smallest id."""
    return target.filter(F.col(TARGET_NAME) == user_name).orderBy("id").limit(1)


def build_user_update_records(
    target: DataFrame, documents: DataFrame, user_name: str
) -> DataFrame:
    """Return the id from ``get_profile_by_user_name`` with each of the user's locations.

    A user without locations gets one row with null location fields. The user name filter is pushed down to
    both sources. Joining on it would send all entries to one task, so the id is added as a scalar subquery instead.
    """
    profile = get_profile_by_user_name(target, user_name).select("id")
    entries = materialise_for_reuse(
        location_entries(
            documents.filter(F.col("username") == user_name).select("location")
        )
    )
    matched = entries.select(profile.scalar().alias("id"), *LOCATION_FIELDS).filter(
        "id is not null"
    )
    return matched.unionByName(
        profile.filter(~entries.exists()), allowMissingColumns=True
    )


def missing_links(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, target: DataFrame
) -> DataFrame:
    """Return contact-profile pairs implied by the target's user names but missing from the bridge table.

    A target row links the contact of its mapping row to every profile with the same user name, ignoring case.
    """
    links = materialise_for_reuse(get_valid_links(bridge, profiles))
    evidence = (
        target.select("id", name_key(TARGET_NAME).alias(NAME_KEY))
        .join(mapping.select("id", CONTACT_ID), "id")
        .dropna(subset=[CONTACT_ID, NAME_KEY])
        .groupBy(CONTACT_ID, NAME_KEY)
        .agg(F.count("*").alias("evidence_rows"))
    )
    implied_links = skew_join(
        materialise_for_reuse(evidence), profile_names(profiles), NAME_KEY
    ).drop(NAME_KEY)
    missing = materialise_for_reuse(
        implied_links.join(links, [CONTACT_ID, PROFILE_ID], "left_anti")
    )
    linked_contacts = (
        links.select(CONTACT_ID).distinct().withColumn("linked", F.lit(True))
    )
    return lookup(missing, linked_contacts, CONTACT_ID).select(
        CONTACT_ID,
        PROFILE_ID,
        "evidence_rows",
        F.isnotnull("linked").alias("contact_has_links"),
    )


def unclaimed_names(
    documents: DataFrame, profiles: DataFrame, alt_profiles: DataFrame
) -> DataFrame:
    """Return users that have documents but no row in either profile table, matching names case-insensitively."""
    profile_keys = union_all(
        df.select(name_key("username").alias(NAME_KEY))
        for df in (profiles, alt_profiles)
    )
    users = (
        with_name_key(documents.dropna(subset="username"))
        .groupBy(NAME_KEY)
        .agg(
            F.count("*").alias("document_count"),
            F.count("location").alias("located_count"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )
    return users.join(profile_keys.distinct(), NAME_KEY, "left_anti")


def shared_names(bridge: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return case-insensitive user names shared by multiple profiles, with the number of affected contacts."""
    candidates = materialise_for_reuse(_find_name_collision_candidates(profiles))
    name_stats = (
        with_name_key(candidates)
        .groupBy(NAME_KEY)
        .agg(
            F.count("*").alias("profile_count"),
            F.count_distinct("username").alias("spelling_count"),
            F.min("id").alias("first_profile_id"),
        )
    )
    contact_counts = (
        lookup(
            bridge.select(CONTACT_ID, PROFILE_ID),
            profile_names(candidates),
            PROFILE_ID,
            "inner",
        )
        .groupBy(NAME_KEY)
        .agg(F.count_distinct(CONTACT_ID).alias("contact_count"))
    )
    return (
        name_stats.filter("profile_count > 1")
        .join(contact_counts, NAME_KEY, "left")
        .fillna({"contact_count": 0})
    )


def _find_name_collision_candidates(profiles: DataFrame) -> DataFrame:
    """Return the id and user name of each profile whose name key has the same hash as another profile's.

    Hashes are cheaper to count than names. Hash collisions can let a few unique names through as false positives.
    """

    def hash_names(df: DataFrame) -> DataFrame:
        return df.dropna(subset="username").select(
            "id", "username", F.xxhash64(name_key("username")).alias("_hash")
        )

    duplicates = (
        hash_names(profiles)
        .groupBy("_hash")
        .count()
        .filter("count > 1")
        .select("_hash")
    )
    return lookup(
        hash_names(profiles),
        duplicates,
        "_hash",
        "left_semi",
        rows_sample=hash_names(sample(profiles)),
    ).drop("_hash")
