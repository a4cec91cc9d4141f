"""Identity resolution: cluster profiles that appear to be the same person, based on links and usernames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.ordering import descending_sort_key
from contactweave.operators.chain import get_valid_links, profile_names
from contactweave.operators.graph import (
    connected_components,
    nearest_sources,
    star_edges,
)
from contactweave.operators.locations import (
    DOCUMENT_RECENCY_COLUMNS,
    current_entries,
    with_name_key,
)
from contactweave.operators.skew import lookup
from contactweave.schema import (
    CONTACT_ID,
    LOCATION_FIELDS,
    NAME_KEY,
    PLACE_FIELDS,
    PROFILE_ID,
)
from contactweave.scratch import materialise, materialise_for_reuse


def cluster_profiles(bridge: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each profile with its cluster id (the cluster's lowest profile id) and cluster size.

    Profiles are in the same cluster if they share a contact or a non-empty username, directly or transitively.
    """
    connected = _connected_profiles(bridge, profiles)
    cluster_sizes = connected.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        profiles.select("id")
        .join(lookup(connected, cluster_sizes, "cluster_id"), "id", "left")
        .selectExpr(
            "id as profile_id",
            "nvl(cluster_id, id) as cluster_id",
            "nvl(cluster_size, 1) as cluster_size",
        )
    )


def master_records(
    bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Build one record per identity, with its latest non-null name and company and its latest document place."""
    members = materialise_for_reuse(
        with_name_key(profiles)
        .join(_connected_profiles(bridge, profiles), "id", "left")
        .selectExpr(
            "id",
            "nvl(cluster_id, id) as cluster_id",
            NAME_KEY,
            "full_name",
            "company",
            "updated_at",
        )
    )
    keyed_documents = with_name_key(documents.filter("username != ''"))
    places = current_entries(keyed_documents, NAME_KEY, fields=PLACE_FIELDS).select(
        NAME_KEY, F.struct(*DOCUMENT_RECENCY_COLUMNS, *PLACE_FIELDS).alias("place")
    )
    records = (
        lookup(members, places, NAME_KEY)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("profile_count"),
            _latest_non_null("full_name"),
            _latest_non_null("company"),
            F.max("place").alias("place"),
        )
    )
    clusters = members.select(F.col("id").alias(PROFILE_ID), "cluster_id")
    contact_counts = (
        lookup(bridge.select(CONTACT_ID, PROFILE_ID), clusters, PROFILE_ID, "inner")
        .groupBy("cluster_id")
        .agg(F.count_distinct(CONTACT_ID).alias("contacts"))
    )
    return records.join(contact_counts, "cluster_id", "left").selectExpr(
        "cluster_id",
        "profile_count",
        "nvl(contacts, 0) as contact_count",
        "full_name",
        "company",
        *[f"place.{field}" for field in PLACE_FIELDS],
    )


def borrow_locations(
    bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return each profile's current location, imputing missing ones from the nearest profile that has one.

    Profiles that share a contact are one hop apart. Ties go to the lowest profile id.
    """
    current_locations = current_entries(with_name_key(documents), NAME_KEY).select(
        NAME_KEY, *LOCATION_FIELDS
    )
    source_locations = materialise(
        lookup(
            profile_names(profiles), current_locations, NAME_KEY, "inner"
        ).selectExpr(f"bigint({PROFILE_ID}) as source", *LOCATION_FIELDS)
    )
    observed = source_locations.selectExpr("*", "source as member", "0 as hops")
    links = get_valid_links(bridge, profiles).selectExpr(
        f"bigint({PROFILE_ID}) as member", f"{CONTACT_ID} as hub"
    )
    imputed = lookup(
        materialise_for_reuse(nearest_sources(materialise_for_reuse(links), observed)),
        source_locations,
        "source",
        "inner",
    )
    return (
        profiles.selectExpr("id as member")
        .join(observed.unionByName(imputed), "member", "left")
        .selectExpr(
            "member as profile_id",
            "source as source_profile_id",
            "hops",
            *LOCATION_FIELDS,
        )
    )


def _connected_profiles(bridge: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the ``id`` and ``cluster_id`` of profiles connected to at least one other profile."""
    by_contact = materialise_for_reuse(
        get_valid_links(bridge, profiles).select(PROFILE_ID, CONTACT_ID)
    )
    by_name = profile_names(profiles).filter(F.col(NAME_KEY) != "")
    edges = star_edges(by_contact.toDF("member", "hub")).union(
        star_edges(by_name.toDF("member", "hub"))
    )
    return materialise_for_reuse(connected_components(edges)).toDF("id", "cluster_id")


def _latest_non_null(field: str) -> Column:
    recency = F.when(
        F.isnotnull(field), F.struct("updated_at", descending_sort_key("id"))
    )
    return F.max_by(field, recency).alias(field)
