"""Location and coverage aggregates for contacts and accounts, derived from the join chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.locations import any_not_null, parse_entries
from contactweave.functions.ordering import descending_sort_key
from contactweave.operators.chain import (
    join_to_bridge_by_name,
    link_ends,
    profile_names,
)
from contactweave.operators.grouping import max_row_per_key, min_row_per_key, total
from contactweave.operators.locations import (
    DOCUMENT_RECENCY_COLUMNS,
    current_entries,
    located_documents,
    location_entries,
    with_name_key,
)
from contactweave.operators.skew import lookup, skew_join
from contactweave.schema import (
    CONTACT_ID,
    LOCATION_FIELDS,
    NAME_KEY,
    PLACE_FIELDS,
    PROFILE_ID,
)
from contactweave.scratch import materialise, materialise_for_reuse

# Usernames with more distinct places than this are pre-aggregated instead of being expanded per contact.
MANY_PLACES = 24

_PLACE_COLUMNS = ("grain", "country", "state", "city")
_PLACE_ROLLUP_EXPR = """explode(array(
    array('city', country, state, city),
    array('state', country, state, null),
    array('country', country, null, null)
)) as place"""


def current_contact_locations(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return each enriched contact's latest location entry across its profiles, with the source profile."""
    current_locations = current_entries(with_name_key(documents), NAME_KEY).select(
        NAME_KEY, *DOCUMENT_RECENCY_COLUMNS, *LOCATION_FIELDS
    )
    candidates = join_to_bridge_by_name(bridge, profiles, current_locations).drop(
        NAME_KEY
    )
    latest = max_row_per_key(
        candidates,
        CONTACT_ID,
        [*DOCUMENT_RECENCY_COLUMNS, descending_sort_key(PROFILE_ID)],
    )
    contact_locations = _distinct_contact_ids(mapping).join(latest, CONTACT_ID, "left")
    return contact_locations.select(CONTACT_ID, PROFILE_ID, "doc_id", *LOCATION_FIELDS)


def contacts_per_place(
    mapping: DataFrame,
    bridge: DataFrame,
    profiles: DataFrame,
    documents: DataFrame,
    many_places: int = MANY_PLACES,
) -> DataFrame:
    """Return exact distinct contact counts per city, state and country, plus a grand total.

    Placeholder usernames have so many places and contacts that joining them would explode. To avoid this,
    each contact's username with the most places is used as its ``anchor`` if it has more than ``many_places``.
    An anchor's places use its pre-aggregated contact count; only other usernames are expanded per contact.
    """
    entries = location_entries(
        with_name_key(documents.dropna(subset="username")).select(NAME_KEY, "location")
    )
    cities = materialise(
        entries.filter(any_not_null(PLACE_FIELDS))
        .select(NAME_KEY, *PLACE_FIELDS)
        .distinct()
    )
    links = materialise_for_reuse(
        lookup(
            link_ends(bridge), _distinct_contact_ids(mapping), CONTACT_ID, "left_semi"
        )
    )
    place_counts = cities.groupBy(NAME_KEY).agg(F.count("*").alias("places"))
    contact_names = materialise(
        join_to_bridge_by_name(links, profiles, place_counts)
        .drop(PROFILE_ID)
        .distinct()
    )

    anchors = materialise_for_reuse(
        contact_names.filter(F.col("places") > many_places)
        .groupBy(CONTACT_ID)
        .agg(F.max(F.struct("places", NAME_KEY))[NAME_KEY].alias("anchor"))
    )
    contacts_per_anchor = anchors.groupBy("anchor").agg(F.count("*").alias("contacts"))
    anchor_cities = lookup(
        cities.withColumnRenamed(NAME_KEY, "anchor"),
        contacts_per_anchor,
        "anchor",
        "inner",
    )
    by_anchor = anchor_cities.selectExpr("anchor", _PLACE_ROLLUP_EXPR, "contacts")
    other_names = materialise_for_reuse(
        lookup(contact_names, anchors, CONTACT_ID).filter(
            f"{NAME_KEY} is distinct from anchor"
        )
    )
    by_other_names = (
        skew_join(other_names.drop("places"), cities, NAME_KEY)
        .selectExpr("anchor", CONTACT_ID, _PLACE_ROLLUP_EXPR)
        .groupBy("anchor", "place")
        .agg(F.count_distinct(CONTACT_ID).alias("contacts"))
    )
    contact_counts = (
        by_anchor.unionByName(by_other_names)
        .groupBy("anchor", "place")
        .agg(F.max("contacts").alias("contacts"))
        .groupBy("place")
        .agg(F.sum("contacts").alias("contact_count"))
        .selectExpr(
            *[f"place[{i}] as {name}" for i, name in enumerate(_PLACE_COLUMNS)],
            "contact_count",
        )
    )
    grand_total = contact_names.select(
        F.lit("total").alias("grain"),
        F.count_distinct(CONTACT_ID).alias("contact_count"),
    )
    return contact_counts.unionByName(grand_total, allowMissingColumns=True)


def coverage_per_account(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count each account's enriched, matched and placed (country known) entries, and find its top country."""
    contact_countries = materialise(_countries_per_contact(bridge, profiles, documents))
    entry_counts = materialise_for_reuse(
        mapping.groupBy(F.struct("account_id").alias("account"), CONTACT_ID).count()
    )
    country_flags = contact_countries.groupBy(CONTACT_ID).agg(
        F.expr("count(country) > 0 as placed")
    )

    def count_entries_where(condition: str) -> Column:
        return total(F.expr(f"if({condition}, count, 0)"))

    coverage = (
        lookup(entry_counts, country_flags, CONTACT_ID)
        .groupBy("account")
        .agg(
            F.sum("count").alias("mapping_count"),
            count_entries_where(f"{CONTACT_ID} is not null").alias("enriched_count"),
            count_entries_where("placed is not null").alias("matched_count"),
            count_entries_where("placed").alias("placed_count"),
        )
    )
    per_country = (
        skew_join(
            entry_counts, contact_countries.filter("country is not null"), CONTACT_ID
        )
        .groupBy("account", "country")
        .agg(F.sum("count").alias("entries"))
    )
    top_countries = min_row_per_key(
        per_country, "account", [descending_sort_key("entries"), "country"]
    )
    return coverage.join(top_countries, "account", "left").selectExpr(
        "account.account_id",
        *coverage.columns[1:],
        "placed_count / mapping_count as placed_share",
        "country as top_country",
    )


def build_nested_contacts(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build one nested record per enriched contact, with entry and account counts and profiles sorted by id."""
    contacts = (
        mapping.dropna(subset=CONTACT_ID)
        .groupBy(CONTACT_ID)
        .agg(
            F.count("*").alias("mapping_count"),
            F.count_distinct("account_id").alias("account_count"),
        )
    )
    profile_structs = profiles.select(
        F.col("id").alias(PROFILE_ID), F.struct("id", "username").alias("profile")
    )
    contact_profiles = (
        lookup(link_ends(bridge), profile_structs, PROFILE_ID, "inner")
        .groupBy(CONTACT_ID)
        .agg(F.sort_array(F.collect_set("profile")).alias("profiles"))
    )
    return contacts.join(contact_profiles, CONTACT_ID, "left").withColumn(
        "profiles", F.coalesce("profiles", F.array())
    )


def _distinct_contact_ids(mapping: DataFrame) -> DataFrame:
    return mapping.select(CONTACT_ID).dropna().distinct()


def _countries_per_contact(
    bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return each contact's distinct countries. Null represents a location without a country."""
    per_name = materialise_for_reuse(
        with_name_key(located_documents(documents))
        .select(
            NAME_KEY,
            F.explode_outer(parse_entries("location")["country"]).alias("country"),
        )
        .selectExpr(NAME_KEY, "nullif(country, '') as country")
        .distinct()
    )
    linked = lookup(link_ends(bridge), profile_names(profiles), PROFILE_ID, "inner")
    return (
        skew_join(
            materialise_for_reuse(linked.drop(PROFILE_ID).distinct()),
            per_name,
            NAME_KEY,
        )
        .drop(NAME_KEY)
        .distinct()
    )
