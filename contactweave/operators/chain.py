"""The match join chain: address-book entry -> bridge -> social profile -> document.

Contacts join to profiles by id, and profiles join to documents by case-insensitive username. Null keys never
match, and duplicate rows fan out. Only ``linked_contacts`` and ``match_rows`` build the full join.
Functions that only need counts multiply per-key aggregates, so their cost scales with the input size
rather than the number of matches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from contactweave.functions.names import name_key
from contactweave.functions.ordering import descending_sort_key
from contactweave.operators.columns import prefix_columns, validate_join_keys
from contactweave.operators.grouping import total
from contactweave.operators.locations import located_documents, with_name_key
from contactweave.operators.skew import lookup, skew_join, sample
from contactweave.schema import CONTACT_ID, NAME_KEY, PROFILE_ID
from contactweave.scratch import materialise_for_reuse

# Column prefix for each source in the joined output.
MAPPING_PREFIX = "becm_"
BRIDGE_PREFIX = "ecsp_"
PROFILE_PREFIX = "sp_"
DOCUMENT_PREFIX = "mongo_"

_PREVIEW_ORDER = (MAPPING_PREFIX + "id", PROFILE_PREFIX + "id")

# Maps each funnel stage to the count_contact_paths column that counts the paths reaching it.
_STAGES = {
    "mapped": "1",
    "bridged": "links",
    "profiled": "profiles",
    "documented": "documents",
    "located": "located",
}


def validate_chain_keys(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> None:
    """Validate that the keys of all three joins exist and have compatible types."""
    validate_join_keys(mapping, CONTACT_ID, bridge, CONTACT_ID)
    validate_join_keys(bridge, PROFILE_ID, profiles, "id")
    validate_join_keys(profiles, "username", documents, "username")


def linked_contacts(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join entries to profiles through the bridge, prefixing all columns by source."""
    entries = _prefix_with_join_keys(mapping, MAPPING_PREFIX, {CONTACT_ID: CONTACT_ID})
    links = _join_links_to_profiles(bridge, profiles)
    return skew_join(entries, links, CONTACT_ID, right_sample=sample(bridge)).drop(
        CONTACT_ID
    )


def first_linked_contacts(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, rows: int = 10
) -> DataFrame:
    """Return the first rows of ``linked_contacts`` by entry id and profile id, without computing the full join.

    Each linked entry produces at least one row, so at most ``rows`` entries are joined.
    """
    links = materialise_for_reuse(_join_links_to_profiles(bridge, profiles))
    entries = _prefix_with_join_keys(mapping, MAPPING_PREFIX, {CONTACT_ID: CONTACT_ID})
    linked = lookup(
        entries, links.select(CONTACT_ID).distinct(), CONTACT_ID, "left_semi"
    )
    first_entries = F.broadcast(linked.orderBy(MAPPING_PREFIX + "id").limit(rows))
    return (
        first_entries.join(links, CONTACT_ID)
        .drop(CONTACT_ID)
        .orderBy(*_PREVIEW_ORDER)
        .limit(rows)
    )


def fetch_full_link_rows(
    key_pairs: Sequence[Row], mapping: DataFrame, bridge: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Fetch all columns for a key-only result of ``first_linked_contacts``, filtering each table once."""

    def filter_and_prefix(rows: DataFrame, prefix: str, *keys: str) -> DataFrame:
        for key in keys:
            rows = rows.filter(
                F.col(key).isin([pair[prefix + key] for pair in key_pairs])
            )
        return prefix_columns(rows, prefix)

    entries = F.broadcast(
        filter_and_prefix(mapping, MAPPING_PREFIX, "id").limit(len(key_pairs))
    )
    matched_profiles = F.broadcast(
        filter_and_prefix(profiles, PROFILE_PREFIX, "id").limit(len(key_pairs))
    )
    links = filter_and_prefix(bridge, BRIDGE_PREFIX, CONTACT_ID, PROFILE_ID)
    linked = entries.join(
        links, F.col(MAPPING_PREFIX + CONTACT_ID) == F.col(BRIDGE_PREFIX + CONTACT_ID)
    )
    linked = linked.join(
        matched_profiles,
        F.col(BRIDGE_PREFIX + PROFILE_ID) == F.col(PROFILE_PREFIX + "id"),
    )
    return linked.orderBy(*_PREVIEW_ORDER).limit(len(key_pairs))


def build_wide_matches(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the same matches as ``match_rows``, with all columns of the four tables prefixed by source."""
    linked = with_name_key(
        materialise_for_reuse(linked_contacts(mapping, bridge, profiles)),
        PROFILE_PREFIX + "username",
    )
    located = prefix_columns(located_documents(documents), DOCUMENT_PREFIX)
    return skew_join(
        linked, with_name_key(located, DOCUMENT_PREFIX + "username"), NAME_KEY
    ).drop(NAME_KEY)


def match_rows(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return one row per join path from an address-book entry to a document with a location."""
    usernames = profiles.select(F.col("id").alias(PROFILE_ID), "username").filter(
        "username is not null"
    )
    links = lookup(link_ends(bridge), usernames, PROFILE_ID, "inner")
    entries = mapping.select("id", "account_id", CONTACT_ID)
    located = prefix_columns(
        located_documents(documents.select("doc_id", "username", "location")),
        DOCUMENT_PREFIX,
    )
    matches = skew_join(
        with_name_key(
            materialise_for_reuse(
                skew_join(entries, links, CONTACT_ID, right_sample=sample(bridge))
            )
        ),
        with_name_key(located, DOCUMENT_PREFIX + "username"),
        NAME_KEY,
    )
    return matches.select(
        *[F.col(name).alias(MAPPING_PREFIX + name) for name in entries.columns],
        F.col(PROFILE_ID).alias(PROFILE_PREFIX + "id"),
        F.col("username").alias(PROFILE_PREFIX + "username"),
        *located.columns,
    )


def match_count(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return a single row with the number of rows that ``match_rows`` would produce."""
    matched = count_entries_per_contact(mapping).join(
        count_matches_per_contact(bridge, profiles, documents), CONTACT_ID
    )
    return matched.agg(total(F.col("entries") * F.col("matches")).alias("match_count"))


def match_size(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count mapping rows, documents with a location and matches, to size a run before starting it.

    Sampling misses the few hot keys that produce most matches, while per-key counts are exact and cost
    little more.
    """
    return match_count(mapping, bridge, profiles, documents).select(
        mapping.agg(F.count("*")).scalar().alias("mapping_rows"),
        documents.agg(F.count("location")).scalar().alias("located_documents"),
        F.col("match_count").alias("match_estimate"),
    )


def funnel(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count the joined rows, entries and contacts remaining after each stage of the join chain."""
    contacts = count_entries_per_contact(mapping).join(
        count_contact_paths(bridge, profiles, documents), CONTACT_ID, "left"
    )

    def build_stage_metrics(number: int, name: str) -> Column:
        path_count = F.expr(_STAGES[name])
        return F.struct(
            F.lit(number).alias("stage_no"),
            F.lit(name).alias("stage"),
            total(F.col("entries") * path_count).alias("row_count"),
            total(F.when(path_count > 0, F.col("entries"))).alias("mapping_count"),
            F.count(F.when(path_count > 0, F.col(CONTACT_ID))).alias("contact_count"),
        )

    stages = F.array(
        *[
            build_stage_metrics(number, name)
            for number, name in enumerate(_STAGES, start=1)
        ]
    )
    return contacts.agg(stages.alias("stages")).select(F.inline("stages"))


def unmatched_entries(
    mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return unmatched address-book entries, with a reason naming the first stage that has no match."""
    reason = (
        F.when(F.isnull(CONTACT_ID), "not_enriched")
        .when(F.isnull("links"), "no_link")
        .when(F.col("profiles") == 0, "no_profile")
        .when(F.col("usernames") == 0, "no_username")
        .when(F.col("documents") == 0, "no_document")
        .when(F.col("located") == 0, "no_location")
    )
    entries = mapping.select("id", "account_id", CONTACT_ID)
    entries_with_counts = lookup(
        entries, count_contact_paths(bridge, profiles, documents), CONTACT_ID
    )
    return entries_with_counts.select(*entries.columns, reason.alias("reason")).filter(
        "reason is not null"
    )


def top_names(
    mapping: DataFrame,
    bridge: DataFrame,
    profiles: DataFrame,
    documents: DataFrame,
    limit: int = 100,
) -> DataFrame:
    """Return the top usernames by match count, with their rank and share of all matches."""
    per_profile = (
        lookup(
            link_ends(bridge), count_entries_per_contact(mapping), CONTACT_ID, "inner"
        )
        .groupBy(PROFILE_ID)
        .agg(F.sum("entries").alias("entries"))
    )
    per_name = materialise_for_reuse(
        per_profile.join(profile_names(profiles), PROFILE_ID)
        .groupBy(NAME_KEY)
        .agg(F.sum("entries").alias("linked_rows"))
        .join(
            _count_located_per_name(documents).withColumnRenamed(
                "located", "document_rows"
            ),
            NAME_KEY,
        )
        .withColumn("match_rows", F.col("linked_rows") * F.col("document_rows"))
    )
    order_by = [descending_sort_key("match_rows"), NAME_KEY]
    top_usernames = per_name.orderBy(*order_by).limit(limit)
    ranking = F.sort_array(
        F.collect_list(
            F.struct(*order_by, "linked_rows", "document_rows", "match_rows")
        )
    )
    return (
        top_usernames.agg(ranking.alias("names"))
        .select(F.posexplode("names").alias("position", "name"))
        .select(
            f"name.{NAME_KEY}",
            (F.col("position") + 1).alias("rank_no"),
            "name.linked_rows",
            "name.document_rows",
            "name.match_rows",
            (
                F.col("name.match_rows") / per_name.agg(F.sum("match_rows")).scalar()
            ).alias("match_share"),
        )
    )


def profile_names(profiles: DataFrame) -> DataFrame:
    """Select each profile's id and username join key."""
    return profiles.select(
        F.col("id").alias(PROFILE_ID), name_key("username").alias(NAME_KEY)
    )


def get_valid_links(bridge: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the distinct (contact, profile) pairs that reference an existing profile."""
    profile_ids = profiles.select(F.col("id").alias(PROFILE_ID))
    return lookup(link_ends(bridge), profile_ids, PROFILE_ID, "left_semi").distinct()


def join_to_bridge_by_name(
    bridge: DataFrame, profiles: DataFrame, per_name: DataFrame
) -> DataFrame:
    """Join a DataFrame with one row per name key to the bridge through the profiles."""
    per_profile = lookup(profile_names(profiles), per_name, NAME_KEY, "inner")
    return lookup(link_ends(bridge), per_profile, PROFILE_ID, "inner")


def count_matches_per_contact(
    bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count each contact's join paths to documents with a location, omitting contacts that have none."""
    links = join_to_bridge_by_name(bridge, profiles, _count_located_per_name(documents))
    return links.groupBy(CONTACT_ID).agg(F.sum("located").alias("matches"))


def count_contact_paths(
    bridge: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count the join paths that reach each downstream stage, for each contact in the bridge."""
    per_name = (
        with_name_key(documents)
        .groupBy(NAME_KEY)
        .agg(F.count("*").alias("documents"), F.count("location").alias("located"))
    )
    per_profile = lookup(profile_names(profiles), per_name, NAME_KEY).withColumn(
        "profile_exists", F.lit(True)
    )
    return (
        lookup(link_ends(bridge), per_profile, PROFILE_ID)
        .groupBy(CONTACT_ID)
        .agg(
            F.count("*").alias("links"),
            F.count("profile_exists").alias("profiles"),
            F.count(NAME_KEY).alias("usernames"),
            total("documents").alias("documents"),
            total("located").alias("located"),
        )
    )


def link_ends(bridge: DataFrame) -> DataFrame:
    """Select the contact id and profile id of bridge rows with a non-null contact id."""
    return bridge.select(CONTACT_ID, PROFILE_ID).filter(F.isnotnull(CONTACT_ID))


def count_entries_per_contact(mapping: DataFrame) -> DataFrame:
    """Count address-book entries per contact. Unenriched entries are grouped under the null key."""
    return mapping.groupBy(CONTACT_ID).agg(F.count("*").alias("entries"))


def _prefix_with_join_keys(
    rows: DataFrame, prefix: str, join_keys: Mapping[str, str]
) -> DataFrame:
    """Prefix all columns, then add copies of the key columns under their join key names."""
    return prefix_columns(rows, prefix).withColumns(
        {key: F.col(prefix + column) for key, column in join_keys.items()}
    )


def _join_links_to_profiles(bridge: DataFrame, profiles: DataFrame) -> DataFrame:
    links = _prefix_with_join_keys(
        bridge, BRIDGE_PREFIX, {CONTACT_ID: CONTACT_ID, PROFILE_ID: PROFILE_ID}
    )
    return lookup(
        links,
        _prefix_with_join_keys(profiles, PROFILE_PREFIX, {PROFILE_ID: "id"}),
        PROFILE_ID,
        "inner",
    ).drop(PROFILE_ID)


def _count_located_per_name(documents: DataFrame) -> DataFrame:
    return (
        with_name_key(located_documents(documents))
        .groupBy(NAME_KEY)
        .agg(F.count("*").alias("located"))
    )
