"""Pre-sync data quality checks: join key coverage, match rule comparison and conflicts between sources.

Join statistics are derived from per-key counts of both sides, computed in one shuffle, without running the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.locations import any_not_null
from contactweave.functions.names import cleaned_name, name_key
from contactweave.operators.columns import union_all
from contactweave.operators.grouping import counts_per_key
from contactweave.operators.locations import located_documents, location_entries
from contactweave.schema import (
    CONTACT_ID,
    PERSON_FIELDS,
    PLACE_FIELDS,
    PROFILE_ID,
    TARGET_NAME,
)

_MATCH_RULES = {"exact": F.col, "lower": name_key, "cleaned": cleaned_name}


def audit_links(
    mapping: DataFrame,
    bridge: DataFrame,
    profiles: DataFrame,
    target: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Run ``audit_join_key`` on each of the five join keys that link the sources."""
    links = {
        "mapping_bridge": (mapping.select(CONTACT_ID), bridge.select(CONTACT_ID)),
        "bridge_profile": (bridge.select(PROFILE_ID), profiles.select("id")),
        "profile_document": (
            profiles.select(name_key("username")),
            documents.select(name_key("username")),
        ),
        "target_document": (target.select(TARGET_NAME), documents.select("username")),
        "document_mapping": (documents.select("id"), mapping.select("id")),
    }
    return union_all(
        audit_join_key(*sides).select(F.lit(link).alias("link"), "*")
        for link, sides in links.items()
    )


def audit_join_key(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return one row of join statistics for two key columns: null keys, unmatched rows and fan-out."""
    counts = counts_per_key(left_keys, right_keys).selectExpr(
        "*",
        "key is null as absent",
        "key is not null and lefts > 0 and rights > 0 as shared",
    )
    return counts.selectExpr(
        "nvl(sum(lefts) filter (where absent), 0) as left_null_rows",
        "nvl(sum(rights) filter (where absent), 0) as right_null_rows",
        "nvl(sum(lefts) filter (where not absent and not shared), 0) as left_unmatched_rows",
        "nvl(sum(rights) filter (where not absent and not shared), 0) as right_unmatched_rows",
        "count_if(shared) as shared_keys",
        "count_if(shared and lefts > 1 and rights > 1) as many_to_many_keys",
        "nvl(sum(lefts * rights) filter (where shared), 0) as pair_count",
    )


def compare_name_rules(target: DataFrame, documents: DataFrame) -> DataFrame:
    """Count matches between the target and documents with a location, using exact, lowercased and cleaned names."""
    name_counts = counts_per_key(
        target.select(TARGET_NAME).dropna(),
        located_documents(documents).select("username").dropna(),
    )

    def count_matches(rule: str, join_key: Column) -> DataFrame:
        counts = name_counts.groupBy(join_key).agg(
            F.sum("lefts").alias("targets"), F.sum("rights").alias("documents")
        )
        return counts.filter("targets > 0 and documents > 0").selectExpr(
            f"'{rule}' as match_rule",
            "nvl(sum(targets), 0) as matched_targets",
            "nvl(sum(documents), 0) as matched_documents",
            "nvl(sum(targets * documents), 0) as pair_count",
        )

    return union_all(
        count_matches(rule, key_fn("key")) for rule, key_fn in _MATCH_RULES.items()
    )


def compare_profiles(
    profiles: DataFrame, alt_profiles: DataFrame, fields: Sequence[str] = PERSON_FIELDS
) -> DataFrame:
    """Return the ids that appear in only one profile table or whose ``fields`` differ between the two."""
    main = profiles.select(
        "id", F.struct(*fields).alias("main"), F.col("username").alias("main_username")
    )
    alt = alt_profiles.select(
        "id", F.struct(*fields).alias("alt"), F.col("username").alias("alt_username")
    )
    differing_fields = [
        F.expr(f"if(main.{field} <=> alt.{field}, null, '{field}')") for field in fields
    ]
    status = (
        F.when(F.isnull("alt"), "only_main")
        .when(F.isnull("main"), "only_alt")
        .otherwise("different")
    )
    return (
        main.join(alt, "id", "full")
        .filter("main is distinct from alt")
        .select(
            "id",
            status.alias("status"),
            F.when(status == "different", F.concat_ws(", ", *differing_fields)).alias(
                "differing_columns"
            ),
            "main_username",
            "alt_username",
        )
    )


def conflicting_locations(target: DataFrame, documents: DataFrame) -> DataFrame:
    """Return target usernames whose documents contain multiple distinct locations, making an update ambiguous."""
    entries = location_entries(
        documents.select(F.col("username").alias(TARGET_NAME), "location")
    )
    location_counts = (
        entries.filter(any_not_null(PLACE_FIELDS))
        .groupBy(TARGET_NAME, *PLACE_FIELDS)
        .count()
    )
    location_stats = location_counts.groupBy(TARGET_NAME).agg(
        F.sum("count").alias("entry_count"),
        F.count("*").alias("place_count"),
        F.count_distinct("country").alias("country_count"),
    )
    target_counts = target.groupBy(TARGET_NAME).agg(F.count("*").alias("target_rows"))
    return target_counts.join(location_stats.filter("place_count > 1"), TARGET_NAME)
