"""Resolve and impute locations using other entries for the same place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactweave.functions.locations import is_plain_text, normalize_location_text
from contactweave.functions.ordering import nulls_last, descending_sort_key
from contactweave.operators.grouping import min_row_per_key
from contactweave.operators.locations import (
    distinct_locations,
    entries_and_texts,
    location_entries,
)
from contactweave.operators.similarity import find_most_similar
from contactweave.operators.skew import lookup
from contactweave.schema import PLACE_FIELDS
from contactweave.scratch import materialise, materialise_for_reuse


def resolve_texts(documents: DataFrame) -> DataFrame:
    """Resolve each plain-text location to the most frequent place among entries with the same normalised text.

    Only entries with a country count. ``support`` is the entry count for that place, or 0 if the text has no match.
    """
    place_counts = (
        location_entries(distinct_locations(documents))
        .filter("country is not null")
        .groupBy(
            normalize_location_text("original_location").alias("wording"), *PLACE_FIELDS
        )
        .agg(F.sum("documents").alias("support"))
    )
    top_places = min_row_per_key(
        place_counts,
        "wording",
        [descending_sort_key("support"), nulls_last(*PLACE_FIELDS)],
    )
    texts = documents.filter(is_plain_text("location")).select(
        "doc_id", "location", normalize_location_text("location").alias("wording")
    )
    return lookup(texts, top_places, "wording").drop("wording").fillna({"support": 0})


def resolve_misspelt_texts(
    documents: DataFrame, min_similarity: float = 0.6
) -> DataFrame:
    """Fuzzy match each normalised plain-text location that appears in no entry to the most similar entry text."""
    texts = materialise(
        entries_and_texts(distinct_locations(documents))
        .filter("original_location is not null")
        .groupBy(normalize_location_text("original_location").alias("text"))
        .agg(F.bool_and("from_text").alias("unknown"))
    )
    matches = find_most_similar(
        texts.filter("unknown"), texts.filter("not unknown"), min_similarity
    )
    return matches.selectExpr(
        "text as location_text", "candidate as known_text", "similarity"
    )


def complete_entries(documents: DataFrame) -> DataFrame:
    """Return entries with a city but a missing state or country, imputed where exactly one complete place matches.

    Each complete place is indexed by its three partial keys (missing state, country or both), so an
    entry needs one lookup regardless of how many places share its city.
    """
    entries = materialise_for_reuse(
        location_entries(documents.select("doc_id", "location"))
        .filter("city != ''")
        .drop("original_location")
    )
    places = (
        entries.filter("state != '' and country != ''")
        .select("city", "state", "country")
        .distinct()
    )
    partial_keys = "array(array(city, null, null), array(city, state, null), array(city, null, country))"
    candidates = (
        places.selectExpr(f"explode({partial_keys}) as given", "state", "country")
        .groupBy("given")
        .agg(
            F.expr("count(*) as candidates"),
            F.expr("min(struct(state, country)) as candidate"),
        )
    )
    incomplete = entries.filter("state is null or country is null").withColumn(
        "given", F.array("city", "state", "country")
    )
    return lookup(incomplete, candidates, "given").selectExpr(
        "doc_id",
        "entry_index",
        "city",
        "if(candidates = 1, candidate.state, state) as state",
        "if(candidates = 1, candidate.country, country) as country",
        "nvl(candidates, 0) as candidate_count",
        "case when candidates = 1 then 'filled' when candidates > 1 then 'ambiguous' else 'unknown' end as status",
    )
