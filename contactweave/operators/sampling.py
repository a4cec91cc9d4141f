"""Deterministic stratified sampling of matches for manual review."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.names import name_key
from contactweave.operators.columns import union_all
from contactweave.operators.grouping import counts_per_key
from contactweave.operators.locations import located_documents
from contactweave.operators.matching import match_profiles
from contactweave.scratch import materialise

# Expected number of pairs below the initial hash threshold per requested sample row.
OVERSAMPLING_FACTOR = 16

_HASH_SPACE_SIZE = 2**128


def review_sample(
    profiles: DataFrame, documents: DataFrame, size: int = 100
) -> DataFrame:
    """Sample ``size`` exact and ``size`` case-only name matches, at most one per profile in each stratum.

    Pairs are ranked by the MD5 hash of their two ids (``ticket``) and the lowest hashes are selected, so the
    sample is deterministic and remains largely stable as the tables grow.

    Hashes are uniformly distributed, so a low threshold limits the join output however many pairs a name has.
    If too few profiles qualify, sampling is retried with a higher threshold, at most until all pairs pass.
    """
    strata = _stratum_sizes(profiles, documents).collect()
    pairs = match_profiles({"profiles": profiles}, documents).selectExpr(
        "if(same_spelling, 'exact', 'case_only') as stratum",
        "profile_id",
        "doc_id",
        "md5(concat(profile_id, ':', doc_id)) as ticket",
    )
    target_count = size
    while True:
        target_count *= OVERSAMPLING_FACTOR
        threshold = _lookup_by_stratum(
            {row.stratum: _hash_threshold(target_count, row.pairs) for row in strata}
        )
        candidates = materialise(
            _min_hash_per_profile(pairs.filter(F.col("ticket") <= threshold))
        )
        counts = dict(candidates.groupBy("stratum").count().collect())
        if all(
            counts.get(row.stratum, 0) >= min(size, row.profiles)
            or target_count >= row.pairs
            for row in strata
        ):
            break
    sampled = union_all(
        candidates.filter(F.col("stratum") == row.stratum)
        .orderBy("ticket", "profile_id")
        .limit(size)
        for row in strata
    )
    population = _lookup_by_stratum({row.stratum: row.profiles for row in strata})
    return sampled.withColumn("stratum_profiles", population.cast("bigint"))


def _stratum_sizes(profiles: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the ``profiles`` and ``pairs`` counts for both strata, derived from counts per exact user name."""
    spelling_counts = counts_per_key(
        profiles.select("username"), located_documents(documents).select("username")
    )
    name_stats = (
        spelling_counts.filter("key is not null")
        .groupBy(name_key("key"))
        .agg(
            F.expr("sum(lefts) as profiles"),
            F.expr("sum(rights) as documents"),
            F.expr("count_if(rights > 0) as spellings"),
            F.expr("sum(if(rights > 0, lefts, 0)) as exact_profiles"),
            F.expr("sum(double(lefts) * rights) as exact_pairs"),
        )
    )
    case_only_profiles = "case spellings when 0 then 0 when 1 then profiles - exact_profiles else profiles end"
    totals = name_stats.selectExpr(
        "sum(exact_profiles) as exact_profiles",
        "sum(exact_pairs) as exact_pairs",
        f"sum({case_only_profiles}) as other_profiles",
        "sum(double(profiles) * documents - exact_pairs) as other_pairs",
    )
    strata = totals.selectExpr(
        "stack(2, 'exact', exact_profiles, exact_pairs, 'case_only', other_profiles, other_pairs)"
    )
    return strata.toDF("stratum", "profiles", "pairs").fillna(0)


def _hash_threshold(target_count: int, pair_count: float) -> str:
    """Return the hash threshold that selects about ``target_count`` of ``pair_count`` pairs."""
    return f"{min(_HASH_SPACE_SIZE * target_count // max(int(pair_count), 1), _HASH_SPACE_SIZE - 1):032x}"


def _min_hash_per_profile(pairs: DataFrame) -> DataFrame:
    min_hashes = pairs.groupBy("stratum", "profile_id").agg(
        F.min(F.struct("ticket", "doc_id")).alias("draw")
    )
    return min_hashes.select("stratum", "profile_id", "draw.doc_id", "draw.ticket")


def _lookup_by_stratum(values: Mapping[str, object]) -> Column:
    return F.create_map(*[F.lit(part) for item in values.items() for part in item])[
        F.col("stratum")
    ]
