"""Unsupervised record linkage between profiles and documents that have no usable username.

Fits a Fellegi-Sunter model by expectation maximization (EM). The model needs only the number of document-profile
pairs per agreement pattern, not the pairs themselves. Profiles are therefore counted by every subset of their
fields, and each document is joined to the counts for its own values. This covers all pairs without materializing
any, regardless of how many people share a name or an employer.

Field sets are encoded as bitmasks over ``FIELDS``.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.names import (
    cleaned_name,
    normalize_text,
    family_name,
    given_name,
    normalize_full_name,
)
from contactweave.operators.skew import lookup, sample
from contactweave.schema import PLACEHOLDER_NAMES
from contactweave.scratch import materialise, materialise_for_reuse

FIELDS = ("given_name", "family_name", "company", "job_title")
FIT_ITERATIONS = 200

_ATTRIBUTE_COLUMNS = ("full_name", "company", "job_title")
_FIELD_BITS = {field: 1 << position for position, field in enumerate(FIELDS)}
_NAME_FIELDS_MASK = _FIELD_BITS["given_name"] | _FIELD_BITS["family_name"]
_MIN_PROBABILITY = 1e-12
# Assume that at least this fraction of documents has no matching profile.
_MIN_NON_MATCH_RATIO = 0.05


@dataclass(frozen=True)
class LinkModel:
    """Per-field agreement probabilities for matches (m) and non-matches (u), and the prior match probability."""

    same_person: np.ndarray
    different_people: np.ndarray
    match_share: float

    @property
    def agreement_ratios(self) -> np.ndarray:
        return self.same_person / self.different_people

    @property
    def disagreement_ratios(self) -> np.ndarray:
        return (1 - self.same_person) / (1 - self.different_people)


def link_anonymous_documents(
    profiles: DataFrame,
    documents: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDER_NAMES,
    min_probability: float = 0.8,
) -> DataFrame:
    """Link documents with a missing or placeholder username to their best profile, if it meets ``min_probability``."""
    anonymous_docs = documents.filter(
        F.isnull("username") | cleaned_name("username").isin("", *placeholders)
    )
    anonymous_docs = materialise_for_reuse(
        anonymous_docs.select("doc_id", *_ATTRIBUTE_COLUMNS)
    )
    agreements = materialise(count_agreements(anonymous_docs, profiles))
    best_matches = find_best_profile_matches(
        agreements, fit(count_agreement_patterns(agreements))
    )
    # Use a sort-merge join: both sides scale with the documents and are much larger when broadcast than on disk.
    confident_matches = best_matches.filter(
        F.col("probability") >= min_probability
    ).hint("merge")
    return lookup(
        anonymous_docs.select("doc_id", _hash_attributes()),
        confident_matches,
        "description",
        "inner",
    ).drop("description")


def count_agreements(documents: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the ``profiles`` that agree with each ``description`` on at least the ``agreed`` fields.

    A description is the hash key shared by all ``documents`` with the same name, company and title. Profiles are
    counted separately for each set of fields present on both sides (``compared``). Each count comes with its
    lowest profile ID.
    """
    attribute_counts = documents.groupBy(*_ATTRIBUTE_COLUMNS).agg(
        F.count("*").alias("documents")
    )
    hashed_docs = materialise_for_reuse(
        _hash_fields(
            attribute_counts.select("*", _hash_attributes()), "description", "documents"
        )
    )
    profile_counts = (
        _explode_field_subsets(_hash_fields(profiles, "id"))
        .groupBy("values", F.col("present").alias("present_in_profiles"))
        .agg(F.count("*").alias("profiles"), F.min("id").alias("profile_id"))
    )
    # Spark's size estimates ignore that a row explodes into up to 16 subsets, so neither side may be broadcast.
    doc_subsets = _explode_field_subsets(hashed_docs).hint("merge")
    return lookup(
        doc_subsets,
        profile_counts,
        "values",
        "inner",
        rows_sample=_explode_field_subsets(sample(hashed_docs)),
    ).selectExpr(
        "description",
        "documents",
        "agreed",
        "present & present_in_profiles as compared",
        "profiles",
        "profile_id",
    )


def count_agreement_patterns(agreements: DataFrame) -> Mapping[tuple[int, int], int]:
    """Count pairs per ``(agreed, compared)`` pattern, where exactly the ``agreed`` subset of compared fields agrees."""
    totals = agreements.groupBy("agreed", "compared").agg(
        F.expr("sum(double(profiles) * documents)")
    )
    counts = Counter(
        {
            (agreed, compared): int(pair_count)
            for agreed, compared, pair_count in totals.collect()
        }
    )
    for bit in _FIELD_BITS.values():
        for agreed, compared in [pattern for pattern in counts if not pattern[0] & bit]:
            counts[agreed, compared] -= counts[agreed | bit, compared]
    return +counts


def fit(pattern_counts: Mapping[tuple[int, int], int]) -> LinkModel:
    """Fit the model by EM on the agreement pattern counts (at most 81 patterns)."""
    pair_counts = np.array(list(pattern_counts.values()), dtype=float)
    agreed, compared = map(
        _masks_to_flags, np.array(list(pattern_counts), dtype=int).reshape(-1, 2).T
    )

    def agreement_rates(weights: np.ndarray) -> np.ndarray:
        return (weights @ agreed + 0.5) / (weights @ compared + 1)

    def likelihood(rates: np.ndarray) -> np.ndarray:
        return np.where(agreed, rates, np.where(compared, 1 - rates, 1)).prod(axis=1)

    expected_matches = pair_counts * (agreed.sum(axis=1) >= len(FIELDS) - 1)
    for _ in range(FIT_ITERATIONS):
        u_probs = np.clip(
            agreement_rates(pair_counts - expected_matches),
            _MIN_PROBABILITY,
            1 - _MIN_PROBABILITY,
        )
        m_probs = np.clip(
            agreement_rates(expected_matches), u_probs, 1 - _MIN_PROBABILITY
        )
        prior = (expected_matches.sum() + 0.5) / (pair_counts.sum() + 1)
        joint_match = prior * likelihood(m_probs)
        joint_non_match = (1 - prior) * likelihood(u_probs)
        expected_matches = pair_counts * joint_match / (joint_match + joint_non_match)
    return LinkModel(m_probs, u_probs, float(prior))


def find_best_profile_matches(agreements: DataFrame, model: LinkModel) -> DataFrame:
    """Return each description's best profile, if a name field agrees, with its match weight in bits and probability.

    A document matches at most one profile, so the probability is normalized over all profiles and the
    no-match case. Two equally likely profiles each get less than 0.5.
    """
    agree_ratios = model.agreement_ratios
    disagree_ratios = model.disagreement_ratios
    likelihood_ratios = _product_per_pattern(agree_ratios, disagree_ratios)
    # A profile is counted under every subset of its agreeing fields. These terms sum to its full likelihood ratio.
    ratio_terms = _product_per_pattern(agree_ratios - disagree_ratios, disagree_ratios)
    pattern_index = F.shiftleft("agreed", len(FIELDS)) + F.col("compared")
    # Order by rank because the ratios themselves can tie.
    rank = F.lit(likelihood_ratios.argsort(kind="stable").argsort())[pattern_index]
    best_matches = agreements.groupBy("description").agg(
        *[
            F.max_by(name, rank).alias(name)
            for name in ("profile_id", "agreed", "compared")
        ],
        F.sum(F.col("profiles") * F.lit(ratio_terms)[pattern_index]).alias(
            "all_ratios"
        ),
        F.expr("sum(if(agreed = 0, profiles, 0)) as all_profiles"),
    )
    best_ratio = F.lit(likelihood_ratios)[pattern_index]
    any_match_prior = F.least(
        F.col("all_profiles") * model.match_share, F.lit(1 - _MIN_NON_MATCH_RATIO)
    )
    no_match_ratio = F.col("all_profiles") * (1 - any_match_prior) / any_match_prior
    agreed_fields = [
        F.expr(f"if(agreed & {bit} > 0, '{field}', null)")
        for field, bit in _FIELD_BITS.items()
    ]
    return best_matches.filter(f"agreed & {_NAME_FIELDS_MASK} > 0").select(
        "description",
        "profile_id",
        F.concat_ws(", ", *agreed_fields).alias("agreed_fields"),
        F.log2(best_ratio).alias("match_weight"),
        (best_ratio / (F.col("all_ratios") + no_match_ratio)).alias("probability"),
    )


def _hash_attributes() -> Column:
    """Hash the attribute columns. Null flags are included because ``xxhash64`` skips nulls."""
    return F.xxhash64(*_ATTRIBUTE_COLUMNS, *map(F.isnull, _ATTRIBUTE_COLUMNS)).alias(
        "description"
    )


def _hash_fields(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the passthrough columns, a hash of each of the ``FIELDS``, and a ``present`` mask of non-null fields."""
    normalized = df.withColumn("name", normalize_full_name("full_name")).select(
        *passthrough_cols,
        given_name("name"),
        family_name("name"),
        normalize_text("company"),
        normalize_text("job_title"),
    )
    return normalized.toDF(*passthrough_cols, *FIELDS).selectExpr(
        *passthrough_cols,
        " + ".join(
            f"if({field} is null, 0, {bit})" for field, bit in _FIELD_BITS.items()
        )
        + " as present",
        *[f"xxhash64({field}) as {field}" for field in FIELDS],
    )


def _explode_field_subsets(hashed: DataFrame) -> DataFrame:
    """Explode into one row per subset (``agreed``) of the present fields, with a hash of its ``values``."""
    masked_fields = ", ".join(
        f"if(agreed & {bit} > 0, {field}, null)" for field, bit in _FIELD_BITS.items()
    )
    return (
        hashed.selectExpr("*", "explode(sequence(0, present)) as agreed")
        .filter("agreed & present = agreed")
        .selectExpr("*", f"xxhash64(agreed, {masked_fields}) as values")
        .drop(*FIELDS)
    )


def _product_per_pattern(
    agree_factors: np.ndarray, disagree_factors: np.ndarray
) -> np.ndarray:
    """Return the product of the per-field factors for each pattern, indexed by its two concatenated bitmasks."""
    agreed, compared = map(
        _masks_to_flags, np.divmod(np.arange(4 ** len(FIELDS)), 2 ** len(FIELDS))
    )
    return np.where(
        agreed, agree_factors, np.where(compared, disagree_factors, 1)
    ).prod(axis=1)


def _masks_to_flags(masks: np.ndarray) -> np.ndarray:
    """Expand bitmasks into a boolean matrix with one row per mask and one column per field."""
    return masks[:, None] & list(_FIELD_BITS.values()) > 0
