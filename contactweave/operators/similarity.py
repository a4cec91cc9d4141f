"""Fuzzy text matching without an all-pairs comparison."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.names import name_key
from contactweave.functions.text import (
    count_shared_trigrams,
    deletion_variant_hashes,
    trigrams,
)
from contactweave.operators import kernels
from contactweave.operators.chain import profile_names
from contactweave.operators.grouping import counts_per_key, min_row_per_key
from contactweave.operators.skew import (
    lookup,
    repartition_if_small,
    skew_join,
    pair_up_by_any,
    sample,
)
from contactweave.schema import NAME_KEY, PROFILE_ID
from contactweave.scratch import materialise

BAND_SIZE = 5
# Probability of missing a pair exactly at the similarity threshold. It drops quickly for more similar pairs.
FALSE_NEGATIVE_RATE = 0.01


def near_names(
    profiles: DataFrame, documents: DataFrame, min_length: int = 5
) -> DataFrame:
    """Find document user names at edit distance 1 from each profile user name that matches no document.

    Profile names shorter than ``min_length`` are skipped because they produce too many spurious matches.
    """
    name_counts = materialise(
        counts_per_key(
            *[df.select(name_key("username")) for df in (profiles, documents)]
        )
    )
    unmatched = name_counts.filter(
        f"rights = 0 and length(key) >= {min_length:d}"
    ).selectExpr(f"key as {NAME_KEY}")
    document_names = name_counts.filter("rights > 0").selectExpr(
        "key as document_name", "rights as document_count"
    )
    matches = join_on_edit_distance_one(
        unmatched, NAME_KEY, document_names, "document_name"
    )
    return skew_join(
        profile_names(profiles), materialise(matches), NAME_KEY
    ).selectExpr(
        f"{PROFILE_ID} as profile_id",
        "document_name",
        f"{NAME_KEY} as profile_name",
        "document_count",
    )


def join_on_edit_distance_one(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return all pairs of distinct rows whose texts differ by one insertion, deletion or substitution.

    Such texts become equal after deleting a character from the longer one, or from both, so joining on deletion
    variants produces few false positives. Each variant adds a row to the shuffle, so texts that cannot match are
    filtered out first, variants are generated only where the edit can occur, and hashes are shuffled instead of
    texts. Candidate pairs are verified against the texts, so hash collisions do not affect the result.
    """
    right = _filter_edit_candidates(right, right_col, left.select(left_col))
    left = _filter_edit_candidates(left, left_col, right.select(right_col))
    left_hash = F.xxhash64(left_col)
    right_hash = F.xxhash64(right_col)
    edit_positions = F.sequence("_first", "_last")
    candidates = pair_up_by_any(
        left.withColumn("_left", left_hash),
        deletion_variant_hashes(left_col, edit_positions),
        right.withColumn("_right", right_hash),
        deletion_variant_hashes(right_col, edit_positions),
    )
    # Text length and alphabet size bound the number of matches per text, so these joins need no salting.
    pairs = (
        candidates.select("_left", "_right")
        .repartition("_left")
        .distinct()
        .join(left, F.col("_left") == left_hash)
        .join(right, F.col("_right") == right_hash)
    )
    return pairs.filter(F.levenshtein(left_col, right_col, 1) == 1).drop(
        "_left", "_right", "_first", "_last"
    )


def find_most_similar(
    texts: DataFrame, candidates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the candidate with the highest trigram Jaccard similarity for each of the distinct ``texts``.

    Both inputs need a ``text`` column. Pairs are generated by MinHash LSH, which misses a match with probability
    at most ``FALSE_NEGATIVE_RATE``. The returned similarity is exact.
    """
    bands = math.ceil(-math.log(FALSE_NEGATIVE_RATE) / min_similarity**BAND_SIZE)
    signatures = _with_minhash_bands(texts, bands), _with_minhash_bands(
        candidates, bands
    )
    left, right = (
        df.selectExpr(
            f"bands as {side}_bands", f"struct(id, size, low, high) as {side}"
        )
        for df, side in zip(signatures, "ab")
    )
    pairs = pair_up_by_any(left, F.col("a_bands"), right, F.col("b_bands"))
    # Shared trigrams cancel out in the parity bits, so the Hamming distance is a lower bound on unshared trigrams.
    distance = F.expr("bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high)")
    max_distance = F.ceil(
        F.expr("a.size + b.size") * ((1 - min_similarity) / (1 + min_similarity))
    )
    filtered = pairs.filter(distance <= max_distance).selectExpr(
        "a.id as a", "b.id as b", "a.size + b.size as sizes"
    )
    ids = materialise(filtered.distinct())
    with_text = lookup(ids, signatures[0].selectExpr("id as a", "text"), "a", "inner")
    scored = (
        lookup(
            with_text,
            signatures[1].selectExpr("id as b", "text as candidate"),
            "b",
            "inner",
            rows_sample=sample(ids),
        )
        .withColumn("shared", count_shared_trigrams("text", "candidate"))
        .selectExpr("text", "candidate", "shared / (sizes - shared) as similarity")
    )
    best_matches = min_row_per_key(scored, "text", [-F.col("similarity"), "candidate"])
    return best_matches.filter(F.col("similarity") >= min_similarity)


def _filter_edit_candidates(
    df: DataFrame, text_col: str, other_texts: DataFrame
) -> DataFrame:
    """Keep rows whose text matches one of ``other_texts`` with one third masked, as it must after a single edit.

    ``_first`` and ``_last`` are the first and last character positions across all thirds that could hold the edit.
    """

    def build_blocking_keys(column: str, length: str) -> Column:
        prefixes = [f"left({column}, {length} * {third} div 3)" for third in range(3)]
        suffixes = [
            f"right({column}, {length} - {length} * {third + 1} div 3)"
            for third in range(3)
        ]
        return F.array(
            *[
                F.expr(f"xxhash64({prefix}, {suffix})")
                for prefix, suffix in zip(prefixes, suffixes)
            ]
        )

    other_keys = (
        other_texts.toDF("other")
        .selectExpr(
            "other", "explode(sequence(length(other) - 1, length(other) + 1)) as size"
        )
        .select(F.explode(build_blocking_keys("other", "size")).alias("_outside"))
        .distinct()
        .hint("merge")
    )
    blocking_keys = build_blocking_keys(text_col, f"length({text_col})")
    key = F.explode(blocking_keys).alias("_outside")
    matched = lookup(
        df.select("*", key),
        other_keys,
        "_outside",
        "left_semi",
        rows_sample=sample(df).select(key),
    )
    spans = matched.withColumn("_thirds", blocking_keys).withColumns(
        {
            "_first": F.expr(
                f"length({text_col}) * (array_position(_thirds, _outside) - 1) div 3 + 1"
            ),
            "_last": F.expr(
                f"length({text_col}) * (4 - array_position(reverse(_thirds), _outside)) div 3"
            ),
        }
    )
    # A text's blocking keys are matched in different tasks, so map-side aggregation would only waste memory.
    grouped = spans.repartition(text_col).groupBy(df.columns)
    return materialise(
        grouped.agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    )


def _with_minhash_bands(texts: DataFrame, bands: int) -> DataFrame:
    """Return the texts with their MinHash bands and a surrogate ``id`` to shuffle in place of the text."""
    eligible = repartition_if_small(texts.select("text").filter("length(text) >= 3"))
    hashed = eligible.withColumn(
        "grams", F.transform(trigrams("text"), lambda gram: F.xxhash64(gram))
    )
    minhash_fn = partial(kernels.sign_texts, bands=bands, band_size=BAND_SIZE)
    signatures = hashed.mapInArrow(
        minhash_fn,
        "text string, size int, low bigint, high bigint, bands array<bigint>",
    )
    return materialise(signatures.withColumn("id", F.monotonically_increasing_id()))
