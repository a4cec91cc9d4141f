"""Near-duplicate document detection using SimHash fingerprints and vantage-point trees."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.llm.blocks import iter_text_bytes
from contactweave.llm.steps import (
    nest_by_key,
    find_connected_components,
    document_key,
    stored,
)
from contactweave.llm.vantage_trees import find_spanning_edges
from contactweave.operators.skew import lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Hashes per batch, chosen so that the per-bit counts fit in a 16-bit counter.
_VOTE_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. Repeated shingles count each time. A text with
    fewer than ``shingle_words`` words forms one shingle, and a null text or one with no words has fingerprint 0.
    """

    def compute_fingerprint(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *[
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                ]
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bit_counts += (
                np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_fingerprint, iter_text_bytes(texts))), np.int64
            )
        )

    return simhash_udf(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts with no words get no
    special handling. Duplicate rows are preserved. Rows with null ids are grouped normally, but ``component_id`` is
    null only if every id in the group is null. Long texts are hashed in full, other columns are ignored, and empty
    input returns no rows.
    """
    fingerprints = _fingerprint_documents(documents, shingle_words)
    grouped = lookup(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance).drop("key"),
        "fingerprint",
        "inner",
    )
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id as component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the minimum id, with all its columns.

    Ties on id are broken by the lowest text hash, then arbitrarily. Null and empty texts belong to the same group.
    """
    representatives = _find_group_representatives(
        _fingerprint_documents(documents, shingle_words), max_distance
    ).filter("key = first")
    keyed_documents = nest_by_key(documents, document_key()).dropDuplicates(["key"])
    return keyed_documents.join(representatives.select("key"), "key").select("row.*")


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    return stored(
        documents.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``key`` and its group's minimum key as ``first``."""
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = find_connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "group")
    members = stored(distinct_fingerprints.join(components, "fingerprint", "left"))
    connected = members.filter("group is not null")
    singletons = members.filter("group is null")
    representatives = connected.groupBy("group").agg(F.min("key").alias("first"))
    labelled = lookup(connected, representatives, "group", "inner").unionByName(
        singletons.withColumn("first", F.col("key"))
    )
    return labelled.drop("group")
