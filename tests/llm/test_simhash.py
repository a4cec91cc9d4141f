from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from contactweave.llm import vantage_trees
from contactweave.llm.simhash import drop_near_duplicates, near_duplicate_groups
from contactweave.llm.vantage_trees import find_spanning_edges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    reference_components,
    reference_simhash,
    random_text,
    count_key_shuffles,
    replace_word,
)


def make_test_fingerprints() -> np.ndarray:
    """Generate pairs near the Hamming distance threshold, a dense cluster, and many fingerprints sharing half their bits."""
    rng = Random(1)

    def flip_bits(value: int, bit_positions: range, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bit_positions, count))

    fingerprints = [rng.getrandbits(64) for _ in range(1500)] + [
        rng.getrandbits(32) << 32 for _ in range(500)
    ]
    fingerprints += [
        flip_bits(value, range(64), rng.randint(1, 6)) for value in fingerprints
    ]
    fingerprints += [
        flip_bits(fingerprints[0], range(0, 64, 4), rng.randint(1, 8))
        for _ in range(600)
    ]
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize(("max_distance", "shards"), [(4, 1), (4, 12), (3, 4), (0, 2)])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, max_distance, shards
):
    monkeypatch.setattr(vantage_trees, "_LEAF_PAIRS", 500)
    fingerprints = make_test_fingerprints()
    signed = fingerprints.view(np.int64)
    reference_edges = signed[
        np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        )
    ].tolist()
    edges = find_spanning_edges(
        frame(spark, zip(signed), fingerprint=pa.int64()), max_distance, shards
    ).collect()
    assert set(reference_components(signed.tolist(), edges).values()) == set(
        reference_components(signed.tolist(), reference_edges).values()
    )


def test_near_duplicate_groups_match_brute_force(spark):
    variants = [
        replace_word(random_text(seed % 4, 300), seed, "other") for seed in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        variants[0].upper(),
        "a b c",
        "A\x0bb\x0cc",
        "É",
        "é",
        random_text(9, 40_000),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = reference_components(range(len(texts)), edges)
    actual = sorted(near_duplicate_groups(documents(spark, enumerate(texts))).collect())
    assert [(row.fingerprint % 2**64, row.component_id) for row in actual] == [
        (fingerprint, min(components[doc_id]))
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(1, 2000)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (5, "other"),
        (None, "own"),
        (9, None),
        (8, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and count_key_shuffles(deduplicated_df) == 2
    )
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(5, text), (5, "other"), (None, "own"), (8, "")]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
