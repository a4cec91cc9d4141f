from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from contactweave.llm import line_search
from contactweave.llm.line_search import LineMatchThresholds, LineSearch
from tests.llm.corpus import frame


@pytest.mark.parametrize("max_bits", [3, 10])
def test_finds_each_cross_group_candidate_pair_once(spark, monkeypatch, max_bits):
    monkeypatch.setattr(line_search, "_TILE_LINES", 64)
    rng, rows = Random(1), []
    cluster_centres = [rng.getrandbits(64) for _ in range(2)]
    for line_id in range(900):
        bits = rng.choice(cluster_centres) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, 9))
        )
        rows.append(
            (line_id, bits - 2**63, rng.randint(1, 60), rng.choice([None, 1, 1, 2]))
        )
    expected = [
        (a, b, max(a_length, b_length))
        for (a, a_bits, a_length, a_group), (
            b,
            b_bits,
            b_length,
            b_group,
        ) in combinations(rows, 2)
        if ((a_bits ^ b_bits) % 2**64).bit_count() <= max_bits
        if 5 * abs(a_length - b_length) <= max(a_length, b_length)
        and (a_group is None or a_group != b_group)
    ]
    lines_df = frame(
        spark,
        rows,
        line=pa.int64(),
        fingerprint=pa.int64(),
        length=pa.int32(),
        group=pa.int64(),
    )
    batches = LineSearch(
        lines_df, LineMatchThresholds(max_bits=max_bits)
    ).pairs_across_groups(lines_df)
    assert (
        sorted(row for batch_df in batches for row in batch_df.collect()) == expected
        and len(expected) > 1000
    )


def test_nearby_pairs_are_at_given_offset_in_length_order(spark):
    lengths = Random(1).sample(range(1, 41), 40)
    rows = [(100 + length, -1, length) for length in lengths]
    lines_df = frame(
        spark, rows, line=pa.int64(), fingerprint=pa.int64(), length=pa.int32()
    )
    actual = (
        LineSearch(lines_df, LineMatchThresholds()).nearby_pairs(lines_df, 2).collect()
    )
    assert set(actual) == {
        (98 + length, 100 + length, length) for length in range(10, 41)
    }
