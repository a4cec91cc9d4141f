from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contactweave.llm.edit_bounds import (
    edit_distance_upper_bound,
    affix_lower_bound_exceeds,
    lower_bound_exceeds,
)
from tests.llm.corpus import frame
from tests.llm.test_line_dedup import edit_distance


@pytest.fixture(scope="module")
def pairs(spark):
    # Synthetic data: random texts, each paired with a shifted copy that has random substring edits.
    rng, rows = Random(1), []
    for alphabet in ["ab", "abcdefghijklmnop ", "abcdefghéжß漢 ", "abcdefg𐐨𐐩𠀀"] * 150:
        text = "".join(rng.choices(alphabet, k=rng.choice([0, 1, 5, 40, 300, 900])))
        variant = list(text[rng.choice([0, 0, 1, 2, 7, 140]) :])
        for _ in range(rng.choice([0, 1, 2, 10, 200])):
            index = rng.choice([rng.randint(0, len(variant))] * 3 + [len(variant)])
            variant[index : index + rng.randint(0, 2)] = rng.choices(
                alphabet + "xyz", k=rng.randint(0, 2)
            )
        variant = "".join(variant)
        distance = int(edit_distance(text, variant)) if variant else len(text)
        rows += [(text, variant, distance), (variant, text, distance)]
    return frame(spark, rows, left=pa.string(), right=pa.string(), distance=pa.int32())


def test_lower_bound_never_exceeds_edit_distance(pairs):
    is_pruned = lower_bound_exceeds(F.col("left"), F.col("right"), F.col("distance"))
    assert set(pairs.select(is_pruned).collect()) == {(False,)}


def test_upper_bound_is_at_least_edit_distance(pairs):
    upper_bound = edit_distance_upper_bound(
        F.col("left"), F.col("right"), F.col("distance")
    )
    assert all(
        bound >= distance
        for bound, distance in pairs.select(upper_bound, "distance").collect()
    )


def test_affix_lower_bound_never_exceeds_edit_distance(pairs):
    is_pruned = affix_lower_bound_exceeds(
        F.col("left"), F.col("right"), F.col("distance")
    )
    assert set(pairs.select(is_pruned).collect()) == {(False,)}


@pytest.mark.parametrize("widest_gap", [0, 10_000])
def test_upper_bound_holds_regardless_of_gap_limit(pairs, widest_gap):
    upper_bound = edit_distance_upper_bound(
        F.col("left"), F.col("right"), F.lit(widest_gap)
    )
    assert all(
        bound >= distance
        for bound, distance in pairs.select(upper_bound, "distance").collect()
    )
