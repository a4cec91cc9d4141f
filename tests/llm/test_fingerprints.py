import numpy as np
import pyarrow as pa
import pytest

from contactweave.llm.fingerprints import (
    Parser,
    fingerprint,
    estimate_similarity,
    with_fingerprints,
)
from tests.helpers import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, frame, random_text


def levels(text: str):
    data = np.frombuffer(text.encode(), np.uint8)
    return list(Parser().levels(data, np.array([0, len(data)])))


def get_short_phrases(text: str, start: int, end: int) -> set[tuple]:
    """Return the lowest parse levels' phrases between ``start`` and ``end``, with offsets relative to ``start``."""
    spans = (
        span
        for level in levels(text)[:6]
        for span in zip(level.bounds, level.bounds[1:], level.names)
    )
    return {
        (span_start - start, span_end - start, name)
        for span_start, span_end, name in spans
        if start <= span_start and span_end <= end
    }


@pytest.mark.parametrize("offset", [1, 2, 3, 77, 1000])
def test_parsing_is_shift_invariant(offset):
    passage = random_text(1, 300) + "ab" * 100 + "z" * 99 + random_text(2, 300)
    inner_phrases = get_short_phrases(passage, 300, len(passage) - 300)
    shifted_text = random_text(3, 400)[:offset] + passage + random_text(4, 50)
    assert len(inner_phrases) > 1000
    assert (
        get_short_phrases(shifted_text, offset + 300, offset + len(passage) - 300)
        == inner_phrases
    )


def test_each_parse_round_at_least_halves_symbols_with_bounded_phrase_length():
    parse_levels = levels(random_text(1, 5000))
    for symbols, phrases in zip(parse_levels[::2], parse_levels[1::2]):
        lengths = np.diff(np.searchsorted(symbols.bounds, phrases.bounds))
        assert 2 <= lengths.min() and lengths.max() <= 13
    assert len(parse_levels[-1].names) == 1


def test_fingerprints_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "xx",
        "xxx",
        "ab",
        "ba",
        "so " * 2999,
        random_text(1, 60_000),
        random_text(1, 60_000) + ".",
    ]
    df = documents(spark, enumerate([*texts, *reversed(texts)])).withColumnRenamed(
        "key", "fingerprint"
    )
    pairs = {
        (row.text or "", row.fingerprint)
        for row in with_fingerprints(df.repartition(4)).collect()
    }
    assert len(pairs) == len({value for _, value in pairs}) == len(texts) - 1
    assert ("", "0" * 16) in pairs


def test_similarity_reflects_text_overlap(spark):
    first, second, third = (random_text(seed, 3000) for seed in range(3))
    pairs = [
        (first, first),
        (None, ""),
        (first + second, second + first),
        (first + second, third + first),
    ]
    df = frame(
        spark, [*pairs, (first, second), (first, None)], a=pa.string(), b=pa.string()
    )
    equal, empty, swapped, half_shared, unrelated, one_null = (
        row[0]
        for row in df.select(
            estimate_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    )
    assert (
        equal == empty == 1
        and 0.9 < swapped < 1
        and 0.2 < half_shared < 0.5
        and unrelated < 0.05
        and one_null == 0
    )


def test_compared_columns_are_fingerprinted_in_one_udf_call(spark):
    df = frame(
        spark,
        [("same", "same", "other")],
        text=pa.string(),
        copy=pa.string(),
        more=pa.string(),
    )
    result_df = with_fingerprints(df, compared_with=["copy", "more"])
    assert get_executed_plan(result_df).count("fingerprint_texts(") == 1
    (row,) = result_df.collect()
    assert (row.near_copy, row.near_more) == (
        1,
        0,
    ) and row.fingerprint == row.copy_fingerprint != row.more_fingerprint


def test_empty_input_returns_no_fingerprints(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
