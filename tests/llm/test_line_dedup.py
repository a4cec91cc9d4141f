from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from contactweave import scratch
from contactweave.llm import line_dedup
from contactweave.llm.line_dedup import (
    LineMatchThresholds,
    fingerprint_distinct_lines,
    drop_duplicate_lines,
)
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    documents,
    frame,
    reference_components,
    majority_bits,
    random_text,
    replace_word,
)


def wording(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def word_fingerprint(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode(), 42)


def fingerprint(line: str) -> int:
    return majority_bits([word_fingerprint(word) for word in set(line.split())])


def edit_distance(left: str, right: str) -> int:
    offsets = np.arange(len(right) + 1)
    right_chars = np.array(list(right))
    row = offsets
    for char in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_dedup(texts: list[str], thresholds: LineMatchThresholds) -> list[str]:
    fingerprints = {
        line: fingerprint(line)
        for text in texts
        for line in map(wording, text.split("\n"))
        if line
    }

    def is_near_duplicate(a: str, b: str) -> bool:
        is_candidate = (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= thresholds.max_bits
        return (
            is_candidate
            and 1 - edit_distance(a, b) / max(len(a), len(b))
            >= thresholds.min_similarity
        )

    components = reference_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)),
    )
    seen = Counter()

    def should_keep(line: str) -> bool:
        seen[components.get(wording(line))] += 1
        return not wording(line) or seen[components[wording(line)]] == 1

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def run_line_dedup(spark, texts: list[str]) -> list[str]:
    return [
        row.text
        for row in drop_duplicate_lines(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_fingerprint_is_bitwise_majority_of_word_hashes(spark):
    lines = [
        random_text(seed, word_count)
        for seed, word_count in enumerate([1, 2, 3, 4, 50, 3000])
    ] + ["again again and"]
    actual = (
        fingerprint_distinct_lines(documents(spark, enumerate(lines)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == [
        fingerprint(line) for line in lines
    ]


def test_fingerprint_counts_all_words_at_every_counter_width(spark):
    # Every word's hash has its highest and lowest bits set, which drives those two counters to their maximum.
    words = [
        word
        for word in map(str, range(300_000))
        if word_fingerprint(word) & (2**63 + 1) == 2**63 + 1
    ]
    lines = [
        " ".join(words[:size])
        for size in (127, 128, 255, 256, 2**15 - 1, 2**15, 2**16 + 1)
    ]
    actual = (
        fingerprint_distinct_lines(documents(spark, enumerate(lines)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == [
        fingerprint(line) for line in lines
    ]


def test_tokenizes_runs_of_unicode_letters_marks_and_digits(spark):
    lines = [
        "𐐀𐐁 deseret",
        "smile😀face",
        "e\u0301te\u0301\u00a0½",
        "漢字、かな",
        "snake_case\ttab  gap",
        " [a]^&&b- ",
    ]
    actual = (
        fingerprint_distinct_lines(documents(spark, enumerate(lines)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == [
        fingerprint(wording(line)) for line in lines
    ]


@pytest.mark.parametrize("crowd", [8, 10**6], ids=["crowded buckets", "sparse buckets"])
def test_matches_brute_force_dedup(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    boilerplate = random_text(1, 40)
    reversed_boilerplate = " ".join(reversed(boilerplate.split()))
    texts = [
        f"{replace_word([boilerplate, reversed_boilerplate][seed % 3 == 0], seed % 40, str(seed))}\n\n{random_text(seed // 2, 12)}"
        for seed in range(60)
    ]
    expected = brute_force_dedup(texts, LineMatchThresholds())
    assert 2 <= sum(not text.startswith("\n") for text in expected if text) < 10
    assert run_line_dedup(spark, texts) == expected


@pytest.mark.parametrize("max_bits", [0, 3, 5, 6, 10, 13, 64])
def test_at_least_one_mask_excludes_all_differing_bits(max_bits):
    rng = Random(1)
    masks = LineMatchThresholds(max_bits=max_bits).masks()
    for _ in range(5000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), max_bits))
        assert not all(differing_bits & mask for mask in masks)


def test_recall_against_edit_distance_baseline(spark):
    # Synthetic data: random lines, each with a copy that differs by one word.
    originals = [random_text(seed, 20 + seed % 40) for seed in range(200)]
    copies = [replace_word(line, 7, "changed") for line in originals]
    assert all(
        5 * edit_distance(a, b) <= max(len(a), len(b))
        for a, b in zip(originals, copies)
    )
    hamming_distances = [
        (fingerprint(a) ^ fingerprint(b)).bit_count() for a, b in zip(originals, copies)
    ]
    assert set(hamming_distances) >= set(range(4, 12))

    result = run_line_dedup(spark, originals + copies)
    assert result.count("") >= 0.9 * len(copies)
    assert result == originals + [
        "" if distance <= 10 else copy
        for copy, distance in zip(copies, hamming_distances)
    ]


def test_shortcuts_never_change_the_verdict_of_the_edit_distance(spark):
    rng = Random(1)
    lines = sorted(
        {
            " ".join(rng.choices(["a", "ab", "é", "abc"], k=rng.randint(1, 9)))
            for _ in range(120)
        }
    )
    pairs = list(combinations(range(len(lines)), 2))
    lines_df = frame(
        spark,
        [(line, line_id) for line_id, line in enumerate(lines)],
        wording=pa.string(),
        line=pa.int64(),
    )
    verified_df = line_dedup._verify_pairs(
        frame(spark, pairs, a=pa.int64(), b=pa.int64()),
        lines_df,
        LineMatchThresholds(0.75),
    )
    expected = [
        (a, b)
        for a, b in pairs
        if 4 * edit_distance(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))
    ]
    assert sorted(verified_df.collect()) == expected and len(expected) > 100


def test_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (None, "Sign up!\nno id"),
        (2, "SIGN  UP\n\n---\nÜber\r\nüber"),
        (1, "sign up.\n---"),
        (3, None),
        (4, ""),
    ]
    input_df = documents(spark, [*rows, (5, "twice"), (5, "twice"), (6, "Sign-up")])
    result_df = drop_duplicate_lines(input_df)
    assert result_df.columns == input_df.columns
    expected = [
        (None, "no id"),
        (2, "\n---\nÜber\r"),
        *rows[2:],
        (5, "twice"),
        (5, "twice"),
        (6, ""),
    ]
    assert Counter((*row[:2], row.lines) for row in result_df.collect()) == Counter(
        (*row, "lines") for row in expected
    )


def test_handles_long_lines_and_large_line_counts(spark):
    long_line = random_text(1, 80_000)
    many_lines = "\n".join(map(str, range(30_000)))
    texts = [long_line, replace_word(long_line, 40_000, "changed"), many_lines]
    assert run_line_dedup(spark, texts) == [long_line, "", many_lines]


def test_plans_contain_no_python_udfs(spark, monkeypatch):
    plans, original_stored = [], line_dedup.stored
    monkeypatch.setattr(
        line_dedup,
        "stored",
        lambda df: plans.append(get_executed_plan(df)) or original_stored(df),
    )
    result_df = drop_duplicate_lines(documents(spark, []))
    assert result_df.collect() == []
    assert not regex.search(
        "Python|Arrow|Pandas", " ".join([*plans, get_executed_plan(result_df)])
    )


def test_scratch_usage_is_bounded_for_variants_and_length_mismatches(
    spark, monkeypatch, tmp_path
):
    # Synthetic data: variants of one line, plus one phrase repeated to lengths too far apart to match by edit distance.
    variants = [
        replace_word(random_text(1, 40), seed % 40, str(seed)) for seed in range(400)
    ]
    repeats = [" ".join(["over and over"] * 2**power) for power in range(8)]
    row_counts = []
    stored_lines = set()
    original_stored = line_dedup.stored

    def stored_spy(df):
        df = original_stored(df)
        row_counts.append(df.count())
        if "wording" in df.columns:
            stored_lines.update(row.wording for row in df.collect())
        return df

    monkeypatch.setattr(line_dedup, "stored", stored_spy)
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    assert run_line_dedup(spark, variants + repeats) == [
        variants[0],
        *[""] * 399,
        *repeats,
    ]
    assert max(row_counts) < 10 * len(variants)
    assert stored_lines == set(variants)
    assert len(list(tmp_path.iterdir())) == 1


def test_verification_batch_size_is_roughly_bounded_by_total_line_length(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_LEAST_PASS_LENGTH", 1)
    pairs_df = spark.range(1000).selectExpr("id div 4 as a", "id as b", "100 as length")
    batches = [
        batch_df.collect()
        for batch_df in line_dedup._split_pairs_into_batches(
            pairs_df, spark.range(500).selectExpr("100 as length")
        )
    ]
    assert sorted(row.b for rows in batches for row in rows) == list(range(1000))
    assert max(2 * len(rows) for rows in batches) < 1.2 * 500


def test_dissimilar_lines_skip_word_level_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup,
        "_edits_by_words",
        lambda words, _: F.raise_error(words[0]).cast("int"),
    )
    lines_df = frame(
        spark,
        [(random_text(seed, 60), seed) for seed in range(5)],
        wording=pa.string(),
        line=pa.int64(),
    )
    pairs_df = frame(spark, combinations(range(5), 2), a=pa.int64(), b=pa.int64())
    assert (
        line_dedup._verify_pairs(pairs_df, lines_df, LineMatchThresholds()).collect()
        == []
    )


@pytest.mark.parametrize("long_line_bytes", [0, 12], ids=["all pairs", "some pairs"])
def test_verification_is_independent_of_long_line_threshold(
    spark, monkeypatch, long_line_bytes
):
    monkeypatch.setattr(line_dedup, "_LONG_LINE_BYTES", long_line_bytes)
    test_shortcuts_never_change_the_verdict_of_the_edit_distance(spark)


def test_clear_matches_and_mismatches_skip_full_line_edit_distance(spark, monkeypatch):
    # Synthetic data: two unrelated lines, plus a copy of one with a letter appended to every third word.
    rng = Random(1)
    words = ["".join(rng.choices("abcdefghijklmnopé", k=7)) for _ in range(400)]
    misspelled_words = [
        word + "s" * (index % 3 == 0) for index, word in enumerate(words[:200])
    ]
    lines = [" ".join(line) for line in (words[:200], misspelled_words, words[200:])]
    monkeypatch.setattr(
        F, "call_function", lambda _, left, *__: F.raise_error(left).cast("int")
    )
    lines_df = frame(
        spark,
        [(line, line_id) for line_id, line in enumerate(lines)],
        wording=pa.string(),
        line=pa.int64(),
    )
    pairs_df = frame(spark, combinations(range(3), 2), a=pa.int64(), b=pa.int64())
    assert line_dedup._verify_pairs(
        pairs_df, lines_df, LineMatchThresholds()
    ).collect() == [(0, 1)]


def test_partially_overlapping_lines_skip_exact_edit_distance(spark, monkeypatch):
    # Synthetic data: a short variant, a long variant with a heavily edited span, and lines that share only one half.
    rng = Random(1)
    text_a, text_b, text_c = (
        " ".join("".join(rng.choices("abcdefghé", k=5)) for _ in range(200))
        for _ in range(3)
    )
    similar_pairs = [
        (text_a[:149], replace_word(text_a[:149], 9, "changed")),
        (text_a + " ab" * 300, text_a + " abc" * 300),
    ]
    dissimilar_pairs = [
        (f"{text_a} {text_b}", f"{text_a} {text_c}"),
        (f"{text_b} {text_a}", f"{text_c} {text_a}"),
    ]
    assert [
        5 * edit_distance(a, b) <= max(len(a), len(b))
        for a, b in similar_pairs + dissimilar_pairs
    ] == [True, True, False, False]

    monkeypatch.setattr(
        line_dedup, "_is_within", lambda left, *_: F.raise_error(left).cast("boolean")
    )
    lines = [line for pair in similar_pairs + dissimilar_pairs for line in pair]
    lines_df = frame(
        spark,
        [(line, line_id) for line_id, line in enumerate(lines)],
        wording=pa.string(),
        line=pa.int64(),
    )
    pairs_df = frame(
        spark, [(0, 1), (2, 3), (4, 5), (6, 7)], a=pa.int64(), b=pa.int64()
    )
    assert sorted(
        line_dedup._verify_pairs(pairs_df, lines_df, LineMatchThresholds()).collect()
    ) == [(0, 1), (2, 3)]
