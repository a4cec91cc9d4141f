import math
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from contactweave.operators.similarity import (
    find_most_similar,
    near_names,
    join_on_edit_distance_one,
)
from contactweave.operators.skew import pair_up_by_any
from contactweave.plans.locations import fuzzy_resolve_text_locations
from contactweave.plans.shared_sql import ENTRIES, IS_PLAIN_TEXT, wording
from tests.helpers import assert_rows, run_sql


def differ_by_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def assert_most_similar(result_df, texts, candidates):
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in {*texts, *candidates}
    }

    def jaccard_similarity(a, b):
        return len(trigrams[a] & trigrams[b]) / max(1, len(trigrams[a] | trigrams[b]))

    best_scores = {
        text: max((jaccard_similarity(text, other) for other in candidates), default=0)
        for text in texts
    }
    rows = result_df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    for text, candidate, score in rows:
        assert (
            text in texts
            and candidate in candidates
            and score == jaccard_similarity(text, candidate) >= 0.6
        )
    matchable_count = sum(score >= 0.6 for score in best_scores.values())
    assert matchable_count - sum(
        score == best_scores[text] for text, _, score in rows
    ) <= math.ceil(0.02 * matchable_count)


def test_finds_all_pairs_at_edit_distance_one(spark, as_if_large):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé🙂", repeat=length)
    ]
    left_df = spark.createDataFrame([(word,) for word in words], "a string")
    expected = [(a, b) for a in words for b in words if differ_by_one_edit(a, b)]
    assert_rows(
        join_on_edit_distance_one(left_df, "a", left_df.toDF("b"), "b"), expected
    )


def test_very_long_name_is_not_copied_per_character(spark):
    profile_rows = [(1, "abcdefghij" * 100_000), (2, "ann.lee"), (3, None)]
    profiles_df = spark.createDataFrame(profile_rows, "id long, username string")
    documents_df = spark.createDataFrame(
        [("0123456789" * 100_000,), ("Ann.Le",), (None,)], "username string"
    )
    assert_rows(near_names(profiles_df, documents_df), [(2, "ann.le", "ann.lee", 1)])


def test_finds_single_edit_at_every_position_and_length(spark, as_if_large):
    # Each synthetic word uses unique characters, so it cannot pass the prefilter by matching an unrelated word.
    letters = map(chr, range(0x4E00, 0x9FFF))
    pairs = []
    for length in range(1, 14):
        for position, edit in product(
            range(length), ("replaced", "deleted", "inserted")
        ):
            word = "".join(next(letters) for _ in range(length))
            edited = (
                word[:position]
                + (next(letters) if edit == "replaced" else "")
                + word[position + 1 :]
            )
            pairs.append((edited, word) if edit == "inserted" else (word, edited))
    df = spark.createDataFrame(pairs, "a string, b string")
    expected = {(a, b) for a, _ in pairs for _, b in pairs if differ_by_one_edit(a, b)}
    assert_rows(
        join_on_edit_distance_one(df.select("a"), "a", df.select("b"), "b"),
        list(expected),
    )


def test_deletion_variants_are_generated_only_near_edit_and_shuffled_as_hashes(
    spark, as_if_large, monkeypatch, capsys
):
    variant_counts = []

    def spy_pair_up_by_any(left_df, left_keys, right_df, right_keys):
        variant_counts.extend(
            [
                left_df.select(F.explode(left_keys)).count(),
                right_df.select(F.explode(right_keys)).count(),
            ]
        )
        return pair_up_by_any(left_df, left_keys, right_df, right_keys)

    monkeypatch.setattr(
        "contactweave.operators.similarity.pair_up_by_any", spy_pair_up_by_any
    )
    df = spark.createDataFrame([("abcdefghijkl", "abcde-ghijkl")], "a string, b string")
    join_on_edit_distance_one(df.select("a"), "a", df.select("b"), "b").explain(
        "formatted"
    )
    assert variant_counts == [5, 5]
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*_key#.*)\]", capsys.readouterr().out
    )
    assert [re.findall(r"(\w+)#", columns) for columns in shuffle_inputs] == [
        ["_left", "_key"],
        ["_right", "_key"],
    ]


def test_near_names_with_null_empty_and_duplicate_rows(spark, as_if_large):
    # These names are synthetic.
    profile_rows = [
        (1, "Ann.Lee"),
        (1, "ann.lee"),
        (None, "ann.lea"),
        (2, None),
        (3, ""),
        (4, "anne"),
        (5, "bo.ray"),
    ]
    profiles_df = spark.createDataFrame(profile_rows, "id long, username string")
    document_usernames = [
        "ann.le",
        "ANN.LE",
        None,
        "",
        "a",
        "anna",
        "bo.ray",
        "bo.rays",
    ]
    documents_df = spark.createDataFrame(
        [(name,) for name in document_usernames], "username string"
    )
    expected = [(1, "ann.le", "ann.lee", 2)] * 2 + [(None, "ann.le", "ann.lea", 2)]
    assert_rows(near_names(profiles_df, documents_df), expected)


def test_finds_pairs_exactly_at_similarity_threshold(spark, as_if_large):
    rng = random.Random(4)
    prefixes = [
        "".join(rng.sample("abcdefghijklmnopqrstuvwxyz\n🙂", 14)) for _ in range(500)
    ]
    texts = {prefix + "1234" for prefix in prefixes} | {"", "ab"}
    candidates = {prefix + "5678" for prefix in prefixes} | {"ab"}
    dfs = [
        spark.createDataFrame([(text,) for text in side], "text string")
        for side in (texts, candidates)
    ]
    assert_most_similar(find_most_similar(*dfs, 0.6), texts, candidates)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_fuzzy_location_matches_agree_with_brute_force(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    known_locations = (
        run_sql(data_dir, f"SELECT {wording('original_location')} FROM {ENTRIES}")[0]
        .drop_null()
        .to_pylist()
    )
    plain_texts = run_sql(
        data_dir,
        f"SELECT {wording('location')} FROM contact_documents WHERE {IS_PLAIN_TEXT}",
    )[0]
    assert_most_similar(
        fuzzy_resolve_text_locations(spark, data_dir),
        set(plain_texts.to_pylist()) - set(known_locations),
        set(known_locations),
    )
