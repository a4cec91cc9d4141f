import pytest

from contactweave.functions.names import (
    cleaned_name,
    family_name,
    given_name,
    normalize_full_name,
)
from contactweave.operators.columns import (
    prefix_columns,
    validate_join_keys,
    disambiguate_columns,
)
from contactweave.operators.profiling import truncate_strings, describe_columns
from contactweave.operators.updates import apply_updates, require_unique
from tests.helpers import assert_rows


@pytest.mark.parametrize("names", [["x", "p_x"], ["a", "A"], ["a", "c.d"]])
def test_prefix_columns_keeps_names_distinct(spark, names):
    prefixed_df = prefix_columns(spark.createDataFrame([(1, 2)], names), "p_")
    assert prefixed_df.columns == ["p_" + name for name in names]
    assert tuple(prefixed_df.first()) == (1, 2)


def test_only_conflicting_columns_are_renamed(spark):
    left_df = spark.createDataFrame([], "id int, at int, left_at int")
    right_df = spark.createDataFrame([], "id int, AT int, own int")
    left_df, right_df = disambiguate_columns(
        {"left": left_df, "right": right_df}, shared="id"
    )
    assert (left_df.columns, right_df.columns) == (
        ["id", "left_left_at", "left_at"],
        ["id", "right_AT", "own"],
    )


def test_validate_join_keys_rejects_incompatible_types_and_missing_columns(spark):
    df = spark.createDataFrame([], "small int, large bigint, text string")
    validate_join_keys(df, "small", df, "large")
    with pytest.raises(TypeError, match="small.*text"):
        validate_join_keys(df, "small", df, "text")
    with pytest.raises(ValueError, match="absent"):
        validate_join_keys(df, "small", df, "absent")


def test_profiling_handles_special_characters_in_column_names(spark):
    df = spark.createDataFrame(
        [("🙂🙂🙂🙂🙂", 1), ("", None)], "`a.b` string, `c``d` int"
    )
    assert_rows(
        describe_columns({"t": df}),
        [("t", "a.b", 2, 0, 2, 1, 5), ("t", "c`d", 2, 1, 1, None, None)],
    )
    assert_rows(truncate_strings(df, 4), [("🙂...", 1), ("", None)])


def test_apply_updates_writes_nulls_and_preserves_unmatched_rows(spark):
    existing_rows = [("a", "x", 1), ("a", "y", 2), ("b", "z", 3), (None, "n", 4)]
    target_df = spark.createDataFrame(existing_rows, "k string, v string, n int")
    updates_df = spark.createDataFrame(
        [("a", None, 9), ("c", "new", 9), (None, "new", 9)],
        "k string, v string, by int",
    )
    assert_rows(
        apply_updates(target_df, updates_df, "k"),
        [
            ("a", None, 1, 9),
            ("a", None, 2, 9),
            ("b", "z", 3, None),
            (None, "n", 4, None),
        ],
    )
    with pytest.raises(ValueError, match="2 rows have the k 'a'"):
        require_unique(target_df, "k")


def test_name_cleaning_and_parsing(spark):
    names_df = spark.createDataFrame(
        [(" \t@@Zoë ",), ("Lee,  ANN ",), ("Ann L.",), (None,)], "name string"
    )
    full_name = normalize_full_name("name")
    assert_rows(
        names_df.select(
            cleaned_name("name").alias("a"),
            given_name(full_name).alias("b"),
            family_name(full_name).alias("c"),
        ),
        [
            ("@zoë", "@@zoë", None),
            ("lee,  ann", "ann", "lee"),
            ("ann l.", "ann", None),
            (None, None, None),
        ],
    )
