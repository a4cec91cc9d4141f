import pytest
from pyspark.sql import functions as F

from contactweave.operators import skew
from contactweave.operators.skew import (
    find_hot_keys,
    lookup,
    skew_join,
    pair_up_by_any,
    sample,
    repartition_with_salt,
)
from contactweave.session import settings
from tests.helpers import to_multiset, get_executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, num_rows: int, hot_key: str, value_col: str):
    """Create a DataFrame in which every third row has the hot key and the other keys are nearly unique."""
    return spark.range(num_rows).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id div 2) as key", f"id as {value_col}"
    )


def get_largest_partition_share(df) -> float:
    sizes = [
        row[1]
        for row in df.select(F.spark_partition_id().alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["6", "7", "null"])
def test_lookup_matches_plain_join(spark, how, hot_key):
    df = make_skewed_df(spark, 900, hot_key, "n")
    lookup_df = spark.range(0, 300, 2).selectExpr("id as key", "-id as value")
    assert find_hot_keys(["key"], sample(df))
    assert to_multiset(lookup(df, lookup_df, "key", how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "left_key, right_key", [("7", "7"), ("7", "8"), ("-1", "8"), ("null", "null")]
)
def test_skew_join_matches_plain_join(spark, how, left_key, right_key):
    left_df = make_skewed_df(spark, 600, left_key, "a")
    right_df = make_skewed_df(spark, 300, right_key, "b")
    assert to_multiset(
        skew_join(left_df, right_df, "key", keep_unmatched=how == "left")
    ) == to_multiset(left_df.join(right_df, "key", how))


@pytest.mark.parametrize(
    "left_type, right_type", [("int", "bigint"), ("decimal(12,0)", "int")]
)
def test_salting_is_consistent_across_numeric_key_types(spark, left_type, right_type):
    left_df = make_skewed_df(spark, 600, "7", "a").withColumn(
        "key", F.col("key").cast(left_type)
    )
    right_df = make_skewed_df(spark, 300, "7", "b").withColumn(
        "key", F.col("key").cast(right_type)
    )
    lookup_df = right_df.groupBy("key").count()
    assert to_multiset(lookup(left_df, lookup_df, "key")) == to_multiset(
        left_df.join(lookup_df, "key", "left")
    )
    assert to_multiset(skew_join(left_df, right_df, "key")) == to_multiset(
        left_df.join(right_df, "key")
    )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not find_hot_keys(
        ["id"], sample(spark.range(5000)), sample(spark.range(5000))
    )


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_hot_key_is_spread_across_partitions(spark, fixed_partitions, hot_key):
    df = make_skewed_df(spark, 30_000, hot_key, "n")
    lookup_df = spark.range(100).toDF("key")
    assert get_largest_partition_share(df.join(lookup_df, "key", "left")) > 0.4
    assert get_largest_partition_share(lookup(df, lookup_df, "key")) < 0.2
    assert get_largest_partition_share(repartition_with_salt(df, "key")) < 0.2


def test_exact_duplicates_are_spread_across_partitions(spark, fixed_partitions):
    duplicates_df = spark.range(0, 30_000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, 7, id) as key"
    )
    assert (
        get_largest_partition_share(
            lookup(duplicates_df, spark.range(100).toDF("key"), "key")
        )
        < 0.25
    )


def test_join_output_is_balanced_when_key_is_hot_on_both_sides(spark):
    assert (
        get_largest_partition_share(
            skew_join(
                make_skewed_df(spark, 3000, "7", "a"),
                make_skewed_df(spark, 3000, "7", "b"),
                "key",
            )
        )
        < 0.3
    )


def test_rows_with_unhashable_columns_are_spread_across_partitions(
    spark, fixed_partitions
):
    df = make_skewed_df(spark, 30_000, "7", "n").selectExpr(
        "*", "map(n, n) as `tags.by.number`"
    )
    assert (
        get_largest_partition_share(lookup(df, spark.range(100).toDF("key"), "key"))
        < 0.2
    )


def test_join_output_is_balanced_for_small_input_files(spark, tmp_path):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    make_skewed_df(spark, 3000, "7", "a").coalesce(1).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    assert (
        get_largest_partition_share(skew_join(df, df.toDF("key", "b"), "key"))
        < 2 / spark.sparkContext.defaultParallelism
    )


def test_multi_key_rows_are_joined_per_key_without_broadcast(spark):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    left_df = spark.range(100).toDF("a")
    right_df = spark.range(100).toDF("b")
    pairs_df = pair_up_by_any(
        left_df, F.expr("array(a, -1)"), right_df, F.expr("array(b, -1)")
    )
    assert "Broadcast" not in get_executed_plan(pairs_df)
    assert to_multiset(pairs_df) == {
        (a, b): 1 + (a == b) for a in range(100) for b in range(100)
    }


@pytest.mark.parametrize("layout", range(1, 7))
def test_key_missed_by_one_sides_sample_is_salted_on_the_other_side(
    spark, monkeypatch, layout
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.01)
    df = spark.range(0, 3_000_000, numPartitions=layout)
    rare_key_df, hot_key_df = (
        df.selectExpr(f"if(id % {3_000_000 // count} = 0, -1, id) as key")
        for count in (60, 20_000)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        (num_salt_buckets,) = find_hot_keys(
            ["key"], sample(rare_key_df), sample(hot_key_df)
        ).right.values()
    assert num_salt_buckets >= 64
