"""Cheap estimates for sizing a run. Tasks shuffle fixed-size sketches instead of rows.

A large table has too many partitions for one task to merge all their sketches, so they are merged in two
stages: first within a fixed number of buckets, then across buckets.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from contactweave.functions.locations import parse_entries
from contactweave.functions.names import name_key
from contactweave.operators.columns import union_all
from contactweave.operators.grouping import total

# A sketch size of 2**15 gives distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15
# Keeps the error in frequent-key counts below 0.05% of the row count.
TRACKED_KEYS = 6000
MERGE_BUCKETS = 256


def select_normalised_key(df: DataFrame, column: str) -> DataFrame:
    """Select a column's non-null values as ``key``, normalising strings for case-insensitive matching."""
    is_string = isinstance(df.schema[column].dataType, StringType)
    return df.filter(F.isnotnull(column)).select(
        (name_key(column) if is_string else F.col(column)).alias("key")
    )


def distinct_keys(keys: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact row count and approximate distinct count of each named ``select_normalised_key`` result."""
    return union_all(
        _group_by_merge_bucket(df)
        .agg(
            F.expr("count(*) as rows"),
            F.expr(f"hll_sketch_agg(xxhash64(key), {SKETCH_BITS}) as sketch"),
        )
        .select(
            F.lit(name).alias("key_name"),
            total("rows").alias("filled_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) as distinct_estimate"),
        )
        for name, df in keys.items()
    )


def estimate_key_overlap(keys: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the union and intersection cardinality for each pair of named ``select_normalised_key`` results."""
    names = sorted(keys)
    bucket_sketches = union_all(
        _group_by_merge_bucket(keys[name])
        .agg(F.theta_sketch_agg(F.xxhash64("key"), SKETCH_BITS).alias("sketch"))
        .withColumn("source", F.lit(source_id))
        for source_id, name in enumerate(names)
    )
    sketches = bucket_sketches.selectExpr(
        *[
            f"theta_union_agg(if(source = {i}, sketch, null), {SKETCH_BITS}) as s{i}"
            for i in range(len(names))
        ]
    )

    def estimate_pair(left: int, right: int) -> Column:
        union_size = F.expr(
            f"theta_sketch_estimate(theta_union(s{left}, s{right}, {SKETCH_BITS}))"
        )
        intersection_size = F.expr(
            f"theta_sketch_estimate(theta_intersection(s{left}, s{right}))"
        )
        return F.struct(
            F.lit(names[left]).alias("left_source"),
            F.lit(names[right]).alias("right_source"),
            union_size.alias("union_estimate"),
            F.least(intersection_size, union_size).alias("shared_estimate"),
        )

    return sketches.select(
        F.inline(
            F.array(
                *[estimate_pair(*pair) for pair in combinations(range(len(names)), 2)]
            )
        )
    )


def frequent_keys(keys: Mapping[str, DataFrame], min_share: float) -> DataFrame:
    """Return values with an estimated row share of at least ``min_share`` per ``select_normalised_key`` result."""
    top_k = int(1 / min_share) + 1
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_KEYS}), {top_k})"
    )
    bucket_sketches = union_all(
        _group_by_merge_bucket(df)
        .agg(
            F.expr("count(*) as rows"),
            F.expr(f"approx_top_k_accumulate(string(key), {TRACKED_KEYS}) as sketch"),
        )
        .withColumn("key_name", F.lit(name))
        for name, df in keys.items()
    )
    return (
        bucket_sketches.groupBy("key_name")
        .agg(F.sum("rows").alias("rows"), F.expr(top_k_expr).alias("frequent"))
        .select("key_name", "rows", F.inline("frequent"))
        .filter(F.col("count") >= min_share * F.col("rows"))
        .selectExpr("key_name", "item as key_value", "count as rows_estimate")
    )


def fanout_quantiles(
    documents: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute quantiles of documents per user name, entries per document and location length.

    Positive integers that sum to n have at most sqrt(2n) distinct values, so a histogram is as
    compact as a sketch and gives exact results.
    """
    per_name = (
        select_normalised_key(documents, "username")
        .groupBy("key")
        .agg(F.count("*").alias("documents_per_name"))
    )
    per_document = documents.select(
        F.nullif(F.array_size(parse_entries("location")), F.lit(0)).alias(
            "entries_per_document"
        ),
        F.length("location").alias("location_length"),
    )
    measure_dfs = [per_name.drop("key"), per_document]
    # A null placeholder keeps each measure in the result even if it has no values.
    placeholders = documents.sparkSession.range(1, numPartitions=1).select(
        *[
            F.lit(None).cast("bigint").alias(measure)
            for df in measure_dfs
            for measure in df.columns
        ]
    )
    histogram = (
        union_all(
            df.unpivot([], df.columns, "measure", "value")
            for df in (*measure_dfs, placeholders)
        )
        .groupBy("measure", "value")
        .agg(F.count("value").alias("times"))
    )
    measure_window = Window.partitionBy("measure")
    return (
        histogram.withColumn(
            "at_most", F.sum("times").over(measure_window.orderBy("value"))
        )
        .withColumn("value_count", F.sum("times").over(measure_window))
        .withColumn("permille", F.explode(F.lit(list(permilles))))
        .groupBy("measure", "permille", "value_count")
        .agg(
            F.expr(
                "min(value) filter (where 1000 * at_most >= permille * value_count) as estimate"
            )
        )
    )


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    return df.withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy("lane")
