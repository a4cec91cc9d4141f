"""Aggregation helpers that reduce groups of any size to one row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key in ``order_by`` order (nulls first), with any extra aggregates."""
    return _select_row_per_key(df, key, F.max_by, order_by, extra_aggs)


def min_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key in ``order_by`` order (nulls first), with any extra aggregates."""
    return _select_row_per_key(df, key, F.min_by, order_by, extra_aggs)


def counts_per_key(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Count each ``key`` in two single-column DataFrames as ``lefts`` and ``rights``, with one shuffle and no join."""
    tagged = (
        left_keys.toDF("key")
        .selectExpr("key", "true as is_left")
        .union(right_keys.selectExpr("*", "false"))
    )
    return tagged.groupBy("key").agg(
        F.expr("count_if(is_left) as lefts"), F.expr("count_if(!is_left) as rights")
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def _select_row_per_key(
    df: DataFrame,
    key: str,
    agg_func: Callable,
    order_by: Sequence[Column | str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_struct = F.struct(*[name for name in df.columns if name != key])
    grouped = df.groupBy(key).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("chosen"), *extra_aggs
    )
    return grouped.select(key, "chosen.*", *grouped.columns[2:])
