"""Transformations shared by the corpus operators. All of them run entirely in the JVM."""

from collections.abc import Mapping, Sequence
from itertools import count
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactweave.operators.skew import get_shuffle_partitions
from contactweave.scratch import materialise
from contactweave.session import settings

_MATERIALIZE_CONF = {
    # Materialised rows make the upstream shuffle files redundant, so free the disk space without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed keys across tasks when joining a materialised table, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# A star or clique contracts to one node within this many iterations, provided the node ordering stays fixed.
_PASSES_PER_ORDER = 3


def stored(rows: DataFrame) -> DataFrame:
    """Materialise the rows to the cluster's shared storage so that downstream steps survive executor loss."""
    with settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialise(rows)


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Sorts by ``doc_id``, nulls last.

    The cast matches the exact type of a materialised key. Otherwise, joining the two would reshuffle a side that is
    already partitioned.
    """
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    return key.cast("struct<lacks_id: boolean, doc_id: bigint, digest: bigint>")


def nest_by_key(documents: DataFrame, key: Column) -> DataFrame:
    """Nest each document in a ``row`` struct next to its ``key`` to avoid name collisions with temporary columns."""
    return documents.select(key.alias("key"), F.struct("*").alias("row"))


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, Column | str]
) -> DataFrame:
    """Add an exclusive prefix sum, ordered by ``order_by``, for each output name and value expression in ``sums``.

    The rows are range-partitioned, and each task offsets its running sums by the totals of the preceding ranges. Only
    one row per range is shuffled to a single partition. Sampling the range boundaries takes an extra scan, so
    materialise expensive inputs first.
    """

    def sum_preceding(value: Column | str, window) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    partitioned = stored(
        rows.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    range_totals = partitioned.groupBy("_range").agg(
        *[F.sum(value).alias(name) for name, value in sums.items()]
    )
    offsets = F.struct(
        *[sum_preceding(name, Window.orderBy("_range")).alias(name) for name in sums]
    )
    with_offsets = partitioned.repartitionById(
        get_shuffle_partitions(rows), "_range"
    ).join(
        F.broadcast(range_totals.select("_range", offsets.alias("_start"))), "_range"
    )
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    prefix_sums = {
        name: F.col("_start")[name] + sum_preceding(value, range_window)
        for name, value in sums.items()
    }
    return with_offsets.withColumns(prefix_sums).drop("_range", "_start")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected component as ``group``, given edges (a, b) between 64-bit ids.

    Each iteration relabels a node with the minimum of itself and its neighbours, then drops self-loops. The node
    ordering changes every few iterations, so chains shrink geometrically. Adjacency lists are never collected.
    """
    edges = stored(_normalize_edges(edges))
    label_history = []
    for iteration in count():
        seed = iteration // _PASSES_PER_ORDER
        salt = Random(seed).getrandbits(63) if seed else 0
        endpoints = edges.selectExpr(
            "explode(array(a, b)) as node", f"least(a ^ {salt}L, b ^ {salt}L) as first"
        )
        labels = stored(
            endpoints.groupBy("node").agg(
                F.min("first").bitwiseXOR(salt).alias("group")
            )
        )
        label_history.append(labels)
        relabelled = edges.join(labels.toDF("a", "new_a"), "a").join(
            labels.toDF("b", "new_b"), "b"
        )
        edges = stored(
            _normalize_edges(
                relabelled.selectExpr("new_a as a", "new_b as b")
            ).distinct()
        )
        if edges.isEmpty():
            break

    components = label_history.pop()
    for labels in reversed(label_history):
        merged = labels.join(components.toDF("group", "merged"), "group", "left")
        components = stored(
            merged.select("node", F.coalesce("merged", "group").alias("group"))
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr("least(a, b) as a", "greatest(a, b) as b")
