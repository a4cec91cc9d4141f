"""Skew-aware joins based on key salting.

Placeholder user names, catch-all contacts and null keys make this data skewed. Adaptive query execution (AQE)
does not split a skewed join whose other side comes directly from an aggregation, and it cannot predict join
fan-out. Hot keys are therefore detected in a sample and salted over a two-dimensional grid: each left row is
assigned to one grid row and each right row to one grid column, so every pair is joined in exactly one cell.
Sampling only affects partitioning, never the result.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.operators.columns import union_all
from contactweave.operators.grouping import counts_per_key
from contactweave.scratch import is_broadcastable

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 8
# A key is hot if its estimated cost exceeds this fraction of the average partition's cost.
HOT_KEY_THRESHOLD = 0.5
# Grid cells are hash partitioned, so they must be much smaller than a partition to distribute evenly.
CELLS_PER_PARTITION = 8
MAX_HOT_KEYS_PER_PARTITION = 8

_UNHASHABLE_TYPES = ("map<", "variant")
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts for each side of a join, indexed by the ``key_hash`` of each hot key.

    ``left_rows`` is the estimated number of left rows with a hot key. ``multiplies`` indicates whether
    a hot key may cause many-to-many fan-out.
    """

    on: Sequence[str]
    key_hash: Column
    left: dict[int, int]
    right: dict[int, int]
    left_rows: float
    multiplies: bool

    def __bool__(self) -> bool:
        return bool(self.left or self.right)

    def left_pieces(self) -> Column:
        return self._pieces(self.left)

    def right_pieces(self) -> Column:
        return self._pieces(self.right)

    def _pieces(self, buckets_by_hash: dict[int, int]) -> Column:
        num_buckets = F.lit(1)
        for count in sorted(set(buckets_by_hash.values())):
            hashes = [key for key, value in buckets_by_hash.items() if value == count]
            num_buckets = F.when(self.key_hash.isin(hashes), count).otherwise(
                num_buckets
            )
        return num_buckets


def lookup(
    rows: DataFrame,
    values: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    rows_sample: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to the lookup table ``values``, which has few rows per key.

    ``how`` is inner, left, left_semi or left_anti. If ``rows`` is large, sampling requires an extra scan of
    its keys. If that is expensive, use ``materialise_for_reuse``, or pass as ``rows_sample`` the same
    transformation applied to a ``sample`` of its input.
    """
    on = _as_column_list(on)
    if is_broadcastable(rows):
        return rows.join(values, on, how)
    hot = find_hot_keys(
        on,
        _filter_joinable_rows(rows_sample or sample(rows), on, how),
        values.limit(0),
        may_multiply=False,
    )
    return _salted_join(
        _filter_joinable_rows(rows, on, how), _with_key(values, on), hot, how
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    *,
    keep_unmatched: bool = False,
    left_sample: DataFrame | None = None,
    right_sample: DataFrame | None = None,
) -> DataFrame:
    """Join two potentially skewed DataFrames, using a left outer join if ``keep_unmatched`` is set.

    If a side is expensive to compute, pass the same transformation applied to a ``sample`` of its input.
    """
    on = _as_column_list(on)
    how = "left" if keep_unmatched else "inner"
    left_sample = _filter_joinable_rows(left_sample or sample(left), on, how)
    right_sample = right_sample or sample(right)
    left = _filter_joinable_rows(left, on, how)
    right = _with_key(right, on)
    if is_broadcastable(left) and is_broadcastable(right):
        # Spark broadcasts one side. Small inputs can still fan out, so the other must not run as a single task.
        return repartition_if_small(left).join(
            right if keep_unmatched else repartition_if_small(right), on, how
        )
    return _salted_join(left, right, find_hot_keys(on, left_sample, right_sample), how)


def pair_up_by_any(
    left: DataFrame, left_keys: Column, right: DataFrame, right_keys: Column
) -> DataFrame:
    """Join on arrays of keys, returning each pair of rows once per shared key.

    Spark's size estimates ignore the rows added by exploding the keys, so neither side may be broadcast.
    """

    def explode_keys(rows: DataFrame, keys: Column) -> DataFrame:
        return rows.withColumn("_key", F.explode(keys))

    hot = find_hot_keys(
        ["_key"],
        explode_keys(sample(left), left_keys),
        explode_keys(sample(right), right_keys),
    )
    left = explode_keys(repartition_if_small(left), left_keys)
    right = explode_keys(repartition_if_small(right), right_keys)
    return _salted_join(left.hint("merge"), right, hot, "inner").drop("_key")


def repartition_with_salt(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, salting hot keys to distribute their rows across several partitions."""
    hot = not is_broadcastable(rows) and find_hot_keys(
        [key], sample(rows), may_multiply=False
    )
    if not hot:
        return rows.repartition(key)
    return (
        rows.withColumn("_row", _deterministic_salt(rows, hot.left_pieces()))
        .repartition(key, "_row")
        .drop("_row")
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive downstream work does not run in a single task."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if is_broadcastable(rows)
        else rows
    )


def sample(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection."""
    return rows.sample(fraction=SAMPLE_FRACTION, seed=1)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    on: Sequence[str],
    left_sample: DataFrame,
    right_sample: DataFrame | None = None,
    may_multiply: bool = True,
) -> HotKeys:
    """Detect hot keys by estimated cost (input rows plus output pairs) and choose a salt grid for each.

    Sampling often misses a key with a few dozen rows on one side, even though they fan out its many rows on
    the other. With ``may_multiply``, a frequent key is therefore assumed to have at least one sampled match.
    Only a limited number of keys can be hot at once, so the partition count bounds the rows collected.
    """
    sides = [left_sample, _with_key(right_sample or left_sample.limit(0), on)]
    # Equal numbers of different widths hash differently, so cast both sides to their common type first.
    key_schema = union_all(side.select(on) for side in sides).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in key_schema]
    )
    sampled_hashes = [side.select(key_hash) for side in sides]
    key_counts = counts_per_key(*sampled_hashes)
    num_partitions = get_shuffle_partitions(left_sample)
    is_frequent = F.greatest("lefts", "rights") >= MIN_SAMPLED_ROWS

    def estimate_cost(min_rows: int) -> Column:
        """Estimate a key's cost, ignoring pairs for rare keys: samples of identically ordered tables overcount them."""
        pairs = F.expr(
            f"double(greatest(lefts, {min_rows})) * greatest(rights, {min_rows}) / {SAMPLE_FRACTION}"
        )
        return (
            F.col("lefts") + F.col("rights") + F.when(is_frequent, pairs).otherwise(0)
        )

    avg_partition_cost = key_counts.agg(
        F.sum(estimate_cost(0)) / num_partitions
    ).scalar()
    hot_key_stats = (
        key_counts.filter(is_frequent)
        .withColumn(
            "share",
            F.least(
                F.try_divide(estimate_cost(int(may_multiply)), avg_partition_cost),
                F.lit(num_partitions),
            ),
        )
        .filter(F.col("share") > HOT_KEY_THRESHOLD)
        .orderBy(F.desc("share"))
        .limit(MAX_HOT_KEYS_PER_PARTITION * num_partitions)
        .collect()
    )
    _log.info("Found %d hot values of %s", len(hot_key_stats), ", ".join(on))
    grids = {
        row.key: _choose_salt_grid(
            CELLS_PER_PARTITION * row.share, row.lefts, row.rights
        )
        for row in hot_key_stats
    }
    return HotKeys(
        on,
        key_hash,
        left={key: height for key, (height, _) in grids.items() if height > 1},
        right={key: width for key, (_, width) in grids.items() if width > 1},
        left_rows=sum(row.lefts for row in hot_key_stats) / SAMPLE_FRACTION,
        multiplies=may_multiply and bool(hot_key_stats),
    )


def _choose_salt_grid(
    min_cells: float, left_count: int, right_count: int
) -> tuple[int, int]:
    """Return the power-of-two height and width that cover ``min_cells`` with the least row replication."""
    exponent = math.ceil(math.log2(min_cells))
    shapes = [(2**i, 2 ** (exponent - i)) for i in range(exponent + 1)]
    return min(shapes, key=lambda shape: left_count * shape[1] + right_count * shape[0])


def _salted_join(
    left: DataFrame, right: DataFrame, hot: HotKeys, how: str
) -> DataFrame:
    salt_columns = []
    if hot.left:
        left, right = _salt_and_replicate(left, right, hot.left_pieces(), "_row")
        salt_columns.append("_row")
    if hot.right:
        right, left = _salt_and_replicate(right, left, hot.right_pieces(), "_column")
        salt_columns.append("_column")
    join_keys = [*hot.on, *salt_columns]
    if hot.multiplies:
        # An explicit partition count stops AQE from coalescing partitions with small input but large output.
        left, right = (
            side.repartition(get_shuffle_partitions(side), *join_keys)
            for side in (left, right)
        )
    if how == "left" and hot.right:
        # A key sampled on the right always has a match, so drop its unmatched left replicas.
        joined = left.join(right.withColumn("_found", F.lit(True)), join_keys, how)
        return joined.filter(F.col("_found") | (hot.right_pieces() == 1)).drop(
            *salt_columns, "_found"
        )
    return left.join(right, join_keys, how).drop(*salt_columns)


def _salt_and_replicate(
    to_salt: DataFrame, to_replicate: DataFrame, num_buckets: Column, name: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of one side to a salt bucket, and replicate the other side across all buckets for its key."""
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return to_salt.withColumn(
        name, _deterministic_salt(to_salt, num_buckets)
    ), to_replicate.withColumn(name, all_salts)


def _deterministic_salt(rows: DataFrame, num_buckets: Column) -> Column:
    """Return a salt that is stable across task retries.

    The hash uses the row's content and partition id (to separate exact duplicates), but not its position.
    """
    hashable_columns = [
        rows[i]
        for i, (_, dtype) in enumerate(rows.dtypes)
        if not any(t in dtype for t in _UNHASHABLE_TYPES)
    ]
    return F.when(
        num_buckets > 1,
        F.pmod(F.hash(*hashable_columns, F.spark_partition_id()), num_buckets),
    ).otherwise(0)


def _filter_joinable_rows(left: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Drop left rows with null keys for inner and semi joins. Other joins keep them, so null may be a hot key."""
    return _with_key(left, on) if how in ("inner", "left_semi") else left


def _with_key(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    for name in on:
        rows = rows.filter(F.isnotnull(name))
    return rows


def _as_column_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
