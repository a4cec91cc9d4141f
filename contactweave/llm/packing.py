"""Hierarchical best-fit bin packing of documents into training sequences, with bounded group sizes.

One task packs each group of pieces using best-fit decreasing. Nearly full bins are final. Underfull bins become the
items of the next round, which merges several groups. This repeats until a single group remains.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactweave.llm.encoding import ID_TYPE, Encoder
from contactweave.llm.steps import stored
from contactweave.operators.skew import get_shuffle_partitions

ITEMS_PER_GROUP = 20_000
FAN_IN = 16
NEARLY_FULL_RATIO = 0.99


def encode_and_split_documents(
    documents_df: DataFrame, encoder: Encoder, capacity: int, eos_id: int
) -> DataFrame:
    """Encode each document, append ``eos_id``, and split those longer than ``capacity`` into pieces of that size.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Null or empty text yields one piece containing
    only ``eos_id``, and long text is never truncated. Each row is a separate document, even if its id is null or
    duplicated. Other columns are dropped, and empty input returns no rows.
    """
    bytes_per_token = ID_TYPE.itemsize
    encoded_df = documents_df.select(
        "doc_id", encoder.ids("text", eos_id).alias("all_ids")
    )
    starts_expr = f"posexplode(sequence(0L, length(all_ids) div {bytes_per_token} - 1, {capacity})) as (piece, start)"
    return encoded_df.selectExpr("*", starts_expr).selectExpr(
        "doc_id",
        "piece",
        "start",
        f"least({capacity}, length(all_ids) div {bytes_per_token} - start) as length",
        f"substring(all_ids, start * {bytes_per_token} + 1, {capacity * bytes_per_token}) as ids",
    )


def pack(
    pieces_df: DataFrame,
    capacity: int,
    items_per_group: int = ITEMS_PER_GROUP,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that sequences have no gaps and fit within ``capacity``.

    Packing uses only ``length``, which must be from 1 to ``capacity``. Other columns are preserved, except that any
    existing ``sequence_id`` or ``offset`` is replaced. Duplicate rows are placed separately, and ties are broken by
    input order. In every round, a task holds about ``items_per_group`` lengths at a time. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("At least two groups must meet in each round.")
    indexed_df = stored(
        pieces_df.select(
            F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")
        )
    )
    num_groups = max(1, math.ceil(indexed_df.count() / items_per_group))
    items_df = indexed_df.select(
        "item",
        "row.length",
        F.pmod(F.xxhash64("item"), num_groups).cast("int").alias("group"),
    )

    round_dfs = []
    while True:
        packed_df = stored(
            _pack_groups(
                items_df, num_groups, capacity, max(1, items_per_group // fan_in)
            )
        )
        round_dfs.append(packed_df.select("item", "bin", "offset"))
        if num_groups == 1:
            break
        items_df = packed_df.filter("residual > 0").selectExpr(
            "item", "residual as length", f"int(group / {fan_in}) as group"
        )
        num_groups = math.ceil(num_groups / fan_in)

    assignments_df = round_dfs.pop()
    for round_df in reversed(round_dfs):
        joined_df = round_df.join(
            assignments_df.toDF("bin", "outer_bin", "shift"), "bin", "left"
        )
        assignments_df = joined_df.selectExpr(
            "item", "nvl(outer_bin, bin) as bin", "offset + nvl(shift, 0) as offset"
        )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed_df.join(assignments_df.hint("shuffle_hash"), "item")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id as doc_ids",
            "parts.length as lengths",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) as ids",
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r free slots.
    bin_ids, offsets = [], []
    for item_idx, length in enumerate(lengths):
        if not length or not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} cannot be placed in sequences of {capacity}."
            )
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id, free_space = item_idx, capacity
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def _pack_groups(
    items_df: DataFrame, num_groups: int, capacity: int, max_residuals: int
) -> DataFrame:
    """Run one packing round. For a bin carried to the next round, its first item's ``residual`` is the bin's size.

    Best fit leaves at most one bin per group half empty, so only the emptiest bins are likely to merge. Carrying over
    at most ``max_residuals`` of them keeps later groups bounded; the rest become final sequences.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        bin_ids, offsets = best_fit(group["length"].to_pylist(), capacity)
        bin_sizes = np.bincount(
            bin_ids, group["length"].to_numpy(), len(bin_ids)
        ).astype(np.int64)
        underfull_bins = np.flatnonzero(
            (bin_sizes > 0) & (bin_sizes < NEARLY_FULL_RATIO * capacity)
        )
        emptiest_bins = underfull_bins[
            np.argsort(bin_sizes[underfull_bins], kind="stable")[:max_residuals]
        ]
        residual = np.zeros_like(bin_sizes)
        residual[emptiest_bins] = bin_sizes[emptiest_bins]
        assignments = {
            "item": group["item"],
            "bin": group["item"].take(bin_ids),
            "offset": offsets,
        }
        return pa.table(assignments | {"residual": residual, "group": group["group"]})

    partitioned_df = items_df.repartitionById(
        min(num_groups, get_shuffle_partitions(items_df)), "group"
    )
    return partitioned_df.groupBy("group").applyInArrow(
        pack_group, "item long, bin long, offset long, residual long, group int"
    )
