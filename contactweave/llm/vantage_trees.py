"""Exact Hamming radius search over 64-bit fingerprints using vantage-point trees.

Each node splits fingerprints at their median Hamming distance to a vantage point. By the triangle inequality, a
query can have a match on the other side only if it is within the search radius of that threshold. The top levels of
a tree partition the fingerprints into shards, and splitting continues inside the task that searches each shard.

Distances between random fingerprints concentrate around their mean, so at radius 4 two thirds of all queries would
visit both sides of each split. However, if a matching pair is divided into enough bit slices, one slice differs in at
most one bit. We therefore build one tree per slice, which measures distance on that slice with the smaller radius
and falls back to all 64 bits where the slice is not selective enough.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINTS_PER_SHARD = 1_000_000
MAX_SHARDS = 2**15
SAMPLE_PER_SHARD = 32

_LEAF_PAIRS = 2**16
_VANTAGE_TRIALS = 2
_SPLIT_SAMPLE_SIZE = 256
_ROUTING_BATCH_ROWS = 100_000


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with an inclusive search ``radius``."""

    mask: np.uint64
    radius: int


class Split(NamedTuple):
    """A binary split whose inner side contains the fingerprints within distance ``border`` of the vantage point."""

    metric: HammingMetric
    vantage: np.uint64
    border: int

    def is_inner(self, points: np.ndarray) -> np.ndarray:
        return self._distances(points) <= self.border

    def sides_in_reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = self._distances(queries)
        return (
            distances <= self.border + self.metric.radius,
            distances + self.metric.radius > self.border,
        )

    def _distances(self, fingerprints: np.ndarray) -> np.ndarray:
        return np.bitwise_count((fingerprints ^ self.vantage) & self.metric.mask)


class Branch(NamedTuple):
    """An internal node of a routing tree. Leaves are shard ids."""

    split: Split
    inner: "Branch | int"
    outer: "Branch | int"


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shards: int | None = None
) -> DataFrame:
    """Return edges (a, b) with the same connectivity as all pairs of distinct fingerprints within ``max_distance``.

    Each task reduces its matching pairs to one edge per fingerprint. The routing trees are built from about
    ``SAMPLE_PER_SHARD`` fingerprints per shard. Neither the sample nor the shard count affects connectivity.
    """
    fingerprints = fingerprints.select("fingerprint")
    sc = fingerprints.sparkSession.sparkContext
    row_count = fingerprints.count()
    shards = min(
        shards
        or max(sc.defaultParallelism, math.ceil(row_count / FINGERPRINTS_PER_SHARD)),
        MAX_SHARDS,
    )
    sample_modulus = max(2, math.ceil(row_count / (shards * SAMPLE_PER_SHARD)))
    sample = np.sort(
        _to_uint64(
            fingerprints.filter(
                F.xxhash64("fingerprint") % sample_modulus == 0
            ).toArrow()["fingerprint"]
        )
    )

    tree_metrics = build_tree_metrics(max_distance)
    shard_ids = count()
    broadcast_trees = sc.broadcast(
        cloudpickle.dumps(
            [_build_tree(sample, metrics, shard_ids) for metrics in tree_metrics]
        )
    )

    def route_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = cloudpickle.loads(broadcast_trees.value)
        for values in _coalesce_batches(batches):
            for tree_id, root in enumerate(trees):
                shard, routed_values, is_home = map(
                    np.concatenate,
                    zip(*_route_to_shards(root, values, np.ones(len(values), bool))),
                )
                columns = {
                    "shard": shard,
                    "fingerprint": routed_values.view(np.int64),
                    "is_home": is_home,
                }
                yield pa.record_batch(
                    columns | {"tree": np.full(len(shard), tree_id, np.int8)}
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        values = _to_uint64(shard["fingerprint"])
        is_home = shard["is_home"].to_numpy()
        roots = values[
            find_component_roots(
                values,
                np.flatnonzero(is_home),
                tree_metrics[shard["tree"][0].as_py()],
                max_distance,
            )
        ]
        return pa.table(
            {
                "a": values[roots != values].view(np.int64),
                "b": roots[roots != values].view(np.int64),
            }
        )

    routed = fingerprints.mapInArrow(
        route_fingerprints, "shard int, fingerprint long, is_home boolean, tree byte"
    )
    return (
        routed.repartitionById(next(shard_ids), "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_edges, "a long, b long")
    )


def build_tree_metrics(max_distance: int) -> list[tuple[HammingMetric, HammingMetric]]:
    """Return each tree's slice and 64-bit metrics. A pair outside every slice's radius exceeds ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    radius_one_count, radius_zero_count = divmod(max_distance + 1, 2)
    radii = [1] * radius_one_count + [0] * radius_zero_count
    bit_offsets = [
        64 * cumulative // (max_distance + 1)
        for cumulative in accumulate((radius + 1 for radius in radii), initial=0)
    ]
    full_metric = HammingMetric(np.uint64(2**64 - 1), max_distance)
    masks = [
        np.uint64(2**end - 2**start) for start, end in zip(bit_offsets, bit_offsets[1:])
    ]
    return [
        (HammingMetric(mask, radius), full_metric) for mask, radius in zip(masks, radii)
    ]


def find_component_roots(
    values: np.ndarray,
    home_indices: np.ndarray,
    metrics: tuple[HammingMetric, ...],
    max_distance: int,
) -> np.ndarray:
    """Query every value against a tree over ``values[home_indices]`` and return the minimum index in its component."""
    roots = np.arange(len(values))
    edge_batches, buffered_count = [], 0
    stack = [(home_indices, roots.copy())]
    while stack:
        points, queries = stack.pop()
        # Skip queries already in the same component. In a dense cluster, most comparisons would be redundant.
        if len(points) and np.all(roots[points] == roots[points[0]]):
            queries = queries[roots[queries] != roots[points[0]]]
        if len(points) * len(queries) > _LEAF_PAIRS and (
            split := _find_best_split(values[points], metrics)
        ):
            is_inner = split.is_inner(values[points])
            to_inner, to_outer = split.sides_in_reach(values[queries])
            stack += [
                (points[is_inner], queries[to_inner]),
                (points[~is_inner], queries[to_outer]),
            ]
            continue
        matches = np.flatnonzero(
            np.bitwise_count(values[points, None] ^ values[queries]) <= max_distance
        )
        if len(matches):
            edge_batches.append(
                np.stack(
                    [points[matches // len(queries)], queries[matches % len(queries)]]
                )
            )
            buffered_count += len(matches)
        if buffered_count > len(values):
            roots = _merge_components(roots, edge_batches)
            edge_batches = []
            buffered_count = 0
    return _merge_components(roots, edge_batches)


def _merge_components(roots: np.ndarray, edge_batches: list[np.ndarray]) -> np.ndarray:
    edges = np.concatenate([np.empty((2, 0), np.int64), *edge_batches], axis=1)
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _find_best_split(
    points: np.ndarray, metrics: tuple[HammingMetric, ...]
) -> Split | None:
    """Choose among a few candidate median splits, favouring balanced sides and few pairs across the boundary."""
    points = points[:: max(1, len(points) // _SPLIT_SAMPLE_SIZE)]
    best_split, min_cost = None, math.inf
    for metric in metrics:
        for vantage in points[:: math.ceil(len(points) / _VANTAGE_TRIALS)]:
            counts = np.bincount(
                np.bitwise_count((points ^ vantage) & metric.mask)
            ).tolist()
            cumulative = list(accumulate(counts))[:-1]
            if not cumulative:
                continue
            threshold = min(
                range(len(cumulative)),
                key=lambda distance: abs(2 * cumulative[distance] - len(points)),
            )
            inner_margin_count = sum(
                counts[max(0, threshold + 1 - metric.radius) : threshold + 1]
            )
            outer_margin_count = sum(
                counts[threshold + 1 : threshold + 1 + metric.radius]
            )
            cost = (
                cumulative[threshold] ** 2
                + (len(points) - cumulative[threshold]) ** 2
                + inner_margin_count * outer_margin_count
            )
            if cost < min_cost:
                best_split = Split(metric, vantage, threshold)
                min_cost = cost
    return best_split


def _build_tree(
    sample: np.ndarray, metrics: tuple[HammingMetric, ...], shard_ids: Iterator[int]
) -> Branch | int:
    if len(sample) <= 1.5 * SAMPLE_PER_SHARD or not (
        split := _find_best_split(sample, metrics)
    ):
        return next(shard_ids)
    is_inner = split.is_inner(sample)
    return Branch(
        split,
        _build_tree(sample[is_inner], metrics, shard_ids),
        _build_tree(sample[~is_inner], metrics, shard_ids),
    )


def _route_to_shards(
    node: Branch | int, values: np.ndarray, is_home: np.ndarray
) -> Iterator[tuple]:
    """Route values to their home shards and any they must probe. Only the inner side searches for cross-split pairs."""
    if isinstance(node, int):
        yield np.full(len(values), node, np.int32), values, is_home
    elif len(values):
        is_inner = node.split.is_inner(values)
        to_inner, to_outer = node.split.sides_in_reach(values)
        to_inner &= is_inner | ~is_home
        yield from _route_to_shards(node.inner, values[to_inner], is_home[to_inner])
        yield from _route_to_shards(
            node.outer, values[to_outer], (is_home & ~is_inner)[to_outer]
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(_to_uint64(batch["fingerprint"]))
        if sum(map(len, buffer)) >= _ROUTING_BATCH_ROWS:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
