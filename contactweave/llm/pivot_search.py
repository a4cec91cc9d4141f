"""Exact maximum inner product search over an index keyed by nearest pivot and distance to that pivot.

Sorting by this key groups vectors into annuli around each pivot. A query at distance d from the pivot is at least
|d - r| away from a vector at radius r, which bounds their inner product, (|q|^2 + |x|^2 - |q - x|^2) / 2. A query
scans annuli in descending order of upper bound, and stops once the bound falls below its k-th best score.

The vectors are range-partitioned into shards. A query first searches its home shard, which covers its own key, and
then only the shards whose bounds reach the k-th best score found there. How much is pruned depends on how clustered
the vectors are.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from contactweave.llm.steps import stored

PIVOTS = 64
SAMPLE_PER_PIVOT = 32
SHARD_COMPONENTS = 2**23
MAX_SHARDS = 2**18
ANNULUS_VECTORS = 256

_KMEANS_ITERATIONS = 4
# Maximum number of cells of a query-by-annulus or query-by-shard matrix held in memory at once.
_MAX_BOUND_MATRIX_CELLS = 2**20
# Relative tolerance added to bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column | str, scale: float) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


class Annuli(NamedTuple):
    """Per-annulus statistics: the pivot, the minimum and maximum distance to it, and the maximum vector norm."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    def gaps(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each query to each annulus."""
        distances = pivot_distances[:, self.pivot]
        return np.maximum(0, np.maximum(distances - self.outer, self.inner - distances))

    def score_bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any vector in each annulus."""
        query_norms = _norms(queries)[:, None]
        min_distances = self.gaps(_distances(queries, pivots))
        bounds = np.minimum(
            (query_norms**2 + self.norm**2 - min_distances**2) / 2,
            query_norms * self.norm,
        )
        return np.maximum(
            bounds + _TOLERANCE * (query_norms + self.norm + self.outer + 1) ** 2,
            _INT64_INFO.min,
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index over (``vec_id``, ``vector``) rows of integer vectors, stored in the cluster's shared directory.

    Rows with a null id, vector or component are excluded from both the index and the queries. Shorter vectors are
    zero-padded. Scores are exact and clamped to the int64 range. Other columns are ignored.
    """

    pivots: np.ndarray
    rows: DataFrame
    shards: int
    # One row per (shard, pivot) pair. Both are contiguous key ranges, so there are fewer than shards + pivots rows.
    directory: pa.Table

    @classmethod
    def build(
        cls, vectors_df: DataFrame, pivots: int = PIVOTS, shards: int | None = None
    ) -> "PivotIndex":
        """Index all valid rows. Pivots are fitted on ``SAMPLE_PER_PIVOT`` rows each; sampling affects only speed."""
        vectors_df = stored(_select_valid_vectors(vectors_df))
        sample_df = vectors_df.orderBy(F.xxhash64("vec_id", "vector")).limit(
            pivots * SAMPLE_PER_PIVOT
        )
        centroids = _fit_pivots(_to_matrix(sample_df.toArrow()["vector"]), pivots)

        @F.arrow_udf("pivot long, distance double, norm double")
        def compute_index_key(batch: pa.Array) -> pa.Array:
            matrix = _to_matrix(batch)
            distances = _distances(matrix, centroids)
            fields = [distances.argmin(axis=1), distances.min(axis=1), _norms(matrix)]
            return pa.StructArray.from_arrays(fields, ["pivot", "distance", "norm"])

        if not shards:
            num_components = vectors_df.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
            parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
            shards = min(
                max(parallelism, math.ceil(num_components / SHARD_COMPONENTS)),
                MAX_SHARDS,
            )
        keyed_df = vectors_df.withColumn("key", compute_index_key("vector")).select(
            "vec_id", "vector", "key.*"
        )
        partitioned_df = keyed_df.repartitionByRange(
            shards, "pivot", "distance", "vec_id"
        )
        index_df = stored(partitioned_df.withColumn("shard", F.spark_partition_id()))
        bound_aggs = [
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("norm").alias("norm"),
        ]
        directory = index_df.groupBy("shard", "pivot").agg(*bound_aggs).toArrow()
        directory = directory.sort_by([("shard", "ascending"), ("pivot", "ascending")])
        return cls(
            centroids,
            index_df,
            1 + (pc.max(directory["shard"]).as_py() or 0),
            directory,
        )

    def search(
        self, queries_df: DataFrame, k: int, skip_own_id: bool = True
    ) -> DataFrame:
        """Return up to ``k`` top inner products per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties go to the smaller ``vec_id``. Rows are deduplicated by id and vector. Different vectors with the same id
        are separate candidates, but share one ranking as queries. An empty index or query set returns no rows.
        """
        if k < 1:
            raise ValueError("At least one neighbour must be asked for.")
        queries_df = stored(_select_valid_vectors(queries_df))
        unbounded_df = queries_df.withColumn("bar", F.lit(_INT64_INFO.min))
        home_scores_df = stored(
            self._search_shards(self._route(unbounded_df, to_home=True), k, skip_own_id)
        )
        thresholds_df = (
            _rank_top_k(home_scores_df, k)
            .filter(F.col("rank") == k)
            .selectExpr("query_id as vec_id", "score as bar")
        )
        bounded_df = queries_df.join(thresholds_df, "vec_id", "left").withColumn(
            "bar", F.coalesce("bar", F.lit(_INT64_INFO.min))
        )
        other_scores_df = self._search_shards(
            self._route(bounded_df, to_home=False), k, skip_own_id
        )
        return _rank_top_k(home_scores_df.union(other_scores_df), k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _route(self, queries_df: DataFrame, to_home: bool) -> DataFrame:
        """Route each query to its home ``shard``, or to all other shards that may meet its score threshold, ``bar``."""
        columns = {
            name: self.directory[name].to_numpy()
            for name in self.directory.column_names
        }
        pivots = self.pivots
        shard_by_annulus = columns.pop("shard")
        annuli = Annuli(**columns)

        def route_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_query_blocks(
                batches if len(shard_by_annulus) else [], len(shard_by_annulus)
            ):
                matrix = _to_matrix(block["vector"])
                pivot_distances = _distances(matrix, pivots)
                home_shards = shard_by_annulus[
                    (
                        pivot_distances[:, annuli.pivot] + annuli.gaps(pivot_distances)
                    ).argmin(axis=1)
                ]
                query_idx = np.arange(len(block))
                shard_ids = home_shards
                if not to_home:
                    meets_threshold = (
                        annuli.score_bounds(matrix, pivots)
                        >= block["bar"].to_numpy()[:, None]
                    )
                    query_idx, annulus_idx = np.nonzero(
                        meets_threshold & (shard_by_annulus != home_shards[:, None])
                    )
                    query_idx, shard_ids = np.divmod(
                        np.unique(query_idx << 32 | shard_by_annulus[annulus_idx]),
                        1 << 32,
                    )
                yield block.take(query_idx).append_column(
                    "shard", pa.array(shard_ids, pa.int32())
                )

        output_schema = "vec_id long, vector array<long>, bar long, shard int"
        return queries_df.select("vec_id", "vector", "bar").mapInArrow(
            route_batches, output_schema
        )

    def _search_shards(
        self, routed_df: DataFrame, k: int, skip_own_id: bool
    ) -> DataFrame:
        """Search one shard per task: load its index rows, which sort first, then stream the queries in blocks."""
        pivots = self.pivots

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index_batches, shard = [], None
            for batch in batches:
                num_index_rows = batch["bar"].null_count
                if num_index_rows:
                    index_batches.append(batch.slice(0, num_index_rows))
                if num_index_rows < len(batch):
                    shard = shard or _Shard(
                        pa.Table.from_batches(index_batches), pivots
                    )
                    index_batches = []
                    for block in _iter_query_blocks(
                        [batch.slice(num_index_rows)],
                        len(shard.annuli.pivot) + ANNULUS_VECTORS + k,
                    ):
                        yield shard.search(block, k, skip_own_id)

        combined_df = self.rows.unionByName(
            routed_df, allowMissingColumns=True
        ).repartitionById(self.shards, "shard")
        sorted_df = combined_df.sortWithinPartitions(
            F.asc_nulls_last("pivot"), "distance", "vec_id"
        )
        return sorted_df.mapInArrow(
            search_partition, "query_id long, vec_id long, score long"
        )


class _Shard:
    """One shard's vectors, sorted by index key and split into annuli."""

    def __init__(self, rows: pa.Table, pivots: np.ndarray):
        self._pivots = pivots
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"])
        pivot, distance, norm = (
            rows[name].to_numpy() for name in ("pivot", "distance", "norm")
        )
        self._starts = np.flatnonzero(
            (np.arange(len(pivot)) - np.searchsorted(pivot, pivot)) % ANNULUS_VECTORS
            == 0
        )
        self._ends = np.append(self._starts[1:], len(pivot))
        max_norm = np.maximum.reduceat(norm, self._starts)
        self.annuli = Annuli(
            pivot[self._starts],
            distance[self._starts],
            distance[self._ends - 1],
            max_norm,
        )

    def search(
        self, queries: pa.RecordBatch, k: int, skip_own_id: bool
    ) -> pa.RecordBatch:
        """Scan each query's annuli in rounds of doubling size, so queries can share a matrix multiplication."""
        query_ids = queries["vec_id"].to_numpy()
        matrix = _to_matrix(queries["vector"])
        thresholds = queries["bar"].to_numpy()
        bounds = self.annuli.score_bounds(matrix, self._pivots)
        annulus_ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        top_k = _TopK(len(queries), k)
        start_rank, end_rank = 0, 1
        while (
            scan_mask := (annulus_ranks >= start_rank)
            & (annulus_ranks < end_rank)
            & (bounds >= top_k.bars(thresholds)[:, None])
        ).any():
            for annulus in np.flatnonzero(scan_mask.any(axis=0)):
                active_idx = np.flatnonzero(scan_mask[:, annulus])
                vector_slice = slice(self._starts[annulus], self._ends[annulus])
                scores = _inner_products(
                    matrix[active_idx], self._vectors[vector_slice]
                )
                is_candidate = scores >= top_k.bars(thresholds)[active_idx, None]
                if skip_own_id:
                    is_candidate &= (
                        query_ids[active_idx, None] != self._ids[vector_slice]
                    )
                top_k.offer(active_idx, self._ids[vector_slice], scores, is_candidate)
            start_rank, end_rank = end_rank, 2 * end_rank
        query_idx, rank_idx = np.nonzero(top_k.is_filled)
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx],
                "vec_id": top_k.ids[query_idx, rank_idx],
                "score": top_k.scores[query_idx, rank_idx],
            }
        )


class _TopK:
    """The running top-k candidates for each query, in descending score order."""

    def __init__(self, num_queries: int, k: int):
        self.ids = np.zeros((num_queries, k), np.int64)
        self.scores = np.full((num_queries, k), _INT64_INFO.min)
        self.is_filled = np.zeros((num_queries, k), bool)

    def bars(self, initial_thresholds: np.ndarray) -> np.ndarray:
        return np.maximum(
            initial_thresholds,
            np.where(self.is_filled[:, -1], self.scores[:, -1], _INT64_INFO.min),
        )

    def offer(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_candidate: np.ndarray,
    ) -> None:
        has_candidates = is_candidate.any(axis=1)
        query_idx = query_idx[has_candidates]
        scores = scores[has_candidates]
        is_candidate = is_candidate[has_candidates]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        is_candidate = np.hstack([self.is_filled[query_idx], is_candidate])
        order = np.lexsort((ids, ~scores, ~is_candidate))[:, : self.ids.shape[1]]
        for target, merged in (
            (self.ids, ids),
            (self.scores, scores),
            (self.is_filled, is_candidate),
        ):
            target[query_idx] = np.take_along_axis(merged, order, axis=1)


def _select_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    if not isinstance(vectors_df.schema["vector"].dataType.elementType, IntegralType):
        raise TypeError("The vectors must hold integers; quantise them first.")
    cast_df = vectors_df.selectExpr(
        "bigint(vec_id) as vec_id", "cast(vector as array<long>) as vector"
    )
    return cast_df.filter(
        "vec_id is not null and forall(vector, x -> x is not null)"
    ).distinct()


def _rank_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    """Rank and keep the top k scores per query. Spark applies the limit within each partition before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _iter_query_blocks(
    batches: Iterable[pa.RecordBatch], cells_per_query: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_size = max(1, _MAX_BOUND_MATRIX_CELLS // cells_per_query)
        yield from (
            batch.slice(start, block_size) for start in range(0, len(batch), block_size)
        )


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations, seeded with the first rows of the sample."""
    if not sample.size:
        return np.zeros((1, 0))
    pivots = np.unique(sample[:num_pivots], axis=0).astype(float)
    for _ in range(_KMEANS_ITERATIONS):
        nearest_pivot = _distances(sample, pivots).argmin(axis=1)
        pivots = np.stack(
            [
                sample[nearest_pivot == pivot].mean(axis=0)
                for pivot in np.unique(nearest_pivot)
            ]
        )
    return pivots


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _matmul_as_dtype(left: np.ndarray, right: np.ndarray, kind: type) -> np.ndarray:
    shared_dims = min(left.shape[1], right.shape[1])
    return left[:, :shared_dims].astype(kind) @ right[:, :shared_dims].astype(kind).T


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        _norms(vectors)[:, None] ** 2
        + _norms(pivots) ** 2
        - 2 * _matmul_as_dtype(vectors, pivots, float)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamped to the int64 range.

    Doubles are fast, and exact as long as no partial sum can exceed 2**53. Otherwise, fall back to Python integers.
    """
    if _norms(queries).max() * _norms(vectors).max() < 2**52:
        return _matmul_as_dtype(queries, vectors, float).astype(np.int64)
    return (
        _matmul_as_dtype(queries, vectors, object)
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype(np.int64)
    )
