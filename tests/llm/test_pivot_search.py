import math

import numpy as np
import pyarrow as pa
import pytest

from contactweave.llm import pivot_search
from contactweave.llm.pivot_search import PivotIndex, quantise
from tests.llm.corpus import frame


def make_vectors_df(spark, rows):
    rows = [(*row, "own", "own") for row in rows]
    return frame(
        spark,
        rows,
        vec_id=pa.int64(),
        vector=pa.list_(pa.int64()),
        shard=pa.string(),
        bar=pa.string(),
    )


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def get_top_k(query_id: int, query: list[int]) -> list[tuple]:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]

    return sorted(neighbour for query in queries for neighbour in get_top_k(*query))


def make_clustered_vectors(count: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    points = 1000 * np.eye(8)[rng.integers(8, size=count)] + rng.normal(
        0, 20, (count, 8)
    )
    return list(enumerate(points.astype(int).tolist()))


CASES = {
    "clustered": make_clustered_vectors(800),
    "all norms": list(
        enumerate(
            (np.random.default_rng(2).normal(size=(400, 3)) ** 3 * 50)
            .astype(int)
            .tolist()
        )
    ),
    "ties": [(vec_id, [vec_id % 3 - 1, 0]) for vec_id in range(300)],
    "ragged and huge": [
        (0, [2**30 + 1, -(2**30)]),
        (1, []),
        (2, [2**30 + 3]),
        (10, [1, 1, 9]),
        (20, [-5, 7]),
    ],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_search_matches_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(pivot_search, "ANNULUS_VECTORS", 8)
    queries = [row for row in rows if row[0] % 10 == 0]
    result_df = PivotIndex.build(
        make_vectors_df(spark, rows), pivots=16, shards=5
    ).search(make_vectors_df(spark, queries), 5)
    assert sorted(result_df.collect()) == brute_force_top_k(rows, queries, 5)


def test_score_bounds_prune_distant_clusters(spark):
    index = PivotIndex.build(
        make_vectors_df(spark, make_clustered_vectors(800)), pivots=32, shards=8
    )
    annuli = pivot_search.Annuli(
        *[index.directory[name].to_numpy() for name in pivot_search.Annuli._fields]
    )
    bounds = annuli.score_bounds(1000 * np.eye(8, dtype=int), index.pivots)
    assert (bounds >= 900_000).mean() < 0.2


def test_search_ignores_nulls_and_deduplicates_rows(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [1]), (1, [1]), (2, [3]), (None, [9]), (3, None), (4, [9, None])]
    )
    index = PivotIndex.build(vectors_df)
    assert sorted(index.search(vectors_df, 5).collect()) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert sorted(index.search(vectors_df, 1, skip_own_id=False).collect()) == [
        (1, 1, 2, 3),
        (2, 1, 2, 9),
    ]
    assert index.search(vectors_df.limit(0), 5).collect() == []


def test_empty_index_returns_no_results(spark):
    assert (
        PivotIndex.build(make_vectors_df(spark, []))
        .search(make_vectors_df(spark, [(1, [1])]), 5)
        .collect()
        == []
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    quantised_df = frame(
        spark, zip(embeddings), embedding=pa.list_(pa.float32())
    ).select(quantise("embedding", 256))
    assert [row[0] for row in quantised_df.collect()] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
        None,
    ]
