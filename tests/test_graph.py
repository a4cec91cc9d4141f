import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from contactweave.operators import graph, kernels
from contactweave.operators.graph import connected_components, nearest_sources
from contactweave.scratch import materialise
from tests.helpers import assert_rows


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def components_by_label_propagation(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return list(labels.items())


def nearest_sources_by_bfs(edges, sources):
    members_by_hub = defaultdict(set)
    for member, hub in edges:
        members_by_hub[hub].add(member)
    frontier, visited, results, hops = (
        {source: source for source in sources},
        set(sources),
        [],
        0,
    )
    while frontier:
        candidates_by_member, hops = defaultdict(list), hops + 1
        for member, hub in edges:
            for neighbour in (
                members_by_hub[hub] - visited if member in frontier else ()
            ):
                candidates_by_member[neighbour].append(frontier[member])
        frontier = {
            member: min(candidates)
            for member, candidates in candidates_by_member.items()
        }
        visited |= frontier.keys()
        results += [(member, source, hops) for member, source in frontier.items()]
    return results


def test_connected_components_span_partitions(spark, many_partitions, as_if_large):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(10_000, 11_000), 1000)
    edges = [
        *[(n, n + 1) for n in range(1000)],
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(5000, n) for n in range(4000, 5500)],
        *[(rng.randrange(-900, -1), rng.randrange(-900, -1)) for _ in range(700)],
        *[(2**63 - 1, -(2**63))] * 2,
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        components_by_label_propagation(edges),
    )


@pytest.mark.parametrize("block_links", [3, 10_000])
def test_nearest_sources_match_bfs(spark, block_links):
    rng = random.Random(2)
    edges = {(rng.randrange(300), rng.randrange(250)) for _ in range(430)}
    edges |= {(member, -1) for member in range(280, 400)}
    sources = rng.sample(range(280), 30)
    result_df = nearest_sources(
        spark.createDataFrame(list(edges), "member long, hub long"),
        spark.createDataFrame([(source,) for source in sources], "member long"),
        block_links,
    )
    assert_rows(result_df, nearest_sources_by_bfs(edges, sources))


def test_long_chain_is_fully_traversed(spark):
    edges = [(member, hub) for member in range(2001) for hub in (member, member + 1)]
    result_df = nearest_sources(
        spark.createDataFrame(edges, "member long, hub long"),
        spark.createDataFrame([(0,), (2000,)], "member long"),
    )
    assert_rows(
        result_df,
        [(n, 0, n) if n <= 1000 else (n, 2000, 2000 - n) for n in range(1, 2000)],
    )


def test_subgraph_is_never_split_across_blocks(monkeypatch):
    monkeypatch.setattr(kernels, "BLOCK_ROWS", 4)
    rows = []
    for part in range(1, 6):
        rows += [
            {
                "part": part,
                "member": 10 * part + n // 2,
                "hub": 10 * part + (n + 1) // 2,
            }
            for n in range(2 * part)
        ]
        rows.append(
            {"part": part, "is_hub": True, "id": 10 * part, "steps": 1, "source": -part}
        )
    batches = pa.Table.from_struct_array(pa.array(rows)).to_batches(3)
    result_table = pa.Table.from_batches(kernels.search_parts(batches)).filter(
        ~pc.field("is_hub")
    )
    assert_rows(
        result_table,
        [
            (False, 10 * part + n, 2 * n + 2, -part)
            for part in range(1, 6)
            for n in range(part)
        ],
    )


def test_chain_exceeding_block_size_does_not_need_one_iteration_per_edge(
    spark, monkeypatch
):
    materialised_dfs = []
    monkeypatch.setattr(
        graph, "materialise", lambda df: materialised_dfs.append(df) or materialise(df)
    )
    edges_df = materialise(
        spark.range(6000).selectExpr(
            "id as member", "explode(array(id, id + 1)) as hub"
        )
    )
    result_df = nearest_sources(
        edges_df, spark.range(1).toDF("member"), block_links=8000
    )
    assert_rows(result_df, [(n, 0, n) for n in range(1, 6000)])
    assert 10 < len(materialised_dfs) < 60
