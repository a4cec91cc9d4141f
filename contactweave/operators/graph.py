"""Graph algorithms that traverse long paths within a task instead of running one iteration per edge.

Each iteration is materialised to shared storage, which truncates lineage and limits the work lost with an
executor to one iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.operators import kernels
from contactweave.operators.columns import union_all
from contactweave.operators.skew import lookup, repartition_with_salt
from contactweave.scratch import materialise, materialise_for_reuse

# Maximum number of edges in a subgraph searched by a single task.
MAX_EDGES_PER_BLOCK = 500_000

# Long paths are cut this many times per block on average, so few subgraphs exceed the block size.
_CUTS_PER_BLOCK = 8
_CUT_GROWTH = 16
_NODE_COLUMNS = ["is_hub", "id"]


def star_edges(memberships: DataFrame) -> DataFrame:
    """Build edges (a, b) from (member, hub) rows, linking each member to its hub's minimum member."""
    hubs = memberships.groupBy("hub").agg(
        F.min("member").alias("b"), F.max("member").alias("greatest")
    )
    edges = lookup(
        memberships, hubs.filter("b < greatest").select("hub", "b"), "hub", "inner"
    )
    return edges.selectExpr("member as a", "b").filter("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (a, b) with the minimum node id in its connected ``component``.

    In each iteration, every partition finds its local components and labels them by minimum node id. Local
    components that share a node form the next iteration's edges. Edges are partitioned by a randomly chosen
    endpoint, so neighbours are co-located and the graph shrinks geometrically.
    """
    edges = materialise_for_reuse(edges.selectExpr("bigint(a) as a", "bigint(b) as b"))
    levels = []
    for seed in count():
        keyed_edges = edges.selectExpr(
            "a", "b", f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) as pivot"
        )
        partitioned = repartition_with_salt(keyed_edges, "pivot").sortWithinPartitions(
            "pivot"
        )
        local_components = partitioned.mapInArrow(
            kernels.connect_edges, "node long, root long"
        )
        # A node has at most one root per block, which bounds the size of collect_set.
        level = materialise(
            local_components.groupBy("node").agg(
                F.min("root").alias("component"), F.collect_set("root").alias("roots")
            )
        )
        levels.append(level.select("node", "component"))
        edges = level.selectExpr("explode(roots) as a", "component as b").filter(
            "a != b"
        )
        if edges.isEmpty():
            break

    components = levels.pop()
    for finer_level in reversed(levels):
        merged = lookup(
            finer_level, components.toDF("component", "merged"), "component"
        )
        components = merged.selectExpr("node", "nvl(merged, component) as component")
    return components


def nearest_sources(
    memberships: DataFrame, sources: DataFrame, block_links: int = MAX_EDGES_PER_BLOCK
) -> DataFrame:
    """Find the nearest ``source`` and its distance in ``hops`` for each non-source ``member`` that can reach one.

    ``memberships`` holds distinct (member, hub) rows; members of the same hub are one hop apart. Ties go to the
    lowest source id. The graph is split into connected subgraphs of at most ``block_links`` edges. Each is fully
    searched within a task, regardless of depth, and only boundary nodes propagate results. A long path therefore
    takes one iteration per subgraph rather than per edge, and a graph that needs no cuts takes one iteration.
    """
    flagged = materialise(
        lookup(memberships, sources.selectExpr("member", "member as source"), "member")
    )
    links, has_cuts = _partition_graph(
        flagged.filter("source is null").select("member", "hub"), block_links
    )
    endpoints = links.selectExpr(
        "part", "stack(2, false, member, true, hub) as (is_hub, id)"
    ).distinct()
    if has_cuts:
        endpoints = materialise(endpoints)
        shared_nodes = (
            endpoints.groupBy(_NODE_COLUMNS)
            .count()
            .filter("count > 1")
            .select(_NODE_COLUMNS)
        )
        boundary_nodes = materialise(
            lookup(endpoints, shared_nodes, _NODE_COLUMNS, "left_semi")
        )

    source_hubs = (
        flagged.filter("source is not null")
        .groupBy("hub")
        .agg(F.min("source").alias("source"))
    )
    best_paths = source_hubs.selectExpr(
        "true as is_hub", "hub as id", "1 as steps", "source"
    )
    frontier = lookup(endpoints, best_paths, _NODE_COLUMNS, "inner")
    while True:
        # Only search subgraphs that contain a frontier node.
        active_links = (
            lookup(links, frontier.select("part").distinct(), "part", "left_semi")
            if has_cuts
            else links
        )
        subgraphs = (
            active_links.unionByName(frontier, allowMissingColumns=True)
            .repartition("part")
            .sortWithinPartitions("part")
        )
        paths = subgraphs.mapInArrow(
            kernels.search_parts, "is_hub boolean, id long, steps int, source long"
        )
        if not has_cuts:
            break
        candidates = best_paths.withColumn("is_new", F.lit(False)).unionByName(
            paths.withColumn("is_new", F.lit(True))
        )
        shortest = candidates.groupBy(_NODE_COLUMNS).agg(
            F.min(F.struct("steps", "source", "is_new")).alias("least")
        )
        paths = best_paths = materialise(shortest.select(*_NODE_COLUMNS, "least.*"))
        frontier = materialise(
            lookup(
                boundary_nodes,
                best_paths.filter("is_new").drop("is_new"),
                _NODE_COLUMNS,
                "inner",
            )
        )
        if frontier.isEmpty():
            break
    return paths.filter("not is_hub").selectExpr(
        "id as member", "source", "int(steps / 2) as hops"
    )


def _partition_graph(links: DataFrame, block_links: int) -> tuple[DataFrame, bool]:
    """Assign each link to a connected subgraph (``part``) of at most ``block_links`` edges.

    Also returns whether any node spans multiple subgraphs. Oversized subgraphs are cut at an increasing
    fraction of their nodes, selected by hash. A long path splits at the first, very small fraction. A dense
    subgraph needs more cuts, but has a small diameter.
    """

    def hash_endpoint(name: str, cut_fraction: float) -> Column:
        node_hash = F.xxhash64(F.lit(name), name)
        return F.when(
            F.pmod(node_hash, 2**32) < cut_fraction * 2**32, F.xxhash64("member", "hub")
        ).otherwise(node_hash)

    completed, fraction = [], 0.0
    while True:
        edges = links.withColumns(
            {
                "a": hash_endpoint("member", fraction),
                "b": hash_endpoint("hub", fraction),
            }
        )
        partitioned = materialise(
            lookup(edges, connected_components(edges).toDF("a", "part"), "a").drop(
                "a", "b"
            )
        )
        oversized = materialise_for_reuse(
            partitioned.groupBy("part")
            .count()
            .filter(F.col("count") > block_links)
            .select("part")
        )
        if oversized.isEmpty():
            return (
                (materialise(union_all([*completed, partitioned])), True)
                if completed
                else (partitioned, False)
            )
        completed.append(lookup(partitioned, oversized, "part", "left_anti"))
        links = materialise(
            lookup(partitioned, oversized, "part", "left_semi").drop("part")
        )
        fraction = max(_CUT_GROWTH * fraction, _CUTS_PER_BLOCK / block_links)
