"""Graph algorithms as iterative joins. Each iteration is materialized, so losing an executor repeats at most one."""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from firmlake.operators.joins import join_lookup
from firmlake.sources.scratch import truncate_lineage, stage

# Number of edges that a task buffers in memory before contracting them.
EDGE_BATCH_SIZE = 1_000_000


def enumerate_paths(
    start_nodes_df: DataFrame, adjacency_df: DataFrame, max_depth: int
) -> list[DataFrame]:
    """Enumerate all paths of 0 to ``max_depth`` edges, returning one DataFrame per length.

    ``start_nodes_df`` has a ``node`` column; ``adjacency_df`` has one row per ``node`` with its ordered
    ``targets``. Each output row has the ``start`` node, the 1-based edge positions (``path``) and the end
    ``node``. Paths may revisit nodes, and different paths to the same node remain separate rows.
    """
    levels = [
        start_nodes_df.selectExpr(
            "node AS start", "CAST(array() AS array<int>) AS path", "node"
        )
    ]
    for _ in range(max_depth):
        edges_df = join_lookup(levels[-1], adjacency_df, "node").selectExpr(
            "start", "path", "posexplode(targets)"
        )
        levels.append(
            edges_df.selectExpr(
                "start", "array_append(path, pos + 1) AS path", "col AS node"
            )
        )
    return levels


def count_paths(
    start_nodes_df: DataFrame, adjacency_df: DataFrame, max_depth: int
) -> list[DataFrame]:
    """Count the ``paths`` from ``enumerate_paths`` that end at each ``node``, for lengths 0 to ``max_depth``.

    Counts are aggregated at every level, so cost scales with edges rather than paths. Bigint overflow yields null.
    """
    levels = [start_nodes_df.selectExpr("node", "1L AS paths")]
    path_count = expr("if(count(paths) = count(*), try_sum(paths), NULL) AS paths")
    for _ in range(max_depth):
        edges_df = (
            levels[-1]
            .join(adjacency_df, "node")
            .selectExpr("explode(targets) AS node", "paths")
        )
        levels.append(edges_df.groupBy("node").agg(path_count))
    return levels


def shortest_distances(start_nodes_df: DataFrame, adjacency_df: DataFrame) -> DataFrame:
    """Return the minimum hop count (``depth``) from any start node to each reachable ``node``.

    Uses breadth-first search. Each iteration shuffles only the frontier and the unvisited nodes.
    """
    unvisited_df = adjacency_df.selectExpr("node", "int(NULL) AS depth", "targets")
    frontier_df = start_nodes_df
    levels = []
    for depth in count():
        grouped = unvisited_df.union(
            frontier_df.selectExpr("node", str(depth), "NULL")
        ).groupBy("node")
        nodes_df = truncate_lineage(
            grouped.agg(
                expr("min(depth) AS depth"), expr("any_value(targets, true) AS targets")
            )
        )
        unvisited_df = nodes_df.filter("depth IS NULL")
        visited_df = nodes_df.filter("depth IS NOT NULL")
        levels.append(visited_df.select("node", "depth"))
        frontier_df = visited_df.selectExpr("explode(targets) AS node")
        if frontier_df.isEmpty():
            break
    return (
        reduce(DataFrame.union, levels).groupBy("node").agg(expr("min(depth) AS depth"))
    )


def _contract_local_components(edges_df: DataFrame, seed: int) -> DataFrame:
    """Replace each task-local connected component with a star rooted at its lowest-hash node.

    Connectivity is preserved. This is the graph equivalent of a map-side combine.
    """
    batch_size = EDGE_BATCH_SIZE

    def build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        edge_table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(edge_table["a"].chunks + edge_table["b"].chunks)
        hashes = pa.concat_arrays(
            edge_table["hash_a"].chunks + edge_table["hash_b"].chunks
        )
        nodes = endpoints.take(pc.sort_indices(hashes)).unique()
        a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return pa.record_batch({"a": nodes, "b": nodes.take(parent)}).filter(
            parent != np.arange(len(nodes))
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield build_star_edges(buffer)
                buffer = []
        if buffer:
            yield build_star_edges(buffer)

    hashed_df = edges_df.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS hash_a", f"xxhash64(b, {seed}) AS hash_b"
    )
    return hashed_df.mapInArrow(contract_partition, edges_df.schema.toNullable())


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Assign each node with an edge a leader: the lowest-hash node among itself and its neighbours."""
    candidates_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
    )
    return candidates_df.groupBy("node").agg(
        expr(f"min_by(choice, (xxhash64(choice, {seed}), choice)) AS leader")
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for side in ("a", "b"):
        edges_df = join_lookup(
            edges_df,
            leaders_df.selectExpr(f"node AS {side}", f"leader AS leader_{side}"),
            side,
        )
    cross_edges_df = edges_df.filter("leader_a != leader_b")
    return cross_edges_df.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a representative node (``component``), ignoring self-loops.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every node into a
    neighbour chosen by hash, which shrinks the graph by a constant factor regardless of topology, so a chain
    of n nodes needs about log n iterations. A node's neighbours are never collected in one place.
    """
    edges_df = stage(_contract_local_components(edges_df, seed=0), "edges")
    leader_mappings = []
    for seed in count():
        leader_mappings.append(stage(_select_leaders(edges_df, seed), "leaders"))
        edges_df = stage(
            _contract_local_components(
                _contract_edges(edges_df, leader_mappings[-1]), seed + 1
            ),
            "edges",
        )
        if edges_df.isEmpty():
            break

    labels_df = leader_mappings.pop().selectExpr("node", "leader AS component")
    for leaders_df in reversed(leader_mappings):
        joined_df = join_lookup(
            leaders_df, labels_df.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels_df


def group_by_shared_links(member_links_df: DataFrame) -> DataFrame:
    """Group members that are transitively connected through shared links.

    ``member_links_df`` holds distinct (``member``, ``link``) pairs; a null link means no link. Returns one row
    per member, with its group's lowest member (``group_id``) and the group's ``members`` and ``links`` counts.
    Each link's members are connected to its lowest member (the anchor) rather than pairwise, so the edge count
    is linear in the number of members.
    """
    member_links_df = stage(member_links_df, "ties")
    linked_df = member_links_df.filter("link IS NOT NULL")
    anchors_df = linked_df.groupBy("link").agg(F.min("member").alias("anchor"))
    edges_df = (
        join_lookup(linked_df, anchors_df, "link")
        .filter("member != anchor")
        .selectExpr("member AS a", "anchor AS b")
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "member")

    # Attribute each link to its anchor so it is counted once per group.
    counts_df = member_links_df.selectExpr("member", "0 AS links").union(
        anchors_df.selectExpr("anchor", "1")
    )
    members_df = (
        counts_df.groupBy("member")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "member", "left")
    )
    members_df = truncate_lineage(
        members_df.selectExpr(
            "member", "links", "coalesce(component, member) AS component"
        )
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("member").alias("group_id"),
        F.count("*").alias("members"),
        F.sum("links").alias("links"),
    )
    return join_lookup(members_df.drop("links"), groups_df, "component").drop(
        "component"
    )
