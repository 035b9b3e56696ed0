"""Paths and connected components of graphs given as edge tables with ``src`` and ``dst`` columns.

Each iteration doubles the path length covered, so a chain of a thousand edges takes about ten
iterations. Each consists of joins and aggregations and is materialised before the next.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.operators.joins import null_safe_join
from tillstock.runtime.scratch import iterate


def shortest_distances(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, distance)`` for every pair connected by a path of one or more edges.

    A node on a cycle is paired with itself, with the length of its shortest cycle as the distance.
    """

    def extend_paths(distances: DataFrame, iteration: int) -> DataFrame | None:
        # Any longer shortest path starts with a shortest path of exactly max_length edges.
        max_length = 2**iteration
        prefixes = distances.where(f"distance = {max_length}").selectExpr(
            "src", "dst as via"
        )
        if prefixes.isEmpty():
            return None
        suffixes = distances.selectExpr(
            "src as via", "dst", f"distance + {max_length} as distance"
        )
        paths = distances.unionByName(prefixes.join(suffixes, "via").drop("via"))
        return paths.groupBy("src", "dst").agg(F.expr("min(distance) as distance"))

    return iterate(
        edges.selectExpr("src", "dst", "1 as distance").distinct(),
        extend_paths,
        "paths",
    )


def expand_to_leaves(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Traverse edges with a double ``weight`` column to the leaves (nodes with no outgoing edge).

    Returns two DataFrames. The first has ``(src, dst, weight, depth)`` per node and leaf, where
    weights are multiplied along a path and summed across paths, and depth is the length of the
    longest path. The second has ``(src)`` for nodes excluded because they are on or reach a cycle.
    """
    inner_nodes = edges.selectExpr("src as dst", "true as is_inner").distinct()
    flagged = null_safe_join(edges, inner_nodes, ["dst"], "left")
    one_hop = flagged.selectExpr(
        "src", "dst", "is_inner is null as at_leaf", "weight", "1 as depth"
    )

    def extend_walks(walks: DataFrame, iteration: int) -> DataFrame | None:
        # Node heights are contiguous. If no fully expanded node has a height of 2**iteration,
        # none is higher, and the remaining nodes can never be fully expanded.
        if not _has_finished_node(walks, height=2**iteration):
            return None
        return _double_walks(_prune_known_cycles(walks))

    walks = iterate(one_hop, extend_walks, "walks")
    cyclic_nodes = walks.where("not at_leaf").select("src").distinct()
    return (
        null_safe_join(walks.drop("at_leaf"), cyclic_nodes, ["src"], "left_anti"),
        cyclic_nodes,
    )


def _has_finished_node(walks: DataFrame, height: int) -> bool:
    longest_walks = walks.where(f"depth = {height}")
    nodes = longest_walks.groupBy("src").agg(F.expr("bool_and(at_leaf) as finished"))
    return not nodes.where("finished").isEmpty()


def _prune_known_cycles(walks: DataFrame) -> DataFrame:
    """Replace all walks from a node with one self-loop if two walks form a cycle through it."""
    frontier = walks.where("not at_leaf")
    reversed_walks = frontier.selectExpr("dst as src", "src as dst")
    cyclic_nodes = (
        frontier.join(reversed_walks, ["src", "dst"], "left_semi")
        .select("src")
        .distinct()
    )
    self_loops = cyclic_nodes.selectExpr(
        "src", "src as dst", "false as at_leaf", "0d as weight", "0 as depth"
    )
    return null_safe_join(walks, cyclic_nodes, ["src"], "left_anti").unionByName(
        self_loops
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each walk that has not reached a leaf with the walks starting at its end node."""
    frontier = walks.where("not at_leaf").selectExpr(
        "src", "dst as via", "weight as weight_so_far", "depth as depth_so_far"
    )
    extended = frontier.join(walks.withColumnRenamed("src", "via"), "via").selectExpr(
        "src",
        "dst",
        "at_leaf",
        "weight_so_far * weight as weight",
        "depth_so_far + depth as depth",
    )
    return (
        walks.where("at_leaf")
        .unionByName(extended)
        .groupBy("src", "dst", "at_leaf")
        .agg(F.expr("sum(weight) as weight"), F.expr("max(depth) as depth"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node that is connected to another.

    A component is identified by its minimum node. Alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase
    the edge count. Minimum neighbours are computed by aggregation, so no task has to hold the
    adjacency list of a high-degree node.
    """
    oriented_edges = edges.where("src <> dst").selectExpr(
        "greatest(src, dst) as high", "least(src, dst) as low"
    )
    star_edges = iterate(
        oriented_edges.distinct(),
        lambda df, _: None if _is_star_forest(df) else _small_star(_large_star(df)),
        "components",
    )
    roots = star_edges.selectExpr("low as node", "low as component").distinct()
    return star_edges.selectExpr("high as node", "low as component").unionByName(roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) as lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum neighbour."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return null_safe_join(edges, parents, ["low"], "left").selectExpr(
        "high", "nvl(lowest, low) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    joined = null_safe_join(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) as (node, links_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(links_down) and count(*) > 1 as unsettled")
    )
    return nodes.where("unsettled").isEmpty()
