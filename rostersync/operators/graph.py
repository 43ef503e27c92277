"""Reachability, cycle detection and connected components over an edge list of ``src`` and ``dst``.

Every loop runs to convergence, materializes each iteration in the shared folder, and compresses
paths as it goes, so a chain of length n takes about log(n) iterations. Neighbours are only
aggregated or joined, never collected into arrays, so nodes may have any degree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators.joins import first_per_key, semi_join, skew_join, union_all
from rostersync.sources.workspace import materialize, materialize_all

# Iterations to run before pointer jumping starts, since shallow graphs never need it.
_PLAIN_PASSES = 2


def compute_shortest_distances(
    start_nodes: DataFrame, edges: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Return every ``node`` reachable from each ``origin``, with the shortest distance in ``steps``.

    ``start_nodes`` holds each origin's nodes at distance 0. ``graph_keys`` names the columns in both
    inputs that identify separate graphs. Only paths from an origin are materialized. Each iteration
    extends the paths found or shortened by the previous one, and materializes only its own updates.

    Besides edges, an iteration may use *jumps*, which follow one edge per node and double in length
    each iteration. They traverse long chains and cycles quickly and cannot fan out at high-degree nodes.
    """
    path_keys = [*graph_keys, "origin", "node"]
    join_keys = [*graph_keys, "src"]
    steps = F.col("steps")
    weighted_edges, frontier = materialize_all(
        edges.select(*join_keys, "dst").distinct().withColumn("length", F.lit(1)),
        start_nodes.select(*path_keys).distinct().withColumn("steps", F.lit(0)),
    )
    visited = frontier
    jumps = _select_chain_edges(weighted_edges, graph_keys)
    iteration = 0
    max_doublings = weighted_edges.count().bit_length()
    while not frontier.isEmpty():
        expanded = skew_join(
            frontier.withColumnRenamed("node", "src"), weighted_edges, join_keys
        )
        expanded = expanded.withColumns(
            {"node": F.col("dst"), "steps": steps + F.col("length")}
        )
        paths = union_all(visited.withColumn("before", steps), expanded).groupBy(
            *path_keys
        )
        shortest = paths.agg(
            F.min(steps).alias("steps"), F.min("before").alias("before")
        )
        improved = shortest.where(~steps.eqNullSafe(F.col("before"))).drop("before")
        iteration = iteration + 1
        if 0 <= iteration - _PLAIN_PASSES < max_doublings:
            frontier, jumps = materialize_all(
                improved, _double_jumps(jumps, graph_keys)
            )
            weighted_edges = weighted_edges.unionByName(jumps)
        else:
            frontier = materialize(improved)
        visited = visited.union(frontier)
    return visited.groupBy(*path_keys).agg(F.min(steps).alias("steps"))


def _select_chain_edges(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Select each node's likeliest chain edge: the one to the non-sink neighbour with the lowest in-degree."""
    endpoints = edges.select(
        *graph_keys, F.posexplode(F.array("src", "dst")).alias("arrives", "dst")
    )
    degrees = endpoints.groupBy(*graph_keys, "dst").agg(
        F.sum("arrives").alias("arrivals"), F.count("*").alias("degree")
    )
    candidates = skew_join(
        edges, degrees.where(F.col("degree") > F.col("arrivals")), [*graph_keys, "dst"]
    )
    return first_per_key(candidates, [*graph_keys, "src"], "arrivals").select(
        *edges.columns
    )


def _double_jumps(jumps: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    first_hop = jumps.withColumnRenamed("dst", "via")
    second_hop = jumps.withColumnRenamed("src", "via").drop("length")
    return (
        skew_join(first_hop, second_hop, [*graph_keys, "via"])
        .drop("via")
        .withColumn("length", 2 * F.col("length"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another node with the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Edges always point to the smaller node and never grow in number.
    """
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    links = materialize(oriented.where(F.col("src") != F.col("dst")).distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    roots = links.select("dst").distinct().withColumn("src", F.col("dst"))
    return union_all(links, roots).select(
        F.col("src").alias("node"), F.col("dst").alias("component")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.min("dst").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its destination."""
    joined = skew_join(
        edges, _get_min_neighbours(edges).withColumnRenamed("src", "dst"), "dst", "left"
    )
    return joined.select("src", F.coalesce("least", "dst").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its out-neighbours to the minimum node among them."""
    new_src = F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(
        F.col("dst")
    )
    joined = skew_join(edges, _get_min_neighbours(edges), "src")
    return joined.select(new_src.alias("src"), F.col("least").alias("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either just one outgoing edge or only incoming edges."""
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.min("end").alias("first_end")
    )
    return degrees.where((F.col("first_end") == 0) & (F.col("links") > 1)).isEmpty()


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the minimum node of its strongly connected component as ``ring``.

    Nodes in one component share the same minimum descendant and minimum ancestor, and the component
    is resolved when those two are equal. Edges between nodes with different labels lie on no cycle
    and are dropped before the next iteration. The node pairs of a component are never enumerated.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    components = edges.select(
        F.col("src").alias("node"), F.col("dst").alias("ring")
    ).limit(0)
    while not (edges := _prune_dead_ends(edges)).isEmpty():
        labels = _get_min_reachable_nodes(edges)
        labelled_edges = skew_join(
            edges, labels.withColumnRenamed("node", "src"), "src"
        )
        internal_edges = materialize(
            skew_join(
                labelled_edges,
                labels.withColumnRenamed("node", "dst"),
                ["dst", "ahead", "behind"],
            )
        )
        is_resolved = F.col("ahead") == F.col("behind")
        components = union_all(
            components,
            internal_edges.where(is_resolved)
            .select("src", "ahead")
            .toDF("node", "ring"),
        )
        edges = internal_edges.where(~is_resolved).select("src", "dst")
    return components.distinct()


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges from source nodes or into sink nodes, repeating while that at least halves the edge count."""
    edge_count = edges.count()
    while edge_count:
        with_predecessor = semi_join(
            edges, edges.select(F.col("dst").alias("src")), "src"
        )
        edges = materialize(
            semi_join(with_predecessor, edges.select(F.col("src").alias("dst")), "dst")
        )
        edge_count, previous_count = edges.count(), edge_count
        if 2 * edge_count > previous_count:
            break
    return edges


def _get_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return the minimum descendant (``ahead``) and ancestor (``behind``) of each ``node``, including itself."""
    bidirectional_edges = union_all(
        edges.select(
            F.lit(True).alias("forward"),
            F.col("src").alias("node"),
            F.col("dst").alias("via"),
        ),
        edges.select(
            F.lit(False).alias("forward"),
            F.col("dst").alias("node"),
            F.col("src").alias("via"),
        ),
    )
    endpoints = union_all(
        bidirectional_edges, bidirectional_edges.withColumn("node", F.col("via"))
    )
    labels = materialize(
        endpoints.groupBy("forward", "node").agg(
            F.least(F.min("via"), "node").alias("label")
        )
    )
    while True:
        # Pointer jumping: each node also reads the label of its current label node, which compresses paths.
        shortcuts = labels.select(
            "forward", "node", F.col("label").alias("via"), F.col("label").alias("old")
        )
        label_lookup = labels.select("forward", F.col("node").alias("via"), "label")
        labels = materialize(
            skew_join(
                union_all(bidirectional_edges, shortcuts),
                label_lookup,
                ["forward", "via"],
            )
            .groupBy("forward", "node")
            .agg(F.min("label").alias("label"), F.min("old").alias("old"))
        )
        if labels.where(F.col("label") != F.col("old")).isEmpty():
            break
    is_forward = F.col("forward")
    label = F.col("label")
    return labels.groupBy("node").agg(
        F.max(F.when(is_forward, label)).alias("ahead"),
        F.max(F.when(~is_forward, label)).alias("behind"),
    )
