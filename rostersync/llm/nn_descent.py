"""Build an approximate k-nearest-neighbour graph using NN-descent (Dong et al., 2011).

The algorithm assumes that a neighbour's neighbour is likely to be a neighbour. Nodes are first compared
within random buckets. Each later iteration uses a join to collect the codes of every node's forward
and reverse neighbours into one bucket. A local join compares them pairwise and proposes the nearest
as candidates. Each node keeps its best candidates, and iteration stops once few neighbour lists change.

Bucket sizes and per-node candidate counts are bounded by a multiple of the degree, even for hubs
with a high in-degree.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostersync.llm.arrays import lengths_to_offsets, flatten, to_lists
from rostersync.llm.tables import store
from rostersync.llm.vectors import (
    from_codes,
    groups,
    apply_in_blocks,
    top_k_indices,
    to_list_array,
)
from rostersync.operators.joins import union_all

_INITIAL_BUCKETS_PER_NODE = 4
_COMPONENTS_PER_BLOCK = 4_000_000
# Sentinel below any cosine similarity, so every candidate qualifies until a node's neighbour list is full.
_NO_THRESHOLD = -2.0


def build_graph(
    nodes: DataFrame,
    num_nodes: int,
    dimensions: int,
    degree: int,
    tolerance: float = 0.15,
) -> DataFrame:
    """Return each ``node`` with its ``links``: its ``degree`` approximate nearest neighbours plus reverse neighbours.

    ``nodes`` has ``num_nodes`` rows of ``node`` and ``code``. The descent converges when the fraction
    of neighbour entries updated in an iteration is at most ``tolerance``.
    """
    per_block = _COMPONENTS_PER_BLOCK / (2 * degree * max(dimensions, 64))
    local_join = partial(_local_join, offers=-(-degree // _INITIAL_BUCKETS_PER_NODE))

    def update_graph(meetings: DataFrame, *previous_graphs: DataFrame) -> DataFrame:
        base_schema = "node long, neighbours array<long>, similarities array<float>"
        candidates = apply_in_blocks(
            meetings, "place", num_nodes, per_block, local_join, base_schema
        ).withColumn("offered", F.lit(True))
        existing = (
            graph.select(
                "node", "neighbours", "similarities", F.lit(False).alias("offered")
            )
            for graph in previous_graphs
        )
        keep_nearest = partial(_keep_nearest_neighbours, degree=degree)
        schema = f"{base_schema}, fresh array<boolean>"
        return store(
            apply_in_blocks(
                union_all(candidates, *existing),
                "node",
                num_nodes,
                per_block,
                keep_nearest,
                schema,
            )
        )

    graph, iteration = (
        update_graph(_assign_random_buckets(nodes, num_nodes // (2 * degree) + 1)),
        0,
    )
    num_updates = F.zeroifnull(F.sum(F.size(F.array_remove("fresh", False))))
    while graph.agg(num_updates).first()[0] > tolerance * num_nodes * degree:
        iteration += 1
        graph = update_graph(
            _assign_neighbour_buckets(graph, nodes, degree, iteration), graph
        )
    forward_edges = graph.select("node", F.explode("neighbours").alias("link"))
    reverse_edges = _cap_in_degree(graph, degree, 0).select("neighbour", "node")
    return (
        forward_edges.union(reverse_edges)
        .groupBy("node")
        .agg(F.collect_set("link").alias("links"))
    )


def _assign_random_buckets(nodes: DataFrame, num_buckets: int) -> DataFrame:
    bucket_ids = (
        F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(num_buckets)) + seed * num_buckets
        for seed in range(_INITIAL_BUCKETS_PER_NODE)
    )
    bucket = F.explode(F.array(*bucket_ids)).alias("place")
    return nodes.select(
        bucket,
        "node",
        "code",
        F.lit(True).alias("fresh"),
        F.lit(_NO_THRESHOLD).alias("to_beat"),
    )


def _cap_in_degree(graph: DataFrame, degree: int, seed: int) -> DataFrame:
    """Return the edges with in-degree capped at ``2 * degree``. The seed determines which edges a hub keeps."""
    edges = graph.select("node", F.inline(F.arrays_zip("neighbours", "fresh"))).toDF(
        "node", "neighbour", "fresh"
    )
    # Spark applies this limit in every task before the shuffle, so no single task receives all of a hub's edges.
    rank = F.row_number().over(
        Window.partitionBy("neighbour").orderBy(
            F.xxhash64(F.lit(seed), "node", "neighbour")
        )
    )
    return (
        edges.withColumn("turn", rank).where(F.col("turn") <= 2 * degree).drop("turn")
    )


def _assign_neighbour_buckets(
    graph: DataFrame, nodes: DataFrame, degree: int, iteration: int
) -> DataFrame:
    """Assign each node to its own bucket (``place``) and to its neighbours' buckets.

    ``to_beat`` is the similarity threshold that the node's candidates must exceed.
    """
    both_directions = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
        "node", "place"
    )
    self_edges = nodes.select("node", "node", F.lit(True))
    assignments = (
        _cap_in_degree(graph, degree, iteration)
        .select(both_directions, "fresh")
        .union(self_edges)
    )
    deduped = (
        assignments.repartition("node")
        .groupBy("node", "place")
        .agg(F.max("fresh").alias("fresh"))
    )
    thresholds = graph.select(
        "node", F.get("similarities", degree - 1).alias("to_beat")
    )
    return deduped.join(
        nodes.select("node", "code")
        .join(thresholds, "node", "left")
        .fillna(_NO_THRESHOLD, "to_beat"),
        "node",
    )


def _local_join(meetings: pa.Table, offers: int) -> pa.Table:
    """Find up to ``offers`` nearest candidates for each node within its bucket.

    Pairs in which neither node has a new (``fresh``) edge were already compared and are excluded.
    """
    ids = meetings["node"].to_numpy()
    vectors = from_codes(meetings["code"])
    is_new = meetings["fresh"].to_numpy()
    candidates = np.zeros((len(ids), offers), np.int64)
    similarities = np.full((len(ids), offers), -np.inf, np.float32)
    for _, start, stop in groups(meetings["place"]):
        bucket = slice(start, stop)
        k = min(offers, stop - start)
        scores = np.where(
            is_new[bucket, None] | is_new[bucket],
            vectors[bucket] @ vectors[bucket].T,
            -np.inf,
        )
        np.fill_diagonal(scores, -np.inf)
        top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
        candidates[bucket, :k], similarities[bucket, :k] = ids[bucket][
            top_indices
        ], np.take_along_axis(scores, top_indices, axis=1)
    is_closer = similarities > meetings["to_beat"].to_numpy()[:, None]
    offsets = lengths_to_offsets(is_closer.sum(axis=1))
    columns = {
        "neighbours": to_lists(candidates[is_closer], offsets),
        "similarities": to_lists(similarities[is_closer], offsets),
    }
    return pa.table({"node": ids, **columns}).filter(is_closer.any(axis=1))


def _keep_nearest_neighbours(lists: pa.Table, degree: int) -> pa.Table:
    lists = lists.sort_by([("node", "ascending"), ("offered", "ascending")])
    lengths = pc.list_value_length(lists["neighbours"]).to_numpy()
    ids = flatten(lists["neighbours"])
    similarities = flatten(lists["similarities"])
    offsets = lengths_to_offsets(lengths)
    nodes, top_indices = [], []
    for node, start, stop in groups(lists["node"]):
        node_slice = slice(offsets[start], offsets[stop])
        nodes.append(node)
        top_indices.append(
            node_slice.start
            + top_k_indices(ids[node_slice], similarities[node_slice], degree)
        )
    is_new = np.repeat(lists["offered"].to_numpy(), lengths)
    columns = (
        to_list_array([values[indices] for indices in top_indices])
        for values in (ids, similarities, is_new)
    )
    return pa.table(
        [nodes, *columns], names=["node", "neighbours", "similarities", "fresh"]
    )
