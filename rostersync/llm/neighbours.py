"""Approximate nearest neighbours by cosine similarity, using greedy beam search over the ``nn_descent`` graph.

All queries advance in lockstep, each keeping a *beam* of the best nodes visited so far. Each hop joins
the frontier to its adjacency lists and then to the neighbours' codes, so neither the graph nor the
queries are ever broadcast. The final beams are reranked by exact cosine similarity on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostersync.llm.arrays import map_chunks
from rostersync.llm.nn_descent import build_graph
from rostersync.llm.tables import store
from rostersync.llm.vectors import (
    cosine_similarity,
    from_codes,
    groups,
    apply_in_blocks,
    top_k_indices,
    to_list_array,
    to_normalised_matrix,
    filter_valid_vectors,
    with_codes,
)
from rostersync.operators.joins import skew_join, union_all

_BEAM_SCHEMA = "query_id long, code binary, beam array<long>, similarities array<float>, frontier array<long>"
_COMPONENTS_PER_BLOCK = 8_000_000
# Entry points are mostly random, so only the best few are expanded.
_INITIAL_STEPS = 4
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class GraphIndex:
    """Graph index over the valid ``rows``.

    ``nodes`` has ``size`` rows, one per distinct vector, each keyed by that vector's minimum id.
    """

    rows: DataFrame
    nodes: DataFrame
    size: int
    dimensions: int
    degree: int


def build_index(embeddings: DataFrame, degree: int = 32) -> GraphIndex:
    """Build a graph index from the ``vec_id`` and ``embedding`` columns.

    Vectors are dropped if they are null or zero, contain a null or non-finite component, or do not
    have the most common length. Rows with a null id are also dropped, and duplicate ids keep the
    greatest row. Identical vectors share one node, so duplicates cannot fill up the adjacency lists.
    """
    rows = filter_valid_vectors(embeddings)
    most_common = (
        rows.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimensions = most_common["length"] if most_common else 1
    rows = store(rows.where(F.size("vector") == dimensions))
    nodes = store(with_codes(rows.groupBy("vector").agg(F.min("id").alias("node"))))
    num_nodes = nodes.count()
    graph = nodes.join(
        build_graph(nodes, num_nodes, dimensions, degree), "node", "left"
    )
    return GraphIndex(rows, store(graph), num_nodes, dimensions, degree)


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 128,
    min_recall: float = 0.95,
    sample_size: int = 200,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding the query's own ``vec_id``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id``, the exact cosine similarity as ``score``, and
    the ``recall`` measured against brute force on up to ``sample_size`` queries. While recall is below
    ``min_recall``, the search is retried with double the ``beam_width``.

    Score ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns them
    all. Queries are validated like indexed rows. The result is empty if the queries or index are empty.
    """
    queries = store(
        with_codes(
            filter_valid_vectors(queries).where(F.size("vector") == index.dimensions)
        )
    )
    sample = (
        queries.select("id", "vector")
        .orderBy(F.xxhash64("id"))
        .limit(sample_size)
        .toArrow()
    )
    ground_truth = store(_brute_force_search(index.rows, sample, k))
    beam_width = max(beam_width, 2 * k + 2)
    while True:
        results = store(
            _rerank(index, queries, _beam_search(index, queries, beam_width), k)
        )
        recall = _compute_recall(results, ground_truth)
        if recall >= min_recall or beam_width >= index.size:
            return results.withColumn("recall", F.lit(recall))
        beam_width *= 2


def _beam_search(index: GraphIndex, queries: DataFrame, beam_width: int) -> DataFrame:
    """Return each query's final beam, starting from random nodes and any node that exactly matches its vector."""
    num_queries = queries.count()
    per_block = _COMPONENTS_PER_BLOCK / (
        beam_width * 2 * index.degree * max(index.dimensions, 64)
    )
    # Use empty arrays instead of nulls: Spark's Arrow writer takes quadratic time on consecutive null lists.
    empty_beam = {
        "beam": F.array().cast("array<long>"),
        "similarities": F.array().cast("array<float>"),
    }

    def run_hop(beams: DataFrame, candidates: DataFrame, steps: int) -> DataFrame:
        advance = partial(_advance_beams, width=beam_width, steps=steps)
        rows = union_all(
            beams, candidates.select("query_id", "node", "code").withColumns(empty_beam)
        )
        return store(
            apply_in_blocks(
                rows, "query_id", num_queries, per_block, advance, _BEAM_SCHEMA
            )
        )

    keyed_queries = queries.withColumnRenamed("id", "query_id")
    num_buckets = F.lit(max(index.size // beam_width, 1))
    random_starts = keyed_queries.select(
        "query_id", F.pmod(F.xxhash64("query_id"), num_buckets).alias("door")
    ).join(
        index.nodes.select(
            "node", "code", F.pmod(F.xxhash64("node"), num_buckets).alias("door")
        ),
        "door",
    )
    exact_matches = skew_join(
        keyed_queries.drop("code"), index.nodes.drop("links"), "vector"
    )
    beams = run_hop(
        keyed_queries.select("query_id", "code").withColumns(empty_beam),
        union_all(random_starts, exact_matches),
        _INITIAL_STEPS,
    )
    while beams.agg(F.max(F.size("frontier"))).first()[0]:
        frontier = beams.select("query_id", F.explode("frontier").alias("node"))
        adjacency = skew_join(frontier, index.nodes.select("node", "links"), "node")
        neighbours = adjacency.select("query_id", F.explode("links").alias("node"))
        beams = run_hop(
            beams.drop("frontier"),
            skew_join(neighbours, index.nodes.select("node", "code"), "node"),
            beam_width,
        )
    return beams


def _advance_beams(rows: pa.Table, width: int, steps: int) -> pa.Table:
    """Merge each query's candidate nodes into its beam, which is stored in its only row with a null ``node``.

    The top ``steps`` new nodes form the next frontier. A query terminates when no new node enters the
    top half of its beam.
    """
    vectors = from_codes(rows["code"])
    nodes = rows["node"].fill_null(0).to_numpy()
    is_beam = rows["node"].is_null().to_numpy()
    beam_rows = rows.filter(is_beam)
    beams, similarities, frontiers = [], [], []
    for query_index, (_, start, stop) in enumerate(groups(rows["query_id"])):
        is_candidate = ~is_beam[start:stop]
        previous_ids = beam_rows["beam"][query_index].values.to_numpy()
        candidate_scores = (
            vectors[start:stop] @ vectors[start + is_candidate.argmin()]
        )[is_candidate]
        ids = np.concatenate([previous_ids, nodes[start:stop][is_candidate]])
        scores = np.concatenate(
            [beam_rows["similarities"][query_index].values.to_numpy(), candidate_scores]
        )
        top_indices = top_k_indices(ids, scores, width)
        is_new = top_indices >= len(previous_ids)
        beams.append(ids[top_indices])
        similarities.append(scores[top_indices])
        frontiers.append(
            ids[top_indices[is_new]][: steps if is_new[: width // 2].any() else 0]
        )
    columns = {
        "beam": to_list_array(beams),
        "similarities": to_list_array(similarities),
        "frontier": to_list_array(frontiers),
    }
    return pa.table(
        {"query_id": beam_rows["query_id"], "code": beam_rows["code"], **columns}
    )


def _best(rows: DataFrame, group_col: str, k: int, *order_by: str) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Each task applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(*map(F.expr, order_by))
    )
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _rerank(
    index: GraphIndex, queries: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    # Ties are broken by the smaller id, so only the first k + 1 duplicates of a vector can appear in a result.
    capped_rows = _best(index.rows, "vector", k + 1, "id").select(
        F.col("id").alias("vec_id"), "vector"
    )
    rows = capped_rows.withColumn(
        "node", F.min("vec_id").over(Window.partitionBy("vector"))
    )
    query_beams = queries.select(
        F.col("id").alias("query_id"), F.col("vector").alias("query")
    ).join(beams, "query_id")
    pairs = skew_join(
        query_beams.select("query_id", "query", F.explode("beam").alias("node")),
        rows,
        "node",
    )
    scored = pairs.where("query_id != vec_id").select(
        "query_id", "vec_id", cosine_similarity("query", "vector").alias("score")
    )
    return _best(scored, "query_id", k, "-score", "vec_id").select(
        "query_id", "rank", "vec_id", "score"
    )


def _brute_force_search(rows: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """Return the count (``due``) and minimum score (``least``) of each sampled query's exact top ``k`` results."""
    query_ids = sample["id"].to_numpy()

    def compute_top_scores(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
        scores = (
            to_normalised_matrix(sample["vector"])
            @ to_normalised_matrix(chunk["vector"]).T
        )
        scores[query_ids[:, None] == chunk["id"].to_numpy()] = -np.inf
        scores = np.sort(scores, axis=1)[:, -k:]
        is_finite = np.isfinite(scores)
        return {
            "query_id": np.repeat(query_ids, is_finite.sum(axis=1)),
            "score": scores[is_finite],
        }

    scored = map_chunks(
        rows if len(query_ids) else rows.limit(0),
        "vector",
        compute_top_scores,
        "query_id long, score double",
    )
    nearest = _best(scored, "query_id", k, "-score")
    return nearest.groupBy("query_id").agg(
        F.count("*").alias("due"), F.min("score").alias("least")
    )


def _compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    hits = F.count_if(F.col("score") >= F.col("least") - _ROUNDING_TOLERANCE).alias(
        "hits"
    )
    by_query = (
        ground_truth.join(results, "query_id", "left")
        .groupBy("query_id", "due")
        .agg(hits)
    )
    return by_query.agg(F.coalesce(F.sum("hits") / F.sum("due"), F.lit(1.0))).first()[0]
