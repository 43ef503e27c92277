"""Tests comparing graph-based nearest neighbour search with brute force on random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from rostersync.llm import neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df

SCHEMA = "vec_id long, embedding array<float>"


def compute_cosine_similarities(queries, vectors):
    queries = queries.astype(float)
    vectors = vectors.astype(float)
    return (
        queries
        @ vectors.T
        / np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1))
    )


def test_recall_is_high_for_indexed_and_unseen_queries_despite_duplicates(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(3000, 24)) * rng.lognormal(size=(3000, 1))).astype(
        np.float32
    )
    vectors[1000:2000] = vectors[1000]
    vectors[2000:2300] = vectors[2000] * rng.normal(1, 0.05, (300, 24))
    queries = {n: vectors[n] for n in range(0, 3000, 50)} | {
        -n: rng.normal(size=24).astype(np.float32) for n in range(1, 40)
    }

    index = neighbours.build_index(
        create_df(spark, enumerate(vectors.tolist()), SCHEMA), degree=16
    )
    result_pdf = neighbours.search(
        index,
        create_df(spark, [(n, query.tolist()) for n, query in queries.items()], SCHEMA),
    ).toPandas()
    assert (
        index.size == 2001
        and index.nodes.where("size(links) NOT BETWEEN 16 AND 48").isEmpty()
    )

    hits = 0
    for query_id, scores in zip(
        queries,
        compute_cosine_similarities(np.array(list(queries.values())), vectors),
        strict=True,
    ):
        top_k = result_pdf[result_pdf.query_id == query_id].sort_values("rank")
        assert top_k["rank"].tolist() == [1, 2, 3, 4, 5] and query_id not in set(
            top_k.vec_id
        )
        assert (
            top_k.score.is_monotonic_decreasing
            and top_k.score.tolist() == pytest.approx(scores[top_k.vec_id], abs=1e-12)
        )
        hits += (
            top_k.score >= np.sort(scores[np.arange(3000) != query_id])[-5] - 1e-12
        ).sum()
    assert (
        hits / len(result_pdf) == pytest.approx(result_pdf.recall[0])
        and result_pdf.recall[0] >= 0.95
    )
    assert result_pdf[result_pdf.query_id == 1500].sort_values(
        "rank"
    ).vec_id.tolist() == [1000, 1001, 1002, 1003, 1004]


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (4, [0.0, 2.0]),
        (3, [0.0, -1.0]),
        (3, [0.0, -1.0]),
        (2, [-3e38, 0.0]),
        (1, [1e-40, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = with_conflicting_columns(
        create_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 1.0])],
            SCHEMA,
        )
    )
    result_df = neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.where("vec_id = 0 OR vec_id >= 10"),
    )
    assert_same_rows(
        result_df.drop("recall"),
        [(0, 1, 1, 1.0), (0, 2, 3, 0.0), (0, 3, 4, 0.0), (0, 4, 2, -1.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no rows", "one row"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = create_df(spark, rows, SCHEMA)
    assert neighbours.search(
        neighbours.build_index(embeddings_df), embeddings_df
    ).isEmpty()
