"""Vector helpers for cosine similarity search: validation, quantization and batch processing of small groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.llm.arrays import (
    lengths_to_offsets,
    flatten,
    from_matrix,
    map_chunks,
    run_offsets,
    to_lists,
    to_matrix,
)
from rostersync.llm.tables import deduplicate_by_id, shuffle_partitions

_CODE_TYPE, _CODE_SCALE = "<i2", 32767
_KEYS_PER_BLOCK = 16


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a finite, nonzero ``embedding``, deduplicated by id."""
    vectors = df.select(
        F.col("vec_id").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return deduplicate_by_id(
        vectors.where(is_finite & F.exists("vector", lambda component: component != 0)),
        "id",
    )


def cosine_similarity(a: str, b: str) -> Column:
    """Compute the cosine similarity of two vector columns in double precision."""

    def dot(left: str, right: str) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return F.try_divide(dot(a, b), F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def to_normalised_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of vectors of equal dimension to a matrix with L2-normalized rows."""
    matrix = flatten(vectors).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def with_codes(vectors: DataFrame) -> DataFrame:
    """Add ``code``, the normalized ``vector`` quantized to 16 bits per component to reduce shuffle size."""

    def encode(chunk: pa.RecordBatch) -> dict[str, Any]:
        codes = np.rint(to_normalised_matrix(chunk["vector"]) * _CODE_SCALE).astype(
            _CODE_TYPE
        )
        return {
            **dict(zip(chunk.column_names, chunk.columns, strict=True)),
            "code": from_matrix(codes),
        }

    return map_chunks(
        vectors,
        "vector",
        encode,
        ", ".join([*map(" ".join, vectors.dtypes), "code binary"]),
    )


def from_codes(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column of quantized vectors into a matrix with L2-normalized rows."""
    matrix = to_matrix(codes, _CODE_TYPE).astype(np.float32)
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix


def apply_in_blocks(
    df: DataFrame,
    key: str,
    num_keys: int,
    keys_per_block: float,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition rows into blocks by ``key`` and apply ``func`` to each block, sorted by key.

    Batching avoids the overhead of one call per key. More keys produce more blocks, not larger ones.
    """
    num_blocks = (
        max(
            int(num_keys / keys_per_block),
            min(num_keys // _KEYS_PER_BLOCK, 4 * shuffle_partitions(df)),
        )
        + 1
    )
    bucketed_df = df.withColumn("block", F.pmod(F.xxhash64(key), F.lit(num_blocks)))
    return bucketed_df.groupBy("block").applyInArrow(
        lambda block: func(block.sort_by(key)), schema
    )


def groups(keys: pa.ChunkedArray) -> Iterator[tuple[int, int, int]]:
    """Yield each distinct value of a sorted column with its start and exclusive end index."""
    values = keys.to_numpy()
    return (
        (values[start], start, end)
        for start, end in pairwise(run_offsets(values).tolist())
    )


def to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list array."""
    return to_lists(
        np.concatenate(rows), lengths_to_offsets(np.array([len(row) for row in rows]))
    )


def top_k_indices(ids: np.ndarray, similarities: np.ndarray, k: int) -> np.ndarray:
    """Return the first index of each of the ``k`` most similar distinct ids. Ties go to the smaller id."""
    _, first_indices = np.unique(ids, return_index=True)
    return first_indices[np.argsort(-similarities[first_indices], kind="stable")[:k]]
