"""Pack token ids into fixed-length training sequences using best-fit decreasing (Ding et al., 2024).

Concatenating documents and splitting at a fixed length would fragment most of them. Here only
documents longer than a sequence are split, into full sequences and a remainder. Segments are placed
from longest to shortest, each into the sequence with the least remaining capacity that still fits it.

Each task packs its input in windows of a few thousand sequences. This keeps padding well under one
percent, bounds memory usage, and needs no shuffle, so key skew cannot overload a task.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.llm.arrays import (
    lengths_to_offsets,
    from_matrix,
    map_chunks,
    owners,
    positions_within_items,
    run_offsets,
    to_lists,
    to_matrix,
)
from rostersync.llm.byte_bpe import encode_texts, load_encoding
from rostersync.sources.files import write_table

_SEQUENCE_SCHEMA = """
    input_ids binary, position_ids binary, dtype string, n_tokens int,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>
"""


def pack(
    docs: DataFrame,
    vocabulary_path: str,
    length: int = 2048,
    window_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence of ``length`` tokens.

    Every text ends with the end-of-text token, which is also used for padding. ``input_ids`` and
    ``position_ids`` are matrix rows of the numpy ``dtype``; positions restart at 0 for each segment
    and are 0 in the padding. ``cu_seqlens`` holds the segment boundaries, from 0 to ``n_tokens``.
    Segment ``i`` contains the tokens of ``doc_ids[i]`` starting at ``doc_offsets[i]``. Which
    documents share a sequence depends on ``window_bytes`` and on how ``docs`` is partitioned.

    Null or empty text yields only the end-of-text token; long text is split, not truncated. Segments
    of equal length are placed in input order. Rows with null or duplicate ids are packed too, which
    preserves the upsampled copies in a data mix. Empty input returns no rows. Extra columns are
    ignored regardless of name.
    """
    if length < 1:
        raise ValueError("a sequence needs room for a token")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pack_window = partial(
        _pack_window, encoding=load_encoding(vocabulary_path), length=length
    )
    return map_chunks(texts, "text", pack_window, _SEQUENCE_SCHEMA, window_bytes)


def write_packed(
    docs: DataFrame, vocabulary_path: str, output_dir: str, length: int = 2048
) -> DataFrame:
    """Write the output of ``pack`` to a new directory of Parquet shards and return the stored table.

    Use ``load_shard`` to read a single shard.
    """
    return write_table(pack(docs, vocabulary_path, length), output_dir)


def load_shard(path: str) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Load a shard's id matrix, position matrix and cumulative segment lengths for training without Spark."""
    shard = pq.read_table(path)
    if not len(shard):
        return np.empty((0, 0), int), np.empty((0, 0), int), []
    ids, positions = (
        to_matrix(shard[name], shard["dtype"][0].as_py())
        for name in ("input_ids", "position_ids")
    )
    return ids, positions, shard["cu_seqlens"].to_pylist()


class _CapacitySegmentTree:
    """Index of open sequences by remaining capacity, backed by a range-maximum segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def put(self, seq_id: int, remaining: int) -> None:
        self._with_room[remaining].append(seq_id)
        self._update(remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``size`` and return its id and remaining capacity, or None if none fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= size else 2 * node + 1
        remaining = node - self._leaves
        seq_id = self._with_room[remaining].pop()
        self._update(remaining)
        return seq_id, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._greatest[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each segment a sequence id and a start offset within it. Sizes must be from 1 to ``capacity``."""
    seq_ids, starts = np.zeros((2, len(sizes)), np.int64)
    capacity_tree = _CapacitySegmentTree(capacity)
    n_sequences = 0
    for segment in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[segment])
        seq_id, remaining = capacity_tree.take_tightest(size) or (n_sequences, capacity)
        n_sequences = max(n_sequences, seq_id + 1)
        seq_ids[segment], starts[segment] = seq_id, capacity - remaining
        capacity_tree.put(seq_id, remaining - size)
    return seq_ids, starts


def _pack_window(
    window: pa.RecordBatch, encoding: tiktoken.Encoding, length: int
) -> dict[str, Any]:
    tokens, doc_bounds = encode_texts(window["text"], encoding)
    segment_bounds = lengths_to_offsets(-(-np.diff(doc_bounds) // length))
    doc_indices = owners(segment_bounds)
    doc_offsets = positions_within_items(segment_bounds) * length
    sizes = np.minimum(np.diff(doc_bounds)[doc_indices] - doc_offsets, length)
    seq_ids, starts = best_fit_decreasing(sizes, length)

    dtype = "<u2" if max(encoding.n_vocab, length) <= 1 << 16 else "<u4"
    ids = np.full((seq_ids.max() + 1, length), encoding.eot_token, dtype)
    positions = np.zeros_like(ids)
    position_range = np.arange(length, dtype=dtype)
    for seq_id, start, size, token_start in np.stack(
        [seq_ids, starts, sizes, doc_bounds[doc_indices] + doc_offsets], axis=1
    ).tolist():
        ids[seq_id, start : start + size] = tokens[token_start : token_start + size]
        positions[seq_id, start : start + size] = position_range[:size]

    order = np.lexsort((starts, seq_ids))
    seq_bounds = run_offsets(seq_ids[order])
    ends = (starts + sizes)[order].astype(np.int32)
    return {
        "input_ids": from_matrix(ids),
        "position_ids": from_matrix(positions),
        "dtype": [dtype] * len(ids),
        "n_tokens": ends[seq_bounds[1:] - 1],
        "cu_seqlens": to_lists(
            np.insert(ends, seq_bounds[:-1], 0), seq_bounds + np.arange(len(seq_bounds))
        ),
        "doc_ids": to_lists(window["doc_id"].take(doc_indices[order]), seq_bounds),
        "doc_offsets": to_lists(doc_offsets[order], seq_bounds),
    }
