"""Arrow and numpy helpers for code that runs inside Spark tasks.

Ragged arrays are stored as flat values plus ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_SIZE = 2 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes or elements in ``column``.

    Memory usage then depends on ``size`` and the longest row rather than on Spark's batch size.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        row_offsets = lengths_to_offsets(
            length_fn(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, stop in pairwise(run_offsets(row_offsets // size)):
            yield batch.slice(start, stop - start)


def map_chunks(
    df: DataFrame,
    column: str,
    chunk_fn: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``chunk_fn`` to each chunk of ``df`` (see ``iter_chunks``).

    ``chunk_fn`` must return a mapping from the column names in ``schema`` to their values.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, column, size):
            yield pa.RecordBatch.from_pydict(chunk_fn(chunk), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_items(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its item."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_lists(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def flatten(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of numeric lists into a numpy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``pa.string()`` or ``pa.binary()`` column from the given bytes without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a binary column with one value per matrix row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return from_bytes(matrix.ravel().view(np.uint8), offsets, pa.binary())


def to_matrix(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Convert a non-empty binary column of equal-length values to a matrix with one row per value."""
    return to_bytes(column)[0].view(dtype).reshape(len(column), -1)
