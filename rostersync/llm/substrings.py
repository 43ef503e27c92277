"""Substring deduplication across the corpus using difference-cover anchors.

A difference cover is a set of residues modulo a period whose differences take every value. For any
two positions, there is an offset smaller than the period that shifts both into the cover
(Burkhardt and Kärkkäinen, 2003). Short n-grams (*anchors*) are hashed only at cover positions, yet two
equal windows always share an anchor at the same offset. Only duplicate anchors are extended to
their enclosing windows, so text without duplicates costs about one fingerprint per three words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.llm.arrays import (
    lengths_to_offsets,
    flatten,
    from_bytes,
    map_chunks,
    to_bytes,
    to_lists,
)
from rostersync.llm.repeats import find_duplicate_keys
from rostersync.llm.tables import texts_by_id, store, total_text_bytes
from rostersync.llm.words import find_words, fingerprints, hash_words, sliding_windows

_AVG_WORD_BYTES = 5


@dataclass(frozen=True)
class DifferenceCover:
    """Residues modulo ``period`` whose differences take every value. A longer period has fewer, shorter anchors."""

    period: int = 13
    residues: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self) -> None:
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions that are in the cover."""
        return np.isin(np.arange(self.period), np.mod(self.residues, self.period))[
            positions % self.period
        ]


def remove_repeats(
    docs: DataFrame, window: int = 20, cover: DifferenceCover | None = None
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that has an earlier occurrence.

    An occurrence is earlier if, in the original input, it has a smaller ``doc_id`` or starts earlier
    in the same document. Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as
    zero-based word ranges, and the deduplicated ``text``. Whitespace outside those spans is
    preserved. Windows are compared by their 96-bit fingerprints.

    Texts that are null, empty, blank or shorter than one window are returned unchanged; long texts
    are not truncated. Rows with a null id are dropped, and duplicate ids are resolved by keeping
    the maximum text. Empty input produces empty output. Extra columns are ignored regardless of
    their names.
    """
    cover = cover or DifferenceCover()
    if window < cover.period:
        raise ValueError(
            f"a window of {window} words needs a cover with a period of at most {window}"
        )
    texts = texts_by_id(docs)
    estimated_anchors = (
        total_text_bytes(texts) // _AVG_WORD_BYTES * len(cover.residues) // cover.period
    )
    anchors = store(
        find_duplicate_keys(
            texts,
            partial(_extract_anchors, window=window, cover=cover),
            "start",
            estimated_anchors,
        )
    )
    # Anchor extension and span removal both read this join, so the texts are shuffled only once.
    anchored = texts.join(
        anchors.withColumnRenamed("start", "anchors"), "doc_id", "left"
    )
    candidates = map_chunks(
        anchored,
        "text",
        partial(_extend_anchors, window=window, cover=cover),
        "key long, check int, doc_id long, start int",
    )
    # Join back first occurrences rather than duplicates. This takes one row per distinct
    # window, however often it is repeated.
    earliest = (
        candidates.groupBy("key", "check")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .select("first.*")
    )
    originals = (
        earliest.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("originals"))
    )
    return map_chunks(
        anchored.join(originals, "doc_id", "left"),
        "text",
        partial(_remove_spans, window=window, cover=cover),
        "doc_id long, n_words long, n_removed long, removed array<struct<start long, end long>>, text string",
    )


def _extract_anchors(
    chunk: pa.RecordBatch, window: int, cover: DifferenceCover
) -> dict[str, np.ndarray]:
    width = window - cover.period + 1
    hashes, offsets = hash_words(chunk["text"])
    rows, starts = sliding_windows(offsets, width)
    in_cover = cover.holds(starts)
    rows, starts = rows[in_cover], starts[in_cover]
    keys = fingerprints(hashes, offsets[rows] + starts, width)
    return {"key": keys, "doc_id": chunk["doc_id"].to_numpy()[rows], "start": starts}


def _extend_anchors(
    chunk: pa.RecordBatch, window: int, cover: DifferenceCover
) -> dict[str, np.ndarray]:
    chunk = chunk.filter(chunk["anchors"].is_valid())
    hashes, offsets = hash_words(chunk["text"])
    rows, starts = _anchored_windows(chunk["anchors"], offsets, window, cover)
    return {
        "key": fingerprints(hashes, offsets[rows] + starts, window),
        "check": fingerprints(hashes, offsets[rows] + starts, window, seed=1).astype(
            np.int32
        ),
        "doc_id": chunk["doc_id"].to_numpy()[rows],
        "start": starts,
    }


def _remove_spans(
    chunk: pa.RecordBatch, window: int, cover: DifferenceCover
) -> dict[str, pa.Array | np.ndarray]:
    data, byte_offsets = to_bytes(chunk["text"])
    word_starts, word_ends, offsets = find_words(data, byte_offsets)
    rows, starts = _anchored_windows(chunk["anchors"], offsets, window, cover)
    is_duplicate = ~np.isin(
        offsets[rows] + starts, _to_chunk_positions(chunk["originals"], offsets)
    )
    rows, span_starts, span_ends = _passages(
        rows[is_duplicate], starts[is_duplicate], window
    )

    byte_spans = np.stack(
        [
            word_starts[offsets[rows] + span_starts],
            word_ends[offsets[rows] + span_ends - 1],
        ],
        axis=1,
    )
    retained_bytes = np.concatenate(np.split(data, byte_spans.ravel())[::2])
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    texts = from_bytes(
        retained_bytes,
        byte_offsets
        - lengths_to_offsets(byte_spans[:, 1] - byte_spans[:, 0])[span_offsets],
        pa.string(),
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_words": np.diff(offsets),
        "n_removed": np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets]),
        "removed": to_lists(
            pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"]),
            span_offsets,
        ),
        "text": pc.if_else(chunk["text"].is_null(), None, texts),
    }


def _passages(
    rows: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted overlapping or adjacent windows and return each span's row index, start and exclusive end."""
    is_span_start = (np.diff(rows, prepend=-1) != 0) | (
        np.diff(starts, prepend=0) > window
    )
    return (
        rows[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + window,
    )


def _anchored_windows(
    anchors: pa.Array, offsets: np.ndarray, window: int, cover: DifferenceCover
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start position of each window that fully contains an anchor."""
    anchors_before = lengths_to_offsets(
        np.bincount(_to_chunk_positions(anchors, offsets), minlength=offsets[-1])
    )
    rows, starts = sliding_windows(offsets, window)
    chunk_positions = offsets[rows] + starts
    has_anchor = (
        anchors_before[chunk_positions + cover.period] > anchors_before[chunk_positions]
    )
    return rows[has_anchor], starts[has_anchor]


def _to_chunk_positions(starts: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert per-text lists of word positions to flat word positions within the chunk."""
    return offsets[pc.list_parent_indices(starts).to_numpy()] + flatten(starts)
