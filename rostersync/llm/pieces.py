"""SentencePiece N-best encoding (Kudo, 2018) and decoding.

A segmentation's score is the sum of its pieces' model scores. With a unigram model, the best one
matches SentencePiece's output. A BPE model's scores are negated merge ranks, so its best path prefers
early merges and may differ from greedy merging, but it decodes to the same text.

No piece spans two words, so a text's lattice is a chain of word lattices, and the forward pass
processes each distinct word in a chunk once. The N best paths of a text differ from the best path
only in the N - 1 words with the smallest score margin, so the backward search covers only those.

Texts get the usual leading space but no Unicode normalisation, so every text round-trips exactly.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.llm.arrays import map_chunks, owners, to_lists
from rostersync.llm.lattice import Lattice, PieceModel, load_model
from rostersync.llm.words import split_before_spaces

_ENCODED_SCHEMA = """
    doc_id long, ids array<int>, score double,
    alternatives array<struct<score double, edits array<struct<start int, length int, ids array<int>>>>>,
    lossless boolean
"""


def encode(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Encode each text into its ``n_best`` segmentations, or all of them if there are fewer.

    Returns ``doc_id``, the ``ids`` and ``score`` of the best segmentation, the ``alternatives`` by
    descending score, and ``lossless``, which flags whether ``ids`` decodes to the original text. Each
    alternative is stored as a short list of ``edits`` to ``ids``; use ``segmentation`` to rebuild it.

    Null text yields nulls, empty text yields no ids and a score of 0, and long text is not truncated.
    Ties go to the path with the longer last piece. Rows are encoded independently, so document ids may
    be null or duplicated. Empty input returns no rows. Extra columns are ignored regardless of name.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_chunks(
        texts,
        "text",
        partial(_encode_chunk, model=load_model(model_path), n_best=n_best),
        _ENCODED_SCHEMA,
    )


def segmentation(rank: int) -> Column:
    """Return the ids of the segmentation at 1-based ``rank`` in ``encode`` output, or null if there is none."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        stop = edit["start"] + edit["length"]
        return F.concat(
            F.slice(ids, 1, edit["start"]),
            edit["ids"],
            F.slice(ids, stop + 1, F.size(ids) - stop),
        )

    if rank == 1:
        return F.col("ids")
    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 2)["edits"]), "ids", apply_edit
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` of each row, returning ``doc_id`` and ``text``.

    A null array decodes to null. Control pieces and null elements are skipped, and invalid UTF-8
    bytes become U+FFFD. An out-of-vocabulary id raises an error.
    """
    model = load_model(model_path)

    def decode_chunk(chunk: pa.RecordBatch) -> dict[str, Any]:
        decoded_bytes = _decode_ids(chunk["ids"], model).to_pylist()
        texts = [
            None if data is None else data.removeprefix(b" ").decode(errors="replace")
            for data in decoded_bytes
        ]
        return {"doc_id": chunk["doc_id"], "text": texts}

    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_chunks(ids_df, "ids", decode_chunk, "doc_id long, text string")


def _decode_ids(ids: pa.ListArray, model: PieceModel) -> pa.Array:
    offsets = ids.offsets.to_numpy()
    piece_bytes = model.spellings.take(ids.values[offsets[0] : offsets[-1]]).fill_null(
        b""
    )
    return pc.binary_join(
        to_lists(piece_bytes, offsets - offsets[0], ids.is_null()), b""
    )


def _encode_chunk(
    chunk: pa.RecordBatch, model: PieceModel, n_best: int
) -> dict[str, Any]:
    texts = chunk["text"].cast(pa.binary())
    texts = pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_join_element_wise(b" ", texts, b"")
    )
    words, doc_bounds = split_before_spaces(texts, unless_after=b" ")
    lattice = Lattice(words.dictionary, model)
    word_indices = words.indices.to_numpy()
    word_piece_ids, word_scores, word_margins = lattice.best_paths()
    piece_ids = word_piece_ids.take(word_indices)
    margins = word_margins[word_indices]
    offsets = piece_ids.offsets.to_numpy()
    scores = np.bincount(owners(doc_bounds), word_scores[word_indices], len(chunk))

    def find_alternatives(start: int, stop: int, score: float) -> list[tuple]:
        candidates = start + np.sort(
            np.argsort(margins[start:stop], kind="stable")[: n_best - 1]
        )
        if not len(candidates):
            return []
        (_, best_path), *other_paths = lattice.n_best(word_indices[candidates], n_best)
        edit_targets = list(
            zip((offsets[candidates] - offsets[start]).tolist(), best_path, strict=True)
        )
        return [
            (
                score - loss,
                [
                    (pos, len(old), new)
                    for (pos, old), new in zip(edit_targets, path, strict=True)
                    if new != old
                ],
            )
            for loss, path in other_paths
        ]

    ids = to_lists(piece_ids.values, offsets[doc_bounds], texts.is_null())
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    rows = zip(pairwise(doc_bounds.tolist()), scores.tolist(), null_mask, strict=True)
    return {
        "doc_id": chunk["doc_id"],
        "ids": ids,
        "score": pa.array(scores, pa.float64(), mask=null_mask),
        "alternatives": [
            None if is_null else find_alternatives(*span, score)
            for span, score, is_null in rows
        ],
        "lossless": pc.equal(_decode_ids(ids, model), texts),
    }
