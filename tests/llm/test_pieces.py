"""Tests comparing n-best segmentation with exhaustive enumeration and SentencePiece."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from rostersync.llm import pieces
from rostersync.llm.queries import PIECE_MODEL, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

# Appending this protobuf field to a model file sets the model type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def processor(model_path):
    return SentencePieceProcessor(
        model_proto=Path(model_path).read_bytes() + UNIGRAM_MODEL_OVERRIDE
    )


def enumerate_segmentations(text, processor, unknown_score):
    if not text:
        return {(): 0.0}
    prefix_ids = {
        end: processor.piece_to_id(text[:end]) for end in range(1, len(text) + 1)
    }
    edges = [
        (end, (piece_id,), processor.get_score(piece_id))
        for end, piece_id in prefix_ids.items()
        if piece_id
    ]
    if not prefix_ids[1]:
        edges.append(
            (
                1,
                tuple(
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in text[0].encode()
                ),
                unknown_score,
            )
        )
    return {
        edge_ids + suffix_ids: edge_score + suffix_score
        for end, edge_ids, edge_score in edges
        for suffix_ids, suffix_score in enumerate_segmentations(
            text[end:], processor, unknown_score
        ).items()
    }


def test_n_best_matches_exhaustive_enumeration(spark, model_path, processor):
    rng, n_best = random.Random(6), 6
    texts = [
        "x",
        "aaaaaaa",
        "      ",
        "a a a a a a",
        *("".join(rng.choices("theinra  é\n𠀋", k=11)) for _ in range(80)),
    ]
    encoded_df = pieces.encode(
        create_documents_df(spark, enumerate(texts)), model_path, n_best
    )
    unknown_score = min(map(processor.get_score, range(len(processor)))) - 10
    for row in encoded_df.withColumns(
        {f"rank{rank}": pieces.segmentation(rank) for rank in range(1, n_best + 1)}
    ).collect():
        reference_scores = enumerate_segmentations(
            "▁" + texts[row.doc_id].replace(" ", "▁"), processor, unknown_score
        )
        segmentations = [
            tuple(ids) for rank in range(1, n_best + 1) if (ids := row[f"rank{rank}"])
        ]
        scores = [row.score, *(alternative.score for alternative in row.alternatives)]
        assert (
            scores
            == sorted(reference_scores.values(), reverse=True)[:n_best]
            == [reference_scores[ids] for ids in segmentations]
        )
        assert len(set(segmentations)) == len(segmentations)


def test_best_segmentation_matches_sentencepiece_unigram(spark, model_path, processor):
    texts = [generate_random_text(n, 8, word_length=7) for n in range(50)]
    result_df = pieces.encode(
        create_documents_df(spark, enumerate(texts)), model_path, n_best=1
    ).select("doc_id", "ids", "alternatives")
    assert_same_rows(
        result_df, [(n, processor.encode(text), []) for n, text in enumerate(texts)]
    )


def test_encode_decode_round_trip_is_lossless(spark, model_path, processor):
    texts = [
        *EDGE_CASE_TEXTS,
        " lead",
        "trail  ",
        "<s> </s> <0x41> <unk>",
        "x;\r\n",
        generate_random_text(0, 30_000),
        "abc" * 10_000,
        " " * 5000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = pieces.encode(
        with_conflicting_columns(create_documents_df(spark, rows)), model_path
    )
    encoded_df = create_df(spark, encoded_df.collect(), encoded_df.schema)
    assert_same_rows(pieces.decode(encoded_df, model_path), rows)
    for row in (
        encoded_df.where("doc_id > 1")
        .withColumn("last", pieces.segmentation(4))
        .collect()
    ):
        assert (
            row.lossless
            and processor.decode(row.ids)
            == processor.decode(row.last or row.ids)
            == texts[row.doc_id]
        )
    assert_same_rows(
        encoded_df.where("doc_id < 2"),
        [(0, None, None, None, None), (1, [], 0.0, [], True)],
    )


def test_decode_skips_control_tokens_and_replaces_invalid_utf8(
    spark, model_path, processor
):
    ids = [
        processor.bos_id(),
        processor.piece_to_id("▁the"),
        None,
        processor.piece_to_id("<0xFF>"),
        processor.eos_id(),
    ]
    assert_same_rows(
        pieces.decode(
            create_df(spark, [(1, ids)], "doc_id long, ids array<int>"), model_path
        ),
        [(1, "the\ufffd")],
    )


@pytest.mark.parametrize("texts", [[], [None]], ids=["no rows", "no text"])
def test_encode_handles_empty_input(spark, model_path, texts):
    assert len(
        pieces.encode(
            create_documents_df(spark, enumerate(texts)), model_path
        ).collect()
    ) == len(texts)
